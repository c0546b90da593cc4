"""Discover and read tables by name in a layer directory.

``NAME.csv`` is CSV, ``NAME.json`` is JSON Lines, and ``NAME`` or ``NAME.parquet`` is Parquet.
Names starting with an underscore are reserved for internal data, such as the layer's quarantine.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from posixpath import splitext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from offertrail import storage
from offertrail.errors import MissingTableError
from offertrail.functions.constants import is_in_literals
from offertrail.sources.files import (
    list_partition_paths,
    read_csv,
    read_jsonl,
    read_text,
    store,
)
from offertrail.sources.tables import list_committed_batches

logger = logging.getLogger(__name__)

_TABLE_SUFFIXES = ("", ".parquet", ".csv", ".json")


def audit_path(folder: str, name: str) -> str:
    """Return the path of a layer's run audit table, stored separately from its data tables."""
    return f"{folder}/_audit/{name}"


def report_figures(figures: DataFrame, folder: str, name: str) -> None:
    """Write a single row of run metrics to an audit table under ``folder`` and log it."""
    logger.info(
        "%s: %s", name, store(figures, audit_path(folder, name)).first().asDict()
    )


def list_table_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each table name in a layer to its path. Empty if the directory does not exist."""
    paths: dict[str, str] = {}
    for entry in storage.list_names(spark, folder):
        name, suffix = splitext(entry)
        if entry.startswith(("_", ".")) or suffix not in _TABLE_SUFFIXES:
            continue
        if name in paths:
            raise ValueError(f"Table {name} is stored in two formats in {folder}")
        paths[name] = f"{folder}/{entry}"
    return paths


def require_tables(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, str]:
    """Return the paths of the named tables. Report all missing tables in one error."""
    paths = list_table_paths(spark, folder)
    missing = [name for name in names if name not in paths]
    if missing:
        raise MissingTableError(folder, missing)
    return {name: paths[name] for name in names}


def read_layer(
    spark: SparkSession,
    folder: str,
    names: Sequence[str] | None = None,
    *,
    infer_types: bool = True,
) -> dict[str, DataFrame]:
    """Read the named tables from a layer (all tables by default).

    Type inference opens every file and would parse a CSV offer name such as 007 as a number.
    Callers that know the schema should disable it, which leaves CSV columns as strings.
    """
    paths = (
        require_tables(spark, folder, names)
        if names
        else list_table_paths(spark, folder)
    )
    return {name: _read_table(spark, path, infer_types) for name, path in paths.items()}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record for counting, without schema inference or value parsing."""
    if path.endswith(".csv"):
        raw_df = spark.read.csv(
            path, "first_cell string", header=True, escape='"', multiLine=True
        )
        return raw_df.select()
    if path.endswith(".json"):
        return read_text(spark, path).select()
    return _filter_committed(
        spark.read.schema("any_column int").parquet(path), path
    ).select()


def _read_table(spark: SparkSession, path: str, infer_types: bool) -> DataFrame:
    if path.endswith(".csv"):
        return read_csv(spark, path, infer_types=infer_types, line_breaks_in_cells=True)
    if path.endswith(".json"):
        return read_jsonl(spark, path)
    # Allow for schema evolution: later deliveries may have added columns.
    schema = spark.read.parquet(path, mergeSchema=infer_types).schema
    if list_partition_paths(spark, path, "delivery"):
        # Partition type inference would read a delivery named 007 as the number 7.
        schema = StructType([field for field in schema if field.name != "delivery"])
        schema.add("delivery", "string")
    return _filter_committed(spark.read.schema(schema).parquet(path), path)


def _filter_committed(df: DataFrame, path: str) -> DataFrame:
    """Keep only committed batches if the table is written by a stream."""
    spark = df.sparkSession
    if not list_partition_paths(spark, path, "batch"):
        return df
    return df.where(is_in_literals("batch", list_committed_batches(spark, path)))
