"""Readers and writers for Parquet, CSV and JSON Lines tables.

A table is a directory of files written in parallel by Spark tasks. Writers overwrite the table
and return the row count, which is collected during the write.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from typing import Literal
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import col, expr, from_json, lit, nullif, to_json
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from offertrail import storage

logger = logging.getLogger(__name__)

FileFormat = Literal["parquet", "csv"]

# Standard CSV: a header row, quotes escaped by doubling, and whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark substitutes this sentinel for unquoted empty fields, then treats only the sentinel as null.
_CSV_NULL_SENTINEL = "\uffffnull\uffff"

# Characters that Spark percent-encodes in partition directory names.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")

_NESTED_TYPES = (StructType, MapType, ArrayType)


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> int:
    """Overwrite a Parquet table, including all of its partitions."""
    if partition_by:
        # Rebalance to coalesce small partitions into few files and split large ones across tasks.
        rows = rows.hint("rebalance", partition_by)

    def save(df: DataFrame) -> None:
        df.write.save(
            path, "parquet", "overwrite", partition_by, partitionOverwriteMode="static"
        )

    return _write_and_count(rows, path, save)


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table with a known schema, or return an empty DataFrame if it is missing."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .selectExpr(*_to_struct_type(schema).names)
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and read it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    columns: Sequence[str],
    file_format: FileFormat = "parquet",
) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    writer = _csv_writer(rows) if file_format == "csv" else rows.write
    writer.save(
        path, file_format, "overwrite", list(columns), partitionOverwriteMode="dynamic"
    )


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Iterable[date | str],
    file_format: FileFormat = "parquet",
) -> int:
    """Replace only the given partitions of a table partitioned by ``column``.

    Requested partitions with no data in ``rows`` are truncated. ``values`` is iterated at most
    once, and only if such a partition could exist.
    """
    observation = Observation()
    metrics = ["count(*) AS rows", f"collect_set(CAST({column} AS string)) AS filled"]
    observed_df = rows.observe(observation, *map(expr, metrics))
    overwrite_partitions(observed_df, path, [column], file_format)

    def write_empty_partition(partition_path: str) -> None:
        write_table(rows.drop(column).limit(0), partition_path, file_format)

    partition_paths = list_partition_paths(rows.sparkSession, path, column)
    if unwritten_values := partition_paths.keys() - set(observation.get["filled"]):
        for value in unwritten_values.intersection(map(str, values)):
            write_empty_partition(partition_paths[value])
    elif not partition_paths:
        # Write one empty partition, since a table with no files has no schema.
        for value in sorted(map(str, values))[:1]:
            write_empty_partition(
                f"{path}/{column}={_PARTITION_ESCAPE_PATTERN.sub(_percent_encode, value)}"
            )
    logger.info("Wrote %d rows to %s", observation.get["rows"], path)
    return observation.get["rows"]


def list_partition_paths(spark: SparkSession, path: str, column: str) -> dict[str, str]:
    """Map each existing partition value, as a string, to its directory."""
    prefix = f"{column}="
    names = [
        name for name in storage.list_names(spark, path) if name.startswith(prefix)
    ]
    return {unquote(name.removeprefix(prefix)): f"{path}/{name}" for name in names}


def write_jsonl(rows: DataFrame, path: str) -> int:
    """Overwrite a JSON Lines table, keeping null fields so all records have the same keys."""
    return _write_and_count(
        rows, path, lambda df: df.write.json(path, "overwrite", ignoreNullFields=False)
    )


def read_jsonl(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines, inferring the schema if none is given. Fail on malformed lines."""
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a text table into a ``line_text`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def write_csv(rows: DataFrame, path: str) -> int:
    """Overwrite a CSV table, serializing nested types as JSON and empty strings as ``""``."""
    return _write_and_count(
        rows, path, lambda df: _csv_writer(df).csv(path, "overwrite")
    )


def write_table(rows: DataFrame, path: str, file_format: FileFormat) -> int:
    """Overwrite a table in the given format."""
    return {"parquet": write_parquet, "csv": write_csv}[file_format](rows, path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer_types: bool = True,
    line_breaks_in_cells: bool = False,
) -> DataFrame:
    """Read CSV with a header. Unquoted empty fields are null; quoted ones are empty strings.

    Columns are matched to ``schema`` by name rather than by position (Spark's default), and JSON
    fields are parsed into the declared nested types. Without a schema, ``infer_types`` controls
    whether types are inferred or left as strings. Enabling ``line_breaks_in_cells`` makes files
    non-splittable, so each is read by a single task.
    """
    options = _CSV_OPTIONS | {"enforceSchema": False, "multiLine": line_breaks_in_cells}
    raw_df = spark.read.csv(
        path, nullValue=_CSV_NULL_SENTINEL, mode="FAILFAST", **options
    )
    if schema is None and not infer_types:
        return raw_df
    fields = _to_struct_type(
        schema or spark.read.csv(path, inferSchema=True, **options).schema
    )
    return raw_df.select(
        *[_cast_csv_column(field).alias(field.name) for field in fields]
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in _to_struct_type(schema)
    ]
    return spark.range(0).select(*null_columns).limit(0)


def _write_and_count(
    rows: DataFrame, path: str, write_fn: Callable[[DataFrame], None]
) -> int:
    observation = Observation()
    write_fn(rows.observe(observation, expr("count(*) AS rows")))
    row_count = observation.get["rows"]
    logger.info("Wrote %d rows to %s", row_count, path)
    return row_count


def _csv_writer(rows: DataFrame) -> DataFrameWriter:
    nested_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, _NESTED_TYPES)
    ]
    flat_df = rows.withColumns(
        {name: to_json(_quote_identifier(name)) for name in nested_cols}
    )
    return flat_df.write.options(**_CSV_OPTIONS)


def _cast_csv_column(field: StructField) -> Column:
    raw_value = col(_quote_identifier(field.name)).cast("string")
    if isinstance(field.dataType, StringType):
        return raw_value
    value_or_null = nullif(raw_value, lit(""))
    if isinstance(field.dataType, _NESTED_TYPES):
        return from_json(value_or_null, field.dataType, {"mode": "FAILFAST"})
    return value_or_null.cast(field.dataType)


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _percent_encode(character: re.Match) -> str:
    return f"%{ord(character[0]):02X}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
