"""Shared naming, lineage and partitioning helpers for bronze tables."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    lit,
    split,
    struct,
    transform,
    when,
)

from offertrail.operators import landing
from offertrail.schemas import LOGS, PAYS
from offertrail.sources.files import FileFormat, replace_partitions

LINEAGE_COLUMNS = ("delivery", "source_file", "load_timestamp")
LINEAGE_SCHEMA = "delivery string, source_file string, load_timestamp timestamp"


def table_name() -> Column:
    """Encode the stem of ``file_name`` as a directory name unique to that stem.

    Unsafe characters, and a leading character that would hide the directory, are escaped as a
    tilde plus their hex bytes: ``a b.csv`` maps to ``a~20b``. Files with the same stem share a
    table and are distinguished by ``source_file``. The exception is a file like ``prints.csv``,
    which has a log's stem but not its format: it maps to a separate table, ``prints~csv``.
    """

    def escape_char(char: Column, index: Column) -> Column:
        is_safe = char.rlike(r"[\p{L}\p{N}-]") | ((index > 0) & char.isin("_", "."))
        return when(is_safe, char).otherwise(concat(lit("~"), F.hex(char)))

    stem = landing.file_stem()
    return (
        when(landing.is_log_file(), stem)
        .when(stem.isin(*LOGS), concat_ws("~", stem, landing.route()))
        .otherwise(array_join(transform(split(stem, ""), escape_char), ""))
    )


def with_lineage(records: DataFrame, load_time: datetime) -> DataFrame:
    """Add the source file and a shared load timestamp to parsed records."""
    return records.withColumns(
        {"source_file": col("file_name"), "load_timestamp": lit(load_time)}
    )


def select_log_columns(records: DataFrame, log_name: str) -> DataFrame:
    """Filter records to one log and select its declared columns plus the lineage columns."""
    if log_name == PAYS:
        columns = [col("day").alias("pay_date"), "total", "user_id", "value_prop"]
    else:
        event_data = when(col("has_event_data"), struct("position", "value_prop"))
        columns = ["day", event_data.alias("event_data"), "user_id"]
    return records.where(col("log_name") == log_name).select(*columns, *LINEAGE_COLUMNS)


def replace_deliveries(
    rows: DataFrame, path: str, files: DataFrame, file_format: FileFormat = "parquet"
) -> int:
    """Overwrite the ``delivery`` partitions in ``files`` and return the number of rows written."""

    def iter_deliveries() -> Iterator[str]:
        for row in files.select("delivery").toLocalIterator():
            yield row.delivery

    return replace_partitions(rows, path, "delivery", iter_deliveries(), file_format)
