"""Conform the current bronze rows into typed, flattened silver logs partitioned by week."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, some

from offertrail.errors import BadDataError
from offertrail.functions.constants import is_in_literals
from offertrail.functions.dates import iso_week_columns, start_of_week
from offertrail.functions.events import day_offer_key
from offertrail.operators.events import is_from_logs
from offertrail.operators.frames import union_all
from offertrail.operators.loads import (
    LOAD_KEYS,
    get_current_rows_with_count,
    with_faults,
)
from offertrail.periods import ALL_TIME, WEEKS_IN_CALENDAR, Period, monday_of
from offertrail.schemas import LOGS, PRINTS
from offertrail.session import run_concurrently
from offertrail.sources.files import (
    list_partition_paths,
    read_parquet,
    replace_partitions,
    write_parquet,
)
from offertrail.sources.inputs import read_loads
from offertrail.sources.layers import audit_path
from offertrail.storage import exists, materialize, new_temp_path

SILVER_SCHEMA = (
    "day date, iso_year int, iso_week int, user_id bigint, position bigint, value_prop string, "
    "day_value_prop string, total decimal(18,2), source_file string, week_start date"
)


def silver_conform(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the latest load of each bronze file to the silver prints, taps and pays tables."""
    silver_dir = output_dir or new_temp_path(spark, "silver")
    conform_loads(read_loads(spark, data_dir), silver_dir, strict=strict)
    return read_silver_logs(spark, silver_dir).drop("position", "week_start")


def conform_loads(
    loads: DataFrame,
    silver_dir: str,
    *,
    strict: bool = False,
    logs_dir: str | None = None,
    changed_weeks_only: bool = False,
) -> dict[str, int]:
    """Overwrite the three silver logs, in ``logs_dir`` if given, and return the row counts written.

    Rows with an invalid date, unparseable text or an invalid number go to ``_audit/quarantine``
    with a rejection reason; strict mode raises instead. Every current bronze row must end up in
    either silver or quarantine. ``_audit/contents`` records row counts per load and week.
    ``changed_weeks_only`` skips weeks whose counts are unchanged, provided the last run completed.
    """
    spark, logs_dir = loads.sparkSession, logs_dir or silver_dir
    current_df, expected_count = get_current_rows_with_count(loads)
    checked_df = with_faults(current_df)
    invalid_df = checked_df.where(col("reason").isNotNull())
    if strict:
        for row in invalid_df.take(1):
            raise BadDataError(f"{row.source_file} has a row with {row.reason}")

    valid_df = checked_df.where(col("reason").isNull())
    week_start = start_of_week(col("day").try_cast("date")).alias("week_start")
    load_counts = valid_df.groupBy(*LOAD_KEYS, week_start).count()
    counts_path = audit_path(silver_dir, "contents")
    changed_weeks = None
    if changed_weeks_only and exists(spark, counts_path):
        load_counts = materialize(load_counts)
        changed_weeks, unchanged_count = _find_changed_weeks(
            load_counts, spark.read.parquet(counts_path)
        )
        expected_count -= unchanged_count

    _, quarantined_count, *written_counts = run_concurrently(
        spark,
        [
            partial(write_parquet, load_counts, counts_path),
            partial(write_parquet, invalid_df, audit_path(silver_dir, "quarantine")),
            *[
                partial(_write_log, valid_df, log, logs_dir, changed_weeks)
                for log in LOGS
            ],
        ],
    )
    if sum(written_counts) + quarantined_count != expected_count:
        raise BadDataError(
            f"Bronze has {expected_count} current rows, "
            f"but {sum(written_counts)} were kept and {quarantined_count} quarantined"
        )
    return dict(zip(LOGS, written_counts))


def read_silver_logs(
    spark: SparkSession, silver_dir: str, period: Period = ALL_TIME
) -> DataFrame:
    """Read and union the silver logs for ``period``, pruning all other week partitions."""
    logs = union_all(
        read_parquet(spark, f"{silver_dir}/{log}", SILVER_SCHEMA).select(
            lit(log).alias("log_name"), "*"
        )
        for log in LOGS
    )
    partition_range = Period(monday_of(period.first), period.last)
    return logs.where(partition_range.holds("week_start") & period.holds())


def find_latest_silver_week(spark: SparkSession, silver_dir: str) -> date | None:
    """Return the Monday of the latest week with prints, reading only the newest partitions."""
    partition_paths = list_partition_paths(
        spark, f"{silver_dir}/{PRINTS}", "week_start"
    )
    for week in sorted(partition_paths, reverse=True):
        # A corrected delivery may have left the partition empty.
        if not spark.read.schema("day date").parquet(partition_paths[week]).isEmpty():
            return date.fromisoformat(week)
    return None


def conform_to_silver_schema(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Project one log onto ``SILVER_SCHEMA`` plus ``extra_columns``. Dates must be valid."""
    day = col("day").try_cast("date")
    return rows.select(
        day.alias("day"),
        *iso_week_columns(day),
        *("user_id", "position", "value_prop"),
        day_offer_key(day, col("value_prop")).alias("day_value_prop"),
        *("total", "source_file"),
        start_of_week(day).alias("week_start"),
        *extra_columns,
    )


def _find_changed_weeks(
    current_counts: DataFrame, stored_counts: DataFrame
) -> tuple[list[date], int]:
    """Return the weeks whose per-load counts changed and the row count of the unchanged weeks."""
    combined_df = current_counts.withColumn("side", lit(1)).unionByName(
        stored_counts.withColumn("side", lit(-1))
    )
    week_diffs = (
        combined_df.groupBy(*current_counts.columns)
        .agg((F.sum("side") != 0).alias("differs"))
        .groupBy("week_start")
        .agg(some("differs"), F.sum("count"))
        .take(WEEKS_IN_CALENDAR)
    )
    changed_weeks = [week for week, is_changed, _ in week_diffs if is_changed]
    return changed_weeks, sum(
        row_count for _, is_changed, row_count in week_diffs if not is_changed
    )


def _write_log(
    rows: DataFrame, log: str, folder: str, weeks: Sequence[date] | None
) -> int:
    silver_df = conform_to_silver_schema(rows.where(is_from_logs(log)))
    if weeks is None:
        return write_parquet(silver_df, f"{folder}/{log}", partition_by="week_start")
    changed_df = silver_df.where(is_in_literals("week_start", weeks)).hint(
        "rebalance", "week_start"
    )
    return replace_partitions(changed_df, f"{folder}/{log}", "week_start", weeks)
