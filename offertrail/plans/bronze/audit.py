"""Audit reports for the bronze archive: load lineage, arrival lag and raw text parse status.

Load reports aggregate to one row per load, or per load and lag, before comparing loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lag, lead, row_number

from offertrail.functions.dates import strict_date
from offertrail.functions.numbers import ratio
from offertrail.operators.loads import FILE_KEYS, LOAD_KEYS, with_event_field
from offertrail.schemas import PRINTS
from offertrail.sources.inputs import read_loads


def lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load's version, record count and date range, and whether it is current."""
    day = col("day")
    load_stats_df = (
        read_loads(spark, data_dir)
        .withColumn("day", strict_date(day))
        .groupBy(*LOAD_KEYS)
        .agg(
            count("*").alias("records"),
            count_if(day.isNull()).alias("bad_dates"),
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
        )
    )
    version_window = Window.partitionBy(*FILE_KEYS).orderBy("load_timestamp")
    return load_stats_df.select(
        *LOAD_KEYS,
        row_number().over(version_window).cast("bigint").alias("load_no"),
        lead("load_timestamp").over(version_window).isNull().alias("is_current"),
        "records",
        (col("records") - lag("records").over(version_window)).alias("records_change"),
        *("bad_dates", "first_day", "last_day"),
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by ingestion lag in days, to help size a run's lookback window.

    Only a file's first load counts, since a reload is not a late arrival. ``share_arrived`` is
    the cumulative fraction of a log's rows with that lag or less.
    """
    lag_days = datediff(col("load_timestamp").cast("date"), strict_date(col("day")))
    first_load_time = F.min("load_timestamp").over(Window.partitionBy(*FILE_KEYS))
    lag_counts_df = (
        read_loads(spark, data_dir)
        .groupBy(*LOAD_KEYS, lag_days.alias("lag_days"))
        .count()
        .withColumn("is_first", col("load_timestamp") == first_load_time)
        .where(col("is_first") & col("lag_days").isNotNull())
        .groupBy("log_name", "lag_days")
        .agg(F.sum("count").alias("records"))
    )
    log_window = Window.partitionBy("log_name")
    cumulative_count = F.sum("records").over(log_window.orderBy("lag_days"))
    return lag_counts_df.withColumn(
        "share_arrived", ratio(cumulative_count, F.sum("records").over(log_window))
    )


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived records per source file, with per-log subtotals where the file is null."""
    grouping_sets = [list(FILE_KEYS), ["log_name"]]
    grouped = read_loads(spark, data_dir).groupingSets(grouping_sets, *FILE_KEYS)
    return grouped.agg(count("*").alias("records"))


def extract_event_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ``value_prop`` from the raw text of each archived print, with its parse status.

    The text is parsed and never evaluated, so a field containing code is reported as unparseable.
    """
    return with_event_field(read_loads(spark, data_dir, PRINTS)).select(
        *("source_file", "load_timestamp", "day", "user_id"),
        col("field_value").alias("value_prop"),
        col("field_status").alias("status"),
    )
