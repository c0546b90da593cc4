"""Pre-run profiling of the logs: data quality, skew and the inferred target and history periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from offertrail.functions.dates import date_literal, iso_week_columns, strict_date
from offertrail.functions.numbers import zero_if_null
from offertrail.operators.copies import count_row_occurrences
from offertrail.operators.counts import rank_frequencies
from offertrail.operators.events import filter_by_period, flattened_event_columns
from offertrail.operators.frames import union_all
from offertrail.periods import Calendar
from offertrail.schemas import LOGS, PRINTS
from offertrail.sources.inputs import read_inputs, read_logs
from offertrail.storage import materialize_with_metrics


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log: row count, date range, invalid dates, nulls and duplicate rows."""
    inputs = read_inputs(spark, data_dir, *LOGS)
    return union_all(_profile_log(log_name, df) for log_name, df in inputs.items())


def value_counts(
    spark: SparkSession, data_dir: str, *, column: str = "user_id"
) -> DataFrame:
    """Rank the values of a prints column by frequency, including nulls, to show skew."""
    return rank_frequencies(read_logs(spark, data_dir, PRINTS), column)


def anchor_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and history periods inferred from the latest print, with print counts.

    Calendar mode targets the week containing that print, which may have only one day of data.
    Rolling mode targets the seven days ending on its date.
    """
    daily_counts, metrics = materialize_with_metrics(
        filter_by_period(read_logs(spark, data_dir, PRINTS)).groupBy("day").count(),
        latest=F.max("day"),
    )
    latest_day = metrics["latest"]
    calendars = {
        "calendar": Calendar.week_of(latest_day),
        "rolling": Calendar.ending_on(latest_day),
    }
    periods = union_all(
        daily_counts.select(
            lit(mode).alias("anchor_mode"),
            date_literal(latest_day).alias("latest_day"),
            *iso_week_columns(date_literal(latest_day)),
            date_literal(calendar.target.first).alias("target_start"),
            date_literal(calendar.history.first).alias("history_start"),
            _count_rows_where(calendar.target.holds(), "count").alias("target_prints"),
            _count_rows_where(calendar.history.holds(), "count").alias(
                "history_prints"
            ),
        )
        for mode, calendar in calendars.items()
    )
    return periods.where(col("latest_day").isNotNull())


def _profile_log(log_name: str, df: DataFrame) -> DataFrame:
    day, user_id, offer, total = (
        col(name) for name in ("day", "user_id", "value_prop", "total")
    )
    flattened_df = df.select(*flattened_event_columns(log_name))
    distinct_df = count_row_occurrences(df).select(
        *flattened_event_columns(log_name), "copies"
    )
    return distinct_df.withColumn("day", strict_date(day)).select(
        lit(log_name).alias("log_name"),
        zero_if_null(F.sum("copies")).alias("records"),
        _count_rows_where(day.isNull()).alias("bad_dates"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        _count_rows_where(user_id.isNull()).alias("null_users"),
        _count_rows_where(offer.isNull()).alias("null_props"),
        _count_rows_where(total.isNull() & ("total" in df.columns)).alias(
            "null_totals"
        ),
        _count_rows_where(total < 0).alias("negative_totals"),
        _count_distinct_values(flattened_df, "user_id").alias("users"),
        _count_distinct_values(flattened_df, "value_prop").alias("props"),
        zero_if_null(F.sum(col("copies") - 1)).alias("surplus_rows"),
    )


def _count_distinct_values(df: DataFrame, column: str) -> Column:
    """Return a column's exact count of distinct non-null values as a scalar subquery.

    In the main aggregation, each task would hold buffers for all other metrics per distinct value.
    """
    return df.select(column).distinct().agg(count(column)).scalar()


def _count_rows_where(condition: Column, count_col: str = "copies") -> Column:
    return zero_if_null(F.sum(when(condition, col(count_col))))
