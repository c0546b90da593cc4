"""Offer view and click metrics by week, screen position and prior exposure."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from offertrail.functions.dates import iso_week_columns, start_of_week
from offertrail.functions.numbers import bucket_floor, to_money, zero_if_null, ratio
from offertrail.operators.activity import (
    aggregate_activity,
    aggregate_daily_activity,
    build_print_features,
    rolling_aggregate,
)
from offertrail.operators.events import (
    USER_OFFER_DAY_KEYS,
    filter_attributable_events,
    filter_by_period,
    resolve_calendar,
    is_attributable,
)
from offertrail.periods import DAYS_PER_WEEK
from offertrail.schemas import PRINTS, TAPS
from offertrail.sources.inputs import read_logs

# Inclusive lower bound on prior views for each exposure bucket.
EXPOSURE_BUCKETS = (0, 1, 2, 4, 8, 16, 32)


def weekly_prop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offer's views, viewers, clicks and payments per ISO week.

    ``views_change`` is the week-over-week difference. A missing previous week counts as 0 views.
    """
    events = filter_by_period(read_logs(spark, data_dir)).where(
        col("value_prop").isNotNull()
    )
    week_aligned_df = aggregate_daily_activity(events).withColumn(
        "day", start_of_week(col("day"))
    )
    weekly_df = (
        aggregate_activity(week_aligned_df, *USER_OFFER_DAY_KEYS)
        .groupBy("day", "value_prop")
        .agg(
            F.sum("views").alias("views"),
            count(when(col("views") > 0, col("user_id"))).alias("viewers"),
            F.sum("clicks").alias("clicks"),
            ratio(F.sum("clicks"), F.sum("views")).alias("click_rate"),
            F.sum("pay_count").alias("pay_count"),
            to_money(F.sum("pay_sum")).alias("pay_sum"),
        )
    )
    previous_views = zero_if_null(
        rolling_aggregate("sum(views)", DAYS_PER_WEEK, DAYS_PER_WEEK, ["value_prop"])
    )
    report_df = weekly_df.withColumn("views_change", col("views") - previous_views)
    return report_df.select(*iso_week_columns(col("day")), "*").drop("day")


def position_click_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click rate by offer and screen position, and lift over the offer's overall rate."""
    events = filter_attributable_events(read_logs(spark, data_dir, PRINTS, TAPS))
    position_metrics = (
        aggregate_daily_activity(events, by_position=True)
        .groupBy("value_prop", "position")
        .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
        .withColumn("click_rate", ratio(col("clicks"), col("views")))
    )
    offer_window = Window.partitionBy("value_prop")
    offer_rate = ratio(
        F.sum("clicks").over(offer_window), F.sum("views").over(offer_window)
    )
    return position_metrics.withColumn("lift", ratio(col("click_rate"), offer_rate))


def exposure_response(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Compute each offer's click rate in the target week, bucketed by the user's prior views.

    A rate that falls as exposure increases suggests ad fatigue.
    """
    logs = read_logs(spark, data_dir, PRINTS, TAPS)
    prints = build_print_features(
        logs.where(is_attributable()), resolve_calendar(logs, week_start).target
    )
    exposure_bucket = bucket_floor(col("views_3w"), EXPOSURE_BUCKETS).alias(
        "exposure_from"
    )
    return prints.groupBy("value_prop", exposure_bucket).agg(
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        count_distinct("user_id").alias("users"),
        ratio(F.sum("clicks"), F.sum("views")).alias("click_rate"),
    )
