"""Steps that join prints, taps and payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offertrail.functions.events import offer_match_flag
from offertrail.operators.activity import aggregate_daily_activity, expand_to_prints
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_by_period,
    resolve_calendar,
)
from offertrail.operators.wide import join_user_day_events, build_wide_table
from offertrail.plans.gold.wide_reports import flag_wide_clicks
from offertrail.schemas import PRINTS, TAPS
from offertrail.sources.inputs import read_logs


def join_prints_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join prints to taps on user and day, across all dates."""
    events = filter_by_period(read_logs(spark, data_dir, PRINTS, TAPS))
    return join_user_day_events(events).drop("value_prop_pays", "total")


def match_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the rows of :func:`join_prints_taps` where the print and tap have the same offer."""
    clicked = offer_match_flag(col("value_prop_prints"), col("value_prop_taps"))
    return join_prints_taps(spark, data_dir).withColumn("clicked", clicked)


def join_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the rows of :func:`join_prints_taps` to payments on user and day."""
    return join_user_day_events(filter_by_period(read_logs(spark, data_dir)))


def attribute_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per print for all dates, flagged if a tap matches on user, day and offer."""
    daily_activity = aggregate_daily_activity(
        filter_by_period(read_logs(spark, data_dir, PRINTS, TAPS))
    )
    return expand_to_prints(daily_activity, "day", *USER_OFFER_KEYS, "clicked")


def prints_clicked_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the click export from the wide table, with one row per print, tap and payment."""
    return flag_wide_clicks(build_recent_wide_table(spark, data_dir))


def build_recent_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide table for the last four weeks without writing it."""
    logs = read_logs(spark, data_dir)
    return build_wide_table(logs, resolve_calendar(logs))
