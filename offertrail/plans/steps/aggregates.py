"""Aggregation steps. Maps and sets are exploded to one row per entry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from offertrail.operators.activity import (
    aggregate_activity,
    aggregate_daily_activity,
    aggregate_payments,
)
from offertrail.operators.counts import (
    collect_distinct_amounts,
    aggregate_distinct_amounts,
)
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_attributable_events,
    is_attributable,
)
from offertrail.operators.maps import build_histogram, explode_maps
from offertrail.operators.spreading import spread
from offertrail.plans.gold.ordered import PERIOD_KEYS, label_payments_by_period
from offertrail.plans.gold.report_tables import CLICKS, PAYMENTS, collect_user_maps
from offertrail.plans.gold.reports import filter_history_events
from offertrail.plans.gold.wide_reports import (
    aggregate_wide_payment_entries,
    aggregate_wide_print_entries,
)
from offertrail.plans.steps.joins import build_recent_wide_table
from offertrail.plans.steps.rows import label_period
from offertrail.schemas import PAYS, PRINTS, TAPS
from offertrail.sources.inputs import read_logs


def agg_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's map of views per offer for the target week and for the history window."""
    group_keys = ["user_id", "week_prints"]
    prints = label_period(spark, data_dir).where(is_attributable())
    histograms = build_histogram(prints, group_keys, "value_prop", "by_offer")
    return explode_maps(histograms, group_keys, "value_prop", {"by_offer": "views"})


def agg_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's map of clicks per offer shown, across all dates."""
    daily_activity = aggregate_daily_activity(
        filter_attributable_events(read_logs(spark, data_dir, PRINTS, TAPS))
    )
    entries = aggregate_activity(spread(daily_activity, "user_id"), *USER_OFFER_KEYS)
    return CLICKS.entries(collect_user_maps(entries, CLICKS))


def agg_to_multi_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each user's maps of payment count and payment sum per offer, across all dates."""
    entries = aggregate_payments(
        filter_attributable_events(read_logs(spark, data_dir, PAYS)), *USER_OFFER_KEYS
    )
    return PAYMENTS.entries(collect_user_maps(entries, PAYMENTS))


def agg_distinct_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct amounts per user, period and offer, indexed in ascending order."""
    amount_sets = collect_distinct_amounts(
        _read_recent_payments(spark, data_dir), PERIOD_KEYS
    )
    return amount_sets.select(
        *PERIOD_KEYS, posexplode("amounts").alias("place", "total")
    )


def agg_count_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct amounts per user, period and offer."""
    return aggregate_distinct_amounts(
        _read_recent_payments(spark, data_dir), PERIOD_KEYS
    ).drop("pay_sum")


def agg_sum_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distinct amounts per user, period and offer."""
    return aggregate_distinct_amounts(
        _read_recent_payments(spark, data_dir), PERIOD_KEYS
    ).drop("pay_count")


def pay_count_by_prop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments per user and offer in the history window."""
    return _aggregate_history_payments(spark, data_dir).drop("pay_sum")


def pay_sum_by_prop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payment amounts per user and offer in the history window."""
    return _aggregate_history_payments(spark, data_dir).drop("pay_count")


def views_by_prop_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history-window views per user and offer in the wide table, including join fan-out."""
    return aggregate_wide_print_entries(build_recent_wide_table(spark, data_dir)).drop(
        "clicks"
    )


def pay_count_by_prop_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct history-window amounts per user and offer in the wide table."""
    return aggregate_wide_payment_entries(
        build_recent_wide_table(spark, data_dir)
    ).drop("pay_sum")


def pay_sum_by_prop_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the distinct history-window amounts per user and offer in the wide table."""
    return aggregate_wide_payment_entries(
        build_recent_wide_table(spark, data_dir)
    ).drop("pay_count")


def _read_recent_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_payments_by_period(read_logs(spark, data_dir, PRINTS, PAYS))


def _aggregate_history_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_payments(
        filter_history_events(read_logs(spark, data_dir, PRINTS, PAYS)),
        *USER_OFFER_KEYS,
    )
