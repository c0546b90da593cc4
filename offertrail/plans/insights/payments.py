"""Payment analytics: conversion funnel, attribution, top payers and cohort retention."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    median,
    when,
)

from offertrail.functions.dates import start_of_week
from offertrail.functions.numbers import to_money, ratio
from offertrail.operators.activity import (
    day_ordered_window,
    aggregate_daily_activity,
    aggregate_payments,
)
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    filter_attributable_events,
    filter_by_period,
    resolve_calendar,
    is_from_logs,
)
from offertrail.operators.joins import lookup_join
from offertrail.operators.ordering import get_top_n_per_group
from offertrail.periods import HISTORY_DAYS, DAYS_PER_WEEK
from offertrail.schemas import PAYS, PRINTS
from offertrail.sources.inputs import read_logs


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who viewed each offer, then clicked it, then paid for it.

    Time to conversion runs from a user's first click to their first payment on or after that day.
    The exact median is cheap because the durations are whole days and so have low cardinality.
    """
    daily_df = aggregate_daily_activity(
        filter_attributable_events(read_logs(spark, data_dir))
    )
    first_click_day = F.min(when(col("clicks") > 0, col("day"))).over(
        day_ordered_window()
    )
    days_to_pay = when(col("pay_count") > 0, datediff("day", first_click_day))
    user_offer_metrics = (
        daily_df.withColumn("wait", days_to_pay)
        .groupBy(*USER_OFFER_KEYS)
        .agg(
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
            F.min("wait").alias("wait"),
        )
    )
    return (
        user_offer_metrics.where(col("views") > 0)
        .groupBy("value_prop")
        .agg(
            count("*").alias("viewers"),
            count_if(col("clicks") > 0).alias("clickers"),
            count("wait").alias("payers"),
            median("wait").alias("median_days_to_pay"),
        )
    )


def payment_attribution(
    spark: SparkSession, data_dir: str, *, lookback_days: int = HISTORY_DAYS
) -> DataFrame:
    """Attribute each payment to the user's last click on the offer, falling back to the last view.

    The attribution window covers the payment date and the preceding ``lookback_days``. A payment
    with no matching print in that window is attributed to 'none'.
    """
    logs = read_logs(spark, data_dir)

    def get_last_touch_day(metric: str) -> Column:
        last_day = F.max(when(col(metric) > 0, col("day"))).over(day_ordered_window())
        return when(datediff("day", last_day) <= lookback_days, last_day)

    touchpoints = (
        aggregate_daily_activity(filter_attributable_events(logs))
        .withColumns(
            {
                "click_day": get_last_touch_day("clicks"),
                "view_day": get_last_touch_day("views"),
            }
        )
        .where((col("pay_count") > 0) & col("view_day").isNotNull())
        .select(*USER_OFFER_DAY_KEYS, "click_day", "view_day")
    )
    touch_day = coalesce("click_day", "view_day")
    credited_to = (
        when(col("click_day").isNotNull(), "click")
        .when(col("view_day").isNotNull(), "view")
        .otherwise("none")
    )
    return lookup_join(
        filter_by_period(logs.where(is_from_logs(PAYS))),
        touchpoints,
        USER_OFFER_DAY_KEYS,
        "left",
    ).select(
        col("day").alias("pay_date"),
        *USER_OFFER_KEYS,
        "total",
        credited_to.alias("credited_to"),
        touch_day.alias("touch_day"),
        datediff("day", touch_day).alias("lag_days"),
    )


def top_payers_by_prop(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date | None = None,
    payers: int = 10,
) -> DataFrame:
    """Rank each offer's top payers by total spend in the three weeks before the target week."""
    logs = read_logs(spark, data_dir, PRINTS, PAYS)
    spend = aggregate_payments(
        filter_attributable_events(logs, resolve_calendar(logs, week_start).history),
        *USER_OFFER_KEYS,
    )
    ranked_df = get_top_n_per_group(
        spend, ["value_prop"], [desc("pay_sum"), "user_id"], payers, "payer_rank"
    )
    return ranked_df.select(
        "value_prop", "payer_rank", "user_id", "pay_count", "pay_sum"
    )


def payer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly payer retention per offer, with cohorts defined by first payment week."""
    payments = filter_attributable_events(read_logs(spark, data_dir, PAYS))
    weekly_df = aggregate_payments(
        payments, *USER_OFFER_KEYS, start_of_week(col("day")).alias("week")
    )
    weeks_since = (datediff("week", "cohort_week") / DAYS_PER_WEEK).cast("int")
    cohorts = (
        weekly_df.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy(*USER_OFFER_KEYS))
        )
        .groupBy("value_prop", "cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("payers"), to_money(F.sum("pay_sum")).alias("pay_sum"))
    )
    cohort_window = Window.partitionBy("value_prop", "cohort_week").orderBy(
        "weeks_since"
    )
    return cohorts.withColumn(
        "retention", ratio(col("payers"), first("payers").over(cohort_window))
    )
