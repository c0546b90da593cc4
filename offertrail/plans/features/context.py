"""Contextual print features: user history across offers, recency and offer popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    get,
    inline,
    last,
    lead,
    least,
    lit,
    some,
    struct,
    when,
)

from offertrail.functions.numbers import to_money, zero_if_null
from offertrail.operators.activity import (
    FEATURE_COLUMNS,
    METRIC_COLUMNS,
    day_ordered_window,
    aggregate_daily_activity,
)
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_attributable_events,
    filter_by_period,
    resolve_calendar,
)
from offertrail.operators.spreading import spread
from offertrail.periods import HISTORY_DAYS, DAYS_PER_WEEK, Calendar
from offertrail.schemas import PRINTS, TAPS
from offertrail.sources.inputs import read_logs

# Number of days that drop out of the lookback window between the first and last target day.
_EXPIRING_DAYS = DAYS_PER_WEEK - 1


def history_on_all_props(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Compute three-week history per offer for each user and day with a print in the last week.

    A ranker needs this to compare the offer shown with those that were not; the ``shown`` flag
    distinguishes them. Offers with no print or payment in the three weeks are omitted.
    """
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    daily_activity = spread(
        aggregate_daily_activity(filter_attributable_events(logs, calendar.span)),
        "user_id",
    )

    # Use each offer's latest row before the print day to avoid re-aggregating the exploded rows.
    in_history = datediff("print_day", "day").between(1, calendar.history_days)
    is_latest = col("next_day").isNull() | (col("next_day") >= col("print_day"))
    is_shown = col("next_day").eqNullSafe(col("print_day")) & (col("next_views") > 0)
    views, clicks, pays, amount = (
        _trailing_total(name, calendar.history_days) for name in METRIC_COLUMNS
    )
    totals = zip((views, clicks, pays, to_money(amount)), FEATURE_COLUMNS)
    return (
        _compute_running_totals(daily_activity, calendar)
        .withColumn("print_day", explode("print_days"))
        .where(in_history & is_latest)
        .select(
            "user_id",
            col("print_day").alias("day"),
            "value_prop",
            is_shown.alias("shown"),
            *[total.alias(name) for total, name in totals],
        )
    )


def _compute_running_totals(daily_activity: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute cumulative ``METRIC_COLUMNS`` per user and offer, and each user's ``print_days``.

    ``expiring`` lists the days in those totals that leave the lookback window in the target week.
    All windows share a single sort of the daily rows, which is all a task has to buffer.
    """
    cumulative_window = day_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_target_print = calendar.target.holds() & (col("views") > 0)
    print_days = collect_set(when(has_target_print, col("day"))).over(
        Window.partitionBy("user_id")
    )
    is_expiring = calendar.offset() < _EXPIRING_DAYS - calendar.history_days
    return daily_activity.sortWithinPartitions(*USER_OFFER_KEYS, "day").select(
        *USER_OFFER_KEYS,
        "day",
        print_days.alias("print_days"),
        lead("day").over(day_ordered_window()).alias("next_day"),
        lead("views").over(day_ordered_window()).alias("next_views"),
        collect_list(when(is_expiring, struct("day", *METRIC_COLUMNS)))
        .over(cumulative_window)
        .alias("expiring"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in METRIC_COLUMNS],
    )


def _trailing_total(metric: str, history_days: int) -> Column:
    """Return a running total minus the days before the lookback window of ``print_day``."""
    total = col(metric)
    # Unroll the loop because Spark has no codegen for lambdas in higher-order array functions.
    for index in range(_EXPIRING_DAYS):
        entry = get("expiring", index)
        total -= zero_if_null(
            when(datediff("print_day", entry.day) > history_days, entry[metric])
        )
    return total


def print_recency(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Compute days since the user's previous view, click and payment for each offer shown.

    Covers prints in the last week, with an unbounded lookback. ``last_pay_amount`` is the total
    for the latest payment day.
    """
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    preceding_window = day_ordered_window().rowsBetween(Window.unboundedPreceding, -1)

    def get_last_value(metric: str, value: Column) -> Column:
        return last(when(col(metric) > 0, value), ignorenulls=True).over(
            preceding_window
        )

    def days_since(metric: str) -> Column:
        return datediff("day", get_last_value(metric, col("day")))

    recency_columns = {
        "days_since_view": days_since("views"),
        "days_since_click": days_since("clicks"),
        "days_since_pay": days_since("pay_count"),
        "last_pay_amount": get_last_value("pay_count", to_money(col("pay_sum"))),
    }
    return (
        spread(
            aggregate_daily_activity(filter_attributable_events(logs)), *USER_OFFER_KEYS
        )
        .withColumns(recency_columns)
        .where(calendar.target.holds() & (col("views") > 0))
        .select("day", "user_id", "value_prop", *recency_columns)
    )


def prop_trailing_popularity(
    spark: SparkSession, data_dir: str, *, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Count each offer's views, clicks and distinct viewers in the three weeks before each day.

    Totals are running sums of deltas, which avoids collecting sets of users. A day's counts are
    added the next day and subtracted ``history_days`` later. A viewer is subtracted then too, or
    as soon as the same user's next view is added, so each user is counted once.
    """
    events = filter_by_period(read_logs(spark, data_dir, PRINTS, TAPS)).where(
        col("value_prop").isNotNull()
    )
    viewer_days = least(
        datediff(lead("day").over(day_ordered_window()), "day"), lit(history_days)
    )
    intervals = (
        spread(aggregate_daily_activity(events), *USER_OFFER_KEYS)
        .withColumn("viewer_days", viewer_days)
        .groupBy("value_prop", "day", "viewer_days")
        .agg(
            F.sum("views").alias("views"),
            F.sum("clicks").alias("clicks"),
            count("user_id").alias("viewers"),
        )
    )
    feature_names = ("views_3w", "clicks_3w", "viewers_3w")

    def build_delta(day_offset: Column | int, *changes: Column | int) -> Column:
        delta_columns = [
            lit(change).cast("bigint").alias(name)
            for change, name in zip(changes, feature_names)
        ]
        return struct(lit(day_offset).alias("days_later"), *delta_columns)

    views = col("views")
    clicks = col("clicks")
    viewers = col("viewers")
    deltas = array(
        build_delta(0, 0, 0, 0),
        build_delta(1, views, clicks, viewers),
        build_delta(history_days + 1, -views, -clicks, 0),
        build_delta(col("viewer_days") + 1, 0, 0, -viewers),
    )
    return (
        intervals.select("value_prop", "day", inline(deltas))
        .groupBy(date_add("day", col("days_later")).alias("day"), "value_prop")
        .agg(
            some(col("days_later") == 0).alias("is_printed"),
            *[F.sum(name).alias(name) for name in feature_names],
        )
        .withColumns(
            {
                name: zero_if_null(F.sum(name).over(day_ordered_window("value_prop")))
                for name in feature_names
            }
        )
        .where("is_printed")
        .drop("is_printed")
    )
