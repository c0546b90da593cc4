"""Daily activity per user and offer, and rolling totals over trailing days.

Events are pre-aggregated by day before any window function is applied. A window partition
therefore has about one row per day, regardless of how many events its user has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from offertrail.functions.events import to_flag
from offertrail.functions.numbers import to_money, zero_if_null
from offertrail.operators.copies import replicate_rows
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    filter_by_period,
    is_attributable,
    is_from_logs,
)
from offertrail.operators.spreading import HOT_KEY_COLUMN, sum_by_keys, spread
from offertrail.periods import HISTORY_DAYS, Period
from offertrail.schemas import PAYS, PRINTS, TAPS

# Raw log counts; metrics after matching taps to prints; and trailing sums of those metrics.
COUNT_COLUMNS = ("views", "tap_count", "pay_count", "pay_sum")
METRIC_COLUMNS = ("views", "clicks", "pay_count", "pay_sum")
FEATURE_COLUMNS = ("views_3w", "clicks_3w", "pays_3w", "amount_3w")


def to_event_counts(events: DataFrame) -> DataFrame:
    """Add each event's contribution to ``COUNT_COLUMNS``. Only prints keep their position."""
    return events.withColumns(
        {
            "position": when(is_from_logs(PRINTS), col("position")),
            "views": to_flag(is_from_logs(PRINTS)),
            "tap_count": to_flag(is_from_logs(TAPS)),
            "pay_count": to_flag(is_from_logs(PAYS)),
            "pay_sum": col("total"),
        }
    )


def sum_counts(counts: DataFrame, *keys: str, mark_busy: bool = False) -> DataFrame:
    """Sum ``COUNT_COLUMNS`` by ``keys``. ``pay_sum`` is null where no payment has a total."""
    partition_keys = USER_OFFER_KEYS if set(USER_OFFER_KEYS) <= set(keys) else ()
    return sum_by_keys(counts, keys, COUNT_COLUMNS, partition_keys, mark_busy=mark_busy)


def aggregate_daily_counts(
    events: DataFrame, *, by_position: bool = False, mark_busy: bool = False
) -> DataFrame:
    """Sum ``COUNT_COLUMNS`` by user, offer, day and optionally position. Null keys are kept."""
    keys = [*USER_OFFER_DAY_KEYS, *(["position"] if by_position else [])]
    return sum_counts(to_event_counts(events), *keys, mark_busy=mark_busy)


def aggregate_daily_activity(
    events: DataFrame, *, by_position: bool = False, mark_busy: bool = False
) -> DataFrame:
    """Compute ``METRIC_COLUMNS`` for each user, offer and day with a print or a payment.

    A print is clicked if any tap matches its user, offer and day, at any position. Duplicate and
    unmatched taps are ignored, and a print with a null user or offer is never clicked.
    ``mark_busy`` flags hot keys, so that events are aggregated only once when the result is passed
    directly to :func:`expand_to_prints`.
    """
    taps = (
        rolling_aggregate("sum(tap_count)", 0, 0) if by_position else col("tap_count")
    )
    clicks = when((taps > 0) & is_attributable(), col("views")).otherwise(0)
    counts = aggregate_daily_counts(
        events, by_position=by_position, mark_busy=mark_busy
    )
    return (
        (spread(counts, *USER_OFFER_KEYS) if by_position else counts)
        .withColumn("clicks", clicks)
        .where((col("views") > 0) | (col("pay_count") > 0))
        .drop("tap_count")
    )


def aggregate_activity(daily_activity: DataFrame, *keys: str) -> DataFrame:
    """Sum the ``METRIC_COLUMNS`` of daily activity by ``keys``."""
    return daily_activity.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in ("views", "clicks", "pay_count")],
        to_money(F.sum("pay_sum")).alias("pay_sum"),
    )


def fill_missing_metrics(df: DataFrame) -> DataFrame:
    """Replace nulls in ``METRIC_COLUMNS`` with 0."""
    filled = df.fillna(0, ["views", "clicks", "pay_count"])
    return filled.withColumn("pay_sum", to_money(col("pay_sum")))


def aggregate_payments(events: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate payment events into ``pay_count`` and ``pay_sum`` by ``keys``."""
    payments = events.where(is_from_logs(PAYS)).groupBy(*keys)
    return payments.agg(
        count("*").alias("pay_count"), to_money(F.sum("total")).alias("pay_sum")
    )


def day_ordered_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` (user and offer by default) and ordered by day."""
    return Window.partitionBy(*(keys or USER_OFFER_KEYS)).orderBy("day")


def rolling_aggregate(
    agg_sql: str,
    start_days_ago: int,
    end_days_ago: int,
    keys: Sequence[str] = USER_OFFER_KEYS,
) -> Column:
    """Apply a SQL aggregate from ``start_days_ago`` to ``end_days_ago``, relative to each row.

    This is written in SQL because the window API does not support range frames over dates.
    """
    return expr(
        f"{agg_sql} OVER (PARTITION BY {', '.join(keys)} ORDER BY day "
        f"RANGE BETWEEN {start_days_ago:d} PRECEDING AND {end_days_ago:d} PRECEDING)"
    )


def with_trailing_totals(
    daily_activity: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Add ``FEATURE_COLUMNS``: the trailing sum of each metric, excluding the row's own day.

    Rows with a null user or offer have no history, so they get zeros.
    """
    views, clicks, pays, amount = (
        when(is_attributable(), rolling_aggregate(f"sum({metric})", history_days, 1))
        for metric in METRIC_COLUMNS
    )
    totals = [
        zero_if_null(views),
        zero_if_null(clicks),
        zero_if_null(pays),
        to_money(amount),
    ]
    return spread(daily_activity, *USER_OFFER_KEYS).withColumns(
        dict(zip(FEATURE_COLUMNS, totals))
    )


def build_print_features(
    logs: DataFrame,
    period: Period,
    history_days: int = HISTORY_DAYS,
    *,
    by_position: bool = False,
) -> DataFrame:
    """Return the distinct prints in ``period`` with their ``FEATURE_COLUMNS``.

    ``views`` holds each print's occurrence count. Only the period and its lookback window are read
    from the logs.
    """
    events = filter_by_period(logs, period.with_days_before(history_days))
    daily_activity = with_trailing_totals(
        aggregate_daily_activity(events, by_position=by_position), history_days
    )
    return daily_activity.where(period.holds() & (col("views") > 0))


def expand_to_prints(daily_activity: DataFrame, *columns: str) -> DataFrame:
    """Expand daily activity to one row per print. ``columns`` may include ``clicked``."""
    flagged = daily_activity.withColumn("clicked", to_flag(col("clicks") > 0))
    if HOT_KEY_COLUMN in daily_activity.columns:
        return replicate_rows(
            flagged.select(*columns, "views", HOT_KEY_COLUMN),
            "views",
            busy=HOT_KEY_COLUMN,
        )
    return replicate_rows(flagged.select(*columns, "views"), "views")
