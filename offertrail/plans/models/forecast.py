"""Top-down forecast of daily payments per offer: total volume times each offer's share.

Low-volume offers have too few payments to estimate their own weekly seasonality or trend, so both
are fitted on the daily total.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    date_add,
    expr,
    get,
    lit,
    posexplode,
    sqrt,
    when,
)

from offertrail.functions.constants import typed_literal
from offertrail.functions.dates import date_literal
from offertrail.operators.events import filter_by_period, resolve_calendar, is_from_logs
from offertrail.periods import DAYS_PER_WEEK
from offertrail.schemas import PAYS, PRINTS
from offertrail.sources.inputs import read_logs
from offertrail.storage import materialize_with_metrics

TRAINING_DAYS = 28
RECENT_DAYS = 3

# Absolute z-score of recent payments above which the recent share replaces the baseline share.
SHARE_CHANGE_THRESHOLD = 3


def payment_volume_forecast(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Forecast each offer's daily payment count for the target week from the preceding weeks.

    ``actual`` is the observed count, and ``week_before`` is the seasonal naive baseline.
    """
    logs = read_logs(spark, data_dir, PRINTS, PAYS)
    calendar = resolve_calendar(logs, week_start)
    offsets = range(-TRAINING_DAYS, DAYS_PER_WEEK)
    payments = filter_by_period(
        logs.where(is_from_logs(PAYS)), calendar.period(offsets[0], offsets[-1])
    )
    daily_counts = (
        payments.where(col("value_prop").isNotNull())
        .groupBy("value_prop", calendar.offset().alias("offset"))
        .count()
    )
    count_exprs = [expr(f"sum(if(offset = {offset}, count, 0))") for offset in offsets]
    offer_series, metrics = materialize_with_metrics(
        daily_counts.groupBy("value_prop").agg(array(*count_exprs).alias("counts")),
        totals=array(*[expr(f"sum(counts[{day}])") for day in range(TRAINING_DAYS)]),
    )
    daily_totals = np.array([total or 0 for total in metrics["totals"]], dtype=float)
    forecast_volumes = typed_literal(
        forecast_week(daily_totals).tolist(), "array<double>"
    )
    days_ahead = col("ahead")
    return (
        offer_series.where(_count_recent_payments(calendar.history_days) > 0)
        .withColumn("share", _expected_share(daily_totals))
        .select("*", posexplode(forecast_volumes).alias("ahead", "volume"))
        .select(
            "value_prop",
            date_add(date_literal(calendar.start), days_ahead).alias("day"),
            get("counts", days_ahead + TRAINING_DAYS).alias("actual"),
            get("counts", days_ahead + TRAINING_DAYS - DAYS_PER_WEEK).alias(
                "week_before"
            ),
            (col("share") * col("volume")).alias("forecast"),
        )
    )


def forecast_week(daily_totals: np.ndarray) -> np.ndarray:
    """Forecast the next seven daily totals as weekday seasonality times a Theil-Sen trend.

    The input must cover whole weeks. Both fits use medians to resist outliers like a one-day sale.
    """
    weeks = daily_totals.reshape(-1, DAYS_PER_WEEK)
    weekly_medians = np.median(weeks, axis=1, keepdims=True)
    is_active_week = weekly_medians[:, 0] > 0
    if not is_active_week.any():
        return weeks.mean(axis=0)
    seasonality = np.median(
        weeks[is_active_week] / weekly_medians[is_active_week], axis=0
    )
    days = np.flatnonzero(np.outer(is_active_week, seasonality))
    deseasonalized = daily_totals[days] / seasonality[days % DAYS_PER_WEEK]
    earlier, later = np.triu_indices(len(days), 1)
    slopes = (deseasonalized[later] - deseasonalized[earlier]) / (
        days[later] - days[earlier]
    )
    slope = np.median(slopes) if len(slopes) else 0.0
    trend = np.median(deseasonalized - slope * days) + slope * (
        len(daily_totals) + np.arange(DAYS_PER_WEEK)
    )
    return np.maximum(trend, 0) * seasonality


def _count_recent_payments(days: int) -> Column:
    recent_counts = F.slice("counts", TRAINING_DAYS - days + 1, days)
    return aggregate(
        recent_counts, lit(0).cast("bigint"), lambda total, count: total + count
    )


def _expected_share(daily_totals: np.ndarray) -> Column:
    """Return the baseline share, or the recent one after a significant shift, e.g. a campaign."""
    recent_total = max(float(daily_totals[-RECENT_DAYS:].sum()), 1.0)
    baseline_share = _count_recent_payments(TRAINING_DAYS) / max(
        float(daily_totals.sum()), 1.0
    )
    recent_count = _count_recent_payments(RECENT_DAYS)
    # Twice the square root of a Poisson count has a standard deviation of about 1.
    z_score = 2 * F.abs(sqrt(recent_count) - sqrt(baseline_share * recent_total))
    return when(
        z_score > SHARE_CHANGE_THRESHOLD, recent_count / recent_total
    ).otherwise(baseline_share)
