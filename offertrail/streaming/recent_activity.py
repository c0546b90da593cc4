"""Track each user-offer pair's latest three weeks of activity in a state table of daily counts.

The state table (the ledger) retains only days that can still affect a summary. A pair's
``last_day`` never decreases, so days that fall out of its window are evicted permanently. Taps
dated after it are retained for future prints. Each batch writes rows only for the pairs it
contains, superseding those pairs' rows from earlier batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, when

from offertrail.functions.numbers import AMOUNT_SUM_TYPE, to_money
from offertrail.operators.activity import (
    COUNT_COLUMNS,
    FEATURE_COLUMNS,
    aggregate_daily_counts,
)
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    USER_OFFER_DAY_KEYS,
    with_parsed_dates,
)
from offertrail.operators.frames import union_all
from offertrail.operators.joins import can_broadcast
from offertrail.operators.spreading import spread
from offertrail.periods import HISTORY_DAYS

SUMMARY_SCHEMA = (
    "user_id bigint, value_prop string, last_day date, "
    "views_3w bigint, clicks_3w bigint, pays_3w bigint, amount_3w decimal(38,2)"
)
DAILY_STATE_SCHEMA = (
    f"{SUMMARY_SCHEMA}, day date, "
    "views bigint, tap_count bigint, pay_count bigint, pay_sum decimal(38,2)"
)

_IS_LAST_DAY = "day = last_day"


def compute_daily_state_updates(logs: DataFrame, state: DataFrame | None) -> DataFrame:
    """Return the updated daily state of each pair that has a validly dated row in ``logs``.

    The ``last_day`` row carries the pair's summary. Every row of ``logs`` must have a user and an
    offer. ``state`` holds the results of earlier calls, if any, each with its ``batch`` ID.
    Invalid dates are filtered last, so scans that need only the keys skip date parsing.
    """
    new_counts = aggregate_daily_counts(with_parsed_dates(logs))
    if state is None:
        daily_counts = spread(new_counts, *USER_OFFER_KEYS)
    else:
        daily_counts = _merge_stored_days(
            new_counts, _prefilter_state(state, logs.select(*USER_OFFER_KEYS))
        )

    pair_window = Window.partitionBy(*USER_OFFER_KEYS)
    last_day = F.max(expr("IF(views > 0 OR pay_count > 0, day, NULL)")).over(
        pair_window
    )
    clicked_views = expr("IF(tap_count > 0, views, 0)")
    views, clicks, pays, amount = (
        F.sum(metric).over(pair_window)
        for metric in ("views", clicked_views, "pay_count", "pay_sum")
    )
    totals = zip(FEATURE_COLUMNS, (views, clicks, pays, to_money(amount)))
    return (
        daily_counts.withColumn("last_day", last_day)
        .where("day IS NOT NULL")
        .where(f"last_day IS NULL OR datediff(last_day, day) < {HISTORY_DAYS}")
        .withColumns({name: when(expr(_IS_LAST_DAY), total) for name, total in totals})
        .withColumn("pay_sum", col("pay_sum").cast(AMOUNT_SUM_TYPE))
    )


def extract_summaries(daily_state: DataFrame) -> DataFrame:
    """Return one row per pair from :func:`compute_daily_state_updates`, omitting tap-only pairs."""
    return daily_state.where(_IS_LAST_DAY).select(
        *USER_OFFER_KEYS, "last_day", *FEATURE_COLUMNS
    )


def _prefilter_state(state: DataFrame, batch_keys: DataFrame) -> DataFrame:
    """Filter the state to the batch's keys before the shuffle, if the keys can be broadcast."""
    if not can_broadcast(batch_keys):
        return state
    return state.join(broadcast(batch_keys.distinct()), list(USER_OFFER_KEYS), "semi")


def _merge_stored_days(new_counts: DataFrame, state: DataFrame) -> DataFrame:
    """Merge new daily counts with their pairs' latest stored state in a single shuffle."""
    pair_window = Window.partitionBy(*USER_OFFER_KEYS)
    is_new = col("batch").isNull()
    has_updates = F.max(is_new & col("day").isNotNull())
    window_columns = {
        "is_named": has_updates.over(pair_window),
        "latest": F.max("batch").over(pair_window),
    }
    stored_counts = state.select(*USER_OFFER_DAY_KEYS, *COUNT_COLUMNS, "batch")
    return (
        spread(union_all([new_counts, stored_counts]), *USER_OFFER_KEYS)
        .withColumns(window_columns)
        .where(col("is_named") & (is_new | (col("batch") == col("latest"))))
        .groupBy(*USER_OFFER_DAY_KEYS)
        .agg(*[F.sum(name).alias(name) for name in COUNT_COLUMNS])
    )
