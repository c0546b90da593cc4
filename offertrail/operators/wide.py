"""Build the wide daily table by joining prints to taps and payments on user and day.

The join ignores offers, so each user-day fans out to prints x max(1, taps) x max(1, payments) rows
and the table overcounts events. Null user IDs are treated as a single user.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, greatest, lit, pmod, xxhash64

from offertrail.functions.constants import is_in_literals
from offertrail.functions.events import offer_match_flag
from offertrail.operators.copies import count_row_occurrences, replicate_rows
from offertrail.operators.events import USER_DAY_KEYS, filter_by_period, is_from_logs
from offertrail.operators.joins import MAX_HOT_KEYS, get_hot_key_threshold
from offertrail.periods import Calendar
from offertrail.schemas import PAYS, PRINTS, TAPS

WIDE_SCHEMA = (
    "day_prints date, user_id bigint, week_prints string, value_prop_prints string, "
    "value_prop_taps string, value_prop_pays string, clicked int, total decimal(18,2)"
)

_PAYMENT_SALT_BUCKETS = 1024


def count_user_day_events(events_df: DataFrame) -> DataFrame:
    """Count ``prints``, ``taps`` and ``pays`` per user and day."""
    return events_df.groupBy(*USER_DAY_KEYS).agg(
        *[count_if(is_from_logs(log)).alias(log) for log in (PRINTS, TAPS, PAYS)]
    )


def fanout_per_print() -> Column:
    """Return the number of joined rows per print, given the user-day's tap and payment counts."""
    return greatest(col(TAPS), lit(1)) * greatest(col(PAYS), lit(1))


def build_wide_table(events_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Build the wide table for the calendar's history and target, labelling rows by period."""
    return join_user_day_events(filter_by_period(events_df, calendar.span)).select(
        col("day").alias("day_prints"),
        "user_id",
        calendar.label().alias("week_prints"),
        "value_prop_prints",
        "value_prop_taps",
        "value_prop_pays",
        offer_match_flag(col("value_prop_prints"), col("value_prop_taps")).alias(
            "clicked"
        ),
        "total",
    )


def join_user_day_events(events_df: DataFrame) -> DataFrame:
    """Left-join prints to taps and then to payments on user and day.

    Regular user-days use two plain joins that share one shuffle. Skewed user-days are detected
    first and joined as pre-aggregated counts. If there are more than ``MAX_HOT_KEYS`` of them,
    all user-days use the skew join.
    """
    key_hash = f"xxhash64({', '.join(USER_DAY_KEYS)})"
    join_size = greatest(col(PRINTS), lit(1)) * fanout_per_print()
    skewed_df = count_user_day_events(events_df).where(
        join_size >= get_hot_key_threshold(events_df)
    )
    hot_keys = (
        skewed_df.orderBy(join_size.desc())
        .select(expr(key_hash))
        .take(MAX_HOT_KEYS + 1)
    )
    if not hot_keys:
        return _join_regular_days(events_df)
    if len(hot_keys) > MAX_HOT_KEYS:
        return _join_skewed_days(events_df)
    is_hot = is_in_literals(key_hash, [row[0] for row in hot_keys])
    return _join_regular_days(events_df.where(~is_hot)).unionByName(
        _join_skewed_days(events_df.where(is_hot))
    )


def _join_regular_days(events_df: DataFrame) -> DataFrame:
    prints_df, taps_df, pays_df = _split_join_inputs(events_df)
    return _null_safe_left_join(
        _null_safe_left_join(prints_df, taps_df, USER_DAY_KEYS), pays_df, USER_DAY_KEYS
    )


def _join_skewed_days(events_df: DataFrame) -> DataFrame:
    """Join distinct rows, multiply their counts, and replicate the results across all tasks.

    After aggregation, a user-day has at most one print row and one tap row per offer. Payments
    can all be distinct, so they are salted, and the print-tap rows are replicated to each salt
    bucket that contains a payment.
    """
    prints_df, taps_df, pays_df = (
        count_row_occurrences(df, log)
        for df, log in zip(_split_join_inputs(events_df), (PRINTS, TAPS, PAYS))
    )
    salt = pmod(xxhash64("value_prop_pays", "total"), lit(_PAYMENT_SALT_BUCKETS))
    pays_df = pays_df.withColumn("salt", salt)
    salted_key = [*USER_DAY_KEYS, "salt"]
    print_taps_df = _null_safe_left_join(prints_df, taps_df, USER_DAY_KEYS)
    print_taps_df = _null_safe_left_join(
        print_taps_df, pays_df.select(*salted_key).distinct(), USER_DAY_KEYS
    )
    joined_df = _null_safe_left_join(print_taps_df, pays_df, salted_key)
    joined_df = joined_df.withColumn("copies", col(PRINTS) * fanout_per_print())
    return replicate_rows(joined_df.drop(PRINTS, TAPS, PAYS, "salt"))


def _split_join_inputs(events_df: DataFrame) -> list[DataFrame]:
    def select_log(log: str, *extra_cols: str) -> DataFrame:
        offer = col("value_prop").alias(f"value_prop_{log}")
        return events_df.where(is_from_logs(log)).select(
            *USER_DAY_KEYS, offer, *extra_cols
        )

    return [select_log(PRINTS), select_log(TAPS), select_log(PAYS, "total")]


def _null_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join on ``keys``, treating null keys as equal."""
    right_keys = {key: f"right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), conditions, "left"
    ).drop(*right_keys.values())
