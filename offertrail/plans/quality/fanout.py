"""Join fan-out audits for the wide silver table, computed from counts without building it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, min_by, struct, when

from offertrail.functions.numbers import to_money, zero_if_null
from offertrail.operators.copies import count_row_occurrences
from offertrail.operators.events import (
    USER_DAY_KEYS,
    filter_by_period,
    resolve_calendar,
    is_attributable,
    is_from_logs,
)
from offertrail.operators.wide import fanout_per_print, count_user_day_events
from offertrail.schemas import PAYS, PRINTS
from offertrail.sources.inputs import read_logs


def join_fanout_audit(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Compute the wide table's expected daily row count and the user who contributes the most."""
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    user_day_counts = count_user_day_events(
        filter_by_period(logs, calendar.span)
    ).where(col(PRINTS) > 0)
    user_id = col("user_id")
    wide_row_count = col(PRINTS) * fanout_per_print()
    return user_day_counts.groupBy("day").agg(
        F.sum(PRINTS).alias("print_count"),
        F.sum(wide_row_count).alias("wide_rows"),
        count_if(fanout_per_print() > 1).alias("inflated_users"),
        min_by(user_id, struct(-wide_row_count, user_id.isNull(), user_id)).alias(
            "top_user_id"
        ),
        F.max(wide_row_count).alias("top_user_rows"),
    )


def grain_reconciliation(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Reconcile each offer's event-level history metrics with those of the wide table.

    The wide table duplicates prints (``wide_views``), drops payments on days without a print
    (``unprinted_pays``), and deduplicates a user's identical amounts (``wide_pay_count``).
    """
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    events = filter_by_period(logs, calendar.history).where(col("user_id").isNotNull())

    # Most user-days have a print and a fan-out of 1, so the lookup only needs the exceptions.
    fanout_lookup = (
        count_user_day_events(events)
        .select(
            *USER_DAY_KEYS,
            when(col(PRINTS) > 0, fanout_per_print()).otherwise(0).alias("fanout"),
        )
        .where(col("fanout") != 1)
    )
    # Pre-aggregate identical events to reduce join skew from high-volume user-days.
    prints_and_pays = events.where(is_from_logs(PRINTS, PAYS) & is_attributable())
    event_counts = count_row_occurrences(
        prints_and_pays.select("log_name", *USER_DAY_KEYS, "value_prop", "total")
    )
    joined_df = event_counts.join(fanout_lookup, list(USER_DAY_KEYS), "left").fillna(
        1, ["fanout"]
    )

    def count_events(condition: Column, multiplier: Column | int = 1) -> Column:
        return zero_if_null(F.sum(when(condition, col("copies") * multiplier)))

    # Deduplicate the amounts included in the wide table by also grouping on user and amount.
    is_wide_amount = is_from_logs(PAYS) & (col("fanout") > 0)
    partial_aggregates = joined_df.groupBy(
        "value_prop",
        when(is_wide_amount, col("user_id")),
        when(is_wide_amount, col("total")).alias("wide_total"),
    ).agg(
        count_events(is_from_logs(PRINTS)).alias("views"),
        count_events(is_from_logs(PRINTS), col("fanout")).alias("wide_views"),
        count_events(is_from_logs(PAYS)).alias("pay_count"),
        F.sum(col("total") * col("copies")).alias("pay_sum"),
        count_events(col("fanout") == 0).alias("unprinted_pays"),
    )
    return partial_aggregates.groupBy("value_prop").agg(
        *[F.sum(name).alias(name) for name in ("views", "wide_views", "pay_count")],
        to_money(F.sum("pay_sum")).alias("pay_sum"),
        F.sum("unprinted_pays").alias("unprinted_pays"),
        count("wide_total").alias("wide_pay_count"),
        to_money(F.sum("wide_total")).alias("wide_pay_sum"),
    )
