"""Anomaly checks: duplicate payments, orphan taps, offer name variants, indiscriminate clickers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collate, count, count_if, desc, first, trim, when

from offertrail.functions.numbers import to_money, ratio
from offertrail.operators.activity import (
    aggregate_daily_activity,
    aggregate_daily_counts,
    rolling_aggregate,
)
from offertrail.operators.copies import count_row_occurrences
from offertrail.operators.events import (
    USER_DAY_KEYS,
    USER_OFFER_KEYS,
    filter_attributable_events,
    filter_by_period,
    is_attributable,
)
from offertrail.operators.spreading import spread
from offertrail.schemas import PAYS, PRINTS, TAPS
from offertrail.sources.inputs import read_logs


def repeated_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate payments and the amount overstated if the duplicates are retries."""
    payments = filter_attributable_events(read_logs(spark, data_dir, PAYS)).where(
        col("total").isNotNull()
    )
    payment_counts = count_row_occurrences(
        payments.select(col("day").alias("pay_date"), *USER_OFFER_KEYS, "total")
    )
    surplus_amount = to_money(col("total") * (col("copies") - 1))
    return payment_counts.where(col("copies") > 1).withColumn(
        "surplus_amount", surplus_amount
    )


def orphan_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List taps with no matching print, which never count as clicks, and the likely cause.

    Causes in order of precedence: a null user or offer; the offer was shown the previous day, as
    happens around midnight; the user saw only other offers that day; or the user had no prints.
    """
    # Repartition by user so that both windows share one shuffle.
    daily_counts = spread(
        aggregate_daily_counts(
            filter_by_period(read_logs(spark, data_dir, PRINTS, TAPS))
        ),
        "user_id",
    )
    shown_day_before = rolling_aggregate("sum(views)", 1, 1) > 0
    has_same_day_prints = F.sum("views").over(Window.partitionBy(*USER_DAY_KEYS)) > 0
    reason = (
        when(~is_attributable(), "null_key")
        .when(shown_day_before, "shown_day_before")
        .when(has_same_day_prints, "other_props_shown")
        .otherwise("no_prints")
    )
    is_matched = is_attributable() & (col("views") > 0)
    return (
        daily_counts.withColumn("reason", reason)
        .where((col("tap_count") > 0) & ~is_matched)
        .select("day", *USER_OFFER_KEYS, "tap_count", "reason")
    )


def offer_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List offer names that differ from a more common one only in case, spaces or Unicode form.

    All jobs match offer names exactly, so each variant splits an offer's history and can cause
    missed clicks. ``share`` is the variant's fraction of the offer's rows across all three logs.
    """
    logs = read_logs(spark, data_dir).where(col("value_prop").isNotNull())
    spelling_counts = count_row_occurrences(logs.select("value_prop"), "records")
    variant_window = Window.partitionBy(collate(trim("value_prop"), "UNICODE_CI"))
    canonical_spelling = first("value_prop").over(
        variant_window.orderBy(desc("records"), "value_prop")
    )
    return spelling_counts.select(
        "value_prop",
        canonical_spelling.alias("usual_spelling"),
        "records",
        ratio(col("records"), F.sum("records").over(variant_window)).alias("share"),
    ).where(col("value_prop") != col("usual_spelling"))


def indiscriminate_clickers(
    spark: SparkSession, data_dir: str, *, min_rate: float = 0.5, min_chances: int = 10
) -> DataFrame:
    """List users whose click rate is too high for their clicks to indicate a preference.

    ``chances`` counts each offer shown to the user once per day, regardless of its print count.
    """
    daily_activity = aggregate_daily_activity(
        filter_attributable_events(read_logs(spark, data_dir, PRINTS, TAPS))
    )
    return (
        daily_activity.groupBy("user_id")
        .agg(count("*").alias("chances"), count_if(col("clicks") > 0).alias("taken"))
        .withColumn("click_rate", ratio(col("taken"), col("chances")))
        .where((col("chances") >= min_chances) & (col("click_rate") >= min_rate))
    )
