"""Approximate distinct viewer counts from HyperLogLog sketches, which merge without a rescan."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    sequence,
)

from offertrail.operators.activity import rolling_aggregate
from offertrail.operators.events import filter_attributable_events, resolve_calendar
from offertrail.operators.joins import lookup_join
from offertrail.operators.ordering import with_row_numbers
from offertrail.periods import HISTORY_DAYS
from offertrail.schemas import PRINTS
from offertrail.session import get_shuffle_partitions
from offertrail.sources.files import store
from offertrail.sources.inputs import read_logs
from offertrail.storage import new_temp_path

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def approx_trailing_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate each offer's distinct viewers per day and over the preceding three weeks.

    Writes one sketch per day and offer, and computes all estimates from the stored sketches.
    """
    prints = filter_attributable_events(read_logs(spark, data_dir, PRINTS))
    output_dir = output_dir or new_temp_path(spark, "silver")
    path = f"{output_dir}/daily_audiences"
    return estimate_trailing_reach(store(daily_audiences(prints), path))


def daily_audiences(prints: DataFrame) -> DataFrame:
    """Aggregate prints into a ``views`` count and an ``audience`` sketch per day and offer."""
    return prints.groupBy("day", "value_prop").agg(
        count("*").alias("views"), _audience_sketch()
    )


def estimate_trailing_reach(
    audiences: DataFrame, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Estimate daily and trailing distinct viewers from the output of :func:`daily_audiences`."""
    trailing_sketch = rolling_aggregate(
        "hll_union_agg(audience)", history_days, 1, ["value_prop"]
    )
    # Sketches are few but expensive to merge, so fix the partition count instead of sizing by bytes.
    repartitioned_df = audiences.repartition(
        get_shuffle_partitions(audiences.sparkSession), "value_prop"
    )
    return repartitioned_df.select(
        *("day", "value_prop", "views"),
        hll_sketch_estimate("audience").alias("viewers"),
        hll_sketch_estimate(trailing_sketch).alias("viewers_3w"),
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Estimate audience union and intersection sizes for each offer pair in the history window.

    Prints are first aggregated to one sketch per offer, so pairing costs one merge per output
    row regardless of log size. The intersection is derived by inclusion-exclusion: the sum of
    the two audience sizes minus the size of their union.
    """
    logs = read_logs(spark, data_dir, PRINTS)
    prints = filter_attributable_events(
        logs, resolve_calendar(logs, week_start).history
    )
    audiences = prints.groupBy("value_prop").agg(_audience_sketch())
    numbered_df = with_row_numbers(audiences, ["value_prop"], "number").withColumn(
        "users", hll_sketch_estimate("audience")
    )
    offers_a = numbered_df.toDF("number_a", "prop_a", "audience_a", "users_a")
    offers_b = (
        numbered_df.toDF("number_b", "prop_b", "audience_b", "users_b")
        .where(col("number_b") > 1)
        .repartition(get_shuffle_partitions(spark), "number_b")
        .withColumn("number_a", explode(sequence(lit(1), col("number_b") - 1)))
    )
    min_size = least("users_a", "users_b")
    max_size = greatest("users_a", "users_b")
    union_estimate = hll_sketch_estimate(hll_union("audience_a", "audience_b"))
    clamped_union = least(greatest(union_estimate, max_size), min_size + max_size)
    return (
        lookup_join(offers_b, offers_a, ["number_a"])
        .withColumn("users_either", clamped_union)
        .withColumn("users_both", min_size + max_size - col("users_either"))
        .select("prop_a", "prop_b", "users_either", "users_both")
    )


def _audience_sketch() -> Column:
    return hll_sketch_agg("user_id", SKETCH_PRECISION).alias("audience")
