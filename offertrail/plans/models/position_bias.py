"""A position-based click model, fitted by expectation maximization (EM).

A print is clicked if the user examines its position (examination) and finds the offer attractive
(appeal). Fitting both corrects for the position bias that favors offers in the top slot.

A user-offer pair's appeal depends only on the examination probabilities and its own views and
clicks at each position. Pairs with identical counts are therefore grouped into one weighted
pattern, and EM iterates over the patterns instead of the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from offertrail.operators.activity import aggregate_daily_activity
from offertrail.operators.copies import count_row_occurrences
from offertrail.operators.events import USER_OFFER_KEYS, filter_attributable_events
from offertrail.operators.joins import lookup_join
from offertrail.schemas import PRINTS, TAPS
from offertrail.sources.files import write_parquet
from offertrail.sources.inputs import read_logs
from offertrail.storage import materialize, new_temp_path

INITIAL_VALUE = 0.5

# E-step: expected counts of examined and attractive prints per slot, given the current estimates.
_UNCLICKED_WEIGHT_SQL = "(views - clicks) / (1 - examination * appeal)"
_EXPECTED_EXAMINED_SQL = (
    f"clicks + {_UNCLICKED_WEIGHT_SQL} * examination * (1 - appeal)"
)
_EXPECTED_ATTRACTED_SQL = (
    f"clicks + {_UNCLICKED_WEIGHT_SQL} * appeal * (1 - examination)"
)

_EXAMINATION_UPDATE_SQL = (
    "(1 + sum(pairs * seen)) / (2 + sum(pairs * views)) AS examination"
)


def position_bias_fit(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    iterations: int = 10,
) -> DataFrame:
    """Estimate each position's examination probability and write each user's ``offer_appeal``.

    Prints with a null position inform neither estimate and are excluded. Both estimates use
    Laplace smoothing, which keeps rare positions and pairs away from 0 and 1.
    """
    output_dir = output_dir or new_temp_path(spark, "models")
    pairs = materialize(
        _collect_slots_by_user_offer(
            filter_attributable_events(read_logs(spark, data_dir, PRINTS, TAPS))
        )
    )
    patterns = count_row_occurrences(pairs.select("slots"), "pairs")
    patterns = materialize(
        patterns.withColumn("pattern", monotonically_increasing_id())
    )

    initial_estimates = dict.fromkeys(["examination", "appeal"], lit(INITIAL_VALUE))
    slots = _run_em_step(
        patterns.select("pattern", "pairs", inline("slots")).withColumns(
            initial_estimates
        )
    )
    for _ in range(iterations - 1):
        examination_probs = slots.groupBy("position").agg(expr(_EXAMINATION_UPDATE_SQL))
        slots = _run_em_step(lookup_join(slots, examination_probs, ["position"]))

    appeal_by_pattern = (
        slots.select("pattern", "appeal").distinct().join(patterns, "pattern")
    )
    appeal_by_pair = lookup_join(
        pairs, appeal_by_pattern.select("slots", "appeal"), ["slots"]
    ).drop("slots")
    write_parquet(appeal_by_pair, f"{output_dir}/offer_appeal")
    metric_exprs = [
        "sum(pairs * views) AS views",
        "sum(pairs * clicks) AS clicks",
        _EXAMINATION_UPDATE_SQL,
        "sum(pairs * views * appeal) / sum(pairs * views) AS mean_appeal",
    ]
    return slots.groupBy("position").agg(*map(expr, metric_exprs))


def _collect_slots_by_user_offer(events: DataFrame) -> DataFrame:
    """Collect each user-offer pair's views and clicks per position into a ``slots`` array."""
    return (
        aggregate_daily_activity(events, by_position=True)
        .where(col("position").isNotNull())
        .groupBy(*USER_OFFER_KEYS, "position")
        .agg(F.sum("views").alias("views"), F.sum("clicks").alias("clicks"))
        .groupBy(*USER_OFFER_KEYS)
        .agg(
            sort_array(collect_list(struct("position", "views", "clicks"))).alias(
                "slots"
            )
        )
    )


def _run_em_step(slots: DataFrame) -> DataFrame:
    """Materialize the slots with updated ``appeal`` and expected examination counts (``seen``)."""
    pattern_window = Window.partitionBy("pattern")
    appeal = (1 + F.sum(expr(_EXPECTED_ATTRACTED_SQL)).over(pattern_window)) / (
        2 + F.sum("views").over(pattern_window)
    )
    updated_df = slots.withColumn("seen", expr(_EXPECTED_EXAMINED_SQL)).withColumn(
        "appeal", appeal
    )
    return materialize(updated_df.drop("examination"))
