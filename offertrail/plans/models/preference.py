"""Offer ranking from pairwise comparisons, using a Bradley-Terry model.

Within each user-day, every clicked offer beats every offer shown but not clicked. A prior of one
win and one loss per offer against an average opponent keeps all strengths finite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, size, when

from offertrail.operators.activity import aggregate_daily_activity
from offertrail.operators.events import USER_DAY_KEYS, filter_attributable_events
from offertrail.operators.pairs import count_pairs
from offertrail.schemas import PRINTS, TAPS
from offertrail.sources.inputs import read_logs
from offertrail.storage import materialize, materialize_with_metrics

# Iterations between checkpoints, which truncate lineage and limit recomputation after a failure.
CHECKPOINT_INTERVAL = 5


def prop_preference_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 30
) -> DataFrame:
    """Return each offer's wins, losses and ``strength``, with strengths normalized to sum to 1.

    The logs are aggregated to one row per ordered pair of compared offers. Each iteration shuffles
    that table once to propagate every offer's strength to its opponents.
    """
    events = filter_attributable_events(read_logs(spark, data_dir, PRINTS, TAPS))
    matchups = materialize(count_matchups(events))
    # Self-matchup rows make each offer's own strength available in every iteration.
    self_matchups = matchups.selectExpr(
        "value_prop", "value_prop AS opponent", "0L", "0L"
    ).distinct()
    state = matchups.union(self_matchups).withColumn("strength", lit(1.0))
    for iteration in range(1, iterations + 1):
        state = _update_strengths(state)
        if iteration % CHECKPOINT_INTERVAL == 0:
            state = materialize(state)
    offer_stats = state.groupBy("value_prop").agg(
        F.sum("wins").alias("wins"),
        F.sum(col("contests") - col("wins")).alias("losses"),
        F.max("strength").alias("strength"),
    )
    offer_stats, totals = materialize_with_metrics(
        offer_stats, strength=F.sum("strength")
    )
    return offer_stats.withColumn("strength", col("strength") / totals["strength"])


def count_matchups(events: DataFrame) -> DataFrame:
    """Count ``contests`` and ``wins`` per ``value_prop`` and ``opponent``, in both directions."""
    offer = col("value_prop")
    is_clicked = col("clicks") > 0
    user_days = (
        aggregate_daily_activity(events)
        .groupBy(*USER_DAY_KEYS)
        .agg(
            collect_list(when(is_clicked, offer)).alias("clicked"),
            collect_list(when(~is_clicked, offer)).alias("passed"),
        )
    )
    days_with_matchups = user_days.where((size("clicked") > 0) & (size("passed") > 0))
    win_counts = count_pairs(days_with_matchups, "clicked", "passed").toDF(
        "winner", "loser", "contests"
    )
    both_directions = expr("stack(2, winner, loser, contests, loser, winner, 0L)")
    return (
        win_counts.select(
            "contests", both_directions.alias("value_prop", "opponent", "wins")
        )
        .groupBy("value_prop", "opponent")
        .agg(F.sum("contests").alias("contests"), F.sum("wins").alias("wins"))
    )


def _update_strengths(state: DataFrame) -> DataFrame:
    """Swap the offer and opponent in each row, then compute each offer's updated strength."""
    swapped_df = state.selectExpr(
        "opponent AS value_prop",
        "value_prop AS opponent",
        "contests",
        "contests - wins AS wins",
        "strength AS opposing",
    )
    offer_window = Window.partitionBy("value_prop")
    own_strength = F.max(
        when(col("value_prop") == col("opponent"), col("opposing"))
    ).over(offer_window)
    weighted_contests = F.sum(col("contests") / (col("own") + col("opposing"))).over(
        offer_window
    )
    new_strength = (1 + F.sum("wins").over(offer_window)) / (
        2 / (col("own") + 1) + weighted_contests
    )
    return (
        swapped_df.withColumn("own", own_strength)
        .withColumn("strength", new_strength)
        .drop("own", "opposing")
    )
