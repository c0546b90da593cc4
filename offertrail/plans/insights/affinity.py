"""Market basket analysis of offers clicked by the same users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count

from offertrail.operators.activity import aggregate_daily_activity
from offertrail.operators.events import filter_attributable_events
from offertrail.operators.pairs import count_pairs
from offertrail.schemas import PRINTS, TAPS
from offertrail.sources.inputs import read_logs
from offertrail.storage import materialize, materialize_with_metrics


def prop_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who clicked both offers in each pair, and compute the pair's lift.

    A ``lift`` above 1 means that users who clicked one offer are more likely than other users to
    click the second, which makes the pair a candidate for cross-selling.
    """
    daily_df = aggregate_daily_activity(
        filter_attributable_events(read_logs(spark, data_dir, PRINTS, TAPS))
    )
    clicked_df = daily_df.where(col("clicks") > 0)
    baskets, metrics = materialize_with_metrics(
        clicked_df.groupBy("user_id").agg(collect_set("value_prop").alias("offers")),
        users=count("*"),
    )
    pair_counts = materialize(
        count_pairs(baskets, "offers", "offers").toDF(
            "prop_a", "prop_b", "clickers_both"
        )
    )
    # Self-pairs give the number of users who clicked each offer.
    clicker_counts = pair_counts.where(col("prop_a") == col("prop_b")).drop("prop_b")
    expected_count = (
        col("clickers_a").cast("double") * col("clickers_b") / metrics["users"]
    )
    return (
        pair_counts.where(col("prop_a") < col("prop_b"))
        .join(clicker_counts.toDF("prop_a", "clickers_a"), "prop_a")
        .join(clicker_counts.toDF("prop_b", "clickers_b"), "prop_b")
        .select(
            *("prop_a", "prop_b", "clickers_a", "clickers_b", "clickers_both"),
            (col("clickers_both") / expected_count).alias("lift"),
        )
    )
