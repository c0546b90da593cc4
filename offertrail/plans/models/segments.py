"""User segmentation by the distribution of clicks and payments across offers."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    first,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField, StructType

from offertrail.operators.activity import aggregate_daily_activity
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_attributable_events,
    resolve_calendar,
)
from offertrail.operators.joins import lookup_join
from offertrail.operators.maps import collect_to_maps
from offertrail.operators.ordering import with_row_numbers
from offertrail.operators.spreading import spread
from offertrail.session import run_concurrently
from offertrail.sources.files import store
from offertrail.sources.inputs import read_logs
from offertrail.storage import materialize, new_temp_path

# A single initialization can waste a cluster on a rare offer, so keep the best of several runs.
NUM_RANDOM_STARTS = 3


def user_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    segments: int = 6,
    seed: int = 1,
) -> DataFrame:
    """Assign each user who clicked or paid in the history to one of ``segments`` k-means clusters.

    A user's profile is each offer's share of their engagements, and ``distance`` is its squared
    Euclidean distance from the segment centroid. The centroids and segment sizes are written to
    the ``segment_profiles`` table.
    """
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    profiles = materialize(
        build_user_profiles(filter_attributable_events(logs, calendar.history))
    )
    assignments = materialize(_assign_segments(profiles, segments, seed))
    shares = assignments.select(
        "*", posexplode("profile").alias("place", "value_prop", "share")
    )
    output_dir = output_dir or new_temp_path(spark, "models")
    centroids = store(_compute_mean_profiles(shares), f"{output_dir}/segment_profiles")

    # |x - m|^2 = |m|^2 + sum of x (x - 2m), so the sum only needs the nonzero entries of x.
    mean_share = col("mean_share")
    share = col("share")
    centroid_norms = centroids.withColumn(
        "norm", F.sum(mean_share * mean_share).over(Window.partitionBy("segment"))
    )
    squared_distance = greatest(
        first("norm") + F.sum(share * (share - 2 * mean_share)), lit(0.0)
    )
    return (
        lookup_join(shares, centroid_norms, ["segment", "value_prop"])
        .groupBy("user_id", "engagements", "segment")
        .agg(squared_distance.alias("distance"))
    )


def build_user_profiles(events: DataFrame) -> DataFrame:
    """Return each engaged user's ``engagements`` count and ``profile`` map of offer to share."""
    shares = (
        aggregate_daily_activity(events)
        .withColumn("count", col("clicks") + col("pay_count"))
        .where(col("count") > 0)
        .transform(spread, "user_id")
        .groupBy(*USER_OFFER_KEYS)
        .agg(F.sum("count").alias("count"))
        .withColumn("engagements", F.sum("count").over(Window.partitionBy("user_id")))
        .withColumn("share", col("count") / col("engagements"))
    )
    return collect_to_maps(
        shares, ["user_id", "engagements"], "value_prop", {"profile": "share"}
    )


def _assign_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    """Add a ``segment`` column using the k-means run with the lowest training cost."""
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(0))
    features_df = _with_sparse_vectors(profiles)
    estimators = [
        KMeans(k=num_segments, seed=seed + run_index, tol=1e-3, predictionCol="segment")
        for run_index in range(NUM_RANDOM_STARTS)
    ]
    models = run_concurrently(
        profiles.sparkSession,
        [partial(estimator.fit, features_df) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).select(*profiles.columns, "segment")


def _with_sparse_vectors(profiles: DataFrame) -> DataFrame:
    """Add ``features``, the profile encoded as a sparse vector with one index per offer."""
    spark = profiles.sparkSession
    shares = profiles.select(
        "user_id", "engagements", explode("profile").alias("offer", "share")
    )
    offer_index = with_row_numbers(
        shares.select("offer").distinct(), ["offer"], "number"
    )
    entry = struct((col("number") - 1).cast("int").alias("place"), "offer", "share")
    user_entries = (
        lookup_join(shares, offer_index, ["offer"])
        .groupBy("user_id", "engagements")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    # No built-in function creates a sparse vector, so write its struct and read it as VectorUDT.
    vector_sql = f"""named_struct(
        'type', 0Y, 'size', {offer_index.count()}, 'indices', entries.place, 'values', entries.share)"""
    temp_path = new_temp_path(spark, "scratch")
    user_entries.selectExpr(
        "user_id",
        "engagements",
        "map_from_arrays(entries.offer, entries.share) AS profile",
        f"{vector_sql} AS features",
    ).write.parquet(temp_path)
    schema = StructType([*profiles.schema, StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(temp_path)


def _compute_mean_profiles(shares: DataFrame) -> DataFrame:
    share_totals = shares.groupBy("segment", "value_prop").agg(
        F.sum("share").alias("total"),
        count_if(col("place") == 0).alias("first_entries"),
    )
    # Each user has exactly one entry at index 0, so counting those entries counts distinct users.
    user_count = F.sum("first_entries").over(Window.partitionBy("segment"))
    return share_totals.select(
        "segment",
        user_count.alias("users"),
        "value_prop",
        (col("total") / user_count).alias("mean_share"),
    )
