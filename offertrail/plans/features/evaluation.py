"""Feature evaluation: predictive power for clicks (ROC AUC) and distribution drift (PSI)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, log, when

from offertrail.functions.constants import typed_literal
from offertrail.functions.numbers import bucket_floor, zero_if_null
from offertrail.operators.activity import FEATURE_COLUMNS, build_print_features
from offertrail.operators.events import resolve_calendar, is_attributable
from offertrail.operators.frames import union_all
from offertrail.operators.scoring import compute_roc_auc
from offertrail.periods import DAYS_PER_WEEK
from offertrail.sources.inputs import read_logs

COUNT_FEATURES = ("views_3w", "clicks_3w", "pays_3w")

# Inclusive lower bounds of the buckets used to measure drift.
DRIFT_BUCKETS = (0, 1, 2, 4, 8, 16)


def feature_auc(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Compute each feature's univariate ROC AUC for clicks on the last week's prints."""
    logs = read_logs(spark, data_dir)
    prints = build_print_features(
        logs.where(is_attributable()), resolve_calendar(logs, week_start).target
    )
    labelled = prints.select(
        col("clicks").alias("positives"),
        (col("views") - col("clicks")).alias("negatives"),
        *FEATURE_COLUMNS,
    ).unpivot(["positives", "negatives"], list(FEATURE_COLUMNS), "feature", "score")
    all_features = spark.range(1).select(
        _explode_literals(FEATURE_COLUMNS, "string").alias("feature")
    )
    return compute_roc_auc(union_all([labelled, all_features]), "feature")


def feature_drift(
    spark: SparkSession, data_dir: str, *, week_start: date | None = None
) -> DataFrame:
    """Measure drift in the count features between the last week's prints and the previous week's.

    ``psi`` is the feature's population stability index. Bucket counts for both weeks use add-one
    smoothing so that an empty bucket does not make it infinite.
    """
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    comparison_period = calendar.target.with_days_before(DAYS_PER_WEEK)
    is_current = calendar.target.holds()
    count_columns = ["current_prints", "previous_prints"]
    bucketed = (
        build_print_features(logs.where(is_attributable()), comparison_period)
        .select(
            when(is_current, col("views")).alias("current_prints"),
            when(~is_current, col("views")).alias("previous_prints"),
            *[
                bucket_floor(col(name), DRIFT_BUCKETS).alias(name)
                for name in COUNT_FEATURES
            ],
        )
        .unpivot(count_columns, list(COUNT_FEATURES), "feature", "bucket")
    )
    all_buckets = (
        spark.range(1)
        .select(_explode_literals(COUNT_FEATURES, "string").alias("feature"))
        .withColumn("bucket", _explode_literals(DRIFT_BUCKETS, "int"))
    )
    counts = (
        union_all([bucketed, all_buckets])
        .groupBy("feature", "bucket")
        .agg(*[zero_if_null(F.sum(column)).alias(column) for column in count_columns])
    )
    feature_window = Window.partitionBy("feature")
    current_share, previous_share = (
        (col(column) + 1) / F.sum(col(column) + 1).over(feature_window)
        for column in count_columns
    )
    psi_terms = counts.withColumn(
        "psi", (current_share - previous_share) * log(current_share / previous_share)
    )
    return psi_terms.withColumn("psi", F.sum("psi").over(feature_window))


def _explode_literals(values: tuple, data_type: str) -> Column:
    """Generate one row per value so that reports include values with no matching prints."""
    return explode(typed_literal(values, f"array<{data_type}>"))
