"""Exact ranking metrics for evaluating scores against outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offertrail.functions.numbers import zero_if_null, ratio
from offertrail.operators.ordering import with_exclusive_prefix_sum


def compute_roc_auc(scored_df: DataFrame, key: str) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` for each value of ``key``.

    ``scored_df`` has a ``score`` and the counts of ``positives`` and ``negatives`` with that score.
    AUC is the fraction of (positive, negative) pairs ranked correctly, with ties counting as
    half. It is computed from a running total over the distinct scores, without generating pairs.
    """
    score_counts_df = scored_df.groupBy(key, "score").agg(
        *[zero_if_null(F.sum(name)).alias(name) for name in ("positives", "negatives")]
    )
    cumulative_df = with_exclusive_prefix_sum(
        score_counts_df, [key, "score"], "negatives", "below"
    )

    # Use decimals because pair counts overflow 64 bits long before row counts do.
    positives = col("positives").cast("decimal(18,0)")
    twice_concordant = F.sum(positives * (2 * col("below") + col("negatives")))
    # The running total spans all keys; its minimum within a key is the offset from earlier keys.
    offset_correction = 2 * F.sum(positives) * F.min("below")
    twice_pairs = 2 * F.sum(positives) * F.sum("negatives")
    return cumulative_df.groupBy(key).agg(
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
        ratio(twice_concordant - offset_correction, twice_pairs).alias("auc"),
    )
