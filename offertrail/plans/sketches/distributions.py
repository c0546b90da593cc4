"""Approximate payment quantiles and heavy hitters, each in one pass that shuffles only sketches."""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from offertrail.functions.dates import start_of_week
from offertrail.functions.numbers import AMOUNT_TYPE
from offertrail.operators.events import filter_by_period
from offertrail.schemas import PAYS, PRINTS
from offertrail.sources.inputs import read_logs

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper quantiles of each offer's payment amounts.

    The sketch stores integer cents, so each quantile is an actual payment amount.
    """
    payments = filter_by_period(read_logs(spark, data_dir, PAYS)).dropna(
        subset=["value_prop", "total"]
    )
    sketch = kll_sketch_agg_bigint(
        (col("total") * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    offer_stats = payments.groupBy("value_prop").agg(
        count("*").alias("pay_count"),
        F.min("total").alias("min_total"),
        kll_sketch_get_quantile_bigint(sketch, lit(list(QUANTILES.values()))).alias(
            "cents"
        ),
        F.max("total").alias("max_total"),
    )
    quantile_columns = [
        (col("cents")[index] * lit(Decimal("0.01"))).cast(AMOUNT_TYPE).alias(name)
        for index, name in enumerate(QUANTILES)
    ]
    return offer_stats.select(
        "value_prop", "pay_count", "min_total", *quantile_columns, "max_total"
    )


def approx_heavy_users(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find users that account for at least ``share`` of a week's prints, such as shared logins.

    A frequent-items sketch with 30 / share counters has an error below share / 8. A threshold of
    0.75 * share therefore includes every user at or above ``share`` and excludes every user
    below share / 2.
    """
    prints = filter_by_period(read_logs(spark, data_dir, PRINTS)).where(
        col("user_id").isNotNull()
    )
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(30 / share)
    weekly_stats = prints.groupBy(start_of_week(col("day")).alias("week_start")).agg(
        expr(f"approx_top_k(user_id, {top_k}, {max_items_tracked})").alias("heaviest"),
        count("*").alias("week_views"),
    )
    top_users = weekly_stats.select(
        "week_start", inline("heaviest").alias("user_id", "views"), "week_views"
    )
    return top_users.where(col("views") >= 0.75 * share * col("week_views"))
