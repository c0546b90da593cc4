"""Frequency counts, distinct amount aggregations and unique key validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, desc, sort_array

from offertrail.errors import BadDataError
from offertrail.functions.numbers import to_money
from offertrail.operators.joins import lookup_join
from offertrail.operators.ordering import with_exclusive_prefix_sum
from offertrail.storage import materialize


def count_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return the ``frequency`` of each value in a column, including null."""
    return df.groupBy(column).agg(count("*").alias("frequency"))


def rank_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return frequencies ordered by ``frequency_rank``. Ties share a rank and leave a gap.

    Ranking sorts only the distinct frequencies. A table of n rows has fewer than sqrt(2n) of them.
    """
    frequencies = materialize(count_frequencies(df, column))
    tie_counts = frequencies.groupBy("frequency").count()
    ranks = with_exclusive_prefix_sum(
        tie_counts, [desc("frequency")], "count", "ahead"
    ).select("frequency", (col("ahead") + 1).alias("frequency_rank"))
    ranked = lookup_join(frequencies, ranks, ["frequency"])
    return ranked.select(column, "frequency", "frequency_rank").orderBy(
        "frequency_rank", column
    )


def validate_unique_key(df: DataFrame, column: str, table_name: str) -> None:
    """Raise ``BadDataError`` if ``column`` contains duplicate values."""
    for value, frequency in (
        count_frequencies(df, column).where("frequency > 1").take(1)
    ):
        raise BadDataError(f"{table_name} has {frequency} rows for {column} {value}")


def aggregate_distinct_amounts(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``pay_count`` and ``pay_sum`` by ``keys`` over distinct non-null totals."""
    return (
        _deduplicate_amounts(payments, keys)
        .groupBy(*keys)
        .agg(
            count("total").alias("pay_count"), to_money(F.sum("total")).alias("pay_sum")
        )
    )


def collect_distinct_amounts(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the distinct non-null totals by ``keys`` into the ascending array ``amounts``."""
    return (
        _deduplicate_amounts(payments, keys)
        .groupBy(*keys)
        .agg(sort_array(collect_list("total")).alias("amounts"))
    )


def _deduplicate_amounts(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Including the total in the shuffle key distributes a hot key's deduplication across tasks.
    return payments.select(*keys, "total").dropna(subset=list(keys)).distinct()
