"""Column expressions and type constants for monetary amounts, ratios and buckets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

# Types for a single payment and a sum of payments. Decimals keep sums independent of row order.
AMOUNT_TYPE = "decimal(18,2)"
AMOUNT_SUM_TYPE = "decimal(38,2)"


def zero_if_null(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def to_money(amount: Column) -> Column:
    """Cast a sum of payments to its output type, replacing null with 0."""
    return zero_if_null(amount).cast(AMOUNT_SUM_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double; null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def bucket_floor(value: Column, edges: Sequence[int]) -> Column:
    """Return the largest bucket edge less than or equal to ``value``."""
    return coalesce(
        *[when(value >= edge, edge) for edge in sorted(edges, reverse=True)]
    )
