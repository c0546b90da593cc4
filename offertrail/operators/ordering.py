"""Global row numbers, running totals and ranks without a single-partition sort.

The table is range-partitioned by the sort key. Each partition computes a local result and adds
the total of the preceding partitions as an offset. Only one total per partition is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from offertrail.functions.constants import typed_literal
from offertrail.functions.numbers import zero_if_null
from offertrail.session import get_shuffle_partitions
from offertrail.storage import checkpoint_partitions

# Spark pads part-file numbers to five digits; longer ones would sort out of order.
_MAX_RANGES = 100_000

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def with_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort the rows and number them from 1. If written as is, part files follow the sort order."""
    sorted_df = _range_partition_and_sort(df, order_by)
    local_index = monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    row_number = _get_partition_offset(sorted_df, lit(1)) + local_index + 1
    return sorted_df.select(row_number.alias(output_col), *df.columns)


def with_exclusive_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str, output_col: str
) -> DataFrame:
    """Add the sum of integer ``count_col`` over all preceding rows. The order must have no ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    window = Window.partitionBy("range_no").orderBy(*order_by)
    local_sum = zero_if_null(
        F.sum(count_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    prefix_sum = _get_partition_offset(sorted_df, col(count_col)) + local_sum
    return sorted_df.select(*df.columns, prefix_sum.alias(output_col))


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so even a huge group shuffles few rows.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.where(col(rank_col) <= limit)


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    num_partitions = min(get_shuffle_partitions(df.sparkSession), _MAX_RANGES)
    sorted_df = df.repartitionByRange(num_partitions, *order_by).sortWithinPartitions(
        *order_by
    )
    # Every action resamples the range bounds, so checkpoint to fix them before computing offsets.
    return checkpoint_partitions(sorted_df.withColumn("range_no", spark_partition_id()))


def _get_partition_offset(sorted_df: DataFrame, count_expr: Column) -> Column:
    totals = dict(
        sorted_df.groupBy("range_no").agg(zero_if_null(F.sum(count_expr))).collect()
    )
    ordered_totals = [
        totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))
    ]
    offsets = typed_literal(
        list(accumulate(ordered_totals, initial=0)), "array<bigint>"
    )
    return get(offsets, col("range_no"))
