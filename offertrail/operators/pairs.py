"""Count item co-occurrences without exploding each basket into pairs.

Each batch is encoded as a binary basket-by-item matrix, so one matrix product gives all its pair
counts. Tasks emit these partial counts, and Spark sums them.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Lets executors run this module's functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matrices are split into tiles of this size, so memory use does not depend on the number of items.
TILE_BASKETS = 8192
TILE_ITEMS = 512


def count_pairs(baskets: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Count the ``baskets`` that contain each (``left_item``, ``right_item``) pair.

    ``left_col`` and ``right_col`` name array columns of distinct, non-null strings; they may be
    the same column. Pairs that never co-occur are omitted.
    """
    partial_counts_df = baskets.select(
        col(left_col).alias("left"), col(right_col).alias("right")
    ).mapInArrow(
        _count_in_batches, "left_item string, right_item string, baskets bigint"
    )
    return partial_counts_df.groupBy("left_item", "right_item").agg(
        F.sum("baskets").alias("baskets")
    )


def _count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, TILE_BASKETS):
            yield from _count_in_tiles(*batch.slice(start, TILE_BASKETS).columns)


def _count_in_tiles(
    left: pa.ListArray, right: pa.ListArray
) -> Iterator[pa.RecordBatch]:
    for left_items, left_matrix in _iter_tiles(left):
        for right_items, right_matrix in _iter_tiles(right):
            counts = left_matrix.T @ right_matrix
            row_indices, col_indices = counts.nonzero()
            yield pa.record_batch(
                {
                    "left_item": left_items.take(row_indices),
                    "right_item": right_items.take(col_indices),
                    "baskets": counts[row_indices, col_indices].astype(np.int64),
                }
            )


def _iter_tiles(baskets: pa.ListArray) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield each tile's items along with its binary basket-by-item matrix."""
    encoded = baskets.flatten().dictionary_encode()
    item_indices = encoded.indices.to_numpy()
    basket_indices = np.repeat(
        np.arange(len(baskets)), baskets.value_lengths().fill_null(0).to_numpy()
    )
    for start in range(0, len(encoded.dictionary), TILE_ITEMS):
        items = encoded.dictionary.slice(start, TILE_ITEMS)
        in_tile = (item_indices >= start) & (item_indices < start + len(items))
        matrix = np.zeros((len(baskets), len(items)), np.float32)
        matrix[basket_indices[in_tile], item_indices[in_tile] - start] = 1
        yield items, matrix
