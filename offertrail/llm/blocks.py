"""Hash-partition documents into small blocks that are stable across passes.

A pass over a block sends compact arrays to other tasks, whose responses are keyed by block id.
The text is shuffled once, and Spark reuses that shuffle for every pass of a query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from offertrail.llm.columns import text_or_empty
from offertrail.llm.workers import prepare_workers
from offertrail.operators.copies import count_row_occurrences, replicate_rows

BLOCK_BYTES = 4 << 20
BLOCKS_PER_SHARD = 2

_ROW_OVERHEAD_BYTES = 32


@dataclass(frozen=True)
class Blocks:
    """A DataFrame of ``block``, ``doc_id``, ``text`` and ``copies``, with its block count."""

    rows: DataFrame
    count: int
    has_copies: bool

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
        """Partition documents by a hash of id and text, spreading duplicate texts across blocks.

        Rows with the same id and text hash to the same block. If they would overflow it, rows are
        deduplicated first, and ``copies`` holds each row's occurrence count.
        """
        prepare_workers(docs.sparkSession)
        df = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        row_hash = xxhash64("doc_id", "text")
        sizes_df = df.groupBy(row_hash).agg(
            F.count("*").alias("copies"),
            F.max(octet_length("text") + _ROW_OVERHEAD_BYTES).alias("bytes"),
        )
        total_bytes, max_duplicate_bytes = sizes_df.selectExpr(
            "sum(copies * bytes)", "max((copies - 1) * bytes)"
        ).head()
        n_blocks = (total_bytes or 0) // block_bytes + 1
        has_copies = (max_duplicate_bytes or 0) > block_bytes
        df = (
            count_row_occurrences(df)
            if has_copies
            else df.selectExpr("*", "1L AS copies")
        )
        return cls(
            df.withColumn("block", pmod(row_hash, lit(n_blocks))), n_blocks, has_copies
        )

    @property
    def n_shards(self) -> int:
        """Number of hash shards needed for each shard of per-word data to fit in one task."""
        return self.count // BLOCKS_PER_SHARD + 1

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each block."""
        return self.rows.groupBy("block").applyInArrow(
            lambda block: func(_sort_block(block)), schema
        )

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with any matching rows of ``other_df``."""
        cogrouped = self.rows.groupBy("block").cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, matches: func(_sort_block(block), matches), schema
        )

    def restore_copies(self, results_df: DataFrame) -> DataFrame:
        """Expand results back to one per input row, using their ``copies`` column."""
        return (
            replicate_rows(results_df) if self.has_copies else results_df.drop("copies")
        )


def _sort_block(block: pa.Table) -> pa.Table:
    """Sort a block so that positional references stay valid across passes and task retries."""
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
