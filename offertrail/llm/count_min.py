"""A distributed count-min sketch that scales with the corpus and is never collected on one node.

The sketch is sharded by hash. An item's 32-bit address within its shard selects one counter in
each row. Each document block builds a local sketch, which is nearly empty and is therefore
shuffled in sparse form: the addresses in use and their counts. One task per shard merges the local
sketches. A local sketch also identifies the counters its block will query, so the task returns
one byte per address and no broadcast is needed.

Estimates are returned as *levels*, ``ceil(log2(count))``. Level 0 guarantees that an item occurs
only once, and an item has the same level in every block.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from offertrail.llm.blocks import Blocks
from offertrail.llm.ragged import RaggedArray, find_runs
from offertrail.llm.words import mix64

# With a million items per shard, 0.1-0.2% of unique items are falsely reported as repeated.
SKETCH_DEPTH = 3
SKETCH_WIDTH = 1 << 23

_HALF_HASH_BITS = np.uint64(32)
_MAX_BLOCK_COUNT = 255


def build_merged_estimates(
    blocks: Blocks,
    extract_hashes: Callable[[pa.Table], np.ndarray],
    width: int = SKETCH_WIDTH,
) -> DataFrame:
    """Build and merge sketches of the 64-bit hashes that ``extract_hashes`` returns per block.

    The result is keyed by block and shard. Query it with :func:`lookup_levels`.
    """
    n_shards = blocks.n_shards
    sketches_df = blocks.apply(
        lambda block: _build_sparse_sketch(
            block["block"][0], extract_hashes(block), n_shards
        ),
        "block bigint, shard bigint, addresses binary, counts binary",
    )
    return sketches_df.groupBy("shard").applyInArrow(
        lambda shard: _merge_and_query_sketches(shard, width),
        "block bigint, shard bigint, levels binary",
    )


def lookup_levels(hashes: np.ndarray, estimates: pa.Table, n_shards: int) -> np.ndarray:
    """Return the frequency level of each hash that a block added to its sketch."""
    _, inverse_indices = np.unique(
        _encode_shard_addresses(hashes, n_shards), return_inverse=True
    )
    return RaggedArray.from_binary(estimates.sort_by("shard")["levels"]).values[
        inverse_indices
    ]


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Map each 64-bit hash to a shard using its upper 32 bits."""
    return (hashes >> _HALF_HASH_BITS) * np.uint64(n_shards) >> _HALF_HASH_BITS


def _encode_shard_addresses(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Pack each hash's shard and address into a single sortable integer."""
    return assign_shards(hashes, n_shards) << _HALF_HASH_BITS | hashes.astype(np.uint32)


def _build_sparse_sketch(
    block_id: pa.Scalar, hashes: np.ndarray, n_shards: int
) -> pa.Table:
    shard_addresses, run_offsets = find_runs(
        np.sort(_encode_shard_addresses(hashes, n_shards))
    )
    counts = np.minimum(np.diff(run_offsets), _MAX_BLOCK_COUNT).astype(np.uint8)
    shards, offsets = find_runs(shard_addresses >> _HALF_HASH_BITS)
    return pa.table(
        {
            "block": pa.repeat(block_id, len(shards)),
            "shard": shards.astype(np.int64),
            "addresses": RaggedArray(
                shard_addresses.astype(np.uint32), offsets
            ).to_binary(),
            "counts": RaggedArray(counts, offsets).to_binary(),
        }
    )


def _merge_and_query_sketches(sketches: pa.Table, width: int) -> pa.Table:
    addresses = RaggedArray.from_binary(sketches["addresses"], np.uint32)
    # Float counters saturate, whereas integers would overflow and wrap around to a small count.
    counts = RaggedArray.from_binary(sketches["counts"]).values.astype(np.float32)
    estimates = np.full(len(counts), np.inf, np.float32)
    counters = np.zeros(width, np.float32)
    for row in range(SKETCH_DEPTH):
        hashes = mix64(addresses.values.astype(np.uint64) + np.uint64(row << 32))
        counter_indices = assign_shards(hashes, width).astype(np.int32)
        np.add.at(counters, counter_indices, counts)
        np.minimum(estimates, counters[counter_indices], out=estimates)
        counters[counter_indices] = 0
    levels = addresses.holding(np.ceil(np.log2(estimates)).astype(np.uint8))
    return sketches.select(["block", "shard"]).append_column(
        "levels", levels.to_binary()
    )
