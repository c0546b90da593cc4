"""Cross-document substring deduplication with a count-min sketch prefilter.

1. Sketch the word windows in each block of documents, then merge the sketches.
2. Run an exact group-by on only the windows with an estimated count above one, to find the first
   document containing each. A count-min sketch never underestimates, so no duplicate is missed.
3. In each block, remove the windows that also occur in an earlier document.

Windows are grouped by a 128-bit fingerprint. The probability of any collision among 10^13 windows
is below 10^-12. Each block deduplicates its windows before the shuffle, so even a passage that
appears in every third document does not cause skew.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offertrail.llm import count_min
from offertrail.llm.blocks import BLOCK_BYTES, Blocks
from offertrail.llm.ragged import RaggedArray, concat_ranges, find_runs
from offertrail.llm.words import (
    WordSpans,
    window_coverage_mask,
    window_hashes,
    window_starts,
)

WINDOW_WORDS = 50

_DOC_ID_SENTINEL = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window_size: int = WINDOW_WORDS,
    *,
    block_bytes: int = BLOCK_BYTES,
    sketch_width: int = count_min.SKETCH_WIDTH,
) -> DataFrame:
    """Remove every run of ``window_size`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and the ``removed`` word index ranges (zero-based, end exclusive). Words are
    removed with their trailing whitespace; all other text is unchanged. Words are compared without
    normalization, and windows are matched against the original input, not the remaining text.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are retained. Rows with a null id are left intact and never cause removals from other rows.
    Other columns are ignored, and empty input returns no rows. ``block_bytes`` and
    ``sketch_width`` affect performance but not the result.
    """
    if window_size < 1:
        raise ValueError("A window has at least one word")
    blocks = Blocks.of(docs, block_bytes)
    n_shards = blocks.n_shards
    estimates = count_min.build_merged_estimates(
        blocks,
        lambda block: window_hashes(
            WordSpans.of(block["text"]).hashes(), window_size
        ).values,
        sketch_width,
    )
    candidates = blocks.apply_with(
        estimates,
        lambda block, block_estimates: _find_candidate_windows(
            block, block_estimates, window_size, n_shards
        ),
        "block bigint, shard bigint, fingerprints binary, places binary, "
        "first_ids binary, last_ids binary",
    )
    first_occurrences = candidates.groupBy("shard").applyInArrow(
        _find_first_occurrences, "block bigint, places binary, owner_ids binary"
    )
    deduplicated = blocks.apply_with(
        first_occurrences,
        lambda block, block_occurrences: _deduplicate_block(
            block, block_occurrences, window_size
        ),
        "doc_id bigint, text string, n_words bigint, n_removed bigint, "
        "removed array<struct<start: bigint, end: bigint>>, copies bigint",
    )
    return blocks.restore_copies(deduplicated)


def _find_candidate_windows(
    block: pa.Table, estimates: pa.Table, window_size: int, n_shards: int
) -> pa.Table:
    """Return each distinct candidate window with its index in the block and first and last doc id."""
    windows = _fingerprint_windows(WordSpans.of(block["text"]), window_size)
    doc_ids, has_id = _get_window_doc_ids(block, windows)
    levels = count_min.lookup_levels(windows.values[:, 0], estimates, n_shards)
    candidates = np.flatnonzero((levels > 0) & has_id)

    groups = pa.table(
        {
            "window": _fingerprints_to_arrow(windows.values[candidates]),
            "place": candidates,
        }
    )
    groups = groups.group_by("window", use_threads=False)
    groups = groups.aggregate([("place", "min"), ("place", "max")])
    first_idx = groups["place_min"].to_numpy()
    last_idx = groups["place_max"].to_numpy()
    shard_ids = count_min.assign_shards(windows.values[first_idx, 0], n_shards).astype(
        np.int64
    )
    # Sort by document within each shard so the ids form runs that compress well in the shuffle.
    order = np.lexsort((first_idx, shard_ids))
    first_idx = first_idx[order]
    last_idx = last_idx[order]
    shards, offsets = find_runs(shard_ids[order])
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            "fingerprints": RaggedArray(
                windows.values[first_idx].ravel(), 2 * offsets
            ).to_binary(),
            "places": RaggedArray(first_idx.astype(np.uint32), offsets).to_binary(),
            "first_ids": RaggedArray(doc_ids[first_idx], offsets).to_binary(),
            "last_ids": RaggedArray(doc_ids[last_idx], offsets).to_binary(),
        }
    )


def _find_first_occurrences(shard: pa.Table) -> pa.Table:
    """Return, per block, the earliest doc id of each window the block has in a later document."""
    window_indices = RaggedArray.from_binary(shard["places"], np.uint32)
    fingerprints = RaggedArray.from_binary(shard["fingerprints"], np.uint64).values
    groups = _fingerprints_to_arrow(fingerprints).dictionary_encode()
    group_ids = groups.indices.to_numpy()
    min_ids = np.full(len(groups.dictionary), _DOC_ID_SENTINEL)
    np.minimum.at(
        min_ids, group_ids, RaggedArray.from_binary(shard["first_ids"], np.int64).values
    )
    earliest_ids = window_indices.holding(min_ids[group_ids])
    is_duplicate = (
        earliest_ids.values
        < RaggedArray.from_binary(shard["last_ids"], np.int64).values
    )
    return pa.table(
        {
            "block": shard["block"],
            "places": window_indices.where(is_duplicate).to_binary(),
            "owner_ids": earliest_ids.where(is_duplicate).to_binary(),
        }
    ).filter(window_indices.totals(is_duplicate) > 0)


def _deduplicate_block(
    block: pa.Table, first_occurrences: pa.Table, window_size: int
) -> pa.Table:
    words = WordSpans.of(block["text"])
    windows = _fingerprint_windows(words, window_size)
    duplicates = _fingerprints_to_arrow(
        windows.values[
            RaggedArray.from_binary(first_occurrences["places"], np.uint32).values
        ]
    )
    earliest_ids = np.append(
        RaggedArray.from_binary(first_occurrences["owner_ids"], np.int64).values,
        _DOC_ID_SENTINEL,
    )
    match_idx = (
        pc.index_in(_fingerprints_to_arrow(windows.values), duplicates)
        .fill_null(len(duplicates))
        .to_numpy()
    )
    doc_ids, has_id = _get_window_doc_ids(block, windows)
    duplicate_starts = window_starts(words.starts, window_size).values[
        (earliest_ids[match_idx] < doc_ids) & has_id
    ]
    is_removed = window_coverage_mask(duplicate_starts, window_size, len(words.ends))
    text, removed_spans = _remove_words(words, is_removed)
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": text,
            "n_words": words.starts.lengths,
            "n_removed": words.starts.totals(is_removed),
            "removed": removed_spans,
            "copies": block["copies"],
        }
    )


def _remove_words(
    words: WordSpans, is_removed: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Remove the flagged words and return each remaining text and its removed word ranges."""
    starts = words.starts
    continues_span = np.zeros(len(is_removed) + 1, bool)
    continues_span[1:-1] = is_removed[1:] & is_removed[:-1]
    continues_span[starts.offsets] = False
    span_starts = np.flatnonzero(is_removed & ~continues_span[:-1])
    span_ends = np.flatnonzero(is_removed & ~continues_span[1:]) + 1
    row_ids = np.searchsorted(starts.offsets, span_starts, "right") - 1

    next_word_starts = np.append(starts.values, len(words.text.values))[span_ends]
    byte_ends = np.minimum(next_word_starts, words.text.offsets[row_ids + 1])
    keep_mask = np.ones(len(words.text.values), bool)
    keep_mask[
        concat_ranges(
            starts.values[span_starts], byte_ends - starts.values[span_starts]
        )
    ] = False

    row_offsets = starts.offsets[row_ids]
    spans = pa.StructArray.from_arrays(
        [span_starts - row_offsets, span_ends - row_offsets], ["start", "end"]
    )
    span_offsets = pa.array(np.searchsorted(span_starts, starts.offsets), pa.int32())
    remaining_texts = words.text.where(keep_mask).to_binary(pa.string())
    return remaining_texts, pa.ListArray.from_arrays(span_offsets, spans)


def _fingerprint_windows(words: WordSpans, window_size: int) -> RaggedArray:
    """Compute two independent 64-bit hashes per window. The first is the count-min sketch key."""
    primary, secondary = (
        window_hashes(words.hashes(seed), window_size) for seed in (0, 1)
    )
    return primary.holding(np.column_stack([primary.values, secondary.values]))


def _get_window_doc_ids(
    block: pa.Table, windows: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document id of each window and a mask of the non-null ids."""
    ids = block["doc_id"]
    return windows.spread(ids.fill_null(0).to_numpy()), windows.spread(
        ids.is_valid().to_numpy()
    )


def _fingerprints_to_arrow(fingerprints: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.ascontiguousarray(fingerprints).ravel())]
    return pa.Array.from_buffers(pa.binary(16), fingerprints.size // 2, buffers)
