"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts.

A word is a maximal sequence of bytes other than the six ASCII whitespace characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from offertrail.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

MAX_SLICE_ROWS = 4096


@dataclass(frozen=True)
class WordSpans:
    """The UTF-8 bytes of a batch of texts, with the start and end offset of each word."""

    text: RaggedArray
    starts: RaggedArray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> WordSpans:
        """Tokenize a text column into word spans. A null text yields no words."""
        text = RaggedArray.from_binary(texts)
        in_word = ~is_space(text.values)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[text.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            text, RaggedArray(starts, np.searchsorted(starts, text.offsets)), ends
        )

    def hashes(self, seed: int = 0) -> RaggedArray:
        """Return a 64-bit hash of each word. Different seeds give independent hashes."""
        starts = self.starts.values
        lengths = self.ends - starts
        n_blocks = (lengths + 7) >> 3
        block_indices = RaggedArray(
            concat_ranges(np.zeros_like(starts), n_blocks), lengths_to_offsets(n_blocks)
        )
        offsets = block_indices.spread(starts) + 8 * block_indices.values
        blocks = read_uint64_le(
            self.text.values, offsets, block_indices.spread(self.ends) - offsets
        )
        salts = mix64(
            np.arange(1, n_blocks.max(initial=0) + 1, dtype=np.uint64) + (seed << 40)
        )
        sums = block_indices.totals(
            mix64(blocks ^ salts[block_indices.values]), np.uint64
        )
        return self.starts.holding(mix64(sums + lengths.astype(np.uint64)))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of space, tab, line feed, vertical tab, form feed and carriage return bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 code point."""
    return (data & 0xC0) != 0x80


def read_uint64_le(
    data: np.ndarray, offsets: np.ndarray, n_bytes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes at each offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    strided_view = np.ndarray(len(data) + 9, "<u8", padded, strides=(1,))
    return strided_view[offsets] & _LOW_BYTE_MASKS[np.clip(n_bytes, 0, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def window_starts(items: RaggedArray, width: int) -> RaggedArray:
    """Return the flat start index of every sliding window of ``width`` items in each row."""
    counts = np.maximum(items.lengths - width + 1, 0)
    return RaggedArray(
        concat_ranges(items.offsets[:-1], counts), lengths_to_offsets(counts)
    )


def window_hashes(hashes: RaggedArray, width: int) -> RaggedArray:
    """Return one combined hash per sliding window of ``width`` hashes in each row."""
    combined, span = hashes.values, 1
    while span < width:
        step = min(span, width - span)
        combined = mix64(combined[:-step] * GOLDEN_GAMMA + combined[step:])
        span += step
    starts = window_starts(hashes, width)
    return starts.holding(combined[starts.values])


def window_coverage_mask(starts: np.ndarray, width: int, n_items: int) -> np.ndarray:
    """Return a mask of the positions covered by any window. ``starts`` must be distinct."""
    deltas = np.zeros(n_items + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1]) > 0


def iter_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        count = min(max(int(rows_within_limit), 1), MAX_SLICE_ROWS)
        yield texts.slice(start, count)
        start += count
