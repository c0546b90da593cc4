"""Feature hashing of word and character n-grams into sparse rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from offertrail.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from offertrail.llm.words import WordSpans, is_code_point_start

# The Fibonacci hashing multiplier: 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# Long texts are processed in chunks of this many characters or words to bound memory usage.
STRIDE = 1 << 18


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix that stores each row's column indices and their values."""

    columns: RaggedArray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.columns)

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        values = self.columns.holding(self.values).take(rows).values
        return SparseRows(self.columns.take(rows), values)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Compute the dot product of each row with each row of ``weights``."""
        products = (
            weight_row[self.columns.values] * self.values for weight_row in weights
        )
        return np.column_stack(
            [self.columns.totals(terms, np.float64) for terms in products]
        )

    def weighted(self, column_weights: np.ndarray | None = None) -> SparseRows:
        """Scale counts to ``1 + log(count)``, apply any column weights and L2-normalize rows."""
        values = 1 + np.log(self.values)
        if column_weights is not None:
            values *= column_weights[self.columns.values]
        norms = np.sqrt(self.columns.totals(values * values, np.float64)).astype(
            np.float32
        )
        return SparseRows(self.columns, values / self.columns.spread(norms))

    def beside(self, other: SparseRows, column_offset: int) -> SparseRows:
        """Stack ``other`` horizontally, shifting its column indices by ``column_offset``."""
        left_lengths = self.columns.lengths
        right_lengths = other.columns.lengths
        offsets = lengths_to_offsets(left_lengths + right_lengths)
        is_left = np.ones(offsets[-1], bool)
        is_left[concat_ranges(offsets[:-1] + left_lengths, right_lengths)] = False
        columns = np.empty(offsets[-1], np.int32)
        values = np.empty(offsets[-1], np.float32)
        columns[is_left], values[is_left] = self.columns.values, self.values
        columns[~is_left], values[~is_left] = (
            other.columns.values + column_offset,
            other.values,
        )
        return SparseRows(RaggedArray(columns, offsets), values)


def count_character_ngrams(
    texts: pa.Array, orders: Sequence[int], bits: int
) -> SparseRows:
    """Count each text's code point n-grams, hashed into ``2**bits`` columns."""
    text_bytes = RaggedArray.from_binary(texts)
    code_points = np.frombuffer(
        text_bytes.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = lengths_to_offsets(
        text_bytes.totals(is_code_point_start(text_bytes.values))
    )
    return _count_ngrams(RaggedArray(code_points, offsets), orders, bits)


def count_word_ngrams(words: WordSpans, orders: Sequence[int], bits: int) -> SparseRows:
    """Count each text's word n-grams, hashed into ``2**bits`` columns."""
    hashes = words.hashes()
    return _count_ngrams(hashes.holding(hashes.values.astype(np.uint32)), orders, bits)


def _count_ngrams(tokens: RaggedArray, orders: Sequence[int], bits: int) -> SparseRows:
    # Pack row and column into one key. Prefer 32-bit keys, which sort twice as fast.
    key_type = np.uint32 if len(tokens) << bits < 1 << 32 else np.uint64
    row_keys = np.arange(len(tokens) + 1, dtype=key_type) << key_type(bits)
    token_row_keys = tokens.spread(row_keys[:-1])
    if len(tokens) == 1 and len(token_row_keys) > STRIDE:
        totals = np.zeros(1 << bits, np.int64)
        for start in range(0, len(token_row_keys), STRIDE):
            chunk = slice(start, start + STRIDE + max(orders) - 1)
            np.add.at(
                totals,
                _compute_ngram_keys(
                    tokens.values[chunk], token_row_keys[chunk], orders, bits, STRIDE
                ),
                1,
            )
        keys = np.flatnonzero(totals).astype(key_type)
        counts = totals[keys]
    else:
        keys, run_offsets = find_runs(
            np.sort(
                _compute_ngram_keys(
                    tokens.values, token_row_keys, orders, bits, len(token_row_keys)
                )
            )
        )
        counts = np.diff(run_offsets)
    columns = (keys & key_type((1 << bits) - 1)).astype(np.int32)
    return SparseRows(
        RaggedArray(columns, np.searchsorted(keys, row_keys)), counts.astype(np.float32)
    )


def _compute_ngram_keys(
    tokens: np.ndarray,
    token_row_keys: np.ndarray,
    orders: Sequence[int],
    bits: int,
    n_starts: int,
) -> np.ndarray:
    """Return packed (row, column) keys for n-grams starting in the first ``n_starts`` tokens.

    N-grams that cross a row boundary are excluded.
    """
    keys = []
    hashes = np.full(n_starts, _HASH_MULTIPLIER)
    for order in range(1, max(orders) + 1):
        ends = slice(order - 1, order - 1 + n_starts)
        last_tokens = tokens[ends]
        hashes = hashes[: len(last_tokens)]
        hashes = (hashes ^ hashes >> np.uint32(15) ^ last_tokens) * _HASH_MULTIPLIER
        if order in orders:
            row_keys = token_row_keys[: len(last_tokens)]
            keys.append(
                (row_keys | hashes >> np.uint32(32 - bits))[
                    row_keys == token_row_keys[ends]
                ]
            )
    return np.concatenate(keys)
