"""Cached tokenization by pre-token, so each distinct word is tokenized once per worker.

A BPE tokenizer first splits text with a regex and never merges across those boundaries. Splitting
a text at a subset of those boundaries and encoding each part separately gives the same token ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from offertrail import storage
from offertrail.llm.ragged import RaggedArray
from offertrail.llm.words import is_space
from offertrail.llm.workers import BATCH_BYTES, prepare_workers

# Slightly over half an Arrow batch, so a batch splits into two slices with no small remainder.
SLICE_BYTES = BATCH_BYTES * 9 // 16

# Maximum cache size per worker, enough for about a million words.
CACHE_BYTES = 40 << 20

# Split pattern that matches words, single digits and punctuation, and drops all whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

# Lowercase Latin-1 letters, which no supported normalizer changes and no supported pattern splits.
_SIMPLE_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_is_simple_word = re.compile(f" [{_SIMPLE_LETTERS}]+").fullmatch


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a ``tokenizers`` JSON file from a local path or URI for :func:`encoder_of`."""
    definition = (
        storage.read_marker(spark, path)
        if urlsplit(path).scheme
        else Path(path).read_text("utf-8")
    )
    if definition is None:
        raise FileNotFoundError(path)
    prepare_workers(spark)
    return spark.sparkContext.broadcast(definition)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> CachingEncoder:
    """Return the per-process encoder, whose cache is reused across tasks."""
    return CachingEncoder(definition)


class TokenIdCache:
    """LRU cache of token ids by pre-token. Flat arrays use a quarter of the memory of a dict."""

    def __init__(self) -> None:
        self._pre_tokens = pa.array([], pa.string())
        self._ids = RaggedArray(np.empty(0, np.uint32), np.zeros(1, np.int64))
        self._ages = np.empty(0, np.int32)

    def look_up(
        self, pre_tokens: pa.Array, encode: Callable[[str], bytes]
    ) -> RaggedArray:
        """Return the token ids of distinct ``pre_tokens``, encoding and caching any misses."""
        query_indices = (
            pc.index_in(self._pre_tokens, pre_tokens).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(pre_tokens), -1)
        cache_indices[query_indices[hits]] = hits

        is_miss = cache_indices < 0
        misses = pre_tokens.filter(is_miss)
        cache_indices[is_miss] = len(self._ids) + np.arange(len(misses))
        encoded = pa.array(
            map(encode, misses.to_numpy(zero_copy_only=False)), pa.binary()
        )
        self._append(misses, RaggedArray.from_binary(encoded, np.uint32))

        self._ages[cache_indices] = 0
        ids = self._ids.take(cache_indices)
        while self._n_bytes() > CACHE_BYTES:
            self._drop_oldest()
        # Arrow's allocator would otherwise retain the buffers freed by every cache resize.
        pa.default_memory_pool().release_unused()
        return ids

    def _n_bytes(self) -> int:
        arrays = self._pre_tokens, self._ids.values, self._ids.offsets, self._ages
        return sum(arr.nbytes for arr in arrays)

    def _append(self, pre_tokens: pa.Array, ids: RaggedArray) -> None:
        self._pre_tokens = pa.concat_arrays([self._pre_tokens, pre_tokens])
        offsets = np.append(self._ids.offsets, ids.offsets[1:] + self._ids.offsets[-1])
        self._ids = RaggedArray(np.append(self._ids.values, ids.values), offsets)
        self._ages = np.append(self._ages + 1, np.zeros(len(ids), np.int32))

    def _drop_oldest(self) -> None:
        retained = np.argsort(self._ages, kind="stable")[: 3 * len(self._ages) // 4]
        self._pre_tokens, self._ids = self._pre_tokens.take(retained), self._ids.take(
            retained
        )
        self._ages = self._ages[retained]


class CachingEncoder:
    """Cached equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, definition: str) -> None:
        # Default to a single thread, since Spark assigns the other cores to other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _supports_safe_splitting(json.loads(definition))
        self._model = self._tokenizer.model
        self._spelling = (
            _build_translation_table(self._tokenizer) if self._can_cut else {}
        )
        self._cache = TokenIdCache()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text as unsigned 32-bit integers."""
        pre_tokens, indices = self.pre_tokenize(texts)
        ids = self.encode_pre_tokens(pre_tokens).take(indices.values)
        return RaggedArray(ids.values, ids.offsets[indices.offsets])

    def pre_tokenize(self, texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
        """Return an array of the distinct pre-tokens, and each text as indices into that array.

        If the tokenizer does not support safe splitting, each text is a single pre-token.
        """
        text_bytes = RaggedArray.from_binary(texts)
        is_split = np.zeros(len(text_bytes.values) + 1, bool)
        if self._can_cut:
            is_split[_find_safe_split_points(text_bytes.values)] = True
        is_split[text_bytes.offsets] = True
        splits = np.flatnonzero(is_split)
        encoded = (
            RaggedArray(text_bytes.values, splits)
            .to_binary(pa.string())
            .dictionary_encode()
        )
        indices = RaggedArray(
            encoded.indices.to_numpy(), np.searchsorted(splits, text_bytes.offsets)
        )
        return encoded.dictionary, indices

    def encode_pre_tokens(self, pre_tokens: pa.Array) -> RaggedArray:
        """Return the token ids of distinct ``pre_tokens``, tokenizing only on a cache miss."""
        return self._cache.look_up(pre_tokens, self._ask_tokenizer)

    def _ask_tokenizer(self, pre_token: str) -> bytes:
        if self._can_cut and _is_simple_word(pre_token):
            # Fast path: with nothing to normalize or split, calling the model directly is 3x faster.
            ids = [
                token.id
                for token in self._model.tokenize(pre_token.translate(self._spelling))
            ]
        else:
            ids = self._tokenizer.encode_batch_fast(
                [pre_token], add_special_tokens=False
            )[0].ids
        return array("I", ids).tobytes()


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each simple letter, and a word's leading space, to its pre-tokenized form."""

    def pre_tokenize(text: str) -> str:
        return tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

    letter_map = {ord(letter): pre_tokenize(letter) for letter in _SIMPLE_LETTERS}
    return letter_map | {ord(" "): pre_tokenize(" a").removesuffix("a")}


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a whitespace run starts or a comma or period follows a-z."""
    space_mask = is_space(data)
    prev, curr = data[:-1], data[1:]
    ends_word = (
        (prev >= ord("a"))
        & (prev <= ord("z"))
        & ((curr == ord(".")) | (curr == ord(",")))
    )
    splits = np.flatnonzero((space_mask[1:] & ~space_mask[:-1]) | ends_word) + 1
    may_follow_space = (data[splits - 1] >= 0x80) & np.isin(
        data[splits - 2], _WIDE_SPACE_BYTES
    )
    return splits[~may_follow_space]


def _supports_safe_splitting(definition: dict) -> bool:
    """Check if the tokenizer is known to split at every :func:`_find_safe_split_points` offset."""
    for token in definition.get("added_tokens") or ():
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or any(
            char.isspace() or char in ".," for char in token["content"]
        ):
            return False
    normalizers = _get_component_steps(definition.get("normalizer"), "normalizers")
    match _get_component_steps(definition.get("pre_tokenizer"), "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == _WORD_PATTERN and all(
                step in _WORD_NORMALIZERS for step in normalizers
            )
    return False


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []
