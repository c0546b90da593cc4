"""Exact token counts using a two-tier map-side lookup.

The first tier is a small broadcast hash table with the token counts of the most frequent
pre-tokens in the corpus. Misses fall back to the worker-local cache and then to the tokenizer.
Documents are never shuffled, and there is no Spark group-by or join on pre-tokens.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, spark_partition_id

from offertrail.llm.columns import text_or_empty, with_struct_fields
from offertrail.llm.pretokens import (
    SLICE_BYTES,
    CachingEncoder,
    broadcast_tokenizer,
    encoder_of,
)
from offertrail.llm.ragged import RaggedArray, combine_chunks
from offertrail.llm.words import GOLDEN_GAMMA, read_uint64_le, mix64, iter_slices

TABLE_ENTRIES = 1 << 16

# Keys are 16 bytes: up to 15 for the pre-token, with its length in the last byte.
MAX_KEY_BYTES = 15

_SUMMARY_SCHEMA = "partition int, pre_tokens array<string>, counts array<bigint>"
_SUMMARIES_PER_MERGE = 16


@dataclass(frozen=True)
class TokenCountTable:
    """Open-addressing hash table from short pre-tokens to token counts, at 18 bytes per slot.

    Full keys are stored rather than their hashes, so lookups have no false positives.
    """

    keys: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(cls, pre_tokens: pa.Array, lengths: np.ndarray) -> TokenCountTable:
        """Build a half-full table from distinct, non-empty pre-tokens of up to ``MAX_KEY_BYTES``."""
        n_slots = 2 * len(pre_tokens) + 1
        table = cls(np.zeros((n_slots, 2), np.uint64), np.zeros(n_slots, np.uint16))
        keys = _encode_keys(pre_tokens)
        pending = np.arange(len(keys))
        slots = table._home_slots(keys)
        while len(pending):
            free = np.flatnonzero(table.keys[slots, 1] == 0)
            inserted = free[np.unique(slots[free], return_index=True)[1]]
            table.keys[slots[inserted]] = keys[pending[inserted]]
            table.lengths[slots[inserted]] = lengths[pending[inserted]]
            pending = np.delete(pending, inserted)
            slots = (np.delete(slots, inserted) + 1) % n_slots
        return table

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the token count of each non-empty pre-token, or -1 if it is not in the table."""
        keys = _encode_keys(pre_tokens)
        lengths = np.full(len(keys), -1, np.int64)
        pending = np.arange(len(keys))
        slots = self._home_slots(keys)
        while len(pending):
            stored_keys = self.keys[slots]
            is_hit = (stored_keys == keys[pending]).all(axis=1)
            lengths[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (stored_keys[:, 1] != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) % len(self.keys)
        return lengths

    def _home_slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = mix64(keys[:, 0] * GOLDEN_GAMMA + keys[:, 1])
        return (hashes % np.uint64(len(self.keys))).astype(np.int64)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, *, table_entries: int = TABLE_ENTRIES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each full text, overwriting columns of the same names.

    Counts match the ``tokenizers`` library for the given JSON file, without added special tokens,
    truncation or padding. Both are 0 for null or empty text. Rows are counted independently, and
    empty input returns no rows. ``table_entries`` limits the size of the broadcast table and does
    not affect the result.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)
    top_pre_tokens = find_frequent_pre_tokens(docs, tokenizer, table_entries)
    lengths = CachingEncoder(tokenizer.value).encode_pre_tokens(top_pre_tokens).lengths
    table = spark.sparkContext.broadcast(TokenCountTable.build(top_pre_tokens, lengths))

    @arrow_udf("n_bytes bigint, n_tokens bigint")
    def count_bytes_and_tokens(texts: pa.Array) -> pa.Array:
        encoder = encoder_of(tokenizer.value)
        counts = [
            _count_tokens(chunk, table.value, encoder)
            for chunk in iter_slices(texts, SLICE_BYTES)
        ]
        columns = [pc.binary_length(texts).cast(pa.int64()), np.concatenate(counts)]
        return pa.StructArray.from_arrays(columns, ["n_bytes", "n_tokens"])

    return with_struct_fields(docs, count_bytes_and_tokens(text_or_empty()))


def find_frequent_pre_tokens(
    docs: DataFrame, tokenizer: Broadcast[str], limit: int
) -> pa.Array:
    """Return the approximate top ``limit`` short pre-tokens by frequency across all documents.

    Each partition is aggregated into one summary row of at most ``limit`` entries. A tree
    reduction merges the rows, so neither a task nor the driver receives more than a few of them.
    """

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        encoder = encoder_of(tokenizer.value)
        for batch in batches:
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                pre_tokens, indices = encoder.pre_tokenize(texts)
                counts = pa.table(
                    {"pre_token": pre_tokens, "count": np.bincount(indices.values)}
                )
                yield counts.filter(
                    pc.less_equal(pc.binary_length(pre_tokens), MAX_KEY_BYTES)
                )

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from _entries_to_summary(
            0, _merge_top_counts(count_pre_tokens(batches), limit)
        ).to_batches()

    def merge_summaries(summaries: pa.Table) -> pa.Table:
        merged = _merge_top_counts([_flatten_summaries(summaries)], limit)
        return _entries_to_summary(summaries["partition"][0].as_py(), merged)

    texts = docs.select(text_or_empty().alias("text"))
    summaries = texts.mapInArrow(summarize_partition, _SUMMARY_SCHEMA)
    summaries = summaries.withColumn("partition", spark_partition_id())
    n_summaries = texts.rdd.getNumPartitions()
    while n_summaries > _SUMMARIES_PER_MERGE:
        n_summaries = -(-n_summaries // _SUMMARIES_PER_MERGE)
        summaries = summaries.withColumn("partition", col("partition") % n_summaries)
        summaries = summaries.groupBy("partition").applyInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
    return combine_chunks(
        _merge_top_counts([_flatten_summaries(summaries.toArrow())], limit)["pre_token"]
    )


def _count_tokens(
    texts: pa.Array, table: TokenCountTable, encoder: CachingEncoder
) -> np.ndarray:
    pre_tokens, indices = encoder.pre_tokenize(texts)
    lengths = table.look_up(pre_tokens)
    is_miss = lengths < 0
    lengths[is_miss] = encoder.encode_pre_tokens(pre_tokens.filter(is_miss)).lengths
    return indices.totals(lengths[indices.values])


def _encode_keys(pre_tokens: pa.Array) -> np.ndarray:
    """Encode pre-tokens as 16-byte keys. Oversized ones get a length that matches no stored key."""
    text_bytes = RaggedArray.from_binary(pre_tokens)
    starts = text_bytes.offsets[:-1]
    n_bytes = np.minimum(text_bytes.lengths, MAX_KEY_BYTES + 1)
    head = read_uint64_le(text_bytes.values, starts, n_bytes)
    tail = read_uint64_le(
        text_bytes.values, starts + 8, np.minimum(n_bytes, MAX_KEY_BYTES) - 8
    )
    return np.column_stack([head, tail | n_bytes.astype(np.uint64) << np.uint64(56)])


def _merge_top_counts(partial_counts: Iterable[pa.Table], limit: int) -> pa.Table:
    top_counts = pa.schema(
        {"pre_token": pa.string(), "count": pa.int64()}
    ).empty_table()
    for counts in partial_counts:
        groups = pa.concat_tables([top_counts, counts]).group_by(
            "pre_token", use_threads=False
        )
        top_counts = groups.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        if len(top_counts) > limit:
            top_counts = top_counts.take(
                np.argpartition(-top_counts["count"].to_numpy(), limit)[:limit]
            )
    return top_counts


def _entries_to_summary(partition: int, entries: pa.Table) -> pa.Table:
    list_columns = [
        pa.ListArray.from_arrays([0, len(entries)], combine_chunks(entries[name]))
        for name in ("pre_token", "count")
    ]
    columns = [pa.array([partition], pa.int32()), *list_columns]
    return pa.table(columns, ["partition", "pre_tokens", "counts"])


def _flatten_summaries(summaries: pa.Table) -> pa.Table:
    pre_tokens = pc.list_flatten(summaries["pre_tokens"]).cast(pa.string())
    return pa.table(
        {"pre_token": pre_tokens, "count": pc.list_flatten(summaries["counts"])}
    )
