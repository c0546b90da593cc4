"""Pack documents into fixed-capacity training sequences, splitting as few as possible.

Spark computes a small histogram of piece lengths, and :mod:`packing_plan` turns it into sequence
slots. Spark then assigns the n-th piece of each length to the n-th slot of that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    broadcast,
    col,
    collect_list,
    get,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from offertrail.functions.constants import typed_literal
from offertrail.llm.columns import text_or_empty, disambiguate_row_hashes
from offertrail.llm.packing_plan import N_GROUPS, PackingPattern, plan_sequences
from offertrail.llm.pretokens import SLICE_BYTES, broadcast_tokenizer, encoder_of
from offertrail.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from offertrail.llm.words import iter_slices
from offertrail.storage import materialize

SEQUENCE_CAPACITY = 4096
EOS_TOKEN_ID = 1

# Target number of rows per salt bucket when ranking pieces of the same length.
ROWS_PER_SALT = 256


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, the zero-based ``piece`` index, the piece's ``start`` and ``length`` within
    its document, and its token ``ids`` as little-endian unsigned 32-bit integers. A null or empty
    text yields one piece containing only the EOS token. Each row is treated as a separate document,
    even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer.value)
        for batch in batches:
            row_offset = 0
            for texts in iter_slices(batch["text"], SLICE_BYTES):
                doc_ids = batch["doc_id"].slice(row_offset, len(texts))
                yield _split_token_ids(doc_ids, encoder.encode(texts), capacity, eos_id)
                row_offset += len(texts)

    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).mapInArrow(
        tokenize_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    *,
    n_groups: int = N_GROUPS,
    salt_rows: int = ROWS_PER_SALT,
) -> DataFrame:
    """Assign each piece to a sequence, adding or replacing ``sequence_id`` and ``offset``.

    ``pieces`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other
    columns pass through. Sequences are numbered from 0 and filled contiguously from offset 0. Ties
    in length are broken by a deterministic hash. Duplicate rows each get their own slot and hash,
    which spreads copies of a document across sequences. Empty input returns no rows.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    placements = _build_placement_table(
        pieces.sparkSession, plan_sequences(histogram, capacity, n_groups)
    )
    return (
        _rank_within_length(pieces, histogram, salt_rows)
        .join(broadcast(placements), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV times AS sequence_id",
            "first_offset + (rank - first_rank) % times * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, binary(''), (ids, more) -> concat(ids, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _split_token_ids(
    doc_ids: pa.Array, token_ids: RaggedArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    doc_lengths = token_ids.lengths + 1
    n_pieces = -(-doc_lengths // capacity)
    doc_index = np.repeat(np.arange(len(token_ids)), n_pieces)
    piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    piece_lengths = np.minimum(
        doc_lengths[doc_index] - piece_index * capacity, capacity
    )
    with_eos = np.insert(token_ids.values, token_ids.offsets[1:], eos_id).astype(
        "<u4", copy=False
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * capacity,
            "length": piece_lengths,
            "ids": RaggedArray(with_eos, lengths_to_offsets(piece_lengths)).to_binary(),
        }
    )


def _rank_within_length(
    pieces: DataFrame, histogram: dict[int, int], salt_rows: int
) -> DataFrame:
    """Return each piece as a ``row`` struct, with its ``length`` and ``rank`` within that length.

    Frequent lengths are salted to avoid skew. Rows are numbered within each salt bucket, then
    offset by the row count of the preceding buckets.
    """
    lengths = range(max(histogram, default=0) + 1)
    n_salts = typed_literal(
        [histogram.get(length, 0) // salt_rows + 1 for length in lengths],
        "array<bigint>",
    )
    row_hash = xxhash64("doc_id", "piece").alias("identity")
    rows = disambiguate_row_hashes(
        pieces.select(struct("*").alias("row"), "length", row_hash), "identity"
    )
    salted = rows.withColumn(
        "salt", pmod("identity", get(n_salts, col("length").cast("int")))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    counts = salted.groupBy("length", "salt").count()
    offsets = counts.select(
        "length", "salt", (running_count - col("count")).alias("earlier")
    )
    salt_window = Window.partitionBy("length", "salt").orderBy(
        "identity", "row.doc_id", "row.piece"
    )
    rank = col("earlier") + row_number().over(salt_window) - 1
    return salted.join(offsets, ["length", "salt"]).withColumn("rank", rank)


def _build_placement_table(
    spark: SparkSession, patterns: list[PackingPattern]
) -> DataFrame:
    """Map each length's rank ranges to sequence slots. The capacity bounds the number of rows."""
    names = [
        "length",
        "first_rank",
        "end_rank",
        "first_sequence",
        "times",
        "first_offset",
    ]
    rows = []
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, n_pieces in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += n_pieces * pattern.count
            rows.append(
                (length, first_rank, next_rank[length], sequence_id, n_pieces, offset)
            )
            offset += n_pieces * length
        sequence_id += pattern.count
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names))
