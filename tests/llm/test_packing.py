"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offertrail.llm import jobs, packing
from offertrail.llm.packing_plan import plan_sequences, round_up_in_groups
from tests.llm.support import (
    documents,
    make_long_text,
    make_edge_case_rows,
    read_table_rows,
    tokenizer_path,
)
from tests.support import to_multiset


def reference_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(jobs.PACKING_TOKENIZER))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def count_valid_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_sample_matches_reference_tokens_and_packs_near_optimally(spark, sample_dir):
    packed = jobs.packed_sequences(spark, sample_dir).collect()
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(sample_dir)]
    expected = [
        (*metadata, zlib.crc32(ids)) for *metadata, ids in reference_chunks(rows, 4096)
    ]
    assert to_multiset(row[:5] for row in packed) == to_multiset(expected)
    assert (
        count_valid_sequences(packed, 4096)
        <= sum(row.length for row in packed) / 4096 + 2
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, make_long_text(5000)),
        (2, "a " * 63),
        (3, "a " * 64),
        *make_edge_case_rows(),
    ]
    rows += [(doc_id, "a hot length") for doc_id in range(100, 400)]
    tokenizer = tokenizer_path(jobs.PACKING_TOKENIZER)
    chunks = packing.tokenize_and_split(documents(spark, rows), tokenizer, 64)
    packed = packing.pack_pieces(chunks, 64, n_groups=4, salt_rows=10)
    count_valid_sequences(packed.collect(), 64)
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in packing.assemble_sequences(packed).collect()
        for doc_id, start, end in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert to_multiset(unpacked) == to_multiset(
        (chunk[0], chunk[-1]) for chunk in reference_chunks(rows, 64)
    )


def test_packing_preserves_extra_columns(spark):
    chunks = documents(spark, [(1, "a"), (1, "a"), (None, None)]).drop("length")
    chunks = chunks.selectExpr("*", "0 AS piece", "3 AS length", "'theirs' AS offset")
    packed = packing.pack_pieces(chunks, 8)
    assert count_valid_sequences(packed.collect(), 8) == 2
    assert to_multiset(packed.drop("sequence_id", "offset")) == to_multiset(
        chunks.drop("offset")
    )


def test_document_copies_are_spread_across_sequences_deterministically(spark):
    chunks = spark.range(4000).selectExpr(
        "id DIV 4 AS doc_id", "0 AS piece", "2 AS length"
    )
    packed = packing.pack_pieces(chunks, 8).collect()
    assert count_valid_sequences(packed, 8) == 1000
    assert len({(row.doc_id, row.sequence_id) for row in packed}) > 3950
    assert to_multiset(packing.pack_pieces(chunks.repartition(7), 8)) == to_multiset(
        packed
    )


def test_packs_every_copy_of_heavily_duplicated_chunk(spark):
    chunks = spark.range(9000).selectExpr(
        "least(id, 6000) AS doc_id", "0 AS piece", "1 AS length"
    )
    packed = packing.pack_pieces(chunks, 9).collect()
    assert count_valid_sequences(packed, 9) == 1000
    assert to_multiset(row[:3] for row in packed) == to_multiset(chunks)
    assert len({row.sequence_id for row in packed if row.doc_id == 6000}) > 900


def test_rejects_invalid_chunk_lengths(spark):
    chunks = pa.table({"doc_id": [1, 2, 3], "piece": [0, 0, 0], "length": [8, 9, None]})
    with pytest.raises(ValueError, match="2 pieces have no length between 1 and 8"):
        packing.pack_pieces(spark.createDataFrame(chunks), 8)


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 5) | st.integers(1, 10**11)),
    st.integers(1, 40),
)
def test_plan_assigns_every_chunk_exactly_once(histogram, n_groups):
    assigned_counts = Counter()
    for run in plan_sequences(histogram, 60, n_groups):
        assert run.count > 0
        assert (
            0
            <= run.free
            == 60 - sum(length * count for length, count in run.contents)
            < 60
        )
        for length, count in run.contents:
            assigned_counts[length] += count * run.count
    assert assigned_counts == histogram


def test_groups_have_equal_cardinality_and_round_up():
    groups = round_up_in_groups({50: 1, 40: 4, 30: 4}, 3)
    assert {size: list(queue) for size, queue in groups.items()} == {
        50: [(50, 1), (40, 2)],
        40: [(40, 2), (30, 1)],
        30: [(30, 3)],
    }


def test_plan_uses_fewer_sequences_than_best_fit_decreasing():
    # Best-fit decreasing would pair the length-40 chunks and need 1,167 sequences.
    assert (
        sum(run.count for run in plan_sequences({40: 1000, 30: 2000}, 100, 3)) == 1000
    )


@pytest.mark.parametrize("scale", [1, 10**6])
def test_plan_stays_near_optimal_and_compact_at_scale(scale):
    rng = random.Random(1)
    lengths = Counter(
        min(4096, int(rng.lognormvariate(6.5, 1)) + 1) for _ in range(50_000)
    )
    runs = plan_sequences(
        {length: count * scale for length, count in lengths.items()}, 4096
    )
    assert (
        sum(run.count for run in runs) <= 1.003 * scale * sum(lengths.elements()) / 4096
    )
    assert len(runs) <= 3 * 4096
