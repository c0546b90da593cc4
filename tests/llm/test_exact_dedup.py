"""Tests for exact deduplication against the reference SQL, including fingerprint collisions."""

import pytest

from offertrail.llm import exact_dedup, jobs
from offertrail.operators.joins import BROADCAST_BYTES_CONF_KEY
from tests.llm.support import (
    run_reference_sql,
    documents,
    make_long_text,
    make_edge_case_rows,
    write_documents,
)
from tests.support import to_multiset, get_physical_plan


def test_sample_matches_reference_sql(spark, sample_dir):
    result = jobs.exact_duplicate_report(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        run_reference_sql("exact_duplicate_report", sample_dir)
    )


def test_handles_edge_cases_long_texts_and_hot_key(spark, settings, tmp_path):
    settings(BROADCAST_BYTES_CONF_KEY, 0)
    long_text = make_long_text()
    rows = [
        (1, long_text),
        (2, long_text),
        (3, long_text[:-1] + "!"),
        *make_edge_case_rows(),
    ]
    rows += [(doc_id, "hot") for doc_id in range(100, 600)]
    data_dir = write_documents(tmp_path, rows)
    expected = run_reference_sql("exact_duplicate_report", data_dir)
    assert to_multiset(jobs.exact_duplicate_report(spark, data_dir)) == to_multiset(
        expected
    )


def test_report_drops_text_column_before_final_join(spark, sample_dir):
    plan = get_physical_plan(jobs.exact_duplicate_report(spark, sample_dir))
    above_join, _, below_join = plan.partition("Join")
    assert "text#" not in above_join and "sha2" in below_join


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_fingerprints_are_independent_of_chunk_size(spark, chunk_bytes):
    texts = ["", "a", "a\x00", "chunks may end inside 乗 or 🎁" * 5]
    docs = documents(spark, enumerate(texts)).select("doc_id", "text")

    def polynomial_hash(data, base):
        return (
            sum(byte * base**index for index, byte in enumerate(data))
            % exact_dedup.HASH_MODULUS
        )

    assert dict(exact_dedup.fingerprints(docs, chunk_bytes=chunk_bytes).collect()) == {
        doc_id: [
            len(data),
            *(polynomial_hash(data, base) for base in exact_dedup.HASH_BASES),
        ]
        for doc_id, data in enumerate(map(str.encode, texts))
    }


def test_fingerprint_collisions_are_resolved_by_comparing_chunks(spark):
    # With base 1 the fingerprint is the sum of the bytes, so all of these collide.
    texts = ["abcdef", "abcdfe", "abcdef", "bacdef", "bacdfe", "bacdfe"]
    docs = documents(spark, enumerate(texts))
    marked = exact_dedup.mark_exact_duplicates(docs, chunk_bytes=2, bases=[1])
    assert sorted(
        marked.select("doc_id", "keep_id", "group_size", "kept").collect()
    ) == [
        (0, 2, 2, False),
        (1, 1, 1, True),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
    ]


def test_drop_exact_duplicates_keeps_one_copy_and_preserves_columns(spark):
    docs = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (None, ""), (None, "b"), (None, "b")]
    )
    deduped = exact_dedup.drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_multiset(deduped) == to_multiset(
        documents(spark, [(1, "a"), (2, None), (None, "b")])
    )
