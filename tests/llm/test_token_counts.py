"""Tests for pre-token encoding and two-tier token counting against the tokenizers library."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offertrail.llm import jobs, pretokens, token_counts
from offertrail.llm.pretokens import CachingEncoder
from tests.llm.support import (
    documents,
    make_long_text,
    make_edge_case_rows,
    read_table_rows,
    tokenizer_path,
)
from tests.support import to_multiset, get_physical_plan

COUNTING_TOKENIZER = jobs.COUNTING_TOKENIZER

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u1680\u180e\u2003\u2028\u202f\u205f\u3000",
    *"aZs.,'!7é\u0301ßİΣ乗🎁\x00",
    *("  ", "'ll", "the", "<|endoftext|>", "<|startoftext|>"),
]
tricky_texts = (
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text()
)


@pytest.fixture(
    scope="module",
    params=[COUNTING_TOKENIZER, jobs.PACKING_TOKENIZER, "unknown splitting"],
)
def encoders(request):
    name = request.param if request.param.endswith(".json") else COUNTING_TOKENIZER
    config = json.loads(Path(tokenizer_path(name)).read_text("utf-8"))
    if name != request.param:
        config["pre_tokenizer"]["add_prefix_space"] = True
    return CachingEncoder(json.dumps(config)), Tokenizer.from_str(json.dumps(config))


def reference_token_counts(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(COUNTING_TOKENIZER))
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in ((doc_id, text or "") for doc_id, text in rows)
    ]


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(tricky_texts, max_size=8))
def test_pre_token_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    ids = encoder.encode(pa.array(texts, pa.string())).to_lists().to_pylist()
    assert ids == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_full_cache_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(pretokens, "CACHE_BYTES", 100)
    encoder, reference = encoders
    for start in range(10):
        text = " ".join(map(str, range(start, start + 6)))
        expected = reference.encode(text, add_special_tokens=False).ids
        assert encoder.encode(pa.array([text])).values.tolist() == expected


@given(st.sets(st.text("ab\x00é", min_size=1, max_size=18), max_size=60))
def test_lookup_table_matches_only_stored_keys(candidates):
    candidates = sorted(candidates)
    stored = [
        key
        for key in candidates[::2]
        if len(key.encode()) <= token_counts.MAX_KEY_BYTES
    ]
    table = token_counts.TokenCountTable.build(
        pa.array(stored, pa.string()), np.arange(len(stored))
    )
    actual = table.look_up(pa.array(candidates, pa.string())).tolist()
    assert actual == [stored.index(key) if key in stored else -1 for key in candidates]


def test_sample_matches_reference_tokenizer(spark, sample_dir):
    expected = reference_token_counts(
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir)
    )
    result = jobs.document_token_counts(spark, sample_dir)
    assert to_multiset(result) == to_multiset((*row, row[2] > 512) for row in expected)
    assert "Exchange" not in get_physical_plan(result)


@pytest.mark.parametrize("table_entries", [0, 5])
def test_handles_edge_cases_when_most_lookups_miss(spark, table_entries):
    rows = [(1, make_long_text()), *make_edge_case_rows()]
    result = token_counts.with_token_counts(
        documents(spark, rows),
        tokenizer_path(COUNTING_TOKENIZER),
        table_entries=table_entries,
    )
    assert to_multiset(result.select("doc_id", "n_bytes", "n_tokens")) == to_multiset(
        reference_token_counts(rows)
    )


def test_frequent_pre_tokens_are_merged_across_partitions(spark):
    rows = [(doc_id, f"{doc_id} the the of of rare{doc_id}") for doc_id in range(200)]
    tokenizer = pretokens.broadcast_tokenizer(
        spark, Path(tokenizer_path(COUNTING_TOKENIZER)).as_uri()
    )
    actual = token_counts.find_frequent_pre_tokens(
        documents(spark, rows).repartition(20), tokenizer, 2
    )
    assert sorted(actual.to_pylist()) == [" of", " the"]
