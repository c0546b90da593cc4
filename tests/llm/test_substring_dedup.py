"""Tests for substring dedup against reference SQL, and its count-min sketch against exact counts."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from offertrail.llm import count_min, jobs
from offertrail.llm.blocks import Blocks
from offertrail.llm.substring_dedup import remove_repeated_passages
from offertrail.llm.words import WordSpans
from tests.llm.support import (
    run_reference_sql,
    documents,
    make_long_text,
    make_edge_case_rows,
    random_words,
    split_words,
    write_documents,
)
from tests.support import to_multiset, get_physical_plan


def test_sample_matches_reference_sql(spark, sample_dir):
    result = jobs.repeated_passage_report(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        run_reference_sql("repeated_passage_report", sample_dir)
    )


def test_handles_edge_cases_and_passages_near_window_length(spark, tmp_path):
    rng = random.Random(1)
    passage = random_words(rng, 80)
    long_text = make_long_text(30_000)
    rows = [
        (0, " ".join(passage)),
        (1, long_text),
        (2, long_text[50_000:]),
        *make_edge_case_rows(),
    ]
    for doc_id, length in enumerate([49, 50, 51, 80] * 20, 3):
        rows.append(
            (
                doc_id,
                "\n".join(random_words(rng, doc_id % 7) + passage[:length] + ["end"]),
            )
        )
    data_dir = write_documents(tmp_path, rows)
    expected = run_reference_sql("repeated_passage_report", data_dir)
    assert to_multiset(jobs.repeated_passage_report(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("sketch_width", [1, 1 << 16])
def test_result_is_exact_with_many_blocks_and_saturated_sketch(spark, sketch_width):
    rng = random.Random(2)
    texts = [rng.choices("abcdef", k=rng.randrange(30)) for _ in range(200)]
    seen, expected = set(), {}
    for doc_id, words in enumerate(texts):
        windows = {
            start: tuple(words[start : start + 4]) for start in range(len(words) - 3)
        }
        removed = {
            start + offset
            for start in windows
            if windows[start] in seen
            for offset in range(4)
        }
        expected[doc_id] = [
            word for index, word in enumerate(words) if index not in removed
        ], removed
        seen.update(windows.values())

    docs = documents(spark, enumerate(map(" ".join, texts)))
    result = remove_repeated_passages(
        docs, 4, block_bytes=500, sketch_width=sketch_width
    )
    assert expected == {
        row.doc_id: (
            split_words(row.text),
            {index for span in row.removed for index in range(*span)},
        )
        for row in result.collect()
    }


def test_heavily_duplicated_row_does_not_exceed_block_size(spark):
    docs = documents(spark, [(1, "a b c"), *[(2, "a b c d")] * 1000])
    assert Blocks.of(docs, block_bytes=2000).rows.count() == 2
    result = remove_repeated_passages(docs, 3, block_bytes=2000).select(
        "doc_id", "text"
    )
    assert to_multiset(result) == {(1, "a b c"): 1, (2, "d"): 1000}


def test_preserves_whitespace_and_shuffles_text_once(spark):
    docs = documents(spark, [(2, " x\ty\na  b\nc z\n a b c"), (1, "a b c")])
    result = remove_repeated_passages(docs, 3)
    assert sorted(result.collect()) == [
        (1, "a b c", 3, 0, []),
        (2, " x\ty\nz\n ", 9, 6, [(2, 5), (6, 9)]),
    ]
    assert get_physical_plan(result).count("ReusedExchange") == 2


@pytest.mark.parametrize("width, may_overestimate", [(64, True), (1 << 20, False)])
def test_merged_sketch_never_underestimates(spark, width, may_overestimate):
    rng = random.Random(3)
    texts = [random_words(rng, 20) + ["hot"] * 3 for _ in range(100)]
    counts = Counter(word for words in texts for word in words)
    blocks = Blocks.of(
        documents(spark, enumerate(map(" ".join, texts))), block_bytes=2000
    )
    n_shards = blocks.n_shards
    assert n_shards > 1

    def lookup_block_levels(block, estimates):
        hashes = WordSpans.of(block["text"]).hashes()
        levels = hashes.holding(
            count_min.lookup_levels(hashes.values, estimates, n_shards)
        )
        return pa.table({"doc_id": block["doc_id"], "levels": levels.to_binary()})

    estimates = count_min.build_merged_estimates(
        blocks, lambda block: WordSpans.of(block["text"]).hashes().values, width
    )
    rows = blocks.apply_with(
        estimates, lookup_block_levels, "doc_id bigint, levels binary"
    ).collect()
    levels = {
        pair
        for doc_id, doc_levels in rows
        for pair in zip(texts[doc_id], doc_levels, strict=True)
    }
    assert len(levels) == len(counts)
    errors = [level - (counts[word] - 1).bit_length() for word, level in levels]
    assert min(errors) >= 0
    assert (max(errors) > 0) == may_overestimate
