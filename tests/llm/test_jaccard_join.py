"""Tests for the Jaccard join against the reference SQL and a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from offertrail.llm import jaccard_join, jobs
from offertrail.llm.components import find_min_reachable_nodes
from offertrail.llm.jaccard_join import JoinSettings
from offertrail.llm.ragged import RaggedArray
from offertrail.llm.signature_tree import DualTraversal, build_tree, build_leaves
from tests.llm.support import (
    run_reference_sql,
    documents,
    make_long_text,
    make_edge_case_rows,
    random_words,
    write_documents,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def drifting_texts():
    """Generate clusters of texts by editing earlier ones, so that near-duplicates form chains."""
    rng = random.Random(1)
    header = random_words(rng, 25)
    texts = []
    for size in (3, 30, 60, 90):
        cluster = [header + random_words(rng, size)]
        for _ in range(40):
            words = list(rng.choice(cluster))
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(3)] = random_words(
                rng, rng.randrange(3)
            )
            cluster.append(words)
        texts += cluster
    rng.shuffle(texts)
    return texts


def build_tree_from_sets(sets):
    tokens = RaggedArray.from_lists(
        pa.array([sorted(token_set) for token_set in sets], pa.list_(pa.int64()))
    )
    return build_tree(build_leaves(tokens, [len(token_set) for token_set in sets]))


def test_sample_matches_reference_sql(spark, sample_dir):
    result = jobs.near_duplicate_components(spark, sample_dir)
    assert to_multiset(result) == to_multiset(
        run_reference_sql("near_duplicate_components", sample_dir)
    )


def test_handles_edge_cases_and_pairs_at_similarity_threshold(spark, tmp_path):
    at_threshold = random_words(random.Random(2), 14)
    below_threshold = random_words(random.Random(3), 104)
    long_text = make_long_text(50_000)
    texts = [
        *map(
            " ".join,
            [at_threshold, at_threshold[:12], below_threshold, below_threshold[:83]],
        ),
        long_text,
        long_text[9000:].upper(),
    ]
    data_dir = write_documents(tmp_path, [*enumerate(texts), *make_edge_case_rows()])
    result = jobs.near_duplicate_components(spark, data_dir).collect()
    assert to_multiset(result) == to_multiset(
        run_reference_sql("near_duplicate_components", data_dir)
    )
    components = {row.doc_id: row.component_id for row in result}
    assert [components[doc_id] for doc_id in range(6)] == [0, 0, 2, 3, 4, 4]


def test_splitting_buckets_into_many_tiles_preserves_components(
    spark, tmp_path, drifting_texts
):
    rows = list(enumerate(map(" ".join, drifting_texts)))
    expected = run_reference_sql(
        "near_duplicate_components", write_documents(tmp_path, rows)
    )
    result = jaccard_join.find_near_duplicate_groups(
        documents(spark, rows), JoinSettings(tile_sets=2)
    )
    assert to_multiset(result) == to_multiset(expected)


def test_similar_pairs_match_brute_force(spark, drifting_texts):
    first_id_by_shingles, expected_duplicates = {}, []
    for doc_id, words in enumerate(drifting_texts):
        first_id = first_id_by_shingles.setdefault(
            frozenset(zip(words, words[1:], words[2:])), doc_id
        )
        expected_duplicates += [(first_id, doc_id)] * (first_id != doc_id)
    expected_pairs = [
        (
            first_id_by_shingles[left],
            first_id_by_shingles[right],
            len(left & right),
            len(left | right),
        )
        for left, right in combinations(first_id_by_shingles, 2)
        if 10 * len(left & right) >= 7 * len(left | right)
    ]
    docs = documents(spark, enumerate(map(" ".join, drifting_texts)))
    pairs, duplicates = jaccard_join.find_similar_pairs(
        docs, JoinSettings(3, 0.7, tile_sets=16)
    )
    assert to_multiset(pairs) == to_multiset(expected_pairs)
    assert expected_duplicates and to_multiset(duplicates) == to_multiset(
        expected_duplicates
    )


def test_drop_near_duplicates_keeps_smallest_id_and_preserves_columns(spark):
    docs = documents(spark, [(5, "A b"), (3, "a B"), (4, ""), (6, ""), (None, "a b")])
    docs = docs.select(*[f"`{name}`" for name in reversed(docs.columns)])
    deduped = jaccard_join.drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_multiset(deduped) == to_multiset(docs.where("NOT doc_id <=> 5"))


@given(
    st.lists(st.frozensets(st.integers(0, 11), min_size=1), min_size=1, max_size=25),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_traversal_matches_brute_force(sets, threshold):
    tree = build_tree_from_sets(sets)
    links = DualTraversal(threshold).links(tree, tree)
    assert sorted((*sorted(pair), overlap) for *pair, overlap in links) == [
        (left_id, right_id, len(left & right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if len(left & right) >= threshold * len(left | right)
    ]


@pytest.mark.parametrize("n_shared, n_links", [(50, 1023), (5, 0)])
def test_traversal_is_linear_for_similar_and_dissimilar_sets(
    monkeypatch, n_shared, n_links
):
    sets = [
        {*range(n_shared), -2 * set_id - 1, -2 * set_id - 2} for set_id in range(1024)
    ]
    traversal = DualTraversal(Fraction(4, 5), range(1024))
    visits = []
    original_links = traversal.links
    monkeypatch.setattr(
        traversal, "links", lambda *pair: visits.append(pair) or original_links(*pair)
    )
    tree = build_tree_from_sets(sets)
    assert len(list(traversal.links(tree, tree))) == n_links
    assert len(visits) < 10 * len(sets)


def test_connected_components_of_long_path_and_large_star_graphs(spark):
    path = np.random.default_rng(4).permutation(64).tolist()
    edges = [
        *pairwise(path),
        *[(5000, leaf) for leaf in range(1000, 2000)],
        (7000, 7000),
    ]
    edges_df = spark.createDataFrame(
        pa.table(list(np.array(edges).T), ["left_id", "right_id"])
    )
    expected = dict.fromkeys(range(1, 64), 0) | dict.fromkeys(
        [*range(1001, 2000), 5000], 1000
    )
    assert to_multiset(find_min_reachable_nodes(edges_df)) == to_multiset(
        expected.items()
    )
