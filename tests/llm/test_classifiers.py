"""Tests for language ID and quality rules: held-out accuracy, exact metrics and calibration."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32, when

from offertrail.llm import calibration, features, ftrl, jobs, language_id, quality
from tests.llm.support import (
    documents,
    make_long_text,
    make_edge_case_rows,
    read_table_rows,
    split_words,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def language_model(spark, sample_dir):
    return language_id.train_language_model(jobs.read_table(spark, sample_dir))


def reference_metrics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeat_starts = [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(5)})
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 10 or 100 * n_repeated > 20 * len(words),
    )


def labels(spark, rows):
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def test_predicts_held_out_languages_despite_corrupted_labels(
    spark, sample_dir, tmp_path
):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    corrupted_label = when(is_held_out, "xx").otherwise(col("lang"))
    docs = jobs.read_table(spark, sample_dir).withColumn("lang", corrupted_label)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    true_labels = {row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir)}

    result = jobs.document_languages(spark, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in result) == sorted(true_labels)
    held_out = [row for row in result if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert 0.2 < len(held_out) / len(result) < 0.3
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_assigns_language_only_to_texts_containing_letters(spark, language_model):
    docs = documents(spark, [(1, make_long_text()), *make_edge_case_rows()])
    result = language_id.with_language(docs, language_model).collect()
    assert len(result) == docs.count()
    for row in result:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in language_model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    identified_docs = language_id.drop_unidentified(docs, language_model, min_score=0)
    assert identified_docs.columns == docs.columns
    assert identified_docs.count() == sum(row.lang_pred != "und" for row in result)


def test_prediction_uses_full_text_and_weights_are_sparse(sample_dir, language_model):
    text_by_language = {"de": "", "fr": ""}
    for row in read_table_rows(sample_dir):
        if row["lang"] in text_by_language:
            text_by_language[row["lang"]] += row["text"]
    mixed_text = text_by_language["fr"][:10_000] + text_by_language["de"][:150_000]
    assert (
        language_model.predict(pa.array([mixed_text]))[0]["lang_pred"].as_py() == "de"
    )
    seen_features = language_model.idf < language_model.idf.max()
    assert np.mean(language_model.weights[:, seen_features] == 0) > 0.3


def test_tiny_and_unlabelled_corpora_give_usable_models(spark):
    rows = [(1, "aaa aa", "a")] * 2 + [(2, "bb b", "b"), (3, None, "c"), (4, "x", None)]
    tiny_model = language_id.train_language_model(documents(spark, rows))
    assert tiny_model.predict(pa.array(["a", "bbb"])).field(
        "lang_pred"
    ).to_pylist() == ["a", "b"]
    empty_model = language_id.train_language_model(documents(spark, rows[3:]))
    assert empty_model.predict(pa.array(["a"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_sample_is_bounded_deduplicated_and_keeps_rare_classes(spark):
    rows = [(n, f"text {n}", "common") for n in range(2000)] + [
        (0, "copy", "common")
    ] * 1000
    labelled = documents(spark, [*rows, (0, "only", "rare")]).selectExpr(
        "text", "lang AS label"
    )
    sample = ftrl.draw_stratified_sample(
        labelled, "text", 16, ftrl.TrainingConfig(max_examples=100)
    )
    sampled_rows = sample.rows.collect()
    assert 20 < len(sampled_rows) == len({row.text for row in sampled_rows}) <= 100
    assert ("only", sample.classes.index("rare"), False) in sampled_rows


@pytest.mark.parametrize("n_texts", [40, 1000])
def test_duplicates_do_not_reduce_sample_size(spark, n_texts):
    text_expr = f"concat('text ', least(id, {n_texts - 1})) AS text"
    labelled = spark.range(100_000).selectExpr(text_expr, "'a' AS label")
    sample = ftrl.draw_stratified_sample(
        labelled, "text", 16, ftrl.TrainingConfig(max_examples=100)
    )
    assert sample.rows.count() == sample.max_rows == min(n_texts, 100)
    assert list(sample.class_sizes) == [100_000]


def test_ngrams_do_not_cross_text_boundaries():
    texts = ["abab", "", "é", "乗🎁乗🎁乗"]
    counts = features.count_character_ngrams(pa.array(texts), (1, 3), 20)
    for row_index, text in enumerate(texts):
        expected = Counter(
            text[i : i + n] for n in (1, 3) for i in range(len(text) - n + 1)
        )
        assert sorted(counts.columns.holding(counts.values)[row_index]) == sorted(
            expected.values()
        )


@pytest.mark.parametrize("length", [8, 9, 10, 100])
def test_chunked_ngram_counts_match_unchunked_counts(monkeypatch, length):
    texts = pa.array([make_long_text(100)[:length]])
    unchunked = features.count_character_ngrams(texts, (1, 2, 3), 12)
    monkeypatch.setattr(features, "STRIDE", 7)
    chunked = features.count_character_ngrams(texts, (1, 2, 3), 12)
    assert chunked.columns.values.tolist() == unchunked.columns.values.tolist()
    assert chunked.values.tolist() == unchunked.values.tolist()


def test_calibration_recovers_the_true_scale():
    rng = np.random.default_rng(1)
    logits = rng.normal(0, 2, (20_000, 3))
    classes = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert calibration.fit_temperature(3 * logits, classes) == pytest.approx(
        3, rel=0.05
    )

    margins = rng.normal(0, 2, 50_000)
    is_positive = rng.random(len(margins)) < calibration.sigmoid(0.5 * margins + 2)
    balanced_mask = ~is_positive | (rng.random(len(margins)) < 0.2)
    coefficients = calibration.fit_sigmoid(
        margins[balanced_mask], is_positive[balanced_mask], is_positive.mean()
    )
    assert coefficients == pytest.approx((0.5, 2), abs=0.1)


def test_quality_model_generalizes_to_held_out_labels(spark, sample_dir):
    docs, labels_df = (
        jobs.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = quality.train_quality_model(docs, labels_df.where("doc_id % 3 != 0"))
    held_out = quality.with_quality(docs, model).join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    )
    scores, true_labels = np.array(held_out.select("score", "quality").collect()).T
    assert np.mean(scores[true_labels == 1] >= 0.5) >= 0.98
    assert np.mean((scores >= 0.5) == true_labels) >= 0.94
    assert np.mean((scores - true_labels) ** 2) < 0.6 * np.var(true_labels)


def test_quality_metrics_match_reference_on_sample_data(spark, sample_dir):
    result = jobs.quality_verdicts(spark, sample_dir).collect()
    expected = [
        (row["doc_id"], *reference_metrics(row["text"]))
        for row in read_table_rows(sample_dir)
    ]
    assert to_multiset(row[:7] for row in result) == to_multiset(expected)
    assert all(row.kept == (not row.base_failed and row.score >= 0.5) for row in result)
    assert any(not row.kept and not row.base_failed for row in result)


def test_quality_metrics_match_reference_on_edge_case_rows_and_labels(spark):
    rng = random.Random(2)
    rows = [
        (n, "".join(rng.choices(["a ", "b\n", "\n", "<é> "], k=n))) for n in range(80)
    ]
    rows += [(99, make_long_text()), *make_edge_case_rows()]
    label_rows = [
        (50, 1),
        (50, 1),
        (50, 0),
        (10_000, 0),
        (60, None),
        (None, 1),
        (-1, 0),
        (70, 7),
    ]
    docs = documents(spark, rows)
    scored_docs = quality.with_quality(
        docs, quality.train_quality_model(docs, labels(spark, label_rows))
    )
    result = scored_docs.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "score"
    ).collect()
    assert to_multiset(row[:-1] for row in result) == to_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_quality_filter_falls_back_to_rules_without_labels(spark):
    docs = documents(spark, [(1, "a b c d e f g h i j"), (2, "a b c d e f g h i")])
    model = quality.train_quality_model(docs, labels(spark, []))
    result = quality.with_quality(docs, model).select("doc_id", "score", "kept")
    assert sorted(result.collect()) == [(1, 0.5, True), (2, 0.5, False)]
