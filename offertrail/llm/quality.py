"""Quality filtering with two heuristic rules and a calibrated classifier.

The classifier is a logistic regression on hashed word and character n-grams, fitted by :mod:`ftrl`
on a bounded sample of labelled documents and calibrated by Platt scaling. Case and punctuation are
preserved because they help identify navigation menus, all-caps text and symbol-heavy noise.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from offertrail.llm import ftrl
from offertrail.llm.calibration import fit_sigmoid, sigmoid
from offertrail.llm.columns import text_or_empty, with_struct_fields
from offertrail.llm.features import (
    SparseRows,
    count_character_ngrams,
    count_word_ngrams,
)
from offertrail.llm.ragged import find_runs
from offertrail.llm.words import (
    WordSpans,
    window_coverage_mask,
    is_space,
    mix64,
    iter_slices,
    is_code_point_start,
    window_hashes,
    window_starts,
)
from offertrail.llm.workers import prepare_workers

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (1, 2, 3)

# Word and character n-grams are each hashed into 2 ** FEATURE_BITS features.
FEATURE_BITS = 18

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

_N_FEATURES = 2 << FEATURE_BITS


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeat_percent: int = 20
    min_score: float = 0.5


@dataclass(frozen=True)
class QualityModel:
    """Linear model with ``features @ weights + intercept`` as calibrated log-odds of good quality."""

    weights: np.ndarray
    intercept: float


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: ftrl.TrainingConfig = ftrl.TrainingConfig(l1=0.1),
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    Other label values and labels with no matching document are ignored. Duplicate labels count
    once, and conflicting labels both count. Documents are deduplicated by id. If either class is
    missing, the model returns a constant score, which is 0.5 when there are no labels at all.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    valid_labels = labels.where("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.selectExpr("doc_id", "string(int(quality)) AS label")
    sample = ftrl.draw_stratified_sample(valid_labels, "doc_id", _N_FEATURES, config)
    class_sizes = dict(zip(sample.classes, sample.class_sizes))
    n_neg = class_sizes.get("0", 0)
    n_pos = class_sizes.get("1", 0)
    if not n_neg or not n_pos:
        return QualityModel(
            np.zeros(_N_FEATURES, np.float32), np.log((n_pos + 1) / (n_neg + 1))
        )

    # The sample is safe to broadcast: it has at most max_examples narrow rows.
    grouped = texts.join(broadcast(sample.rows), "doc_id").groupBy(sample.rows.columns)
    examples = replace(sample, rows=grouped.agg(F.max("text").alias("text")))
    fit = ftrl.fit(
        examples,
        lambda batch: _extract_features(batch, WordSpans.of(batch)),
        _N_FEATURES,
        config,
    )
    slope, intercept = fit_sigmoid(
        fit.calibration_logits[:, 1] - fit.calibration_logits[:, 0],
        fit.calibration_classes == 1,
        n_pos / (n_pos + n_neg),
    )
    return QualityModel(slope * (fit.weights[1] - fit.weights[0]), intercept)


def with_quality(
    docs: DataFrame,
    model: QualityModel,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add full-text quality metrics and filter flags, overwriting columns of the same names.

    - ``n_words`` and ``word_chars``: number of words, and of code points in those words.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a 5-gram that repeats within the text.
    - ``score``: the probability of good quality.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: ``base_failed`` is false and the score meets the threshold.

    Null text is treated as empty and therefore fails. Rows are scored independently, and empty
    input returns no rows.
    """
    prepare_workers(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf(
        ", ".join([*(f"{name} bigint" for name in METRIC_COLUMNS), "score double"])
    )
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, ftrl.SLICE_BYTES)
        return pa.concat_arrays(
            [_compute_quality_metrics(chunk, broadcast_model.value) for chunk in chunks]
        )

    n_words = col("n_words")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    passes_filter = ~base_failed & (col("score") >= thresholds.min_score)
    scored_docs = with_struct_fields(docs, score_texts(text_or_empty()))
    return scored_docs.withColumns({"base_failed": base_failed, "kept": passes_filter})


def _extract_features(texts: pa.Array, words: WordSpans) -> SparseRows:
    word_features = count_word_ngrams(words, WORD_ORDERS, FEATURE_BITS).weighted()
    char_features = count_character_ngrams(
        texts, CHARACTER_ORDERS, FEATURE_BITS
    ).weighted()
    return word_features.beside(char_features, 1 << FEATURE_BITS)


def _compute_quality_metrics(texts: pa.Array, model: QualityModel) -> pa.StructArray:
    words = WordSpans.of(texts)
    text_bytes = words.text
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    margins = _extract_features(texts, words).dot(model.weights[np.newaxis])[:, 0]
    columns = [
        words.starts.lengths,
        text_bytes.totals(
            is_code_point_start(text_bytes.values) & ~is_space(text_bytes.values)
        ),
        text_bytes.totals(is_symbol[text_bytes.values]),
        _count_duplicate_lines(texts),
        _count_repeated_words(words),
        sigmoid(margins + model.intercept),
    ]
    return pa.StructArray.from_arrays(columns, [*METRIC_COLUMNS, "score"])


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    row_ids = (
        lines_per_text.value_parent_indices()
        .filter(has_word)
        .to_numpy()
        .astype(np.int64)
    )
    line_ids = lines.filter(has_word).dictionary_encode().indices.to_numpy()
    distinct_keys, _ = find_runs(np.sort(row_ids << 32 | line_ids))
    n_lines, n_distinct = (
        np.bincount(ids, minlength=len(texts)) for ids in (row_ids, distinct_keys >> 32)
    )
    return n_lines - n_distinct


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    windows = window_hashes(words.hashes(), REPEAT_WINDOW)
    keys = windows.values ^ windows.spread(
        mix64(np.arange(len(windows), dtype=np.uint64))
    )
    group_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    is_repeated = np.bincount(group_ids)[group_ids] > 1
    starts = window_starts(words.starts, REPEAT_WINDOW).values[is_repeated]
    return words.starts.totals(
        window_coverage_mask(starts, REPEAT_WINDOW, len(words.ends))
    )
