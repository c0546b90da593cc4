"""Language identification by logistic regression on TF-IDF weighted character n-grams.

Document frequencies are computed over all labelled documents. The weights are fitted by :mod:`ftrl`
on a bounded sample, and the softmax temperature is calibrated on a held-out split of that sample.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
)

from offertrail.llm import ftrl
from offertrail.llm.calibration import fit_temperature, softmax
from offertrail.llm.columns import text_or_empty, with_struct_fields
from offertrail.llm.features import SparseRows, count_character_ngrams
from offertrail.llm.words import iter_slices
from offertrail.llm.workers import prepare_workers

UNDETERMINED = "und"

NGRAM_ORDERS = (1, 2, 3)
FEATURE_BITS = 17

# Accept a document if its predicted language is at least as likely as all others combined.
MIN_SCORE = 0.5

_EXCERPT_CHARS = 40


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier with one ``weights`` row per language and one column per ``idf`` entry."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\pL")
        rows = np.flatnonzero(has_letter.to_numpy(zero_copy_only=False))
        if self.languages and len(rows):
            logits = _tf_idf(texts.take(rows), self.idf).dot(self.weights)
            probs = softmax(logits / self.temperature)
            label_ids[rows], scores[rows] = probs.argmax(axis=1), probs.max(axis=1)
        columns = [pa.array(labels[label_ids], pa.string()), scores]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    config: ftrl.TrainingConfig = ftrl.TrainingConfig(),
    feature_bits: int = FEATURE_BITS,
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, skipping rows with no label or no letters.

    The training sample is deduplicated by text. If no rows are usable, the model has no languages.
    """
    prepare_workers(docs.sparkSession)
    labelled = docs.select(text_or_empty(), col("lang").cast("string")).toDF(
        "text", "label"
    )
    labelled = labelled.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    n_features = 1 << feature_bits
    sample = ftrl.draw_stratified_sample(labelled, "text", n_features, config)
    if not sample.classes:
        return LanguageModel(
            [], np.ones(n_features, np.float32), np.zeros((0, n_features)), 1.0
        )

    frequencies = _document_frequencies(labelled, feature_bits)
    idf = (1 + np.log((1 + sample.class_sizes.sum()) / (1 + frequencies))).astype(
        np.float32
    )
    examples = replace(sample, rows=_with_excerpts(sample.rows))
    fit = ftrl.fit(examples, lambda texts: _tf_idf(texts, idf), n_features, config)
    temperature = fit_temperature(fit.calibration_logits, fit.calibration_classes)
    return LanguageModel(sample.classes, idf, fit.weights, temperature)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, predicted from each document's full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model
    has no languages. Ties go to the language that sorts first. Rows are scored independently, and
    empty input returns no rows.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose language is identified with a score of at least ``min_score``."""
    score = _predict_language(docs, model)["score"]
    return docs.where(score >= max(min_score, sys.float_info.min))


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    prepare_workers(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(model_bc.value.predict, iter_slices(texts, ftrl.SLICE_BYTES)))
        )

    return predict(text_or_empty())


def _count_ngrams(texts: pa.Array, feature_bits: int) -> SparseRows:
    """Count lowercased n-grams, padding with spaces to mark the first and last word boundaries."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    return count_character_ngrams(padded, NGRAM_ORDERS, feature_bits)


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    return _count_ngrams(texts, len(idf).bit_length() - 1).weighted(idf)


def _document_frequencies(docs: DataFrame, feature_bits: int) -> np.ndarray:
    """Count the documents containing each feature, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(1 << feature_bits, np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"], ftrl.SLICE_BYTES):
                np.add.at(
                    doc_counts, _count_ngrams(texts, feature_bits).columns.values, 1
                )
        feature_ids = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": feature_ids, "documents": doc_counts[feature_ids]}
        )

    partials = docs.select("text").mapInArrow(
        count_partition, "feature bigint, documents bigint"
    )
    totals = (
        partials.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    frequencies = np.zeros(1 << feature_bits)
    frequencies[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return frequencies


def _with_excerpts(examples: DataFrame) -> DataFrame:
    """Augment the training split with an excerpt of each text to improve short-text accuracy."""
    start = pmod(F.hash("text"), greatest(length("text") - _EXCERPT_CHARS, lit(1))) + 1
    excerpt = when(~col("for_calibration"), substring("text", start, _EXCERPT_CHARS))
    return examples.withColumn("text", explode(array("text", excerpt))).dropna(
        subset="text"
    )
