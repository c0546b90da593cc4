"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Its result
is materialized as Parquet on shared storage before the next stage starts, so losing an executor
recomputes at most part of one stage. All stages except the last preserve the input columns.

The first stage drops documents with no text or no letters, and drops the whole corpus if no
document has a ``lang``. The second stage deduplicates repeated rows. Empty input yields no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offertrail.llm import exact_dedup, jaccard_join, jobs, language_id, mixing
from offertrail.storage import materialize


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the corpus and keep confidently identified documents."""
    return language_id.drop_unidentified(docs, language_id.train_language_model(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, keeping the one with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample one shuffled epoch. A document sampled more than once appears as duplicate rows."""
    return mixing.mix_sources(docs, with_details=False)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each sampled document a position in a sequence."""
    return jobs.build_packing_manifest(docs)


PIPELINE_STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packing manifest."""
    docs = jobs.read_table(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
