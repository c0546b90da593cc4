"""Jobs that run each text operator on a data directory and report per-document results.

The directory contains ``documents.parquet``; two jobs need ``labels.parquet`` or
``conversations.parquet``. Jobs that tokenize accept a tokenizer directory, which defaults to the
``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from offertrail.llm import (
    chat,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    packing,
    pii,
    quality,
    substring_dedup,
    token_counts,
)
from offertrail.sources.inputs import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"

TOKEN_LIMIT = 512


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's placement."""
    return build_packing_manifest(read_table(spark, data_dir), tokenizer_dir)


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``docs_df``, replacing each chunk's token IDs with a checksum."""
    chunks_df = packing.tokenize_and_split(
        docs_df, _tokenizer(tokenizer_dir, PACKING_TOKENIZER)
    )
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs_df = read_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_language_model(docs_df.where(~is_held_out))
    return language_id.with_language(docs_df, model).select(
        "doc_id",
        coalesce(is_held_out, lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(read_table(spark, data_dir))


def document_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = TOKEN_LIMIT,
) -> DataFrame:
    """Count bytes and tokens per document, flagging those with more than ``limit`` tokens."""
    tokenizer_path = _tokenizer(tokenizer_dir, COUNTING_TOKENIZER)
    counts_df = token_counts.with_token_counts(
        read_table(spark, data_dir), tokenizer_path
    )
    over_limit = (col("n_tokens") > limit).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and span offsets per document, without including the PII values."""

    def format_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    entity_spans = F.filter("spans", lambda span: span.kind != pii.TERM_KIND)
    return pii.sanitise(read_table(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in pii.DETECTORS],
        sha2(format_spans(entity_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, data_dir))


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    deduped_df = substring_dedup.remove_repeated_passages(read_table(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    # Compute the digest first so that the join with the deduplication results can omit the text.
    digest = sha2(coalesce(col("text").cast("string"), lit("")), 256).alias(
        "text_sha256"
    )
    docs_df = read_table(spark, data_dir).select("doc_id", "text", digest)
    marked_df = exact_dedup.mark_exact_duplicates(docs_df)
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the labels table and report per-document metrics and decisions."""
    docs_df = read_table(spark, data_dir)
    model = quality.train_quality_model(docs_df, read_table(spark, data_dir, "labels"))
    scored_df = quality.with_quality(docs_df, model)
    return scored_df.select(
        "doc_id", *quality.METRIC_COLUMNS, "base_failed", "kept", "score"
    )


def rotated_dialogues(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render every conversation from each speaker's perspective, as text and masked tokens."""
    rendered_df = chat.render_speaker_perspectives(
        read_table(spark, data_dir, "conversations")
    )
    return chat.with_token_masks(
        rendered_df, _tokenizer(tokenizer_dir, COUNTING_TOKENIZER)
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _tokenizer(tokenizer_dir: str | None, filename: str) -> str:
    return f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
