"""Exact deduplication using composable polynomial fingerprints and byte-level verification.

The fingerprint of bytes ``b[0..n)`` is ``sum(b[i] * BASE**i) mod HASH_MODULUS``, for two bases.
A chunk at byte offset ``k`` contributes its own hash multiplied by ``BASE**k`` to that sum, so the
chunks of a large document can be hashed by different tasks and summed in any order.

Fingerprints only identify candidates. Rows that share one are compared chunk by chunk using
map-side partial aggregation, so no task holds an entire duplicate group and hash collisions do not
affect the result.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    substring,
    transform,
)

from offertrail.llm.columns import evaluate_once, salted_join, unique_column_name
from offertrail.llm.ragged import RaggedArray
from offertrail.llm.workers import prepare_workers
from offertrail.operators.joins import lookup_join
from offertrail.storage import materialize, materialize_with_metrics

# The Mersenne prime 2^31 - 1, and two of its primitive roots.
HASH_MODULUS = 2_147_483_647
HASH_BASES = (742_938_285, 950_706_376)

CHUNK_BYTES = 64 << 10

# Above this size, the sum of a chunk's terms could overflow 64 bits.
_MAX_CHUNK_BYTES = 1 << 24


def mark_exact_duplicates(
    docs_df: DataFrame,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    bases: Sequence[int] = HASH_BASES,
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept``, overwriting any columns with those names.

    Texts are compared byte for byte, with null treated as empty. Exactly one row is kept per
    distinct text, even among fully identical rows: one with the largest ``doc_id`` (nulls sort
    lowest). Empty input returns no rows. ``chunk_bytes`` and ``bases`` do not affect the result.
    """
    marked_df, temp_names = _with_dedup_columns(docs_df, chunk_bytes, bases)
    marked_df = marked_df.withColumns(
        {name: col(temp_name) for name, temp_name in temp_names.items()}
    )
    return marked_df.drop(*temp_names.values())


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, preserving the input schema."""
    marked_df, temp_names = _with_dedup_columns(docs_df, CHUNK_BYTES, HASH_BASES)
    return marked_df.where(temp_names["kept"]).drop(*temp_names.values())


def fingerprints(
    texts_df: DataFrame,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    bases: Sequence[int] = HASH_BASES,
) -> DataFrame:
    """Replace ``text`` with a ``fingerprint``: its byte length followed by one hash per base.

    The remaining columns must form a unique key. Only multi-chunk texts are shuffled.
    """
    if not 0 < chunk_bytes <= _MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must be between 1 and {_MAX_CHUNK_BYTES}")
    prepare_workers(texts_df.sparkSession)
    keys = [name for name in texts_df.columns if name != "text"]

    @arrow_udf("array<bigint>")
    def hash_chunks(chunks: pa.Array, byte_offsets: pa.Array) -> pa.Array:
        return _shifted_hashes(
            RaggedArray.from_binary(chunks), byte_offsets.to_pylist(), bases
        )

    hashes = hash_chunks("chunk", col("chunk_no").cast("long") * chunk_bytes)
    terms = array_prepend(hashes, length("chunk").cast("long"))
    is_multi_chunk = length(_text_as_binary()) > chunk_bytes
    single_chunk_df = _split_into_chunks(
        texts_df.where(~is_multi_chunk), chunk_bytes
    ).select(*keys, terms.alias("fingerprint"))
    multi_chunk_df = _split_into_chunks(
        texts_df.where(is_multi_chunk), chunk_bytes
    ).repartition(*keys, "chunk_no")
    sums = [F.sum(col("terms")[i]) for i in range(len(bases) + 1)]
    fingerprint = array(sums[0], *[total % HASH_MODULUS for total in sums[1:]]).alias(
        "fingerprint"
    )
    return single_chunk_df.unionByName(
        multi_chunk_df.select(*keys, terms.alias("terms"))
        .groupBy(keys)
        .agg(fingerprint)
    )


def _with_dedup_columns(
    docs_df: DataFrame, chunk_bytes: int, bases: Sequence[int]
) -> tuple[DataFrame, dict[str, str]]:
    """Return the rows with deduplication columns, and a map of output to temporary column names."""
    row_id_col = unique_column_name(docs_df, "row_no")
    temp_names = {
        name: unique_column_name(docs_df, f"own_{name}")
        for name in ("keep_id", "group_size", "kept")
    }
    indexed_df = _with_unique_row_id(docs_df, row_id_col)
    texts_df = indexed_df.select(col(row_id_col).alias("row_no"), "doc_id", "text")

    fingerprints_df = materialize(
        fingerprints(texts_df, chunk_bytes=chunk_bytes, bases=bases)
    )
    candidate_groups_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("row_no").alias("nominee"), count("*").alias("rows")
    )
    candidate_groups_df = candidate_groups_df.where("rows > 1").drop("rows")
    candidates_df = materialize(
        salted_join(
            fingerprints_df, candidate_groups_df, ["fingerprint"], "row_no"
        ).drop("fingerprint")
    )
    verified_df = _resolve_hash_collisions(candidates_df, texts_df, chunk_bytes)

    group_keys = ["nominee", "variants"]
    groups_df = verified_df.groupBy(*group_keys).agg(
        F.max(struct("doc_id", "row_no")).alias("keeper"),
        count("*").alias("group_size"),
    )
    results_df = salted_join(verified_df, groups_df, group_keys, "row_no").selectExpr(
        "row_no", "keeper.doc_id", "group_size", "keeper.row_no = row_no"
    )
    marked_df = lookup_join(
        indexed_df,
        results_df.toDF(row_id_col, *temp_names.values()),
        [row_id_col],
        "left",
    ).drop(row_id_col)
    singleton_defaults = zip(temp_names.values(), (col("doc_id"), lit(1), lit(True)))
    return (
        marked_df.withColumns(
            {name: coalesce(name, default) for name, default in singleton_defaults}
        ),
        temp_names,
    )


def _with_unique_row_id(docs_df: DataFrame, row_id_col: str) -> DataFrame:
    """Add a unique row ID, reusing ``doc_id`` unless it contains duplicates or nulls."""
    id_counts_df = docs_df.groupBy("doc_id").count()
    if id_counts_df.where("count > 1 OR doc_id IS NULL").isEmpty():
        return docs_df.withColumn(row_id_col, col("doc_id").cast("long"))
    # Materialize so that the generated IDs stay stable when a task is rerun.
    return materialize(docs_df.withColumn(row_id_col, monotonically_increasing_id()))


def _shifted_hashes(
    chunks: RaggedArray, byte_offsets: list[int], bases: Sequence[int]
) -> pa.Array:
    """Compute each chunk's contribution to the hashes of its text, given its byte offset."""
    powers = np.ones((len(bases), 1), np.int64)
    while powers.shape[1] < chunks.lengths.max(initial=0):
        shift = np.array([[pow(base, powers.shape[1], HASH_MODULUS)] for base in bases])
        powers = np.hstack([powers, powers * shift % HASH_MODULUS])
    hashes = np.empty((len(chunks), len(bases)), np.int64)
    for row, offset in enumerate(byte_offsets):
        chunk = chunks[row]
        hashes[row] = powers[:, : len(chunk)] @ chunk % HASH_MODULUS
        if offset:
            hashes[row] = (
                hashes[row]
                * [pow(base, offset, HASH_MODULUS) for base in bases]
                % HASH_MODULUS
            )
    return RaggedArray(
        hashes.ravel(), np.arange(len(chunks) + 1) * len(bases)
    ).to_lists()


def _resolve_hash_collisions(
    candidates_df: DataFrame, texts_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Add a ``variants`` key that distinguishes different texts within a candidate group.

    The chunks at a position are all equal if their minimum and maximum are, which only needs a
    running aggregate. Where they differ, each distinct chunk is labelled with its lowest row ID.
    """
    candidate_texts_df = lookup_join(
        texts_df.drop("doc_id"), candidates_df.drop("doc_id"), ["row_no"]
    )
    chunks_df = _split_into_chunks(candidate_texts_df, chunk_bytes)
    chunk_keys = ["nominee", "chunk_no"]
    compared_df = chunks_df.groupBy(chunk_keys).agg(
        (F.min("chunk") != F.max("chunk")).alias("differs")
    )
    mismatches_df, metrics = materialize_with_metrics(
        compared_df.where("differs").select(chunk_keys), positions=count("*")
    )
    empty_array = array().cast("array<bigint>")
    if not metrics["positions"]:
        return candidates_df.withColumn("variants", empty_array)

    chunks_df = materialize(lookup_join(chunks_df, mismatches_df, chunk_keys, "semi"))
    variant_ids_df = chunks_df.groupBy(*chunk_keys, "chunk").agg(
        F.min("row_no").alias("variant")
    )
    sorted_variants = array_sort(collect_list(struct("chunk_no", "variant")))["variant"]
    variants_by_row = salted_join(
        chunks_df, variant_ids_df, [*chunk_keys, "chunk"], "row_no"
    ).groupBy("row_no")
    resolved_df = candidates_df.join(
        variants_by_row.agg(sorted_variants.alias("variants")), "row_no", "left"
    )
    return resolved_df.withColumn("variants", coalesce("variants", empty_array))


def _split_into_chunks(texts_df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode texts into ``chunk_no`` and binary ``chunk``. Empty text yields one empty chunk."""
    binary_df = texts_df.withColumn("text", evaluate_once(_text_as_binary()))
    starts = sequence(lit(1), greatest(length("text"), lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("text", start, chunk_bytes))
    return binary_df.select("*", posexplode(chunks).alias("chunk_no", "chunk")).drop(
        "text"
    )


def _text_as_binary() -> Column:
    return coalesce(col("text").cast("string"), lit("")).cast("binary")
