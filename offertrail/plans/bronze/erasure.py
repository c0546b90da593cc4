"""Erase users from every load of a bronze archive, so that reprocessing cannot restore them.

Retained rows are staged under ``_erasure`` before the tables are overwritten. A status marker
written between the two steps lets an interrupted erasure resume without data loss. Staged data is
cleared at the end, so that it cannot survive a later erasure.

``_audit/erasure`` stores counts for every load, without user IDs. Archive readers use it to find
loads that were emptied, since those must still supersede earlier loads of the same file.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, some

from offertrail import storage
from offertrail.functions.dates import date_literal, strict_date
from offertrail.operators.frames import union_all
from offertrail.operators.joins import LookupTable, materialize_lookup
from offertrail.operators.loads import LOAD_KEYS, union_loads
from offertrail.schemas import ERASURE_AUDIT_SCHEMA, LOAD_TABLES
from offertrail.session import run_concurrently
from offertrail.sources.files import read_parquet, write_parquet
from offertrail.sources.inputs import (
    erasure_audit_path,
    read_inputs,
    read_loads,
    table_path,
)

# Default cutoff: a user with no rows on or after this date is dormant.
DEFAULT_ACTIVE_SINCE = date(2020, 11, 9)

_STAGED = "staged"
_REPLACED = "replaced"
_FINISHED = "finished"


def erase_dormant_users(
    spark: SparkSession, archive_dir: str, *, active_since: date = DEFAULT_ACTIVE_SINCE
) -> DataFrame:
    """Run :func:`erase_users` for users with no row dated ``active_since`` or later in any load."""
    resume_erasure(spark, archive_dir)
    is_recent = coalesce(
        strict_date(col("day")) >= date_literal(active_since), lit(False)
    )
    users_df = (
        read_loads(spark, archive_dir)
        .groupBy("user_id")
        .agg(some(is_recent).alias("active"))
    )
    return erase_users(spark, archive_dir, users_df.where("NOT active"))


def erase_users(
    spark: SparkSession, archive_dir: str, users_df: DataFrame
) -> DataFrame:
    """Delete all rows for the ``user_id`` values in ``users_df`` from the archive, in place.

    Returns the stored audit table: each load's cumulative ``erased_rows`` and ``erased_users``
    across all erasures, and its ``kept_rows``. If no rows match, nothing is rewritten.
    Downstream layers and streams are not updated and must be rebuilt.
    """
    users_to_erase = materialize_lookup(users_df.select("user_id").dropna().distinct())
    resume_erasure(spark, archive_dir)
    audit_path = erasure_audit_path(archive_dir)
    audit_df, metrics = storage.materialize_with_metrics(
        _build_erasure_audit(spark, archive_dir, users_to_erase),
        rows=F.sum("newly_erased"),
    )
    audit_df = audit_df.drop("newly_erased")

    def stage_table(name: str) -> None:
        table_df = spark.read.parquet(table_path(archive_dir, name), mergeSchema=True)
        retained_df = users_to_erase.join(table_df, ["user_id"], "anti").to(
            table_df.schema
        )
        write_parquet(retained_df, _staged_path(archive_dir, name))

    if metrics["rows"]:
        run_concurrently(
            spark, [partial(stage_table, name) for name in LOAD_TABLES.values()]
        )
        write_parquet(audit_df, _staged_path(archive_dir, "account"))
        storage.write_marker(spark, _staged_path(archive_dir, "status"), _STAGED)
        resume_erasure(spark, archive_dir)
    elif not storage.has_content(spark, f"{audit_path}/part-*"):
        write_parquet(audit_df, audit_path)
    return read_parquet(spark, audit_path, ERASURE_AUDIT_SCHEMA)


def resume_erasure(spark: SparkSession, archive_dir: str) -> None:
    """Complete any pending erasure whose rows have already been staged."""
    status_path = _staged_path(archive_dir, "status")
    target_paths = {
        name: table_path(archive_dir, name) for name in LOAD_TABLES.values()
    }
    target_paths["account"] = erasure_audit_path(archive_dir)

    def overwrite_table(name: str) -> None:
        write_parquet(
            spark.read.parquet(_staged_path(archive_dir, name)), target_paths[name]
        )

    def clear_staging(name: str) -> None:
        write_parquet(spark.range(0), _staged_path(archive_dir, name))

    for status, step, next_status in (
        (_STAGED, overwrite_table, _REPLACED),
        (_REPLACED, clear_staging, _FINISHED),
    ):
        if storage.read_marker(spark, status_path) == status:
            run_concurrently(spark, [partial(step, name) for name in target_paths])
            storage.write_marker(spark, status_path, next_status)


def _build_erasure_audit(
    spark: SparkSession, archive_dir: str, users_to_erase: LookupTable
) -> DataFrame:
    """Build the post-erasure audit table, with this erasure's row counts in ``newly_erased``."""
    tables = read_inputs(spark, archive_dir, *LOAD_TABLES.values())
    loads_df = union_loads({log: tables[name] for log, name in LOAD_TABLES.items()})
    erasure_flags = users_to_erase._replace(
        rows=users_to_erase.rows.withColumn("is_erased", lit(True))
    )
    # Pre-aggregate to one row per user and load, so that very active users do not skew the join.
    current_df = erasure_flags.join(
        loads_df.groupBy(*LOAD_KEYS, "user_id").count(), ["user_id"], "left"
    ).selectExpr(
        *LOAD_KEYS,
        "IF(is_erased, count, 0) AS erased_rows",
        "IF(is_erased, 1, 0) AS erased_users",
        "IF(is_erased, 0, count) AS kept_rows",
        "IF(is_erased, count, 0) AS newly_erased",
    )
    previous_df = read_parquet(
        spark, erasure_audit_path(archive_dir), ERASURE_AUDIT_SCHEMA
    )
    combined_df = union_all([current_df, previous_df.withColumn("kept_rows", lit(0))])
    return combined_df.groupBy(*LOAD_KEYS).agg(
        *[F.sum(name).alias(name) for name in current_df.columns[len(LOAD_KEYS) :]]
    )


def _staged_path(archive_dir: str, name: str) -> str:
    return f"{archive_dir}/_erasure/{name}"
