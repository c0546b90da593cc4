"""Streaming jobs that append to the bronze and silver layers."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp

from offertrail.operators.events import USER_OFFER_KEYS, filter_attributable_events
from offertrail.operators.frames import union_all
from offertrail.operators.landing import parse_screen_event_records
from offertrail.plans.bronze.layout import (
    LINEAGE_SCHEMA,
    select_log_columns,
    with_lineage,
)
from offertrail.plans.landing.validation import select_quarantine_rows
from offertrail.schemas import LANDING_LINES, PRINTS, SCHEMAS, TAPS
from offertrail.session import run_concurrently
from offertrail.sources.inputs import stream_input, stream_logs
from offertrail.sources.layers import audit_path
from offertrail.sources.tables import AppendTable
from offertrail.storage import new_temp_path
from offertrail.streaming.job import StreamJob, cached


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest prints and taps from landing lines into bronze, quarantining invalid lines."""
    lines = stream_input(spark, data_dir, LANDING_LINES)
    return bronze_ingest_job(
        lines, output_dir or new_temp_path(spark, "bronze")
    ).catch_up()


def bronze_ingest_job(lines: DataFrame, bronze_dir: str) -> StreamJob:
    """Build a job that streams landing lines to ``prints``, ``taps`` and ``_audit/quarantine``.

    Silver can be built from these tables. It reads their committed batches and treats all
    batches of a file as a single load.
    """
    spark = lines.sparkSession
    tables = {
        log: AppendTable(
            spark, f"{bronze_dir}/{log}", f"{SCHEMAS[log]}, {LINEAGE_SCHEMA}"
        )
        for log in (PRINTS, TAPS)
    }
    quarantine = AppendTable(
        spark,
        audit_path(bronze_dir, "quarantine"),
        f"{SCHEMAS[LANDING_LINES]}, reason string",
    )

    def append_batch(records: DataFrame, batch_id: int) -> None:
        with cached(records):
            valid_df = with_lineage(
                records.where(col("reason").isNull()), datetime.now(UTC)
            )
            run_concurrently(
                spark,
                [
                    partial(
                        tables[log].append, select_log_columns(valid_df, log), batch_id
                    )
                    for log in tables
                ],
            )
            quarantine.append(select_quarantine_rows(records), batch_id)

    def read_bronze_events() -> DataFrame:
        return union_all(table.read() for table in tables.values()).select(
            "delivery",
            "source_file",
            "day",
            "event_data.*",
            "user_id",
            "load_timestamp",
        )

    return StreamJob(
        parse_screen_event_records(lines), append_batch, quarantine, read_bronze_events
    )


def stream_dedup_taps(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate taps by day, user and offer, regardless of how late duplicates arrive."""
    taps = stream_logs(spark, data_dir, TAPS)
    return distinct_taps_job(
        taps, output_dir or new_temp_path(spark, "silver")
    ).catch_up()


def distinct_taps_job(taps: DataFrame, silver_dir: str) -> StreamJob:
    """Build a job that deduplicates a stream of taps into the ``distinct_taps`` table.

    ``dropDuplicates`` would shuffle every duplicate of a tap to one task, whereas an aggregation
    combines them before the shuffle. The state holds the timestamps of the first and last batch
    containing each tap, and a tap is new when the two are equal.
    """
    schema = "day date, user_id bigint, value_prop string"
    table = AppendTable(taps.sparkSession, f"{silver_dir}/distinct_taps", schema)
    flagged_taps = (
        filter_attributable_events(taps)
        .withColumn("batch_time", current_timestamp())
        .groupBy("day", *USER_OFFER_KEYS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )
    return StreamJob(flagged_taps.where("is_new"), table.append, table, table.read)
