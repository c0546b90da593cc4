"""Streaming attribution of taps to prints, regardless of arrival order or delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from offertrail.functions.events import to_flag
from offertrail.operators.copies import replicate_rows
from offertrail.operators.events import filter_by_period, is_attributable, is_from_logs
from offertrail.schemas import PRINTS, TAPS
from offertrail.sources.inputs import stream_logs
from offertrail.sources.tables import UpsertTable
from offertrail.storage import new_temp_path
from offertrail.streaming.job import StreamJob, cached

_CLICK_KEYS = ("day", "user_id", "value_prop")
_PRINT_KEYS = ("day", "user_id", "position", "value_prop")
_SCHEMA = "day date, user_id bigint, position bigint, value_prop string, clicked int, copies bigint"


def stream_click_attribution(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each print's click flag from the print and tap streams."""
    logs = stream_logs(spark, data_dir, PRINTS, TAPS)
    return click_attribution_job(
        logs, output_dir or new_temp_path(spark, "gold")
    ).catch_up()


def click_attribution_job(logs: DataFrame, gold_dir: str) -> StreamJob:
    """Build the job that maintains ``flagged_prints`` from a unioned stream of prints and taps.

    A stream-stream outer join would delay unclicked prints until the watermark passed and drop
    late taps. Instead, the table serves as the state: it stores each distinct print with its click
    flag and ``copies`` count, and each tap as a clicked print with zero copies. Each micro-batch
    is merged with the existing rows for the same user, offer and day.
    """
    table = UpsertTable(
        logs.sparkSession, f"{gold_dir}/flagged_prints", _SCHEMA, _PRINT_KEYS
    )
    is_print = is_from_logs(PRINTS)
    events_df = (
        filter_by_period(logs)
        .where(is_print | is_attributable())
        .withColumn("position", when(is_print, col("position")))
        .select(
            *_PRINT_KEYS,
            to_flag(~is_print).alias("clicked"),
            to_flag(is_print).alias("copies"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The window leaves the output files sorted by day, so later batches can skip other days.
        with cached(batch_df):
            merged_df = (
                batch_df.unionByName(table.read_matching(batch_df, _CLICK_KEYS))
                .groupBy(*_PRINT_KEYS)
                .agg(F.max("clicked").alias("clicked"), F.sum("copies").alias("copies"))
                .withColumn(
                    "clicked", F.max("clicked").over(Window.partitionBy(*_CLICK_KEYS))
                )
            )
            table.upsert(merged_df, batch_id)

    return StreamJob(
        events_df, upsert_batch, table, lambda: replicate_rows(table.read())
    )
