"""Gold outputs computed from the wide silver table instead of event-level data.

These serve consumers whose metrics have always come from that table. Its join fan-out inflates
views and clicks. Payments are deduplicated by amount to compensate, which also collapses separate
payments of equal amount. Payments on days without a print are missing. ``grain_reconciliation``
shows how much these metrics differ from those in ``reports``.
"""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from offertrail.operators.activity import fill_missing_metrics
from offertrail.operators.counts import aggregate_distinct_amounts
from offertrail.operators.events import USER_OFFER_KEYS, resolve_calendar
from offertrail.periods import HISTORY_LABEL
from offertrail.plans.gold.exports import PRINTS_CLICKED, export_path
from offertrail.plans.gold.report_tables import (
    merge_entries,
    materialize_user_maps,
    explode_user_maps,
    write_csv_reports,
)
from offertrail.plans.silver.daily import read_wide_table, write_wide_table
from offertrail.session import run_concurrently
from offertrail.sources.files import write_jsonl
from offertrail.sources.inputs import read_logs
from offertrail.storage import new_temp_path

logger = logging.getLogger(__name__)


def gold_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
) -> DataFrame:
    """Write the wide table, then build the click export and the three reports from it alone.

    Returns the report entries. Layers are written to ``silver`` and ``gold`` under ``output_dir``.
    """
    lake_dir = output_dir or new_temp_path(spark, "lake")
    logs = read_logs(spark, data_dir)
    row_count = write_wide_table(
        logs, resolve_calendar(logs, week_start), f"{lake_dir}/silver"
    )
    return gold_from_wide_table(
        spark, f"{lake_dir}/silver", f"{lake_dir}/gold", row_count=row_count
    )


def gold_from_wide_table(
    spark: SparkSession, silver_dir: str, gold_dir: str, *, row_count: int | None = None
) -> DataFrame:
    """Overwrite the four outputs, unless the wide table is empty, and return the entries.

    ``silver_dir`` must contain the wide table, as Parquet or CSV; no other table is required.
    Pass ``row_count`` if the table was just written, to skip an ``isEmpty`` check that would
    launch a Spark task for every partition.
    """
    wide_df = read_wide_table(spark, silver_dir)
    is_empty = wide_df.isEmpty() if row_count is None else row_count == 0
    if is_empty:
        logger.info("The wide table in %s is empty", silver_dir)
        return fill_missing_metrics(aggregate_wide_entries(wide_df))

    def write_reports() -> DataFrame:
        user_maps = materialize_user_maps(aggregate_wide_entries(wide_df))
        write_csv_reports(user_maps, gold_dir)
        return fill_missing_metrics(explode_user_maps(user_maps))

    write_export = partial(
        write_jsonl, flag_wide_clicks(wide_df), export_path(gold_dir, PRINTS_CLICKED)
    )
    entries, _ = run_concurrently(spark, [write_reports, write_export])
    return entries


def flag_wide_clicks(wide_df: DataFrame) -> DataFrame:
    """Select the click flag for every row of the wide table, across all four weeks."""
    offer = col("value_prop_prints").alias("value_prop")
    return wide_df.select("user_id", "day_prints", offer, "clicked")


def aggregate_wide_entries(wide_df: DataFrame) -> DataFrame:
    """Aggregate all four metrics by user and offer, with nulls for absent prints or payments."""
    return merge_entries(
        [aggregate_wide_print_entries(wide_df), aggregate_wide_payment_entries(wide_df)]
    )


def aggregate_wide_print_entries(wide_df: DataFrame) -> DataFrame:
    """Count history-period rows (``views``) and clicked rows (``clicks``) per user and offer."""
    return (
        _select_offer_history(wide_df, "value_prop_prints")
        .groupBy(*USER_OFFER_KEYS)
        .agg(count("*").alias("views"), F.sum("clicked").alias("clicks"))
    )


def aggregate_wide_payment_entries(wide_df: DataFrame) -> DataFrame:
    """Count and sum the distinct payment amounts per user and offer in the history period."""
    return aggregate_distinct_amounts(
        _select_offer_history(wide_df, "value_prop_pays"), USER_OFFER_KEYS
    )


def _select_offer_history(wide_df: DataFrame, offer_col: str) -> DataFrame:
    history = wide_df.where(col("week_prints") == HISTORY_LABEL)
    return history.withColumnRenamed(offer_col, "value_prop").dropna(
        subset=list(USER_OFFER_KEYS)
    )
