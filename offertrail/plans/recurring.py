"""Incremental refresh of new deliveries through bronze and silver into the feature table.

Cost scales with the new data. Silver is partitioned by week and then by delivery, so new rows
are added without rewriting existing ones, and gold is rebuilt only for the affected weeks.

Progress is tracked under ``_refresh``, with one bronze marker and one gold marker per delivery.
Every step is idempotent, so after an interruption the next run resumes any pending work.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr

from offertrail import storage
from offertrail.functions.constants import is_in_literals
from offertrail.operators.events import (
    find_invalid_date_rows,
    filter_by_period,
    is_from_logs,
)
from offertrail.periods import HISTORY_DAYS, DAYS_PER_WEEK, add_days, monday_of
from offertrail.plans.bronze.ingest import ingest_landing, read_bronze_logs
from offertrail.plans.features.backfill import WeeklyFeaturesTable
from offertrail.plans.layers import BRONZE, GOLD, SILVER, status_path
from offertrail.plans.silver.conform import read_silver_logs, conform_to_silver_schema
from offertrail.schemas import LOGS
from offertrail.session import run_concurrently
from offertrail.sources.files import overwrite_partitions, replace_partitions
from offertrail.sources.landing import list_data_file_paths
from offertrail.sources.layers import audit_path

logger = logging.getLogger(__name__)


def refresh_lake(
    spark: SparkSession, landing_dir: str, lake_dir: str, *, before: str | None = None
) -> DataFrame:
    """Ingest new deliveries into the lake and return the features for all prints.

    ``before`` excludes deliveries whose names sort at or after it. A delivery may omit any of
    the logs, but must be complete when first read. Malformed lines and invalid dates go to
    ``_audit/quarantine`` in bronze and silver respectively. Without new data, nothing is written.
    """
    bronze_dir = f"{lake_dir}/{BRONZE}"
    silver_dir = f"{lake_dir}/{SILVER}"
    if storage.exists(spark, status_path(silver_dir)):
        raise ValueError(
            f"{silver_dir} is not stored by delivery; refresh a lake of its own"
        )
    features = WeeklyFeaturesTable(spark, f"{lake_dir}/{GOLD}")

    def list_processed(layer: str) -> set[str]:
        markers = storage.list_names(spark, f"{lake_dir}/_refresh/{layer}")
        return {name.removeprefix("delivery=") for name in markers}

    def mark_processed(layer: str, deliveries: Collection[str]) -> None:
        for delivery in sorted(deliveries):
            storage.write_marker(
                spark, f"{lake_dir}/_refresh/{layer}/delivery={delivery}"
            )

    landed = {path.split("/")[-2] for path in list_data_file_paths(spark, landing_dir)}
    if new_deliveries := {
        name
        for name in landed - list_processed(BRONZE)
        if before is None or name < before
    }:
        ingest_landing(spark, landing_dir, bronze_dir, deliveries=new_deliveries)
        mark_processed(BRONZE, new_deliveries)
    if pending := list_processed(BRONZE) - list_processed(GOLD):
        stale_weeks = _expand_weeks_by_history(
            _write_deliveries_to_silver(spark, bronze_dir, silver_dir, pending), +1
        )
        logger.info(
            "Rebuilding %d weeks for %d deliveries", len(stale_weeks), len(pending)
        )
        partition_filter = is_in_literals(
            "week_start", _expand_weeks_by_history(stale_weeks, -1)
        )
        features.build(
            read_silver_logs(spark, silver_dir).where(partition_filter), stale_weeks
        )
        mark_processed(GOLD, pending)
    return features.read().drop("week_start")


def _write_deliveries_to_silver(
    spark: SparkSession, bronze_dir: str, silver_dir: str, deliveries: Collection[str]
) -> set[date]:
    """Write the deliveries to silver and return the start date (Monday) of each week written."""
    bronze_df = read_bronze_logs(spark, bronze_dir).withColumnRenamed(
        "table_name", "log_name"
    )
    bronze_df = bronze_df.where(col("delivery").isin(*deliveries))

    def write_log(log: str) -> list[date]:
        observation = Observation()
        silver_df = conform_to_silver_schema(
            filter_by_period(bronze_df.where(is_from_logs(log))), "delivery"
        )
        silver_df = silver_df.hint("rebalance", "week_start", "delivery")
        silver_df = silver_df.observe(
            observation, expr("collect_set(string(week_start)) AS weeks")
        )
        overwrite_partitions(
            silver_df, f"{silver_dir}/{log}", ["week_start", "delivery"]
        )
        return list(map(date.fromisoformat, observation.get["weeks"]))

    quarantine_path = audit_path(silver_dir, "quarantine")
    write_quarantine = partial(
        replace_partitions,
        find_invalid_date_rows(bronze_df),
        quarantine_path,
        "delivery",
        deliveries,
    )
    *weeks_per_log, _ = run_concurrently(
        spark, [*[partial(write_log, log) for log in LOGS], write_quarantine]
    )
    return set().union(*weeks_per_log)


def _expand_weeks_by_history(weeks: Collection[date], direction: int) -> list[date]:
    """Return ``weeks`` plus all weeks within one history window after (+1) or before (-1)."""
    offsets = range(0, HISTORY_DAYS + 1, DAYS_PER_WEEK)
    shifted_dates = {
        add_days(week, direction * offset) for week in weeks for offset in offsets
    }
    return sorted(set(map(monday_of, shifted_dates)))
