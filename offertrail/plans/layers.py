"""Orchestration of the bronze, silver and gold layers, each built from its stored upstream layer.

Each layer has a ``_status`` marker file recording whether it is building or finished. An
unfinished layer is never used as input, and an interrupted run resumes at the first such layer.
"""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offertrail import storage
from offertrail.errors import MissingTableError
from offertrail.operators.activity import fill_missing_metrics
from offertrail.operators.events import filter_attributable_events
from offertrail.operators.frames import union_all
from offertrail.operators.landing import LOG_FILES
from offertrail.operators.loads import union_loads
from offertrail.operators.wide import WIDE_SCHEMA
from offertrail.periods import Calendar
from offertrail.plans.bronze.ingest import ingest_landing
from offertrail.plans.gold.exports import (
    LAST_WEEK_PRINTS,
    PRINTS_CLICKED,
    build_print_exports,
    write_exports,
)
from offertrail.plans.gold.report_tables import (
    REPORTS,
    read_csv_entries,
    materialize_user_maps,
    write_csv_reports,
)
from offertrail.plans.gold.reports import aggregate_event_entries
from offertrail.plans.gold.wide_reports import flag_wide_clicks, aggregate_wide_entries
from offertrail.plans.silver.conform import (
    conform_loads,
    find_latest_silver_week,
    read_silver_logs,
)
from offertrail.plans.silver.daily import WIDE_TABLE, read_wide_table, write_wide_table
from offertrail.schemas import LOGS
from offertrail.session import run_concurrently
from offertrail.sources.files import FileFormat, create_empty_df
from offertrail.sources.landing import has_landing_lines, list_data_file_paths
from offertrail.sources.layers import (
    read_layer,
    read_records,
    require_tables,
    list_table_paths,
)

logger = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"

# Main tables of each layer, in build order.
LAYER_TABLES = {
    BRONZE: LOGS,
    SILVER: (WIDE_TABLE,),
    GOLD: (LAST_WEEK_PRINTS, PRINTS_CLICKED, *(report.name for report in REPORTS)),
}

_BUILDING = "building"
_FINISHED = "finished"

_DOWNSTREAM_LAYERS = {BRONZE: (SILVER, GOLD), SILVER: (GOLD,)}


@dataclass(frozen=True)
class RunOptions:
    """Options for building the layers.

    ``week_start`` overrides the week of the latest print. ``strict`` fails on invalid rows instead
    of quarantining them. ``from_wide_table`` builds the click export and reports from the wide
    silver table instead of event-level data, which always happens if silver has no log tables.

    With ``file_format="csv"``, bronze stores the logs as CSV and silver stores only the wide CSV.
    ``changed_weeks_only`` lets a finished silver layer skip weeks unaffected by new loads.
    """

    week_start: date | None = None
    strict: bool = False
    from_wide_table: bool = False
    file_format: FileFormat = "parquet"
    changed_weeks_only: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in get_args(FileFormat):
            raise ValueError(f"Unknown file format {self.file_format!r}")


def run_layer(
    spark: SparkSession,
    layer: str,
    origin: str,
    destination: str,
    options: RunOptions = RunOptions(),
) -> dict[str, int]:
    """Build one layer, overwriting its tables, and return the number of rows written to each.

    For bronze, ``origin`` is a landing folder path or glob. An unknown layer or a missing table
    raises an error before anything is written. If ``origin`` is empty, nothing is written.
    """
    builders = {BRONZE: _build_bronze, SILVER: _build_silver, GOLD: _build_gold}
    if layer not in builders:
        raise ValueError(f"Unknown layer {layer!r}; choose from {', '.join(builders)}")
    if not _has_input(spark, layer, origin, options):
        logger.info("Nothing to build %s from in %s", layer, origin)
        return {}
    _require_same_format(spark, layer, destination, options)
    if storage.read_marker(spark, status_path(destination)) != _FINISHED:
        options = replace(options, changed_weeks_only=False)
    storage.write_marker(spark, status_path(destination), _BUILDING)
    row_counts = builders[layer](spark, origin, destination, options)
    storage.write_marker(spark, status_path(destination), _FINISHED)
    return row_counts


def run_all_layers(
    spark: SparkSession,
    landing: str,
    lake_dir: str,
    options: RunOptions = RunOptions(),
    *,
    restart: bool = False,
) -> DataFrame:
    """Build ``bronze``, ``silver`` and ``gold`` under ``lake_dir``; return their row counts.

    The ``_progress`` checkpoint records the last completed layer and the run's landing path, file
    list hash and options. Retrying an interrupted run resumes from the checkpoint without
    re-ingesting landing. A different run, or one with ``restart``, starts at bronze, which retains
    any data an interrupted run loaded. Landing and bronze together must contain all three logs.
    Unless ``restart`` is set, silver rewrites only the weeks that have changed.
    """
    source_paths = {
        BRONZE: landing,
        SILVER: f"{lake_dir}/{BRONZE}",
        GOLD: f"{lake_dir}/{SILVER}",
    }
    checkpoint_path = f"{lake_dir}/_progress"
    checkpoint = json.loads(storage.read_marker(spark, checkpoint_path) or "{}")
    file_list_hash = hashlib.sha256(
        "\n".join(list_data_file_paths(spark, landing)).encode()
    ).hexdigest()
    run_key = {"landing": landing, "files": file_list_hash, "options": repr(options)}

    pending_layers = _DOWNSTREAM_LAYERS.get(checkpoint.get("finished"), ())
    if pending_layers and checkpoint["run"] == run_key and not restart:
        logger.info("Resuming at %s; restart to read landing again", pending_layers[0])
        layers = pending_layers
    elif has_landing_lines(spark, landing):
        _require_all_logs(spark, landing, source_paths[SILVER])
        layers = tuple(source_paths)
        if checkpoint:
            storage.write_marker(spark, checkpoint_path, "")
    else:
        layers = _DOWNSTREAM_LAYERS[BRONZE] if pending_layers else ()

    options = replace(options, changed_weeks_only=not restart)
    for layer in layers:
        if layer != GOLD or list_table_paths(spark, source_paths[GOLD]):
            run_layer(spark, layer, source_paths[layer], f"{lake_dir}/{layer}", options)
        storage.write_marker(
            spark, checkpoint_path, json.dumps({"run": run_key, "finished": layer})
        )
    return count_stored_rows(spark, lake_dir)


def csv_lake_entries(spark: SparkSession, landing: str, lake_dir: str) -> DataFrame:
    """Build all layers with CSV for bronze and silver, and return the report entries.

    Intended for tools that only read CSV. Gold is aggregated from the wide table; if that table
    is empty, gold is not built and there are no entries.
    """
    run_all_layers(spark, landing, lake_dir, RunOptions(file_format="csv"))
    if not list_table_paths(spark, f"{lake_dir}/{GOLD}"):
        return fill_missing_metrics(
            aggregate_wide_entries(create_empty_df(spark, WIDE_SCHEMA))
        )
    return fill_missing_metrics(read_csv_entries(spark, f"{lake_dir}/{GOLD}"))


def status_path(layer_dir: str) -> str:
    """Return the path of the marker file that records a layer's build status."""
    return f"{layer_dir}/_status"


def count_stored_rows(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the current row count of each main table, or 0 if it has not been written."""
    dfs = []
    for layer, table_names in LAYER_TABLES.items():
        paths = list_table_paths(spark, f"{lake_dir}/{layer}")
        for name in table_names:
            label_exprs = f"'{layer}' AS layer", f"'{name}' AS table_name"
            dfs.append(spark.range(0, 1, 1, 1).selectExpr(*label_exprs, "0 AS records"))
            if name in paths:
                dfs.append(
                    read_records(spark, paths[name]).selectExpr(
                        *label_exprs, "1 AS records"
                    )
                )
    return (
        union_all(dfs)
        .groupBy("layer", "table_name")
        .agg(F.sum("records").alias("row_count"))
    )


def _require_all_logs(spark: SparkSession, landing: str, bronze_dir: str) -> None:
    bronze_tables = list_table_paths(spark, bronze_dir)
    missing_logs = [
        log
        for log, file_name in LOG_FILES.items()
        if log not in bronze_tables
        and not storage.has_content(spark, f"{landing}/{file_name}")
    ]
    if missing_logs:
        raise MissingTableError(landing, missing_logs)


def _require_same_format(
    spark: SparkSession, layer: str, destination: str, options: RunOptions
) -> None:
    paths = list_table_paths(spark, destination) if layer != GOLD else {}
    for name in paths.keys() & LAYER_TABLES[layer]:
        if paths[name].endswith(".csv") != (options.file_format == "csv"):
            raise ValueError(
                f"{paths[name]} is not {options.file_format}; use another folder"
            )


def _has_input(
    spark: SparkSession, layer: str, origin: str, options: RunOptions
) -> bool:
    """Return whether ``origin`` has any rows. Raise if it is unfinished or missing a table."""
    if layer == BRONZE:
        return has_landing_lines(spark, origin)
    if storage.read_marker(spark, status_path(origin)) not in (None, _FINISHED):
        raise ValueError(f"The layer in {origin} is unfinished; build it again first")
    requires_wide_table = layer == GOLD and (
        options.from_wide_table or options.file_format == "csv"
    )
    if not list_table_paths(spark, origin) and not requires_wide_table:
        return False
    input_tables = (
        LOGS if layer == SILVER else _resolve_gold_inputs(spark, origin, options)
    )
    paths = require_tables(spark, origin, input_tables).values()
    return any(not read_records(spark, path).isEmpty() for path in paths)


def _resolve_gold_inputs(
    spark: SparkSession, silver_dir: str, options: RunOptions
) -> Sequence[str]:
    """Return the silver tables to build gold from: the logs, the wide table, or both."""
    silver_tables = list_table_paths(spark, silver_dir).keys()
    if options.from_wide_table or silver_tables.isdisjoint(LOGS):
        return (*LOGS, WIDE_TABLE) if silver_tables >= set(LOGS) else (WIDE_TABLE,)
    return LOGS


def _build_bronze(
    spark: SparkSession, landing: str, bronze_dir: str, options: RunOptions
) -> dict[str, int]:
    return ingest_landing(
        spark,
        landing,
        bronze_dir,
        strict=options.strict,
        file_format=options.file_format,
    )


def _build_silver(
    spark: SparkSession, bronze_dir: str, silver_dir: str, options: RunOptions
) -> dict[str, int]:
    loads = union_loads(read_layer(spark, bronze_dir, LOGS, infer_types=False))
    retain_logs = options.file_format == "parquet"
    logs_dir = silver_dir if retain_logs else storage.new_temp_path(spark, "conformed")
    # Conforming scans the input several times. Parquet benefits from column pruning, but CSV
    # is persisted to disk to avoid reparsing it on every scan.
    is_csv = all(
        path.endswith(".csv")
        for path in require_tables(spark, bronze_dir, LOGS).values()
    )
    with storage.kept_on_disk(loads) if is_csv else nullcontext():
        log_counts = conform_loads(
            loads,
            silver_dir,
            strict=options.strict,
            logs_dir=logs_dir,
            changed_weeks_only=options.changed_weeks_only and retain_logs,
        )
    events, calendar = _read_recent_silver_events(spark, logs_dir, options)
    wide_counts = {
        WIDE_TABLE: write_wide_table(events, calendar, silver_dir, options.file_format)
    }
    return log_counts | wide_counts if retain_logs else wide_counts


def _build_gold(
    spark: SparkSession, silver_dir: str, gold_dir: str, options: RunOptions
) -> dict[str, int]:
    input_tables = _resolve_gold_inputs(spark, silver_dir, options)
    exports = {}
    if set(LOGS) <= set(input_tables):
        events, calendar = _read_recent_silver_events(spark, silver_dir, options)
        exports = build_print_exports(events, calendar)
        entries = aggregate_event_entries(
            filter_attributable_events(events, calendar.history)
        )
    if WIDE_TABLE in input_tables:
        wide_df = read_wide_table(spark, silver_dir)
        exports[PRINTS_CLICKED], entries = flag_wide_clicks(
            wide_df
        ), aggregate_wide_entries(wide_df)
    export_counts, report_counts = run_concurrently(
        spark,
        [
            partial(write_exports, spark, exports, gold_dir),
            lambda: write_csv_reports(materialize_user_maps(entries), gold_dir),
        ],
    )
    return export_counts | report_counts


def _read_recent_silver_events(
    spark: SparkSession, silver_dir: str, options: RunOptions
) -> tuple[DataFrame, Calendar]:
    calendar = Calendar(
        options.week_start or find_latest_silver_week(spark, silver_dir)
    )
    return read_silver_logs(spark, silver_dir, calendar.span), calendar
