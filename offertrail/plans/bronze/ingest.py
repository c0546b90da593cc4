"""Ingest landing files into bronze, with one table per file stem and lineage on every row.

The three logs use their declared schemas, so any job on the logs can read the bronze directory.
Other files keep their own columns, with types inferred by :mod:`typed`.

Tables are partitioned by delivery. A run overwrites only the partitions it has files for, so a
weekly run reads just the new folders and reruns never duplicate rows. Alongside the tables,
``_audit`` holds the ``quarantine`` of invalid lines and the per-file ``load_report``.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, min_by, when

from offertrail.operators import landing
from offertrail.operators.events import flattened_event_columns
from offertrail.operators.frames import union_all
from offertrail.operators.joins import materialize_lookup
from offertrail.operators.landing import CSV, JSON, LANDING_FILE_KEYS, LOG_FILES
from offertrail.plans.bronze.layout import (
    LINEAGE_COLUMNS,
    LINEAGE_SCHEMA,
    select_log_columns,
    replace_deliveries,
    table_name,
    with_lineage,
)
from offertrail.plans.bronze.typed import write_typed_tables
from offertrail.plans.landing.validation import (
    raise_on_invalid_lines,
    select_quarantine_rows,
)
from offertrail.schemas import LOGS, PAYS, PRINTS, SCHEMAS, TAPS
from offertrail.session import run_concurrently
from offertrail.sources.files import FileFormat, read_parquet
from offertrail.sources.inputs import table_path
from offertrail.sources.landing import (
    BLOCK_KEYS,
    compute_block_offsets,
    has_landing_lines,
    get_header_lines,
    read_file_blocks,
    list_data_file_paths,
    with_serials,
)
from offertrail.sources.layers import audit_path
from offertrail.storage import materialize

logger = logging.getLogger(__name__)


def ingest_landing(
    spark: SparkSession,
    landing_folders: str,
    bronze_dir: str,
    *,
    strict: bool = False,
    load_time: datetime | None = None,
    file_format: FileFormat = "parquet",
    deliveries: Collection[str] | None = None,
) -> dict[str, int]:
    """Ingest a landing folder or glob of folders, and return the row count written per table.

    ``deliveries`` limits the run to the named folders, and ``file_format`` sets the output format
    of the three logs. With ``strict``, the run fails on the first invalid line, before anything is
    written. The load report, which flags file stem collisions, is written before any table. If
    there are no input files, nothing is written.
    """
    if not has_landing_lines(spark, landing_folders):
        logger.info("Nothing to load from %s", landing_folders)
        return {}
    paths = list_data_file_paths(spark, landing_folders)
    if deliveries is not None:
        paths = [path for path in paths if path.split("/")[-2] in deliveries]
    parsed_df = with_lineage(
        materialize(_parse_landing_files(spark, paths)), load_time or datetime.now(UTC)
    )

    observation = Observation()
    metric_exprs = ["collect_set(table_name) AS tables", "count_if(clash) AS clashes"]
    block_stats = materialize_lookup(
        _compute_block_stats(parsed_df).observe(observation, *map(expr, metric_exprs))
    )
    files_df = block_stats.rows.where("block = 0")
    numbered_df = block_stats.join(parsed_df, BLOCK_KEYS).withColumn(
        "line_no", expr("serial + shift")
    )
    records_df = numbered_df.where(~landing.is_header())
    if strict:
        raise_on_invalid_lines(select_quarantine_rows(records_df))
    _report_file_stats(files_df, bronze_dir, bool(observation.get["clashes"]))

    def write_log(log: str) -> dict[str, int]:
        # JSON Lines files have no header, so their valid rows do not need line numbers.
        valid_df = (records_df if log == PAYS else parsed_df).where(
            "reason IS NULL AND NOT is_blank"
        )
        log_files_df = files_df.where(col("table_name") == log)
        path = f"{bronze_dir}/{log}.{file_format}"
        return {
            log: replace_deliveries(
                select_log_columns(valid_df, log), path, log_files_df, file_format
            )
        }

    table_names = set(observation.get["tables"])
    write_tasks = [partial(write_log, log) for log in LOGS if log in table_names]
    if table_names - set(LOGS):
        schemaless_df = numbered_df.where(
            col("fields").isNotNull() & ~landing.is_log_file()
        )
        write_tasks.append(
            partial(
                write_typed_tables,
                schemaless_df.where("NOT is_blank"),
                files_df,
                bronze_dir,
            )
        )
    quarantine_path = audit_path(bronze_dir, "quarantine")
    *row_counts, _ = run_concurrently(
        spark,
        [
            *write_tasks,
            partial(
                replace_deliveries,
                select_quarantine_rows(records_df),
                quarantine_path,
                files_df,
            ),
        ],
    )
    return dict(
        sorted(entry for table_counts in row_counts for entry in table_counts.items())
    )


def read_bronze_logs(spark: SparkSession, bronze_dir: str) -> DataFrame:
    """Read the three bronze logs into one flattened DataFrame with lineage columns."""
    tables = {
        log: read_parquet(
            spark, table_path(bronze_dir, log), f"{SCHEMAS[log]}, {LINEAGE_SCHEMA}"
        )
        for log in LOGS
    }
    combined_df = union_all(
        df.select(*flattened_event_columns(log), *LINEAGE_COLUMNS)
        for log, df in tables.items()
    )
    return combined_df.select(
        col("log_name").alias("table_name"),
        *(
            "delivery",
            "source_file",
            "day",
            "position",
            "value_prop",
            "user_id",
            "total",
        ),
        "load_timestamp",
    )


def _parse_landing_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Parse lines directly from the files, once for all outputs. Only invalid lines keep raw text.

    Blank lines and headers are retained because line numbers are assigned later. Each file type
    is read by separate tasks, so that writing one table can skip the rows of the others.
    """

    def get_file_type(path: str) -> str:
        file_name = path.rpartition("/")[2]
        return (
            file_name
            if file_name in LOG_FILES.values()
            else file_name.rpartition(".")[2]
        )

    blocks_by_type = {
        file_type: read_file_blocks(
            spark, [path for path in paths if get_file_type(path) == file_type]
        )
        for file_type in (
            LOG_FILES[PRINTS],
            LOG_FILES[TAPS],
            LOG_FILES[PAYS],
            CSV,
            JSON,
        )
    }
    prints_df, taps_df, pays_df, other_csv_df, other_json_df = map(
        with_serials, blocks_by_type.values()
    )
    header_lines_df = get_header_lines(
        blocks_by_type[LOG_FILES[PAYS]].union(blocks_by_type[CSV])
    )
    headers = landing.parse_csv_headers(header_lines_df.withColumn("line_no", lit(1)))
    parsed_df = union_all(
        [
            landing.parse_screen_events(prints_df),
            landing.parse_screen_events(taps_df),
            landing.parse_payments(landing.split_csv_lines(pays_df, headers)),
            landing.parse_schemaless_csv(
                landing.split_csv_lines(other_csv_df, headers)
            ),
            landing.parse_schemaless_json(other_json_df),
        ]
    )
    reason = when(~landing.is_blank(), col("reason"))
    invalid_line_text = when(reason.isNotNull(), col("line_text"))
    return parsed_df.withColumns(
        {
            "is_blank": landing.is_blank(),
            "reason": reason,
            "line_text": invalid_line_text,
        }
    )


def _compute_block_stats(parsed_df: DataFrame) -> DataFrame:
    """Return one row per block, with its line offset (``shift``) and file-level statistics."""

    def count_records(condition: str) -> Column:
        has_header = (landing.route() == CSV) & (col("block") == 0)
        header_matches = has_header & min_by(expr(condition), "serial")
        return count_if(expr(condition)) - header_matches.cast("int")

    blocks_df = compute_block_offsets(
        parsed_df,
        count_records("reason IS NULL AND NOT is_blank").alias("loaded"),
        count_records("reason IS NOT NULL").alias("quarantined"),
    )
    file_window = Window.partitionBy(*LANDING_FILE_KEYS)
    stem_window = Window.partitionBy("delivery", landing.file_stem())
    return blocks_df.withColumns(
        {
            "table_name": table_name(),
            "loaded": F.sum("loaded").over(file_window),
            "quarantined": F.sum("quarantined").over(file_window),
            "clash": F.min("file_name").over(stem_window)
            != F.max("file_name").over(stem_window),
        }
    )


def _report_file_stats(
    files_df: DataFrame, bronze_dir: str, has_collisions: bool
) -> None:
    """Store the figures of each file, and warn of every file that shares its stem."""
    report_df = files_df.select(
        *LANDING_FILE_KEYS, "table_name", "loaded", "quarantined", "clash"
    )
    replace_deliveries(report_df, audit_path(bronze_dir, "load_report"), files_df)
    if has_collisions:
        for delivery, file_name in (
            files_df.where("clash").select(*LANDING_FILE_KEYS).toLocalIterator()
        ):
            logger.warning(
                "%s/%s shares its stem with another file", delivery, file_name
            )
