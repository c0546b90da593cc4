"""Batch and streaming readers for the ``NAME.parquet`` input tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from offertrail import storage
from offertrail.errors import MissingTableError
from offertrail.operators.events import is_from_logs, union_logs
from offertrail.operators.frames import union_all
from offertrail.operators.joins import can_broadcast
from offertrail.operators.loads import (
    FILE_KEYS,
    LOAD_KEYS,
    get_latest_loads,
    union_loads,
)
from offertrail.operators.spreading import apply_scan_defaults, estimate_tasks_for_bytes
from offertrail.schemas import (
    ERASURE_AUDIT_SCHEMA,
    LANDING_LINES,
    LOAD_TABLES,
    LOGS,
    SCHEMAS,
)
from offertrail.sources.layers import audit_path

FILES_PER_BATCH = 1000


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_inputs(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read the named tables with their declared schemas. Report all missing tables in one error."""
    _require_inputs(spark, data_dir, names)
    _configure_large_scans(spark, data_dir, names)
    return {
        name: spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
        for name in names
    }


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a single table with its declared schema."""
    return read_inputs(spark, data_dir, name)[name]


def read_logs(spark: SparkSession, data_dir: str, *logs: str) -> DataFrame:
    """Read and union the named logs (all three by default). Dates remain strings."""
    return union_logs(read_inputs(spark, data_dir, *(logs or LOGS)))


def read_loads(spark: SparkSession, data_dir: str, *logs: str) -> DataFrame:
    """Read and union all archived bronze loads for the named logs (all three by default).

    A load emptied by an erasure is represented by a placeholder row of nulls. The row has no date,
    so it never reaches any layer, but it ensures the file's earlier loads stay superseded.
    """
    logs = logs or LOGS
    tables = read_inputs(spark, data_dir, *[LOAD_TABLES[log] for log in logs])
    loads = union_loads({log: tables[LOAD_TABLES[log]] for log in logs})
    if not storage.exists(spark, erasure_audit_path(data_dir)):
        return loads
    return union_all(
        [loads, _read_emptied_loads(spark, data_dir).where(is_from_logs(*logs))]
    )


def erasure_audit_path(data_dir: str) -> str:
    """Return the path of the audit table that tracks erased row counts per archived load."""
    return audit_path(data_dir, "erasure")


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream a table's existing and newly arriving files with its declared schema."""
    _require_inputs(spark, data_dir, (name,))
    _configure_large_scans(spark, data_dir, (name,))
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The file stream source requires a directory or glob, so match a single file with a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def stream_logs(
    spark: SparkSession,
    data_dir: str,
    *logs: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream and union the named logs; the streaming equivalent of :func:`read_logs`."""
    return union_logs(
        {
            log: stream_input(spark, data_dir, log, files_per_batch)
            for log in logs or LOGS
        }
    )


def stream_loads(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    """Stream one log's archived loads, excluding those superseded by a fully erased load."""
    loads = union_loads({log: stream_input(spark, data_dir, LOAD_TABLES[log])})
    if not storage.exists(spark, erasure_audit_path(data_dir)):
        return loads
    emptied_df = get_latest_loads(_read_emptied_loads(spark, data_dir)).toDF(
        *FILE_KEYS, "emptied_at"
    )
    emptied_df = broadcast(emptied_df) if can_broadcast(emptied_df) else emptied_df
    joined_df = loads.join(emptied_df, list(FILE_KEYS), "left")
    return joined_df.where("emptied_at IS NULL OR load_timestamp > emptied_at").drop(
        "emptied_at"
    )


def _read_emptied_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    audit_df = spark.read.schema(ERASURE_AUDIT_SCHEMA).parquet(
        erasure_audit_path(data_dir)
    )
    return audit_df.where("kept_rows = 0").select(*LOAD_KEYS)


def _configure_large_scans(
    spark: SparkSession, data_dir: str, names: tuple[str, ...]
) -> None:
    """Use small input splits when the event tables are too large for one task per core."""
    paths = [table_path(data_dir, name) for name in names if name != LANDING_LINES]
    if estimate_tasks_for_bytes(
        spark, sum(storage.total_bytes(spark, path) for path in paths)
    ):
        apply_scan_defaults(spark)


def _require_inputs(spark: SparkSession, data_dir: str, names: tuple[str, ...]) -> None:
    missing = [
        name for name in names if not storage.exists(spark, table_path(data_dir, name))
    ]
    if missing:
        raise MissingTableError(data_dir, missing)
