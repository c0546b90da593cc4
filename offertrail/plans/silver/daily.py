"""Build the wide silver table from four weeks of prints, taps and payments."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif

from offertrail.errors import BadDataError
from offertrail.functions.csv_text import strip_zero_fraction
from offertrail.functions.dates import timestamp_literal
from offertrail.operators.events import (
    EVENT_COLUMNS,
    find_invalid_date_rows,
    filter_by_period,
    resolve_calendar,
    report_invalid_dates,
)
from offertrail.operators.loads import current_rows, parse_valid_logs
from offertrail.operators.wide import WIDE_SCHEMA, build_wide_table
from offertrail.periods import Calendar
from offertrail.session import run_concurrently
from offertrail.sources.files import (
    FileFormat,
    create_empty_df,
    read_csv,
    read_parquet,
    write_parquet,
    write_table,
)
from offertrail.sources.inputs import read_loads, read_logs
from offertrail.sources.layers import audit_path, require_tables
from offertrail.storage import materialize, new_temp_path

logger = logging.getLogger(__name__)

WIDE_TABLE = "prints_taps_and_pays_daily"

# Default point in time for reprocessing.
DEFAULT_AS_OF = datetime(2020, 12, 3, 12)


def silver_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write four weeks of prints joined to taps and payments on user and day.

    Rows with an invalid date go to ``_audit/bad_dates``; strict mode raises instead. Nothing is
    written if the logs are empty.
    """
    silver_dir = output_dir or new_temp_path(spark, "silver")
    logs = read_logs(spark, data_dir)
    if strict and (bad_dates := report_invalid_dates(logs).bad_dates):
        raise BadDataError(f"Rows without a valid date: {bad_dates}")
    if logs.isEmpty():
        logger.info("The logs in %s are empty", data_dir)
        return create_empty_df(spark, WIDE_SCHEMA)
    _, invalid_count = run_concurrently(
        spark,
        [
            lambda: write_wide_table(
                logs, resolve_calendar(logs, week_start), silver_dir
            ),
            partial(
                write_parquet,
                find_invalid_date_rows(logs),
                audit_path(silver_dir, "bad_dates"),
            ),
        ],
    )
    if invalid_count:
        logger.warning("%d rows have no valid date", invalid_count)
    return read_wide_table(spark, silver_dir)


def silver_reprocess(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Rebuild the wide table from bronze alone for the point in time ``as_of``.

    Uses the latest load of each file at or before that time.
    """
    silver_dir = output_dir or new_temp_path(spark, "silver")
    loads_as_of = read_loads(spark, data_dir).where(
        col("load_timestamp") <= timestamp_literal(as_of)
    )
    logs = parse_valid_logs(current_rows(loads_as_of))
    calendar = resolve_calendar(logs)
    events = materialize(filter_by_period(logs, calendar.span).select(*EVENT_COLUMNS))
    write_wide_table(events, calendar, silver_dir)
    return read_wide_table(spark, silver_dir)


def write_wide_table(
    logs: DataFrame,
    calendar: Calendar,
    silver_dir: str,
    file_format: FileFormat = "parquet",
) -> int:
    """Overwrite the wide table, then log and return the number of rows written."""
    table_name = f"{WIDE_TABLE}.csv" if file_format == "csv" else WIDE_TABLE
    return write_table(
        build_wide_table(logs, calendar), f"{silver_dir}/{table_name}", file_format
    )


def read_wide_table(spark: SparkSession, silver_dir: str) -> DataFrame:
    """Read the wide table from Parquet or from one or more CSV files. Raise if it is missing."""
    path = require_tables(spark, silver_dir, [WIDE_TABLE])[WIDE_TABLE]
    if not path.endswith(".csv"):
        return read_parquet(spark, path, WIDE_SCHEMA)
    csv_schema = WIDE_SCHEMA.replace("user_id bigint", "user_id string")
    wide_df = read_csv(spark, path, csv_schema, line_breaks_in_cells=True)
    user_id = strip_zero_fraction(nullif("user_id", lit("")))
    return wide_df.withColumn("user_id", user_id.cast("bigint"))
