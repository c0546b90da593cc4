"""Validation of landing lines to find those that bronze or silver would reject."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from offertrail.errors import BadDataError
from offertrail.functions.dates import strict_date
from offertrail.operators.landing import LINE_KEYS, parse_log_records
from offertrail.schemas import LANDING_LINES
from offertrail.sources.files import store
from offertrail.sources.inputs import read_input
from offertrail.storage import new_temp_path


def landing_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine lines in the three logs that are malformed or have an invalid type or date.

    Each line is recorded with its location, raw text and first applicable rejection reason. In
    strict mode, an error is then raised for the first invalid line.
    """
    output_dir = output_dir or new_temp_path(spark, "landing")
    lines = read_input(spark, data_dir, LANDING_LINES)
    quarantine_df = store(find_invalid_lines(lines), f"{output_dir}/quarantine")
    if strict:
        raise_on_invalid_lines(quarantine_df)
    return quarantine_df


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that bronze would reject, plus those silver would reject for an invalid date."""
    date_error = when(strict_date(col("day")).isNull(), "bad_date")
    return select_quarantine_rows(
        parse_log_records(lines).withColumn("reason", coalesce("reason", date_error))
    )


def select_quarantine_rows(records: DataFrame) -> DataFrame:
    """Select the quarantine columns for parsed records that have a rejection ``reason``."""
    return records.where(col("reason").isNotNull()).select(
        *LINE_KEYS, "reason", "line_text"
    )


def raise_on_invalid_lines(invalid_lines: DataFrame) -> None:
    """Raise ``BadDataError`` identifying the first invalid line, if any."""
    for line in invalid_lines.select(*LINE_KEYS, "reason").orderBy(*LINE_KEYS).take(1):
        raise BadDataError(
            f"{line.delivery}/{line.file_name} line {line.line_no}: {line.reason}"
        )
