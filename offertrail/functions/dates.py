"""Column expressions for log dates and ISO 8601 weeks."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import extract, lit, trunc, weekofyear, when

# A plain cast would also accept 2020-12-1, a time component, surrounding whitespace and year 0.
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """Parse ``text`` as a date in exactly yyyy-MM-dd format; null otherwise."""
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def date_text(day: Column) -> Column:
    """Format a date as yyyy-MM-dd."""
    return day.cast("string")


def date_literal(day: date | None) -> Column:
    """Build a date literal, passed as a string to avoid time zone and calendar conversions."""
    return lit(day and day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a timestamp_ntz literal, comparable with load timestamps in any session time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def start_of_week(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return trunc(day, "week")


def iso_week_columns(day: Column) -> list[Column]:
    """Return ``iso_year`` and ``iso_week``. ISO and calendar years can differ around New Year."""
    return [
        extract(lit("YEAROFWEEK"), day).alias("iso_year"),
        weekofyear(day).alias("iso_week"),
    ]
