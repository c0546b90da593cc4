"""Union the three logs into one events DataFrame, and validate and filter its dates.

The unioned logs have the columns ``log_name, day, user_id, position, value_prop, total``. A single
aggregation over the union replaces a three-way join, and filters on ``log_name`` or ``day`` are
still pushed down to each log's scan. ``day`` is a string until :func:`filter_by_period` has
validated it; from then on the rows are called events.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import DateType

from offertrail.functions.constants import is_in_literals
from offertrail.functions.dates import strict_date
from offertrail.functions.numbers import AMOUNT_TYPE
from offertrail.operators.frames import union_all
from offertrail.periods import ALL_TIME, HISTORY_DAYS, Calendar, Period
from offertrail.schemas import PAYS, PRINTS

logger = logging.getLogger(__name__)

EVENT_COLUMNS = ("log_name", "day", "user_id", "position", "value_prop", "total")

USER_OFFER_KEYS = ("user_id", "value_prop")
USER_OFFER_DAY_KEYS = (*USER_OFFER_KEYS, "day")
USER_DAY_KEYS = ("user_id", "day")

_SCREEN_EVENT_FIELDS = (
    "day",
    "user_id",
    "CAST(event_data.position AS bigint) AS position",
    "event_data.value_prop AS value_prop",
    f"CAST(NULL AS {AMOUNT_TYPE}) AS total",
)
_PAYMENT_FIELDS = (
    "pay_date AS day",
    "user_id",
    "CAST(NULL AS bigint) AS position",
    "value_prop",
    f"CAST(total AS {AMOUNT_TYPE}) AS total",
)

# Up to this many days, an IN-list lookup is cheaper than validating the date format.
_MAX_IN_LIST_DAYS = 120


def flattened_event_columns(log_name: str) -> list[Column]:
    """Return the expressions that map a log's source schema to ``EVENT_COLUMNS``."""
    fields = _PAYMENT_FIELDS if log_name == PAYS else _SCREEN_EVENT_FIELDS
    return [expr(field) for field in (f"'{log_name}' AS log_name", *fields)]


def union_logs(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten and union tables keyed by log name."""
    return union_all(
        df.select(*flattened_event_columns(log_name)) for log_name, df in tables.items()
    )


def is_from_logs(*log_names: str) -> Column:
    """Return whether a row of the unioned logs comes from one of ``log_names``."""
    return is_in_literals("log_name", log_names)


def is_attributable() -> Column:
    """Return whether both user and offer are non-null. Other rows are never matched."""
    return expr("user_id IS NOT NULL AND value_prop IS NOT NULL")


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Parse ``day`` as a date, keeping all rows. Invalid dates become null."""
    return df if _has_date_type(df) else df.withColumn("day", strict_date(col("day")))


def filter_by_period(df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep rows with a valid ``day`` in ``period``, and cast ``day`` to a date.

    Valid date strings sort chronologically, so the filter is applied before the cast. This allows
    predicate pushdown, and rows outside the period are never parsed.
    """
    if _has_date_type(df):
        return df.where(period.holds())
    if period.length <= _MAX_IN_LIST_DAYS:
        return filter_by_dates(df, period.days())
    day = col("day")
    in_period = day.between(period.first.isoformat(), period.last.isoformat())
    valid = df.where(in_period & strict_date(day).isNotNull())
    return valid.withColumn("day", day.try_cast("date"))


def filter_by_dates(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Keep rows whose ``day`` string matches one of ``days``, and cast ``day`` to a date."""
    filtered = df.where(is_in_literals("day", [day.isoformat() for day in days]))
    return filtered.withColumn("day", expr("try_cast(day AS date)"))


def filter_attributable_events(df: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep the events in ``period`` with a non-null user and offer."""
    return filter_by_period(df, period).where(is_attributable())


def find_invalid_date_rows(logs: DataFrame) -> DataFrame:
    """Return the rows without a valid date, which :func:`filter_by_period` always drops."""
    return logs.where(strict_date(col("day")).isNull())


def get_latest_print_date(logs: DataFrame) -> date | None:
    """Return the date of the latest print, or None if there is none."""
    day = col("day") if _has_date_type(logs) else strict_date(col("day"))
    return logs.where(is_from_logs(PRINTS)).agg(F.max(day)).first()[0]


def resolve_calendar(
    logs: DataFrame, week_start: date | None = None, history_days: int = HISTORY_DAYS
) -> Calendar:
    """Return the calendar starting on ``week_start``, defaulting to the week of the latest print.

    Finding the latest print costs a single-column scan, but lets the job filter its own scans by
    date literals and prune the files of all other weeks.
    """
    if week_start:
        return Calendar(week_start, history_days)
    return Calendar.week_of(get_latest_print_date(logs), history_days)


@dataclass(frozen=True)
class DateValidationReport:
    """Results of a single validation pass over the logs' date columns."""

    records: int
    bad_dates: dict[str, int]
    latest_print: date | None

    def calendar(
        self, week_start: date | None, history_days: int = HISTORY_DAYS
    ) -> Calendar:
        """Return the same calendar as :func:`resolve_calendar`, without another scan."""
        if week_start:
            return Calendar(week_start, history_days)
        return Calendar.week_of(self.latest_print, history_days)


def report_invalid_dates(logs: DataFrame) -> DateValidationReport:
    """Count and warn about the rows in each log that are ignored for having no valid date."""
    date_counts = (
        logs.groupBy("log_name", "day")
        .count()
        .withColumn("day", strict_date(col("day")))
    )
    log_stats = (
        date_counts.groupBy("log_name")
        .agg(
            F.sum("count").alias("records"),
            F.sum(when(col("day").isNull(), col("count"))).alias("bad_dates"),
            F.max("day").alias("latest"),
        )
        .collect()
    )
    report = DateValidationReport(
        records=sum(row.records for row in log_stats),
        bad_dates={row.log_name: row.bad_dates for row in log_stats if row.bad_dates},
        latest_print=next(
            (row.latest for row in log_stats if row.log_name == PRINTS), None
        ),
    )
    for log_name, invalid_count in sorted(report.bad_dates.items()):
        logger.warning("%d rows of %s have no valid date", invalid_count, log_name)
    return report


def _has_date_type(df: DataFrame) -> bool:
    return isinstance(df.schema["day"].dataType, DateType)
