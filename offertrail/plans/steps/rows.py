"""Row-level steps: projection, date handling and filtering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_json

from offertrail.functions.dates import date_text, iso_week_columns, strict_date
from offertrail.functions.events import day_offer_key, build_event_data
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_by_period,
    resolve_calendar,
)
from offertrail.periods import Calendar
from offertrail.schemas import PAYS, PRINTS, TAPS
from offertrail.sources.inputs import read_input, read_logs


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the three print columns used by the reports."""
    return read_logs(spark, data_dir, PRINTS).select("day", *USER_OFFER_KEYS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the payment columns to match the wide table."""
    column_mapping = {"pay_date": "day_prints", "value_prop": "value_prop_pays"}
    return read_input(spark, data_dir, PAYS).withColumnsRenamed(column_mapping)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's distinct raw date strings with their row counts and parsed dates."""
    date_groups = read_logs(spark, data_dir).groupBy(
        "log_name", col("day").alias("day_text")
    )
    date_counts = date_groups.agg(count("*").alias("records"))
    return date_counts.withColumn("day", strict_date(col("day_text")))


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ISO year and week number to each print."""
    return filter_by_period(project_columns(spark, data_dir)).select(
        "*", *iso_week_columns(col("day"))
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its date and the formatted date string used in exports."""
    payments = filter_by_period(read_logs(spark, data_dir, PAYS))
    return payments.select(
        "day", date_text(col("day")).alias("day_text"), *USER_OFFER_KEYS, "total"
    )


def concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each print and tap with the composite day-offer key used to match clicks."""
    events = filter_by_period(read_logs(spark, data_dir, PRINTS, TAPS))
    composite_key = day_offer_key(col("day"), col("value_prop"))
    return events.select("log_name", "user_id", composite_key.alias("day_value_prop"))


def nest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each print with the export's nested ``event_data`` serialized as JSON."""
    event_json = to_json(
        build_event_data(col("value_prop")), {"ignoreNullFields": "false"}
    )
    prints = filter_by_period(project_columns(spark, data_dir))
    return prints.select("day", event_json.alias("event_data"), "user_id")


def filter_target_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prints in the target (latest) week."""
    prints, calendar = _read_prints_and_calendar(spark, data_dir)
    return filter_by_period(prints, calendar.target)


def filter_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prints in the three weeks before the target week."""
    prints, calendar = _read_prints_and_calendar(spark, data_dir)
    return filter_by_period(prints, calendar.history)


def filter_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prints in the last four weeks: the target week and its history window."""
    prints, calendar = _read_prints_and_calendar(spark, data_dir)
    return filter_by_period(prints, calendar.span)


def label_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prints in the last four weeks, labeled with their period in ``week_prints``."""
    prints, calendar = _read_prints_and_calendar(spark, data_dir)
    return filter_by_period(prints, calendar.span).withColumn(
        "week_prints", calendar.label()
    )


def _read_prints_and_calendar(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Calendar]:
    prints = read_logs(spark, data_dir, PRINTS)
    return prints.select("day", *USER_OFFER_KEYS), resolve_calendar(prints)
