"""Per-user reports for the three weeks before the target week, counting each event once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from offertrail.operators.activity import (
    aggregate_activity,
    aggregate_daily_activity,
    aggregate_payments,
)
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_attributable_events,
    resolve_calendar,
    is_from_logs,
)
from offertrail.operators.spreading import spread
from offertrail.plans.gold.report_tables import (
    CLICKS,
    PAYMENTS,
    VIEWS,
    ReportSpec,
    collect_user_maps,
    read_csv_entries,
    materialize_user_maps,
    write_csv_reports,
)
from offertrail.schemas import PAYS, PRINTS, TAPS
from offertrail.sources.files import FileFormat
from offertrail.sources.inputs import read_logs
from offertrail.storage import new_temp_path


def views_by_prop(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Write the report of view counts per user and offer, and return its entries."""
    prints = filter_history_events(read_logs(spark, data_dir, PRINTS), week_start)
    return publish_report(
        VIEWS, aggregate_view_entries(prints), output_dir, file_format
    )


def clicks_by_prop(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Write clicked print counts per user and viewed offer, including zeros; return the entries."""
    events = filter_history_events(read_logs(spark, data_dir, PRINTS, TAPS), week_start)
    return publish_report(
        CLICKS, aggregate_event_entries(events), output_dir, file_format
    )


def payments_by_prop(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    file_format: FileFormat = "parquet",
) -> DataFrame:
    """Write the report of payment counts and totals per user and offer, and return its entries.

    Payments are included with or without a matching print. Prints only determine the target week.
    """
    events = filter_history_events(read_logs(spark, data_dir, PRINTS, PAYS), week_start)
    return publish_report(
        PAYMENTS, aggregate_payments(events, *USER_OFFER_KEYS), output_dir, file_format
    )


def read_map_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
) -> DataFrame:
    """Write the three reports as CSV, read them back, and merge their entries by user and offer.

    Views and clicks are null for entries with no prints, as are payment metrics with no payments.
    """
    gold_dir = output_dir or new_temp_path(spark, "gold")
    events = filter_history_events(read_logs(spark, data_dir), week_start)
    write_csv_reports(materialize_user_maps(aggregate_event_entries(events)), gold_dir)
    return read_csv_entries(spark, gold_dir)


def preview_head(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date | None = None,
    users: int = 5,
) -> DataFrame:
    """Preview the views report by returning all entries for the users with the lowest IDs.

    Users are filtered before aggregation to avoid computing the full report.
    """
    prints = filter_history_events(read_logs(spark, data_dir, PRINTS), week_start)
    first_users = prints.select("user_id").distinct().orderBy("user_id").take(users)
    return aggregate_view_entries(
        prints.where(col("user_id").isin([row.user_id for row in first_users]))
    )


def filter_history_events(logs: DataFrame, week_start: date | None = None) -> DataFrame:
    """Filter to events in the history period that have both a user and an offer."""
    return filter_attributable_events(logs, resolve_calendar(logs, week_start).history)


def aggregate_view_entries(events: DataFrame) -> DataFrame:
    """Count ``views`` per user and offer."""
    return (
        events.where(is_from_logs(PRINTS))
        .groupBy(*USER_OFFER_KEYS)
        .agg(count("*").alias("views"))
    )


def aggregate_event_entries(events: DataFrame) -> DataFrame:
    """Aggregate all four metrics by user and offer, with nulls for absent prints or payments."""
    # Each user has few daily rows, and the later map aggregation reuses this shuffle.
    totals = aggregate_activity(
        spread(aggregate_daily_activity(events), "user_id"), *USER_OFFER_KEYS
    )
    has_views = col("views") > 0
    has_payments = col("pay_count") > 0
    return totals.select(
        *USER_OFFER_KEYS,
        *[when(has_views, col(name)).alias(name) for name in ("views", "clicks")],
        *[
            when(has_payments, col(name)).alias(name)
            for name in ("pay_count", "pay_sum")
        ],
    )


def publish_report(
    report: ReportSpec,
    entries: DataFrame,
    gold_dir: str | None,
    file_format: FileFormat,
) -> DataFrame:
    """Overwrite a report, read it back, and return its entries."""
    spark = entries.sparkSession
    gold_dir = gold_dir or new_temp_path(spark, "gold")
    report.write(collect_user_maps(entries, report), gold_dir, file_format)
    return report.entries(report.read(spark, gold_dir, file_format))
