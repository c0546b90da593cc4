"""Incremental refresh of the payments report, upserting only the changed rows."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from offertrail.operators.activity import aggregate_payments
from offertrail.operators.events import USER_OFFER_KEYS, filter_attributable_events
from offertrail.operators.loads import current_rows, filter_loaded_before
from offertrail.periods import DAYS_PER_WEEK, Calendar, add_days
from offertrail.schemas import PAYS
from offertrail.session import run_concurrently
from offertrail.sources.files import read_parquet, store
from offertrail.sources.inputs import read_loads
from offertrail.sources.layers import audit_path
from offertrail.sources.tables import DELETED_COLUMN, UpsertTable
from offertrail.storage import new_temp_path

# Default target week and timestamp of the previous run.
DEFAULT_WEEK = date(2020, 11, 30)
DEFAULT_PREVIOUS_RUN = datetime(2020, 11, 24)

ENTRY_SCHEMA = (
    "user_id bigint, value_prop string, pay_count bigint, pay_sum decimal(38,2)"
)
CHANGE_SCHEMA = (
    "user_id bigint, value_prop string, action string, "
    "old_count bigint, old_sum decimal(38,2), new_count bigint, new_sum decimal(38,2)"
)


def payments_report_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date = DEFAULT_WEEK,
    previous_run: datetime = DEFAULT_PREVIOUS_RUN,
) -> DataFrame:
    """Refresh the payments report for ``week_start`` and return the change log.

    If the table has no batches yet, it is first seeded with the previous week's report as of
    ``previous_run``.
    """
    report = RollingPaymentsReport(spark, output_dir or new_temp_path(spark, "gold"))
    loads = read_loads(spark, data_dir, PAYS)

    def seed_previous_week() -> None:
        if not report.table.batches():
            previous_week = add_days(week_start, -DAYS_PER_WEEK)
            entries = report_entries(
                filter_loaded_before(loads, previous_run), previous_week
            )
            report.table.upsert(entries, previous_week.toordinal())

    _, entries = run_concurrently(
        spark, [seed_previous_week, partial(report_entries, loads, week_start)]
    )
    return report.roll_to(week_start, entries)


def report_entries(loads: DataFrame, week_start: date) -> DataFrame:
    """Aggregate current payment rows by user and offer for the three weeks before ``week_start``."""
    payments = filter_attributable_events(
        current_rows(loads), Calendar(week_start).history
    )
    return aggregate_payments(payments, *USER_OFFER_KEYS)


class RollingPaymentsReport:
    """The payments report table. Each week is a single batch, so it is merged at most once."""

    def __init__(self, spark: SparkSession, gold_dir: str) -> None:
        self.gold_dir = gold_dir
        self.table = UpsertTable(
            spark, f"{gold_dir}/rolling_payments", ENTRY_SCHEMA, USER_OFFER_KEYS
        )

    def roll_to(self, week_start: date, entries: DataFrame) -> DataFrame:
        """Update the report to match ``entries`` and return the week's change log.

        The change log is written before the merge. Rerunning a merged week returns the stored log.
        """
        batch_id = week_start.toordinal()
        changes_path = audit_path(self.gold_dir, f"rolling_payments/{week_start}")
        if self.table.has_batch(batch_id):
            return read_parquet(self.table.spark, changes_path, CHANGE_SCHEMA)
        if batch_id < self.table.next_batch():
            raise ValueError(
                f"The report has already moved past the week of {week_start}"
            )
        changes = store(diff_entries(self.table.read(), entries), changes_path)
        upsert_df = changes.where(col("action") != "keep").select(
            *USER_OFFER_KEYS,
            col("new_count").alias("pay_count"),
            col("new_sum").alias("pay_sum"),
            (col("action") == "delete").alias(DELETED_COLUMN),
        )
        self.table.upsert(upsert_df, batch_id)
        return changes


def diff_entries(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two reports and assign each entry an ``action``: insert, delete, update or keep."""
    joined_df = old_df.withColumnsRenamed(
        {"pay_count": "old_count", "pay_sum": "old_sum"}
    ).join(
        new_df.withColumnsRenamed({"pay_count": "new_count", "pay_sum": "new_sum"}),
        list(USER_OFFER_KEYS),
        "full",
    )
    is_unchanged = (col("old_count") == col("new_count")) & (
        col("old_sum") == col("new_sum")
    )
    action = (
        when(col("old_count").isNull(), "insert")
        .when(col("new_count").isNull(), "delete")
        .when(is_unchanged, "keep")
        .otherwise("update")
    )
    return joined_df.select(
        *USER_OFFER_KEYS,
        action.alias("action"),
        "old_count",
        "old_sum",
        "new_count",
        "new_sum",
    )
