"""Daily totals per user and offer, refreshed incrementally from new bronze loads."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from offertrail.functions.dates import timestamp_literal, strict_date
from offertrail.functions.numbers import to_money
from offertrail.operators.activity import aggregate_daily_activity
from offertrail.operators.events import filter_by_dates, is_attributable
from offertrail.operators.loads import (
    LOAD_KEYS,
    get_latest_loads,
    filter_loaded_before,
    parse_valid_logs,
    rows_of,
)
from offertrail.periods import ALL_TIME
from offertrail.plans.bronze.merge import WEEKLY_CUTOFFS
from offertrail.session import run_concurrently
from offertrail.sources.files import read_parquet, replace_partitions
from offertrail.sources.inputs import read_loads
from offertrail.sources.ledger import LOAD_SCHEMA, LoadLedger
from offertrail.sources.tables import AppendTable
from offertrail.storage import new_temp_path

TOTALS_SCHEMA = (
    "day date, user_id bigint, value_prop string, "
    "views bigint, clicks bigint, pay_count bigint, pay_sum decimal(38,2)"
)


def daily_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS,
) -> DataFrame:
    """Refresh daily views, clicks and payments from new, late-arriving and corrected loads.

    Runs one refresh for the loads before each cutoff, then a final one for the remaining loads.
    """
    loads = read_loads(spark, data_dir)
    totals_table = DailyTotalsTable(spark, output_dir or new_temp_path(spark, "silver"))
    for cutoff in (*cutoffs, None):
        totals_table.refresh(filter_loaded_before(loads, cutoff))
    return totals_table.read()


class DailyTotalsTable:
    """Totals partitioned by day, with a ledger of processed loads and a load-to-day index."""

    def __init__(self, spark: SparkSession, silver_dir: str) -> None:
        self.spark = spark
        self.path = f"{silver_dir}/daily_totals"
        self.ledger = LoadLedger(spark, f"{silver_dir}/_ledgers/daily_totals")
        self.days_of_loads = AppendTable(
            spark,
            f"{silver_dir}/_indexes/daily_totals",
            f"{LOAD_SCHEMA}, day date, count bigint",
        )

    def refresh(self, archive: DataFrame) -> list[date]:
        """Recompute the day partitions affected by new loads and return their dates.

        A day is affected if it appears in any load of a changed file, so days emptied by a reload
        are cleared too. Each partition is rebuilt in full, which makes the refresh idempotent.
        """
        candidate_loads = self._possibly_unseen(archive)
        changed_file_loads = self.ledger.changed_files(candidate_loads)
        if changed_file_loads is None:
            return []
        new_loads = changed_file_loads.where("is_new")
        day_counts = candidate_loads.groupBy(
            *LOAD_KEYS, strict_date(col("day")).alias("day")
        ).count()
        day_counts = day_counts.join(new_loads, list(LOAD_KEYS), "semi")
        self.days_of_loads.append(day_counts, self.days_of_loads.next_batch())

        day_index = self.days_of_loads.read()
        affected_days_df = (
            day_index.join(changed_file_loads, list(LOAD_KEYS), "semi")
            .select("day")
            .dropna()
            .distinct()
        )
        known_loads = self.ledger.recorded().unionByName(new_loads.select(*LOAD_KEYS))
        day_rows, current_df = run_concurrently(
            self.spark,
            # Even with incorrect source clocks, the calendar length bounds the distinct dates.
            [
                partial(affected_days_df.take, ALL_TIME.length),
                partial(rows_of, archive, get_latest_loads(known_loads)),
            ],
        )
        affected_days = sorted(row.day for row in day_rows)
        events = parse_valid_logs(filter_by_dates(current_df, affected_days)).where(
            is_attributable()
        )
        totals = aggregate_daily_activity(events).withColumn(
            "pay_sum", to_money(col("pay_sum"))
        )
        replace_partitions(
            totals.hint("rebalance", "day"), self.path, "day", affected_days
        )
        self.ledger.record(changed_file_loads)
        return affected_days

    def read(self) -> DataFrame:
        """Return one row per day, user and offer with a print or a payment."""
        return read_parquet(self.spark, self.path, TOTALS_SCHEMA)

    def _possibly_unseen(self, archive: DataFrame) -> DataFrame:
        """Return the loads after the high-water mark, so the scan can skip older files.

        Falls back to the full archive if its row count, available from the Parquet footers,
        shows that a late load has arrived with an older timestamp.
        """
        recorded_df = (
            self.days_of_loads.read()
            .distinct()
            .join(self.ledger.recorded(), list(LOAD_KEYS))
        )
        recorded_count, high_water_mark = recorded_df.agg(
            F.sum("count"), F.max("load_timestamp")
        ).first()
        if high_water_mark is None:
            return archive
        newer_loads = archive.where(
            col("load_timestamp") > timestamp_literal(high_water_mark)
        )
        return (
            newer_loads
            if archive.count() == recorded_count + newer_loads.count()
            else archive
        )
