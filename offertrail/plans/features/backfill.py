"""Feature table backfill, partitioned by week so that each week can be rebuilt independently."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, greatest, lit, sequence

from offertrail import storage
from offertrail.functions.constants import is_in_literals
from offertrail.functions.dates import date_literal, timestamp_literal, start_of_week
from offertrail.operators.activity import (
    FEATURE_COLUMNS,
    build_print_features,
    expand_to_prints,
)
from offertrail.operators.events import USER_OFFER_KEYS, filter_by_period, is_from_logs
from offertrail.operators.joins import lookup_join
from offertrail.operators.loads import FILE_KEYS, diff_consecutive_loads
from offertrail.periods import (
    ALL_TIME,
    HISTORY_DAYS,
    DAYS_PER_WEEK,
    WEEKS_IN_CALENDAR,
    Period,
    add_days,
    monday_of,
)
from offertrail.schemas import PRINTS
from offertrail.sources.files import read_parquet, replace_partitions
from offertrail.sources.inputs import read_loads, read_logs

WEEKS_PER_PASS = 16

# Assumed build time of the stored features when none is provided.
DEFAULT_BUILD_TIME = datetime(2020, 11, 30, 12)

WEEKLY_FEATURES_SCHEMA = (
    "week_start date, day date, user_id bigint, value_prop string, clicked int, "
    "views_3w bigint, clicks_3w bigint, pays_3w bigint, amount_3w decimal(38,2)"
)

_PENDING = "pending"
_FINISHED = "finished"


def print_features_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    first_week: date = ALL_TIME.first,
    last_week: date = ALL_TIME.last,
    rebuild: bool = False,
    weeks_per_pass: int = WEEKS_PER_PASS,
) -> DataFrame:
    """Backfill and return print features for a range of weeks (all weeks by default).

    Finished weeks are skipped, so rerunning an interrupted backfill resumes it. The week of the
    latest print stays open and is rebuilt on every run until a later week has a print. Set
    ``rebuild`` to recompute every week in the range.
    """
    table = WeeklyFeaturesTable(
        spark, output_dir or storage.new_temp_path(spark, "gold")
    )
    period = _expand_to_full_weeks(first_week, last_week)
    if rebuild:
        table.invalidate(period)
    table.fill(read_logs(spark, data_dir), period, weeks_per_pass)
    return table.read().where(period.holds("week_start"))


def stale_feature_weeks(
    spark: SparkSession, data_dir: str, *, built_at: datetime = DEFAULT_BUILD_TIME
) -> DataFrame:
    """List the weeks whose features may be stale because of bronze loads since ``built_at``.

    An added or removed row affects its own week and, through the lookback window, the next three.
    Only the changed rows of a reload count. Weeks starting after ``built_at`` are excluded.
    """
    loads = read_loads(spark, data_dir)
    loaded_since_build = col("load_timestamp") >= timestamp_literal(built_at)
    changed_files = loads.where(loaded_since_build).select(*FILE_KEYS).distinct()
    changes = diff_consecutive_loads(
        lookup_join(loads, changed_files, FILE_KEYS, "semi")
    ).where(loaded_since_build)
    change = col("change")
    day_offsets = explode(sequence(lit(0), lit(HISTORY_DAYS), lit(DAYS_PER_WEEK)))
    return (
        filter_by_period(changes)
        .withColumn("days_later", day_offsets)
        .groupBy(
            date_add(start_of_week(col("day")), col("days_later")).alias("week_start")
        )
        .agg(
            F.sum(greatest(change, lit(0))).alias("added_rows"),
            F.sum(greatest(-change, lit(0))).alias("removed_rows"),
            F.max("load_timestamp").alias("last_changed"),
        )
        .where(col("week_start") <= date_literal(built_at.date()))
    )


class WeeklyFeaturesTable:
    """A feature table partitioned by ``week_start``, with a status marker for each week."""

    def __init__(self, spark: SparkSession, gold_dir: str) -> None:
        self.spark = spark
        self.path = f"{gold_dir}/print_features_by_week"
        self.markers = f"{gold_dir}/_ledgers/print_features_by_week"

    def fill(self, logs: DataFrame, period: Period, weeks_per_pass: int) -> list[date]:
        """Build the unfinished weeks in ``period`` and return their start dates (Mondays).

        Weeks in the same batch share one scan of their overlapping history. Smaller batches lose
        less work if the run is interrupted.
        """
        status_by_week = self._status(period)
        days = logs.where(is_from_logs(PRINTS)).select("day").distinct()
        weeks = filter_by_period(days, Period(period.first, date.max)).select(
            start_of_week(col("day"))
        )
        weeks_with_prints = {row[0] for row in weeks.distinct().take(WEEKS_IN_CALENDAR)}
        open_week = max(weeks_with_prints, default=None)
        candidate_weeks = {
            week for week in weeks_with_prints if week <= period.last
        } | set(status_by_week)
        pending_weeks = sorted(
            week for week in candidate_weeks if status_by_week.get(week) != _FINISHED
        )
        for start in range(0, len(pending_weeks), weeks_per_pass):
            batch = pending_weeks[start : start + weeks_per_pass]
            self.build(logs, batch)
            self._mark([week for week in batch if week != open_week], _FINISHED)
        return pending_weeks

    def build(self, logs: DataFrame, weeks: Sequence[date]) -> None:
        """Overwrite the partitions for ``weeks``, which must be Mondays in ascending order."""
        if not weeks:
            return
        features = (
            build_print_features(logs, _expand_to_full_weeks(weeks[0], weeks[-1]))
            .withColumn("week_start", start_of_week(col("day")))
            .where(is_in_literals("week_start", weeks))
        )
        prints = expand_to_prints(
            features, "week_start", "day", *USER_OFFER_KEYS, "clicked", *FEATURE_COLUMNS
        )
        replace_partitions(prints, self.path, "week_start", weeks)

    def invalidate(self, period: Period) -> None:
        """Mark the stored weeks in ``period`` as pending. Their rows remain until overwritten."""
        self._mark(list(self._status(period)), _PENDING)

    def read(self) -> DataFrame:
        """Read the features for all stored weeks."""
        return read_parquet(self.spark, self.path, WEEKLY_FEATURES_SCHEMA)

    def _status(self, period: Period) -> dict[date, str | None]:
        weeks = map(date.fromisoformat, storage.list_names(self.spark, self.markers))
        return {
            week: storage.read_marker(self.spark, f"{self.markers}/{week}")
            for week in weeks
            if period.first <= week <= period.last
        }

    def _mark(self, weeks: Sequence[date], status: str) -> None:
        for week in weeks:
            storage.write_marker(self.spark, f"{self.markers}/{week}", status)


def _expand_to_full_weeks(start_date: date, end_date: date) -> Period:
    return Period(
        monday_of(start_date), add_days(monday_of(end_date), DAYS_PER_WEEK - 1)
    )
