"""Tests for incremental jobs: partition rewrites, failure recovery and idempotency."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, hour

from offertrail.operators.loads import filter_loaded_before
from offertrail.plans.bronze.changes import update_change_feed
from offertrail.plans.bronze.merge import CurrentPaymentsTable
from offertrail.plans.features.backfill import print_features_backfill
from offertrail.plans.gold.refresh import RollingPaymentsReport, payments_report_refresh
from offertrail.plans.silver.daily import silver_reprocess
from offertrail.plans.silver.totals import DailyTotalsTable
from offertrail.sources.inputs import read_loads
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_reference_sql,
    to_multiset,
    event,
    get_file_mtimes,
    load,
    payment,
    stopped_before_marker,
    write_tables,
)

CUTOFF = datetime(2020, 11, 20)


def test_merge_handles_out_of_order_loads_interruption_and_rerun(
    spark, awkward_dir, tmp_path
):
    loads_df = read_loads(spark, awkward_dir, "pays")
    payments_table = CurrentPaymentsTable(spark, str(tmp_path))
    payments_table.merge(loads_df.where(col("load_timestamp") >= str(CUTOFF)))
    with stopped_before_marker("_ledgers"):
        payments_table.merge(filter_loaded_before(loads_df, CUTOFF))
    payments_table.merge(filter_loaded_before(loads_df, CUTOFF))
    assert_matches_reference_sql(
        payments_table.read(), "bronze_merge_loads", awkward_dir
    )
    mtimes_before = get_file_mtimes(tmp_path)
    payments_table.merge(loads_df)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_change_feed_ingests_late_loads_idempotently(spark, awkward_dir, tmp_path):
    loads_df = read_loads(spark, awkward_dir, "pays")
    update_change_feed(loads_df.where(hour("load_timestamp") == 0), str(tmp_path))
    with stopped_before_marker("_ledgers"):
        update_change_feed(loads_df, str(tmp_path))
    update_change_feed(loads_df, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    feed_df = update_change_feed(loads_df, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_reference_sql(feed_df, "bronze_change_capture", awkward_dir)


def test_refresh_rewrites_only_affected_partitions_and_clears_empty_ones(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        print_loads=load("a", "2020-11-02", [event("2020-11-01", 1, "x")])
        + load("b", "2020-11-03", [event("2020-11-02", 1, "x")] * 2),
        tap_loads=load("late", "2020-11-25", [event("2020-11-02", 1, "x")]),
        pay_loads=load("c", "2020-11-04", [payment("2020-11-03", 1, "x", 5)])
        + load("c", "2020-11-26", [payment("2020-11-04", 1, "x", 6)]),
    )
    archive_df = read_loads(spark, data_dir)
    totals_table = DailyTotalsTable(spark, f"{tmp_path}/silver")
    totals_table.refresh(filter_loaded_before(archive_df, CUTOFF))
    mtimes_before = get_file_mtimes(f"{totals_table.path}/day=2020-11-01")
    with stopped_before_marker("_ledgers"):
        totals_table.refresh(archive_df)
    assert [day.day for day in totals_table.refresh(archive_df)] == [2, 3, 4]
    assert totals_table.refresh(archive_df) == []
    assert (
        mtimes_before
        and get_file_mtimes(f"{totals_table.path}/day=2020-11-01") == mtimes_before
    )
    assert to_multiset(totals_table.read()) == to_multiset(
        [
            (date(2020, 11, 1), 1, "x", 1, 0, 0, 0),
            (date(2020, 11, 2), 1, "x", 2, 2, 0, 0),
            (date(2020, 11, 4), 1, "x", 0, 0, 1, 6),
        ]
    )


def test_refresh_detects_late_loads_with_older_timestamps(spark, awkward_dir, tmp_path):
    archive_df = read_loads(spark, awkward_dir)
    totals_table = DailyTotalsTable(spark, str(tmp_path))
    totals_table.refresh(archive_df.where(col("load_timestamp") >= str(CUTOFF)))
    totals_table.refresh(archive_df)
    assert_matches_reference_sql(
        totals_table.read(), "daily_totals_refresh", awkward_dir
    )


def test_rolling_report_matches_rebuild_after_interruption_and_rerun(
    spark, awkward_dir, tmp_path
):
    def refresh(**options):
        return payments_report_refresh(
            spark, awkward_dir, output_dir=str(tmp_path), **options
        )

    with stopped_before_marker(f"_commits/{date(2020, 11, 30).toordinal():012d}"):
        refresh()
    refresh()
    mtimes_before = get_file_mtimes(tmp_path)
    changes_df = refresh()
    assert get_file_mtimes(tmp_path) == mtimes_before
    assert_matches_reference_sql(changes_df, "payments_report_refresh", awkward_dir)
    assert {row.action for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
        "keep",
    }
    expected_df = changes_df.where("action != 'delete'").drop(
        "action", "old_count", "old_sum"
    )
    assert to_multiset(
        RollingPaymentsReport(spark, str(tmp_path)).table.read()
    ) == to_multiset(expected_df)
    with pytest.raises(ValueError, match="already moved past"):
        refresh(week_start=date(2020, 11, 16))


def test_backfill_resumes_and_rebuilds_single_weeks(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", **generate_edge_case_tables())
    table_dir = tmp_path / "gold" / "print_features_by_week"

    def backfill(**options):
        return print_features_backfill(
            spark, data_dir, output_dir=f"{tmp_path}/gold", **options
        )

    def get_changed_partitions(mtimes):
        return {
            path.parent.name
            for path in get_file_mtimes(table_dir).keys() ^ mtimes.keys()
        }

    with stopped_before_marker("2020-12-07"):
        backfill(weeks_per_pass=4)
    mtimes_before = get_file_mtimes(table_dir)
    assert_matches_reference_sql(backfill(), "print_features_backfill", data_dir)
    assert "week_start=2020-11-02" not in get_changed_partitions(mtimes_before)
    assert "week_start=2020-12-07" in get_changed_partitions(mtimes_before)

    add_rows(data_dir, "prints", [event("2020-11-17", 77, "late")])
    mtimes_before = get_file_mtimes(table_dir)
    backfill(first_week=date(2020, 11, 16), last_week=date(2020, 11, 18), rebuild=True)
    assert get_changed_partitions(mtimes_before) == {"week_start=2020-11-16"}

    add_rows(data_dir, "prints", [event("2021-01-09", 1, "point")] * 3)
    mtimes_before = get_file_mtimes(table_dir)
    assert_matches_reference_sql(backfill(), "print_features_backfill", data_dir)
    assert get_changed_partitions(mtimes_before) == {"week_start=2021-01-04"}


def test_reprocess_respects_as_of_time_without_modifying_bronze(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        print_loads=load("a", "2020-11-02T08:00", [event("2020-11-01", 1, "first")])
        + load("a", "2020-11-02T09:00", [event("2020-11-01", 1, "second")])
        + load("a", "2020-11-02T09:00:01", [event("2020-11-01", 1, "third")]),
    )
    mtimes_before = get_file_mtimes(data_dir)
    wide_df = silver_reprocess(spark, data_dir, as_of=datetime(2020, 11, 2, 9))
    assert [row.value_prop_prints for row in wide_df.collect()] == ["second"]
    assert get_file_mtimes(data_dir) == mtimes_before
