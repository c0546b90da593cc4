"""Scans and distinct counts on large inputs are split into tasks of bounded size."""

import re
from dataclasses import replace
from datetime import date, timedelta

import pytest

from offertrail.operators.events import resolve_calendar
from offertrail.operators.spreading import BYTES_PER_TASK_CONF, ROWS_PER_TASK_CONF
from offertrail.plans.models import recommendations
from offertrail.plans.models.examples import build_weekly_examples
from offertrail.sources.inputs import read_logs, stream_logs
from offertrail.streaming import serving
from tests.jobs import JOBS
from tests.support import (
    add_rows,
    assert_matches_reference_sql,
    event,
    payment,
    get_physical_plan,
    write_tables,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def large_dir(spark, settings, tmp_path):
    """Write 20-file logs that count as large but that Spark would scan in one task each."""
    settings(BYTES_PER_TASK_CONF, 4000)
    settings("spark.sql.files.minPartitionNum", 1)
    for key in (MAX_PARTITION_BYTES_KEY, "spark.sql.files.openCostInBytes"):
        # Set the key through the fixture before unsetting it so it is restored after the test.
        settings(key, 1)
        spark.conf.unset(key)
    write_tables(tmp_path / "in")
    for user_id in range(20):
        prints = [
            event("2020-11-20", user_id, "a"),
            event("2020-12-01", user_id, "b", 1),
        ]
        add_rows(tmp_path / "in", "prints", prints)
        add_rows(tmp_path / "in", "taps", [prints[user_id % 2]])
        add_rows(tmp_path / "in", "pays", [payment("2020-11-25", user_id, "a", 3)])
    return str(tmp_path / "in")


def test_user_state_splits_scans_and_ignores_invalid_dates(spark, large_dir, tmp_path):
    job = serving.user_offer_state_job(stream_logs(spark, large_dir), f"{tmp_path}/out")
    partition_counts = []

    def record_partition_count(batch_df, batch_id):
        partition_counts.append(batch_df.rdd.getNumPartitions())
        job.apply_batch(batch_df, batch_id)

    replace(job, apply_batch=record_partition_count).catch_up()
    assert partition_counts[0] > 3
    assert dict(job.stream.dtypes)["day"] == "string"

    late_events = [
        event("2020-12-2", 1, "a"),
        event(None, 99, "a"),
        event("2020-12-02", 2, "a"),
    ]
    add_rows(large_dir, "prints", [*late_events, event("2020-11-31", 2, "a")])
    assert_matches_reference_sql(job.catch_up(), "stream_user_prop_state", large_dir)
    assert job.table.versions([1]).select("user_id", "views_3w").collect() == [(2, 2)]


def get_scan_task_counts(df):
    """Return the number of tasks for each file scan in the physical plan."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [scans.apply(i).inputRDD().getNumPartitions() for i in range(scans.size())]


def test_training_examples_split_scans_into_multiple_tasks(spark, large_dir):
    logs = read_logs(spark, large_dir)
    examples_df = build_weekly_examples(logs, resolve_calendar(logs))
    assert min(get_scan_task_counts(examples_df)) > 1
    assert (
        examples_df.where("weeks_ago = 0 AND views_3w = 1 AND pays_3w = 1").count()
        == 20
    )


def test_explicit_max_partition_bytes_is_preserved(spark, large_dir, settings):
    settings(MAX_PARTITION_BYTES_KEY, "128m")
    assert get_scan_task_counts(read_logs(spark, large_dir)) == [1, 1, 1]


def test_small_logs_leave_max_partition_bytes_unset(spark, large_dir, settings):
    settings(BYTES_PER_TASK_CONF, 1 << 20)
    read_logs(spark, large_dir)
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is None


def test_hits_count_distinct_users_without_extra_shuffle(spark):
    recommendations_df = spark.createDataFrame(
        [(1, 1, "a", 0.9), (1, 2, "b", 0.8), (2, 1, "a", 0.9), (3, 1, "c", 0.9)],
        "user_id bigint, slot int, value_prop string, score double",
    )
    examples_df = spark.createDataFrame(
        [
            (1, "a", 0, 1),
            (1, "b", 0, 1),
            (2, "b", 0, 1),
            (3, "c", 1, 1),
            (3, "c", 0, 0),
        ],
        "user_id bigint, value_prop string, weeks_ago int, engaged int",
    )
    hits_df = recommendations._compute_hits(recommendations_df, ["a", "b"], examples_df)
    assert get_physical_plan(hits_df).count("Exchange hashpartitioning") == 1
    assert hits_df.collect() == [(1, 2)]
    assert recommendations._compute_hits(
        recommendations_df, [], examples_df.limit(0)
    ).collect() == [(0, 0)]


def test_history_on_all_offers_splits_scans_into_multiple_tasks(spark, large_dir):
    history_df = JOBS["history_on_all_props"](spark, large_dir)
    assert min(get_scan_task_counts(history_df)) > 1
    assert_matches_reference_sql(history_df, "history_on_all_props", large_dir)


def test_history_on_all_offers_does_not_buffer_rows_after_fan_out(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        prints=[
            *[event("2020-11-09", 1, "a")] * 2,
            event("2020-11-30", 1, "a"),
            event("2020-12-06", 1, "c"),
            event("2020-11-20", 2, "a"),
        ],
        taps=[event("2020-11-09", 1, "a"), event("2020-11-20", 1, "d")],
        pays=[
            payment("2020-11-14", 1, "b", 5),
            payment("2020-11-15", 1, "b", None),
            payment("2020-12-06", 1, "b", 7),
        ],
    )
    history_df = JOBS["history_on_all_props"](spark, data_dir)
    after_sort, before_sort = get_physical_plan(history_df).split("+- Sort ")
    assert "Aggregate" not in after_sort
    assert "Exchange" in before_sort.splitlines()[1]
    assert sorted(history_df.collect()) == [
        (1, date(2020, 11, 30), "a", True, 2, 2, 0, 0),
        (1, date(2020, 11, 30), "b", False, 0, 0, 2, 5),
        (1, date(2020, 12, 6), "a", False, 1, 0, 0, 0),
        (1, date(2020, 12, 6), "b", False, 0, 0, 1, 0),
    ]


def test_history_on_all_offers_excludes_days_outside_rolling_window(spark, tmp_path):
    days = [str(date(2020, 12, 6) - timedelta(days_ago)) for days_ago in range(30)]
    prints = [event(day, 1, "a") for day in days]
    pays = [payment(day, 1, "a", 2**days_ago) for days_ago, day in enumerate(days)]
    data_dir = write_tables(tmp_path, prints=prints, taps=prints[::2], pays=pays)
    history_df = JOBS["history_on_all_props"](spark, data_dir)
    assert [row.views_3w for row in history_df.collect()] == [21] * 7
    assert_matches_reference_sql(history_df, "history_on_all_props", data_dir)


def test_profile_avoids_expand_and_splits_scans(spark, large_dir):
    add_rows(large_dir, "prints", [event("2020-12-01", None, None)] * 2)
    profile_df = JOBS["data_quality_profile"](spark, large_dir)
    assert "Expand" not in get_physical_plan(profile_df)
    assert min(get_scan_task_counts(profile_df)) > 1
    assert_matches_reference_sql(profile_df, "data_quality_profile", large_dir)


def test_position_click_rate_splits_scans_into_multiple_tasks(spark, large_dir):
    rates_df = JOBS["position_click_rate"](spark, large_dir)
    assert min(get_scan_task_counts(rates_df)) > 1
    assert_matches_reference_sql(rates_df, "position_click_rate", large_dir)


def test_position_click_rate_sizes_shuffle_by_row_count(spark, settings, tmp_path):
    days = [f"2020-11-{day}" for day in range(10, 30)]
    prints = [
        event(day, user_id, offer)
        for user_id in range(50)
        for offer in "abcd"
        for day in days
    ]
    data_dir = write_tables(tmp_path, prints=prints, taps=prints[::5])
    settings(BYTES_PER_TASK_CONF, 500)
    settings(ROWS_PER_TASK_CONF, 100)
    rates_df = JOBS["position_click_rate"](spark, data_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(user_id.*, (\d+)\), ", get_physical_plan(rates_df)
    )
    assert partition_counts == ["48"]
    assert_matches_reference_sql(rates_df, "position_click_rate", data_dir)
