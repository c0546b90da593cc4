"""Tests that large inputs increase task count rather than task size, with unchanged results."""

import re
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader

from offertrail.operators.events import resolve_calendar
from offertrail.operators.joins import BROADCAST_BYTES_CONF_KEY
from offertrail.operators.spreading import HOT_KEY_ROWS_CONF, BYTES_PER_TASK_CONF
from offertrail.plans.bronze.ingest import ingest_landing, read_bronze_logs
from offertrail.plans.models.examples import build_weekly_examples
from offertrail.sources.inputs import read_logs, stream_logs
from offertrail.streaming import serving
from tests.jobs import JOBS
from tests.support import (
    add_rows,
    assert_matches_reference_sql,
    to_multiset,
    event,
    make_landing_lines,
    payment,
    get_physical_plan,
    write_landing,
    write_tables,
)


@pytest.fixture
def as_large(settings):
    """Return a function that makes a few kilobytes count as large and the first user a hot key."""

    def lower_thresholds(bytes_per_task=1500):
        settings(BYTES_PER_TASK_CONF, bytes_per_task)
        settings(HOT_KEY_ROWS_CONF, 20)

    return lower_thresholds


def test_user_state_handles_late_rows_without_python_udfs_and_writes_only_changes(
    spark, as_large, tmp_path
):
    as_large(200)
    data_dir = write_tables(
        tmp_path,
        prints=[event("2020-11-01", 1, "a")] * 30 + [event("2020-11-01", 2, "a")],
        taps=[event("2020-11-22", 1, "a")],
    )
    job = serving.user_offer_state_job(stream_logs(spark, data_dir), f"{tmp_path}/out")
    assert not re.search(
        "Pandas|PySpark", job.stream._jdf.queryExecution().analyzed().toString()
    )
    assert_matches_reference_sql(job.catch_up(), "stream_user_prop_state", data_dir)

    add_rows(data_dir, "prints", [event("2020-11-22", 1, "a")])
    add_rows(
        data_dir,
        "pays",
        [payment("2020-11-01", 1, "a", 1), payment("2020-11-02", 1, "a", 2)],
    )
    assert_matches_reference_sql(job.catch_up(), "stream_user_prop_state", data_dir)
    updated_df = job.table.versions([1]).select(*job.table.columns)
    assert updated_df.collect() == [(1, "a", date(2020, 11, 22), 1, 1, 1, 2)]


def has_more_tasks_than_cores(df):
    """Return whether the plan repartitions by user, always into more partitions than cores."""
    partition_counts = re.findall(
        r"hashpartitioning\(.*user_id.*, (\d+)\), REPARTITION", get_physical_plan(df)
    )
    return (
        min(map(int, partition_counts), default=0)
        > df.sparkSession.sparkContext.defaultParallelism
    )


def test_matrix_stays_sparse_during_aggregation(spark, as_large, awkward_dir):
    expected = to_multiset(JOBS["user_prop_matrix"](spark, awkward_dir))
    as_large()
    matrix_df = JOBS["user_prop_matrix"](spark, awkward_dir)
    assert "pivotfirst" not in get_physical_plan(matrix_df)
    assert has_more_tasks_than_cores(matrix_df)
    assert to_multiset(matrix_df) == expected


def test_ingest_reads_selected_files_once_despite_glob_characters_in_path(
    spark, tmp_path
):
    selected_delivery = "w[1]{a,b}*?"
    lines = [
        line
        for user, delivery in enumerate([selected_delivery, "w1ax"])
        for line in make_landing_lines(
            delivery, "prints.json", [f'{{"user_id": {user}}}']
        )
    ]
    landing = write_landing(tmp_path / "in", lines)
    with mock.patch.object(
        DataFrameReader, "text", autospec=True, side_effect=DataFrameReader.text
    ) as text_spy:
        ingest_landing(
            spark, landing, f"{tmp_path}/bronze", deliveries={selected_delivery}
        )
    assert [
        len(spark.read.text(call.args[1]).inputFiles())
        for call in text_spy.call_args_list
    ] == [1]
    bronze_df = read_bronze_logs(spark, f"{tmp_path}/bronze")
    assert bronze_df.select("delivery", "user_id").collect() == [(selected_delivery, 0)]
    assert (
        ingest_landing(spark, landing, f"{tmp_path}/bronze", deliveries={"absent"})
        == {}
    )


def test_training_examples_scale_partition_count(spark, as_large, awkward_dir):
    logs_df = read_logs(spark, awkward_dir)
    calendar = resolve_calendar(logs_df)
    expected = to_multiset(build_weekly_examples(logs_df, calendar))
    as_large()
    examples_df = build_weekly_examples(logs_df, calendar)
    assert has_more_tasks_than_cores(examples_df)
    assert to_multiset(examples_df) == expected


def test_recommendation_ranking_scales_partition_count(spark, as_large, tmp_path):
    days = ["2020-11-10", "2020-11-17", "2020-11-24", "2020-12-01"]
    pays = [
        payment(day, user, "abcd"[user % 4], 1) for day in days for user in range(40)
    ]
    data_dir = write_tables(tmp_path, prints=[event(days[-1], 0, "a")], pays=pays)
    as_large(1000)
    recommendations_df = JOBS["prop_recommendations"](spark, data_dir)
    assert len(recommendations_df.inputFiles()) > spark.sparkContext.defaultParallelism
    assert recommendations_df.count() == 3 * 40
    top_ranked_df = recommendations_df.where("slot = 1").select("user_id", "value_prop")
    assert to_multiset(top_ranked_df) == to_multiset(
        (user, "abcd"[user % 4]) for user in range(40)
    )


def test_history_on_all_offers_scales_partition_count(spark, as_large, awkward_dir):
    as_large()
    history_df = JOBS["history_on_all_props"](spark, awkward_dir)
    assert has_more_tasks_than_cores(history_df)
    assert_matches_reference_sql(history_df, "history_on_all_props", awkward_dir)


def test_enrichment_materializes_history_once_and_scales_partition_count(
    spark, as_large, settings, awkward_dir, tmp_path
):
    as_large()
    settings(BROADCAST_BYTES_CONF_KEY, 0)
    enriched_df = serving.stream_print_enrichment(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_matches_reference_sql(enriched_df, "stream_print_enrichment", awkward_dir)
    part_files = list(Path(tmp_path, "weekly_history").rglob("part-*"))
    assert len(part_files) > spark.sparkContext.defaultParallelism

    fail_on_read_df = read_logs(spark, awkward_dir).where(
        "assert_true(user_id = 0) IS NULL"
    )
    prints_stream = stream_logs(spark, awkward_dir, "prints")
    restarted_job = serving.print_enrichment_job(
        prints_stream, fail_on_read_df, date(2020, 11, 30), str(tmp_path)
    )
    assert to_multiset(restarted_job.catch_up()) == to_multiset(enriched_df)


def test_duplicate_profiling_scales_partition_count(
    spark, as_large, settings, awkward_dir
):
    as_large(500)
    settings(HOT_KEY_ROWS_CONF, 2)
    profile_df = JOBS["data_quality_profile"](spark, awkward_dir)
    assert has_more_tasks_than_cores(profile_df)
    assert_matches_reference_sql(profile_df, "data_quality_profile", awkward_dir)


def test_position_click_rate_scales_partition_count(spark, as_large, awkward_dir):
    as_large(1000)
    rates_df = JOBS["position_click_rate"](spark, awkward_dir)
    assert has_more_tasks_than_cores(rates_df)
    assert_matches_reference_sql(rates_df, "position_click_rate", awkward_dir)


def test_state_store_scales_partitions_and_writes_snapshots(
    spark, as_large, awkward_dir, tmp_path
):
    as_large()
    totals_df = JOBS["stream_trailing_payments"](
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    assert_matches_reference_sql(totals_df, "stream_trailing_payments", awkward_dir)
    snapshots = list(tmp_path.glob("trailing_payments/_checkpoint/state/0/*/1.zip"))
    assert len(snapshots) > spark.sparkContext.defaultParallelism
    assert not list(tmp_path.rglob("*.changelog"))
