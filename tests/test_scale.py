"""Test that jobs return the same results on large- and skewed-input code paths and limit scans."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from offertrail.operators import wide
from offertrail.operators.activity import build_print_features, expand_to_prints
from offertrail.operators.events import filter_by_period, resolve_calendar
from offertrail.operators.joins import BROADCAST_BYTES_CONF_KEY, HOT_KEY_ROWS_CONF_KEY
from offertrail.plans.gold.exports import flagged_prints
from offertrail.sources.inputs import read_logs
from tests.jobs import JOBS
from tests.support import (
    assert_matches_reference_sql,
    event,
    payment,
    get_physical_plan,
    write_tables,
)


@pytest.mark.parametrize(
    "name",
    [
        "silver_daily",
        "silver_conform",
        "landing_validation",
        "bronze_change_capture",
        "payment_attribution",
        "grain_reconciliation",
        "value_counts",
        "stream_print_enrichment",
    ],
)
def test_job_matches_reference_with_hot_keys_and_no_broadcast(
    spark, settings, awkward_dir, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings(BROADCAST_BYTES_CONF_KEY, 0)
    settings(HOT_KEY_ROWS_CONF_KEY, 2)
    assert_matches_reference_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)


def test_wide_table_handles_exceeding_max_hot_keys(
    spark, settings, awkward_dir, monkeypatch
):
    settings(HOT_KEY_ROWS_CONF_KEY, 2)
    monkeypatch.setattr(wide, "MAX_HOT_KEYS", 3)
    assert_matches_reference_sql(
        JOBS["silver_daily"](spark, awkward_dir), "silver_daily", awkward_dir
    )


def test_skewed_user_day_is_distributed_across_partitions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        prints=[event("2020-12-01", None, "a")] * 300,
        taps=[event("2020-12-01", None, "a")] * 10,
        pays=[payment("2020-12-01", None, "a", total) for total in range(200)],
    )
    df = wide.join_user_day_events(filter_by_period(read_logs(spark, data_dir)))
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 300 * 10 * 200
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_features_use_filter_pushdown_column_pruning_and_no_joins(
    spark, settings, awkward_dir
):
    settings("spark.sql.maxMetadataStringLength", 2000)
    logs = read_logs(spark, awkward_dir)
    plan = get_physical_plan(build_print_features(logs, resolve_calendar(logs).target))
    assert (
        len(re.findall(r"PushedFilters: \[In\((day|pay_date), \[2020-12-14", plan)) == 3
    )
    assert "position" not in plan
    assert "Join" not in plan
    assert plan.count("Exchange") == 2


def test_expanding_duplicate_prints_scans_and_shuffles_logs_once(spark, sample_dir):
    logs = read_logs(spark, sample_dir)
    calendar = resolve_calendar(logs)
    features_df = expand_to_prints(
        build_print_features(logs, calendar.target), "user_id", "views_3w"
    )
    for df in (features_df, flagged_prints(logs, calendar)):
        df.collect()
        final_plan = get_physical_plan(df).partition("== Initial Plan ==")[0]
        assert final_plan.count("partial_sum(views") == 1


def test_top_payers_applies_group_limit_before_shuffle(spark, awkward_dir):
    plan = get_physical_plan(JOBS["top_payers_by_prop"](spark, awkward_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_results_do_not_depend_on_session_time_zone(spark, settings, awkward_dir):
    settings("spark.sql.session.timeZone", "Pacific/Kiritimati")
    for name in ("print_features_as_known", "late_arrivals"):
        assert_matches_reference_sql(JOBS[name](spark, awkward_dir), name, awkward_dir)
