"""Test that expensive steps run only once and preserve edge-case rows."""

import re
from datetime import date
from unittest import mock

import pytest
from pyspark import StorageLevel
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from offertrail.errors import BadDataError
from offertrail.operators.events import resolve_calendar
from offertrail.operators.spreading import (
    HOT_KEY_ROWS_CONF,
    SCAN_DEFAULTS,
    BYTES_PER_TASK_CONF,
)
from offertrail.plans import layers
from offertrail.plans.gold.exports import flagged_prints, read_json_text
from offertrail.plans.gold.wide_reports import gold_from_wide_table, gold_reports
from offertrail.plans.layers import RunOptions, run_layer
from offertrail.plans.silver.conform import conform_loads
from offertrail.plans.silver.daily import read_wide_table
from offertrail.sources.inputs import read_logs
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    event,
    payment,
    write_tables,
)

CSV_OPTIONS = RunOptions(file_format="csv")


@pytest.fixture
def csv_bronze(tmp_path):
    """Write a CSV bronze layer with duplicates, nulls, a superseded load and an empty table."""
    bronze_dir = tmp_path / "bronze"
    bronze_dir.mkdir()

    def write_log(log_name, header, current_rows, superseded_rows=()):
        lines = [f"{header},source_file,load_timestamp"]
        lines += [f"{row},{log_name},2020-12-01T00:00:00" for row in superseded_rows]
        lines += [f"{row},{log_name},2020-12-02T00:00:00" for row in current_rows]
        (bronze_dir / f"{log_name}.csv").write_text("\n".join(lines) + "\n")

    valid = "2020-12-01,{'value_prop': 'a'},7"
    edge_cases = ["2020-12-01,{'value_prop': ''},", "2020-12-01,,8"]
    # These invalid rows are synthetic test data.
    invalid = [",,", "2020-12-01,{'value_prop,7", "2020-12-01,{},guest"]
    write_log(
        "prints",
        "day,event_data,user_id",
        [valid, valid, *edge_cases, *invalid],
        [valid, ",,"],
    )
    write_log("taps", "day,event_data,user_id", [])
    write_log(
        "pays",
        "pay_date,total,user_id,value_prop",
        ["2020-12-01,,7.0,b", "2020-12-01,2,,"],
    )
    return str(bronze_dir)


def get_scan_names(df):
    """Return the names of the scan nodes in the physical plan."""
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    return [scans.apply(i).nodeName().strip() for i in range(scans.size())]


def test_silver_writes_reuse_cached_csv_bronze(
    spark, csv_bronze, tmp_path, monkeypatch
):
    scan_names = []
    original_init = DataFrameWriter.__init__

    def record_scans(writer, df):
        scan_names.extend(get_scan_names(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_scans)
    run_layer(spark, "silver", csv_bronze, f"{tmp_path}/silver", CSV_OPTIONS)
    assert "InMemoryTableScan" in scan_names
    assert "Scan csv" not in scan_names


def test_parsed_bronze_is_persisted_to_disk_and_unpersisted_after_conform(
    spark, csv_bronze, tmp_path, monkeypatch
):
    calls = []

    def record_storage_level(loads_df, *args, **kwargs):
        calls.append((loads_df, loads_df.storageLevel))
        return conform_loads(loads_df, *args, **kwargs)

    monkeypatch.setattr(layers, "conform_loads", record_storage_level)
    with pytest.raises(BadDataError):
        run_layer(
            spark, "silver", csv_bronze, f"{tmp_path}/strict", RunOptions(strict=True)
        )
    assert calls[0][0].storageLevel == StorageLevel.NONE
    run_layer(spark, "silver", csv_bronze, f"{tmp_path}/silver", CSV_OPTIONS)
    assert calls[1][0].storageLevel == StorageLevel.NONE
    assert [level for _, level in calls] == [StorageLevel.DISK_ONLY] * 2


def test_csv_bronze_edge_cases_are_preserved_or_quarantined(
    spark, csv_bronze, tmp_path
):
    silver_dir = f"{tmp_path}/silver"
    day = date(2020, 12, 1)
    run_layer(spark, "silver", csv_bronze, silver_dir, CSV_OPTIONS)
    assert to_multiset(read_wide_table(spark, silver_dir)) == {
        (day, 7, "last", "a", None, "b", 0, None): 2,
        (day, None, "last", "", None, None, 0, 2): 1,
        (day, 8, "last", None, None, None, 0, None): 1,
    }
    quarantine_df = spark.read.parquet(f"{silver_dir}/_audit/quarantine").select(
        "user_id", "reason"
    )
    assert to_multiset(quarantine_df) == to_multiset(
        [(None, "bad_date"), (7, "unparseable_event_data"), (None, "bad_number")]
    )
    contents_df = spark.read.parquet(f"{silver_dir}/_audit/contents").select(
        "log_name", "count"
    )
    assert to_multiset(contents_df) == to_multiset([("prints", 4), ("pays", 2)])


def test_gold_skips_empty_check_on_already_counted_wide_table(spark, awkward_dir):
    with mock.patch.object(
        type(spark.range(0)), "isEmpty", return_value=False
    ) as mock_is_empty:
        reports_df = gold_reports(spark, awkward_dir)
    mock_is_empty.assert_not_called()
    assert_matches_reference_sql(reports_df, "gold_reports", awkward_dir)


def test_gold_is_not_written_without_valid_print_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        prints=[event(None, 1, "a"), event("2020-12-1", 1, "a")],
        pays=[payment("2020-12-01", 1, "a", 2)],
    )
    assert not gold_reports(spark, data_dir, output_dir=str(tmp_path)).collect()
    assert not gold_from_wide_table(
        spark, f"{tmp_path}/silver", f"{tmp_path}/gold"
    ).collect()
    assert not (tmp_path / "gold").exists()


def test_gold_is_written_for_wide_rows_with_null_user_and_offer(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", prints=[event("2020-12-01", None, None)] * 2
    )
    assert not gold_reports(spark, data_dir, output_dir=str(tmp_path)).collect()
    line = '{"user_id":null,"day_prints":"2020-12-01","value_prop":null,"clicked":0}'
    assert to_multiset(spark.read.text(f"{tmp_path}/gold/prints_clicked.json")) == {
        (line,): 2
    }
    assert len(list(tmp_path.glob("gold/*.csv"))) == 3


@pytest.fixture
def large_dir(settings, tmp_path):
    """Write edge-case logs treated as large, with 600 copies of two prints and 9,000 of a third."""
    for key, value in {**SCAN_DEFAULTS, BYTES_PER_TASK_CONF: 500}.items():
        settings(key, value)
    tables = generate_edge_case_tables()
    duplicates = [event("2021-01-04", None, None), event("2021-01-04", 77, "")]
    hot_events = [event("2021-01-04", 99, "a")]
    prints = tables["prints"] + duplicates * 600 + hot_events * 9000
    return write_tables(
        tmp_path, prints=prints, taps=tables["taps"] + duplicates * 2 + hot_events
    )


@pytest.mark.parametrize("busy_key_rows", [1000, 1_000_000])
def test_flagged_prints_aggregates_large_log_once(
    spark, settings, large_dir, busy_key_rows
):
    settings(HOT_KEY_ROWS_CONF, busy_key_rows)
    logs = read_logs(spark, large_dir)
    plan = (
        flagged_prints(logs, resolve_calendar(logs))
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    repartition_pattern = r"RepartitionByExpression \[user_id#\w+, value_prop#\w+\]"
    assert len(re.findall(repartition_pattern, plan.toString())) == 1


@pytest.mark.parametrize("busy_key_rows", [20, 1000, 1_000_000])
def test_large_exports_preserve_nulls_and_duplicates(
    spark, settings, large_dir, busy_key_rows
):
    settings(HOT_KEY_ROWS_CONF, busy_key_rows)
    assert_matches_reference_sql(
        read_json_text(spark, large_dir), "read_json_text", large_dir
    )


def test_large_exports_are_empty_for_week_without_prints(spark, large_dir):
    assert not read_json_text(spark, large_dir, week_start=date(2030, 1, 7)).collect()


def test_hot_key_prints_are_expanded_across_partitions(spark, settings, large_dir):
    settings(HOT_KEY_ROWS_CONF, 1000)
    logs = read_logs(spark, large_dir)
    prints_df = flagged_prints(logs, resolve_calendar(logs)).select(
        "user_id", spark_partition_id()
    )
    partition_sizes = [
        count for (user, _), count in to_multiset(prints_df).items() if user == 99
    ]
    assert sum(partition_sizes) == 9000
    assert max(partition_sizes) < 9000 / 2
