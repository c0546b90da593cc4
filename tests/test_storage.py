"""Tests for file formats, table layers, and batch appends and upserts."""

from datetime import date
from types import SimpleNamespace

import pytest

from offertrail import storage
from offertrail.errors import MissingTableError
from offertrail.plans.bronze.convert import convert_screen_events, json_to_csv
from offertrail.sources import files
from offertrail.sources.inputs import read_input
from offertrail.sources.layers import read_layer
from offertrail.sources.tables import AppendTable, GroupUpsertTable, UpsertTable
from tests.support import to_multiset, stopped_before_marker


def df_from_values(spark, values, columns):
    return spark.sql(f"SELECT * FROM VALUES {values} AS t({columns})")


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_writes_under_checkpoint_dir(spark):
    stored_df = storage.materialize(spark.range(1))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in stored_df.inputFiles()
    )


def test_collect_bounded_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="More than 2 ids"):
        storage.collect_bounded(spark.range(3), 2, "ids")


def test_csv_resolves_columns_by_name_and_infers_types_without_schema(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text('b,a\n" x, ""y"" ",1\n')
    assert files.read_csv(spark, str(path), "a bigint, b string").collect() == [
        (1, ' x, "y" ')
    ]
    assert files.read_csv(spark, str(path)).dtypes == [("b", "string"), ("a", "int")]


def test_csv_round_trip_distinguishes_empty_string_from_null(spark, tmp_path):
    df = df_from_values(spark, "('', 1), (NULL, 2), ('a', NULL)", "text, n")
    files.write_csv(df, str(tmp_path))
    assert to_multiset(
        files.read_csv(spark, str(tmp_path), "text string, n int")
    ) == to_multiset(df)
    assert to_multiset(files.read_csv(spark, str(tmp_path))) == to_multiset(df)


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_read_jsonl_rejects_malformed_records(spark, tmp_path):
    (tmp_path / "log.json").write_text('{"a": 1}\n{"a": \n')
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        files.read_jsonl(spark, f"{tmp_path}/log.json", "a int").collect()


def test_json_to_csv_conversion_preserves_data(spark, awkward_dir, tmp_path):
    taps_df = read_input(spark, awkward_dir, "taps").union(
        spark.sql(
            r"SELECT 'two\nlines', named_struct('position', 1, 'value_prop', '\t\n'), 1"
        )
    )
    files.write_jsonl(taps_df, f"{tmp_path}/taps.json")
    convert_screen_events(spark, f"{tmp_path}/taps.json", str(tmp_path))
    rerun_df = convert_screen_events(spark, f"{tmp_path}/taps.json", str(tmp_path))
    expected_df = taps_df.selectExpr(
        "nullif(day, '')", "event_data IS NULL", "user_id", "event_data.*"
    )
    assert to_multiset(
        rerun_df.withColumn("event_data", rerun_df.event_data.isNull())
    ) == to_multiset(expected_df)
    assert (
        next(tmp_path.glob("taps.csv/part-*"))
        .read_text()
        .startswith("day,event_data,user_id\n")
    )


def test_read_layer_resolves_tables_by_name_in_any_format(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("no table")
    (tmp_path / "nested.json").write_text('{"a": {"b": [1]}}\n')
    files.write_parquet(spark.range(2), f"{tmp_path}/ids")
    files.write_parquet(spark.range(2), f"{tmp_path}/_audit/hidden")
    tables = read_layer(spark, str(tmp_path))
    assert {name: table.count() for name, table in tables.items()} == {
        "ids": 2,
        "nested": 1,
    }
    with pytest.raises(MissingTableError, match="pays, taps"):
        read_layer(spark, str(tmp_path), ["pays", "ids", "taps"])
    json_to_csv(spark, f"{tmp_path}/nested.json", str(tmp_path))
    with pytest.raises(ValueError, match="nested is stored in two formats"):
        read_layer(spark, str(tmp_path))


def test_replace_partitions_clears_targets_without_new_rows_and_preserves_others(
    spark, tmp_path
):
    day1, day2, day3 = days = [
        date(2020, 12, day_of_month) for day_of_month in (1, 2, 3)
    ]
    old_df = df_from_values(
        spark, ", ".join(f"(DATE'{day}', 0)" for day in days), "day, n"
    )
    files.replace_partitions(old_df, str(tmp_path), "day", days)
    new_df = df_from_values(spark, f"(DATE'{day1}', 1)", "day, n")
    files.replace_partitions(new_df, str(tmp_path), "day", [day1, day2])
    stored_df = files.read_parquet(spark, str(tmp_path), "day date, n int")
    assert to_multiset(stored_df) == to_multiset([(day1, 1), (day3, 0)])


def test_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint")
    with stopped_before_marker("_commits"):
        table.append(spark.range(5), 0)
    assert table.read().collect() == []
    table.append(spark.range(2), 0)
    table.append(spark.range(9), 0)
    table.append(spark.range(1), table.next_batch())
    assert to_multiset(table.read()) == to_multiset([(0,), (1,), (0,)])


@pytest.mark.parametrize(
    "snapshot_every, live_batches", [(2, [2, 3]), (32, [0, 1, 2, 3])]
)
def test_upserts_replace_and_delete_keys(spark, tmp_path, snapshot_every, live_batches):
    table = UpsertTable(
        spark, str(tmp_path), "key string, n int", ["key"], snapshot_every
    )
    batches = [
        "('a', 1, false), ('b', 1, false), ('c', 1, false), (NULL, 1, false)",
        "('a', 0, true), ('b', 0, true), (NULL, 2, false)",
        "('b', 3, false)",
        "('d', 4, false)",
    ]
    for batch_id, values in enumerate(batches):
        table.upsert(df_from_values(spark, values, "key, n, deleted"), batch_id)
    assert dict(table.read().collect()) == {"b": 3, "c": 1, "d": 4, None: 2}
    assert table.batches() == live_batches
    keys_df = df_from_values(spark, "('a'), ('b'), ('b'), (NULL)", "key")
    assert to_multiset(table.read_matching(keys_df, ["key"])) == to_multiset(
        [("b", 3), (None, 2)]
    )


def test_group_upsert_replaces_entire_group(spark, tmp_path):
    table = GroupUpsertTable(spark, str(tmp_path), "key string, n int", ["key"], 2)
    batches = ["('a', 1), ('a', 2), ('b', 1), ('b', 1)", "('a', 3)", "('c', 4)"]
    for batch_id, values in enumerate(batches):
        table.upsert(df_from_values(spark, values, "key, n"), batch_id)
    assert to_multiset(table.read()) == to_multiset(
        [("a", 3), ("b", 1), ("b", 1), ("c", 4)]
    )
