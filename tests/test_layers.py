"""Tests for building the data lake layers through the Python API and the CLI."""

import json
from datetime import date
from pathlib import Path

import pytest

from offertrail import cli
from offertrail.errors import BadDataError, MissingTableError
from offertrail.operators.loads import with_faults
from offertrail.plans.features.tables import print_features
from offertrail.plans.gold.report_tables import read_csv_entries
from offertrail.plans.gold.wide_reports import gold_from_wide_table
from offertrail.plans.layers import (
    RunOptions,
    csv_lake_entries,
    run_all_layers,
    run_layer,
)
from offertrail.plans.recurring import refresh_lake
from offertrail.plans.silver.conform import silver_conform
from offertrail.plans.silver.daily import read_wide_table
from offertrail.sources.files import write_parquet
from offertrail.sources.layers import read_layer, list_table_paths
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    event,
    make_landing_lines,
    get_file_mtimes,
    fetch_sql_rows,
    stopped_before_marker,
    write_landing,
    write_tables,
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_landing(
        tmp_path_factory.mktemp("landing"), generate_edge_case_tables()["landing_lines"]
    )


@pytest.fixture(scope="module")
def landed_logs(awkward_dir, tmp_path_factory):
    """Write the valid landing lines as typed log tables for the reference SQL queries."""
    rows = fetch_sql_rows(
        awkward_dir,
        """-- uses: landing
        SELECT log_name, day_text, user_id, value_prop, position, total
        FROM landed WHERE fault IS NULL""",
    )
    logs = {"prints": [], "taps": [], "pays": []}
    for log_name, day, user, offer, position, total in rows:
        row = (
            (day, total, user, offer)
            if log_name == "pays"
            else event(day, user, offer, position)
        )
        logs[log_name].append(row)
    return write_tables(tmp_path_factory.mktemp("landed"), **logs)


def delivery(name, prints=(), taps=(), pays=None):
    """Build landing lines from (day, user, offer) tuples. Omit pays.csv if ``pays`` is None."""

    def to_json_lines(events):
        return [
            json.dumps(
                {"day": day, "user_id": user, "event_data": {"value_prop": offer}}
            )
            for day, user, offer in events
        ]

    lines = make_landing_lines(name, "prints.json", to_json_lines(prints))
    lines += make_landing_lines(name, "taps.json", to_json_lines(taps))
    if pays is None:
        return lines
    payments = [f"{day},{user},{offer},1" for day, user, offer in pays]
    return lines + make_landing_lines(
        name, "pays.csv", ["pay_date,user_id,value_prop,total", *payments]
    )


def test_interrupted_run_resumes_and_rerun_overwrites(
    spark, landing, landed_logs, tmp_path, capsys
):
    lake = str(tmp_path)
    with stopped_before_marker("silver/_status", "finished"):
        run_all_layers(spark, landing, lake)
    with pytest.raises(ValueError, match="unfinished"):
        run_layer(spark, "gold", f"{lake}/silver", f"{lake}/gold")

    bronze_mtimes = get_file_mtimes(f"{lake}/bronze")
    row_counts = run_all_layers(spark, landing, lake).collect()
    assert get_file_mtimes(f"{lake}/bronze") == bronze_mtimes
    assert len(row_counts) == 9
    assert all(row.row_count > 0 for row in row_counts)
    assert_matches_reference_sql(
        read_wide_table(spark, f"{lake}/silver"), "silver_daily", landed_logs
    )
    entries_df = read_csv_entries(spark, f"{lake}/gold")
    assert_matches_reference_sql(entries_df, "read_map_report", landed_logs)
    features_df = print_features(spark, f"{lake}/bronze")
    assert_matches_reference_sql(features_df, "print_features", landed_logs)

    assert to_multiset(run_all_layers(spark, landing, lake)) == to_multiset(row_counts)
    assert get_file_mtimes(f"{lake}/bronze") != bronze_mtimes

    cli.main(["layer", "gold", f"{lake}/silver", f"{lake}/gold", "--from-wide-table"])
    wide_row_count = read_wide_table(spark, f"{lake}/silver").count()
    assert f"prints_clicked: {wide_row_count} rows" in capsys.readouterr().out


def test_new_landing_is_appended_after_interrupted_run(spark, tmp_path):
    first_delivery = delivery(
        "first",
        prints=[("2020-11-08", 1, "a"), ("2020-11-09", 1, "a"), ("2020-11-29", 2, "b")],
        taps=[("2020-11-09", 1, "a"), ("2020-11-09", 1, "b")],
        pays=[("2020-11-09", 1, "a")] * 3
        + [("2020-11-10", 3, "a"), ("2020-11-10", 4, "a")],
    )
    second_delivery = delivery(
        "second", prints=[("2020-11-30", 1, "a")] * 2 + [("2020-11-31", 1, "a")]
    )
    lake = f"{tmp_path}/lake"
    with stopped_before_marker("silver/_status"):
        run_all_layers(spark, write_landing(tmp_path / "first", first_delivery), lake)
    with stopped_before_marker("bronze/_status"):
        cli.main(["all", f"{tmp_path}/first/*", lake, "--restart"])
    with stopped_before_marker("silver/_status"):
        run_all_layers(spark, f"{tmp_path}/first/*", lake)

    counts_df = run_all_layers(
        spark, write_landing(tmp_path / "second", second_delivery), lake
    )
    assert {
        f"{layer}.{table}": row_count for layer, table, row_count in counts_df.collect()
    } == {
        "bronze.prints": 6,
        "bronze.taps": 2,
        "bronze.pays": 5,
        "silver.prints_taps_and_pays_daily": 2 * 3 + 1 + 2,
        "gold.last_week_prints": 2,
        "gold.prints_clicked": 4,
        "gold.views_by_prop": 2,
        "gold.clicks_by_prop": 2,
        "gold.payments_by_prop": 3,
    }


def test_corrected_delivery_rewrites_only_affected_silver_partitions(spark, tmp_path):
    def make_events(*days):
        return [(day, 1, "a") for day in days]

    old_events = make_events("2020-11-09")
    initial_lines = delivery("a", old_events, old_events, old_events) + delivery(
        "b", make_events("2020-11-16", "2020-11-30")
    )
    lake = tmp_path / "lake"
    run_all_layers(spark, write_landing(tmp_path / "first", initial_lines), str(lake))
    mtimes_before = get_file_mtimes(lake / "silver/prints/week_start=2020-11-09")

    corrected_landing = write_landing(
        tmp_path / "again", delivery("b", make_events("2020-11-16", "2020-11-17"))
    )
    row_counts = run_all_layers(spark, corrected_landing, str(lake)).collect()
    assert {("gold", "last_week_prints", 2), ("gold", "prints_clicked", 3)} <= set(
        row_counts
    )
    assert (
        mtimes_before
        and get_file_mtimes(lake / "silver/prints/week_start=2020-11-09")
        == mtimes_before
    )


def test_missing_log_fails_before_writing_and_run_succeeds_once_it_arrives(
    spark, tmp_path
):
    events = [("2020-11-30", 1, "a")]
    landing = write_landing(tmp_path / "in", delivery("d", events, events))
    with pytest.raises(MissingTableError, match=": pays$"):
        run_all_layers(spark, landing, f"{tmp_path}/lake")
    assert not (tmp_path / "lake").exists()
    write_landing(tmp_path / "in", delivery("d", pays=events))
    row_counts = run_all_layers(spark, landing, f"{tmp_path}/lake").collect()
    assert ("gold", "prints_clicked", 1) in row_counts


def test_csv_lake_builds_reports_from_wide_table(spark, landing, landed_logs, tmp_path):
    entries_df = csv_lake_entries(spark, landing, str(tmp_path))
    assert_matches_reference_sql(entries_df, "gold_reports", landed_logs)
    assert list(list_table_paths(spark, f"{tmp_path}/silver").values()) == [
        f"{tmp_path}/silver/prints_taps_and_pays_daily.csv"
    ]
    header = (
        next(tmp_path.glob("bronze/prints.csv/*/part-*")).read_text().splitlines()[0]
    )
    assert header == "day,event_data,user_id,source_file,load_timestamp"
    with pytest.raises(ValueError, match="is not parquet"):
        run_all_layers(spark, landing, str(tmp_path))


def test_special_characters_in_offers_round_trip_through_csv_layers(spark, tmp_path):
    offers = ["a\nb", "a\rb", "a\r\nb", " \t#", '\\"', "\x00\u2028/", "null"]
    prints = [("2020-11-20", 1, offer) for offer in offers] + [("2020-11-30", 1, "a")]
    lines = delivery(
        "20201130", prints, [("bad\nday", 1, "a")], [("2020-11-20", 1, "a\rb")]
    )
    entries_df = csv_lake_entries(
        spark, write_landing(tmp_path / "in", lines), f"{tmp_path}/lake"
    )
    assert (
        read_layer(spark, f"{tmp_path}/lake/bronze")["taps"].first().day == "bad\nday"
    )
    payments_by_offer = {"a\rb": 1}
    assert to_multiset(entries_df) == to_multiset(
        (1, offer, 1, 0, *[payments_by_offer.get(offer, 0)] * 2) for offer in offers
    )


def test_gold_requires_only_a_single_wide_csv_file(spark, tmp_path):
    with pytest.raises(MissingTableError, match="prints_taps_and_pays_daily"):
        gold_from_wide_table(spark, f"{tmp_path}/mistyped", f"{tmp_path}/gold")
    with pytest.raises(MissingTableError, match="prints_taps_and_pays_daily"):
        run_layer(
            spark,
            "gold",
            str(tmp_path),
            f"{tmp_path}/gold",
            RunOptions(file_format="csv"),
        )
    (tmp_path / "prints_taps_and_pays_daily.csv").write_text(
        "user_id,day_prints,week_prints,value_prop_prints,value_prop_taps,value_prop_pays,"
        "total,clicked\n7.0,2020-11-20,last-3,a,a,b,1.5,1\n,2020-11-30,last,a,,,,0\n"
    )
    row_counts = run_layer(spark, "gold", str(tmp_path), f"{tmp_path}/_gold")
    assert row_counts == {
        "prints_clicked": 2,
        **dict.fromkeys(["views_by_prop", "clicks_by_prop", "payments_by_prop"], 1),
    }


def test_refresh_ingests_only_new_deliveries_and_rebuilds_affected_weeks(
    spark, tmp_path
):
    lake = tmp_path / "lake"
    days = ["2020-10-05", "2020-10-19", "2020-11-09", "2020-11-16"]
    landing = write_landing(
        tmp_path / "in", delivery("b", [(day, 1, "a") for day in days])
    )
    write_landing(
        tmp_path / "in", delivery("c", pays=[("2020-10-19", 1, "a"), ("soon", 1, "a")])
    )
    assert refresh_lake(spark, landing, str(lake), before="c").count() == 4
    mtimes_before = get_file_mtimes(lake)

    with stopped_before_marker("_refresh/gold"):
        refresh_lake(spark, landing, str(lake))
    write_landing(tmp_path / "in", delivery("a", taps=[("2020-10-19", 1, "a")]))
    features_df = refresh_lake(spark, landing, str(lake))
    assert sorted(features_df.collect()) == [
        (date(2020, 10, 5), 1, "a", 0, 0, 0, 0, 0),
        (date(2020, 10, 19), 1, "a", 1, 1, 0, 0, 0),
        (date(2020, 11, 9), 1, "a", 0, 1, 1, 1, 1),
        (date(2020, 11, 16), 1, "a", 0, 1, 0, 0, 0),
    ]
    mtimes_after = get_file_mtimes(lake)
    assert {
        path.parent.name
        for path, _ in mtimes_before.items() - mtimes_after.items()
        if "=" in str(path)
    } == {
        "week_start=2020-10-19",
        "week_start=2020-11-09",
    }
    assert spark.read.parquet(f"{lake}/silver/_audit/quarantine").first().day == "soon"
    cli.main(["refresh", landing, str(lake)])
    assert get_file_mtimes(lake) == mtimes_after


def test_unknown_layer_and_missing_tables_fail_before_writing(spark, tmp_path):
    write_parquet(spark.range(1), f"{tmp_path}/bronze/prints")
    with pytest.raises(ValueError, match="Unknown layer 'platinum'"):
        run_layer(spark, "platinum", f"{tmp_path}/bronze", f"{tmp_path}/out")
    with pytest.raises(MissingTableError, match="taps, pays"):
        run_layer(spark, "silver", f"{tmp_path}/bronze", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("layer", ["bronze", "silver", "gold"])
def test_missing_or_empty_source_writes_nothing(spark, empty_dir, tmp_path, layer):
    assert run_layer(spark, layer, f"{tmp_path}/absent", f"{tmp_path}/out") == {}
    assert run_layer(spark, layer, empty_dir, f"{tmp_path}/out") == {}
    assert not (tmp_path / "out").exists()


def test_silver_reads_bronze_csv_with_dict_literals(spark, tmp_path):
    lineage_header = "source_file,load_timestamp"
    loaded_at = "2020-12-02T01:02:03.456789"
    events_csv = f"""day,event_data,user_id,{lineage_header}
2020-12-01,"{{'position': 0, 'value_prop': 'point'}}",7,log.json,{loaded_at}
"""
    bronze_dir = Path(tmp_path / "bronze")
    bronze_dir.mkdir()
    (bronze_dir / "prints.csv").write_text(
        events_csv + f"2020-12-1,{{}},7,log.json,{loaded_at}\n"
    )
    (bronze_dir / "taps.csv").write_text(events_csv)
    (bronze_dir / "pays.csv").write_text(
        f"user_id,pay_date,total,value_prop,{lineage_header}\n7.0,2020-12-01,1.5,007,pays.csv,{loaded_at}\n"
    )
    with (bronze_dir / "pays.csv").open("a") as pays_file:
        for user, total in (("7.5", 1), ("guest", 1), (7, "due")):
            pays_file.write(f"{user},2020-12-01,{total},x,pays.csv,{loaded_at}\n")
    row_counts = run_layer(spark, "silver", str(bronze_dir), f"{tmp_path}/silver")
    quarantine_df = spark.read.parquet(f"{tmp_path}/silver/_audit/quarantine")
    assert to_multiset(
        quarantine_df.where("reason = 'bad_number'").select("bad_number")
    ) == to_multiset([("7.5",), ("guest",), ("due",)])
    assert row_counts == {
        "prints": 1,
        "taps": 1,
        "pays": 1,
        "prints_taps_and_pays_daily": 1,
    }
    (row,) = read_wide_table(spark, f"{tmp_path}/silver").collect()
    assert row[1:] == (7, "last", "point", "point", "007", 1, 1.5)


def test_silver_accounts_for_every_current_bronze_row(spark, awkward_dir, tmp_path):
    with pytest.raises(BadDataError, match="has a row with"):
        silver_conform(spark, awkward_dir, output_dir=str(tmp_path), strict=True)
    assert not get_file_mtimes(tmp_path)
    silver_conform(spark, awkward_dir, output_dir=str(tmp_path))
    expected = fetch_sql_rows(
        awkward_dir,
        """-- uses: loads
        SELECT log_name, source_file, if(day IS NULL, 'bad_date', 'unparseable_event_data')
        FROM archive WHERE is_current AND (day IS NULL OR status = 'unparseable')""",
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/_audit/quarantine")
    assert to_multiset(
        quarantine_df.select("log_name", "source_file", "reason")
    ) == to_multiset(expected)


def test_silver_fails_on_row_count_mismatch(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(
        "offertrail.plans.silver.conform.with_faults",
        lambda df: with_faults(df).where("user_id != 2"),
    )
    with pytest.raises(BadDataError, match="current rows, but"):
        silver_conform(spark, awkward_dir)


def test_cli_scan_lists_incomplete_deliveries_first(spark, landing, capsys):
    cli.main(["scan", landing])
    stdout = capsys.readouterr().out
    assert stdout.index("TAPS.JSON") < stdout.index("pays.csv")


def test_cli_runs_job_with_parameters(spark, awkward_dir, tmp_path):
    job = "plans.gold.exports.last_week_prints"
    cli.main(
        ["job", job, awkward_dir, "week_start=2020-01-06", "--save", str(tmp_path)]
    )
    assert spark.read.parquet(str(tmp_path)).collect() == [("2020-01-07", "point", 1)]


def test_cli_reports_usage_error_for_unknown_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["job", "plans.nothing", "somewhere"])
    assert "there is no job plans.nothing" in capsys.readouterr().err
