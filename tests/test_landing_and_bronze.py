"""Tests for reading landing directories from disk and ingesting them into bronze."""

import logging
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import unix_seconds

from offertrail.errors import BadDataError
from offertrail.operators.landing import LINE_KEYS, is_record
from offertrail.plans.bronze.ingest import ingest_landing, read_bronze_logs
from offertrail.plans.bronze.typed import bronze_typed_tables, stored_values
from offertrail.plans.landing.inventory import scan_landing_folders
from offertrail.plans.landing.validation import landing_validation
from offertrail.plans.layers import run_layer
from offertrail.sources.landing import read_landing, read_landing_records
from offertrail.sources.layers import read_layer
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    make_landing_lines,
    fetch_sql_rows,
    write_landing,
    write_tables,
)

LINES = generate_edge_case_tables()["landing_lines"]
LOAD_TIME = datetime(2021, 1, 8, tzinfo=UTC)

# The second line is intentionally truncated.
ONE_BAD_LINE = make_landing_lines(
    "monday", "taps.json", ['{"day": "2020-12-01"}', '{"day": "2020-']
)


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    return write_landing(tmp_path_factory.mktemp("landing"), LINES)


@pytest.fixture(scope="module")
def bronze(spark, landing, tmp_path_factory):
    """Return a bronze directory ingested twice, the second time with small input splits."""
    bronze_dir = str(tmp_path_factory.mktemp("bronze"))
    ingest_landing(spark, landing, bronze_dir)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    try:
        ingest_landing(spark, landing, bronze_dir, load_time=LOAD_TIME)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    return bronze_dir


def test_line_numbers_are_preserved_across_input_splits(spark, settings, landing):
    settings("spark.sql.files.maxPartitionBytes", 4000)
    skipped_files = {"TAPS.JSON", "old/prints.json", "notes.txt"}
    expected = [line for line in LINES if line[1] not in skipped_files]
    assert to_multiset(read_landing(spark, landing)) == to_multiset(expected)


def test_records_exclude_blank_lines_and_one_header_per_file(spark, settings, landing):
    settings("spark.sql.files.maxPartitionBytes", 2000)
    numbered_df = read_landing(spark, landing).where(is_record())
    assert to_multiset(read_landing_records(spark, landing)) == to_multiset(
        numbered_df.drop("line_no")
    )


def test_single_directory_is_read_as_one_delivery(spark, landing):
    lines_df = read_landing(spark, landing.replace("*", "extras"))
    assert {(row.delivery, row.file_name) for row in lines_df.collect()} == {
        ("extras", name)
        for name in ("offers.csv", "offers.json", "prints.csv", "refunds.csv")
    }


def test_directory_scan_matches_reference_sql(spark, landing, awkward_dir):
    assert_matches_reference_sql(
        scan_landing_folders(spark, landing), "scan_landing", awkward_dir
    )


def test_rerun_stores_each_valid_line_once_with_lineage(spark, bronze, awkward_dir):
    expected = fetch_sql_rows(
        awkward_dir,
        f"""-- uses: landing
        SELECT log_name, delivery, file_name, day_text, position, value_prop, user_id, total,
               {int(LOAD_TIME.timestamp())}
        FROM landed WHERE fault IS NULL""",
    )
    bronze_df = read_bronze_logs(spark, bronze)
    actual_df = bronze_df.withColumn("load_timestamp", unix_seconds("load_timestamp"))
    assert to_multiset(actual_df) == to_multiset(expected)


def test_invalid_lines_are_quarantined_with_source_location(spark, bronze, awkward_dir):
    expected = fetch_sql_rows(
        awkward_dir,
        """-- uses: landing
        SELECT delivery, file_name, line_no, fault, line_text
        FROM landed WHERE fault IS NOT NULL""",
    )
    expected.append(("extras", "offers.csv", 4, "malformed", "too,many,cells"))
    quarantine_df = spark.read.parquet(f"{bronze}/_audit/quarantine")
    assert to_multiset(
        quarantine_df.select(*LINE_KEYS, "reason", "line_text")
    ) == to_multiset(expected)


def test_undeclared_tables_preserve_columns_and_union_files_with_same_stem(
    spark, bronze
):
    tables = read_layer(spark, bronze)
    assert sorted(tables) == [
        "offers",
        "pays",
        "prints",
        "prints~csv",
        "refunds",
        "taps",
    ]
    offers_df = tables["offers"].select(
        "source_file", "name", "cap", "rule_age_over_years"
    )
    assert to_multiset(offers_df) == to_multiset(
        [
            ("offers.csv", "a, b", 1.0, None),
            ("offers.csv", "c", 2.5, None),
            ("offers.json", "d", None, 17),
        ]
    )
    assert tables["refunds"].columns[:2] == ["refund_date", "total"]


def test_load_report_counts_records_per_file(spark, bronze):
    report_df = spark.read.parquet(f"{bronze}/_audit/load_report")
    assert to_multiset(
        report_df.where("delivery = 'extras'").drop("delivery")
    ) == to_multiset(
        [
            ("offers.csv", "offers", 2, 1, True),
            ("offers.json", "offers", 1, 0, True),
            ("prints.csv", "prints~csv", 1, 0, False),
            ("refunds.csv", "refunds", 0, 0, False),
        ]
    )


def test_ingest_overwrites_only_reloaded_deliveries(spark, tmp_path):
    def make_delivery(name, user):
        line = f'{{"day": "2020-12-01", "user_id": {user}}}'
        return make_landing_lines(name, "prints.json", [line]) + make_landing_lines(
            name, "taps.json", [line]
        )

    bronze_dir = f"{tmp_path}/bronze"
    initial_lines = (
        make_delivery("a=1%", 1)
        + make_delivery("b", 2)
        + make_landing_lines("a=1%", "pays.csv", ["total", "?"])
    )
    ingest_landing(spark, write_landing(tmp_path / "first", initial_lines), bronze_dir)
    corrected_lines = make_delivery("a=1%", 3)[:1] + make_landing_lines(
        "a=1%", "taps.json", [" "]
    )
    corrected_lines += make_landing_lines(
        "a=1%", "pays.csv", ["pay_date", "2020-12-01"]
    )
    ingest_landing(
        spark, write_landing(tmp_path / "again", corrected_lines), bronze_dir
    )

    assert to_multiset(
        read_bronze_logs(spark, bronze_dir).select("table_name", "delivery", "user_id")
    ) == to_multiset(
        [
            ("prints", "a=1%", 3),
            ("pays", "a=1%", None),
            ("prints", "b", 2),
            ("taps", "b", 2),
        ]
    )
    assert spark.read.parquet(f"{bronze_dir}/_audit/quarantine").isEmpty()
    assert run_layer(spark, "silver", bronze_dir, f"{tmp_path}/silver")["prints"] == 2


def test_stem_collisions_are_logged_and_column_names_stay_unique(
    spark, tmp_path, caplog
):
    lines = make_landing_lines("d", "a.b.csv", ["x,X,source_file,my col", "1,2,3,4"])
    lines += make_landing_lines("d", "a.b.json", ['{"x": 5}']) + make_landing_lines(
        "d", "taps.json", [" "]
    )
    with caplog.at_level(logging.WARNING):
        row_counts = ingest_landing(
            spark, write_landing(tmp_path / "in", lines), f"{tmp_path}/out"
        )
    assert row_counts == {"a.b": 2, "taps": 0}
    assert "d/a.b.csv shares its stem" in caplog.text
    bronze_df = read_layer(spark, f"{tmp_path}/out")["a.b"].select(
        "X", "my_col", "source_file_", "x_"
    )
    assert to_multiset(bronze_df) == to_multiset([(2, 4, 3, 1), (None, None, None, 5)])


def test_all_stem_collisions_are_reported_before_table_writes(
    spark, tmp_path, caplog, monkeypatch
):
    def fail_write(*_):
        raise RuntimeError("simulated stop")

    monkeypatch.setattr("offertrail.plans.bronze.ingest.write_typed_tables", fail_write)
    lines = [
        (f"d{i}", name, 1, "{}") for i in range(15) for name in ("x.csv", "x.json")
    ]
    with caplog.at_level(logging.WARNING), pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        ingest_landing(spark, write_landing(tmp_path / "in", lines), f"{tmp_path}/out")
    assert caplog.text.count("shares its stem") == 30
    assert (
        spark.read.parquet(f"{tmp_path}/out/_audit/load_report").where("clash").count()
        == 30
    )
    assert read_layer(spark, f"{tmp_path}/out") == {}


def test_each_stem_maps_to_unique_table_including_hidden_files(spark, tmp_path):
    table_by_stem = {
        "a b": "a~20b",
        "a.b": "a.b",
        "a_b": "a_b",
        "a~20b": "a~7E20b",
        "_extra": "~5Fextra",
    }
    table_by_stem |= {"": "~", "_k=v": "~5Fk~3Dv"}
    lines = [
        line
        for stem in table_by_stem
        for line in make_landing_lines("d", f"{stem}.csv", ["n", "1"])
    ]
    row_counts = ingest_landing(
        spark, write_landing(tmp_path / "in", lines), f"{tmp_path}/out"
    )
    assert row_counts == dict.fromkeys(table_by_stem.values(), 1)
    (row,) = read_layer(spark, f"{tmp_path}/out", ["~5Fextra"])["~5Fextra"].collect()
    assert (row.delivery, row.source_file, row.n) == ("d", "_extra.csv", 1)


def test_crlf_terminates_line_but_bare_cr_does_not(spark, tmp_path):
    lines = make_landing_lines(
        "d", "pays.csv", ["value_prop,total\r", '"a\rb",1\r', "c,2"]
    )
    ingest_landing(
        spark, write_landing(tmp_path / "in", lines), f"{tmp_path}/out", strict=True
    )
    bronze_df = read_bronze_logs(spark, f"{tmp_path}/out").select("value_prop", "total")
    assert to_multiset(bronze_df) == to_multiset([("a\rb", 1), ("c", 2)])


def collect_typed_values(values_df):
    return to_multiset(
        (
            row.delivery,
            row.source_file,
            row.field,
            row.stored_type,
            row[f"{row.stored_type}_value"],
        )
        for row in values_df.collect()
    )


def test_infers_narrowest_types_for_undeclared_tables(spark, tmp_path):
    records = [
        '{"id": 1, "id": 2, "on": true, "big": 9223372036854775808, "mixed": 1.50, "no": null}',
        r'{"quoted": "7", "mixed": "\u00e9", "a": [{"b": 1}, {"b": 2.5}, null], "c": [[false]]}',
        '{"x.y": 1, "x": {"y": 2}, "delivery": "own", "empty": ""}',
        *("[1]", " ", "{}"),
    ]
    lines = make_landing_lines("007", "t.json", records)
    lines += make_landing_lines(
        "007", "t.csv", ["id,ID,id,on", "0,-05,1,true", "0,,1e3,", "short"]
    )
    lines += make_landing_lines("008", "t.csv", ["ID", "6"]) + make_landing_lines(
        "008", "taps.csv", ["n", "1"]
    )
    data_dir = write_tables(tmp_path / "data", landing_lines=lines)
    bronze_typed_tables(spark, data_dir, output_dir=f"{tmp_path}/out")
    values_df = bronze_typed_tables(spark, data_dir, output_dir=f"{tmp_path}/out")
    expected_json = [
        *[("id", "bigint", 2), ("on", "boolean", True), ("big", "double", 2.0**63)],
        *[
            ("mixed", "string", "1.50"),
            ("mixed", "string", "é"),
            ("quoted", "string", "7"),
        ],
        *[
            ("a[].b", "double", 1.0),
            ("a[].b", "double", 2.5),
            ("c[][]", "boolean", False),
        ],
        *[("x.y", "bigint", 1), ("x.y", "bigint", 2), ("delivery", "string", "own")],
    ]
    expected_csv = [("ID", "bigint", -5), ("on", "string", "true")]
    expected_csv += [("id", "string", "1"), ("id", "string", "1e3")]
    assert collect_typed_values(values_df) == to_multiset(
        [("007", "t.json", *value) for value in expected_json]
        + [("007", "t.csv", *value) for value in expected_csv]
        + [("008", "t.csv", "ID", "bigint", 6)]
    )
    assert read_layer(spark, f"{tmp_path}/out")["t"].count() == 7
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/_audit/typed_quarantine")
    assert to_multiset(quarantine_df.select("file_name", "line_no")) == to_multiset(
        [("t.json", 4), ("t.csv", 4)]
    )


def test_type_widening_keeps_earlier_deliveries_readable(spark, tmp_path):
    for delivery, record in (("a", "1,1.5"), ("b", "many,2")):
        lines = make_landing_lines(delivery, "t.csv", ["n,x", record])
        ingest_landing(
            spark, write_landing(tmp_path / delivery, lines), f"{tmp_path}/out"
        )
    assert collect_typed_values(
        stored_values(read_layer(spark, f"{tmp_path}/out")["t"])
    ) == to_multiset(
        [
            *[("a", "t.csv", "n", "bigint", 1), ("b", "t.csv", "n", "string", "many")],
            *[("a", "t.csv", "x", "double", 1.5), ("b", "t.csv", "x", "double", 2.0)],
        ]
    )


def test_strict_ingest_reports_invalid_line_and_writes_nothing(spark, tmp_path):
    landing = write_landing(tmp_path / "in", ONE_BAD_LINE)
    with pytest.raises(BadDataError, match="monday/taps.json line 2: malformed"):
        ingest_landing(spark, landing, f"{tmp_path}/out", strict=True)
    assert not (tmp_path / "out").exists()


def test_strict_validation_reports_invalid_line(spark, tmp_path):
    with pytest.raises(BadDataError, match="monday/taps.json line 2: malformed"):
        landing_validation(
            spark, write_tables(tmp_path, landing_lines=ONE_BAD_LINE), strict=True
        )
