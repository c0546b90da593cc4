"""Tests on a small dataset with hand-computed results. The last week starts on 30 November."""

import json
import logging
from datetime import date
from decimal import Decimal

import pytest

from offertrail.errors import BadDataError, MissingTableError
from offertrail.plans.features.tables import print_features
from offertrail.plans.gold.exports import last_week_prints, prints_clicked
from offertrail.plans.gold.report_tables import PAYMENTS, VIEWS, read_csv_entries
from offertrail.plans.gold.reports import (
    clicks_by_prop,
    payments_by_prop,
    views_by_prop,
)
from offertrail.plans.gold.wide_reports import gold_reports
from offertrail.plans.silver.daily import silver_daily
from tests.support import add_rows, to_multiset, event, payment, write_tables

MONDAY = date(2020, 11, 30)

PRINTS = [
    event("2020-11-08", 1, "point"),
    event("2020-11-09", 1, "point"),
    event("2020-11-09", 1, "recharge"),
    event("2020-11-29", 1, "point"),
    event("2020-11-30", 1, "point"),
    event("2020-11-16", 2, "transit"),
    event("2020-11-30", 2, "transit"),
    event("2020-11-30", 3, "point"),
    event("2020-12-7", 3, "point"),
]
TAPS = [
    event("2020-11-09", 1, "point"),
    event("2020-11-09", 1, "recharge"),
    event("2020-11-29", 1, "point"),
    event("2020-11-30", 1, "point"),
    event("2020-11-16", 2, "transit"),
    event("2020-11-20", 2, "transit"),
]
PAYS = [
    payment("2020-11-09", 1, "point", "10.00"),
    payment("2020-11-09", 1, "point", "5.50"),
    payment("2020-11-20", 1, "point", "7.25"),
    payment("2020-11-29", 1, "point", "10.00"),
    payment("2020-11-30", 1, "point", "99.00"),
    payment("2020-11-16", 2, "recharge", "3.00"),
    payment("2020-11-18", 4, "point", "1.00"),
]


@pytest.fixture(scope="module")
def example(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("example"), prints=PRINTS, taps=TAPS, pays=PAYS
    )


def test_features_use_21_day_lookback_excluding_current_day(spark, example, caplog):
    with caplog.at_level(logging.WARNING):
        features_df = print_features(spark, example)
    assert to_multiset(features_df) == to_multiset(
        [
            (MONDAY, 1, "point", 1, 2, 2, 4, Decimal("32.75")),
            (MONDAY, 2, "transit", 0, 1, 1, 0, 0),
            (MONDAY, 3, "point", 0, 0, 0, 0, 0),
        ]
    )
    assert "1 rows of prints have no valid date" in caplog.text


def test_rerun_with_custom_week_and_lookback_overwrites_feature_table(
    spark, example, tmp_path
):
    print_features(spark, example, output_dir=str(tmp_path))
    print_features(
        spark,
        example,
        output_dir=str(tmp_path),
        week_start=date(2020, 11, 23),
        history_days=9,
    )
    assert to_multiset(spark.read.parquet(f"{tmp_path}/print_features")) == to_multiset(
        [(date(2020, 11, 29), 1, "point", 1, 0, 0, 1, Decimal("7.25"))]
    )


def test_reports_count_each_event_once(spark, example, tmp_path):
    views_by_prop(spark, example, output_dir=str(tmp_path), file_format="csv")
    assert sorted(VIEWS.read(spark, str(tmp_path), "csv").collect()) == [
        (1, "last-3", {"point": 2, "recharge": 1}),
        (2, "last-3", {"transit": 1}),
    ]
    assert to_multiset(clicks_by_prop(spark, example)) == to_multiset(
        [(1, "point", 2), (1, "recharge", 1), (2, "transit", 1)]
    )
    payments_by_prop(spark, example, output_dir=str(tmp_path))
    assert sorted(PAYMENTS.read(spark, str(tmp_path), "parquet").collect()) == [
        (1, {"point": 4}, {"point": Decimal("32.75")}),
        (2, {"recharge": 1}, {"recharge": 3}),
        (4, {"point": 1}, {"point": 1}),
    ]


def test_wide_table_reports_overcount_views_and_undercount_payments(
    spark, example, tmp_path
):
    gold_reports(spark, example, output_dir=str(tmp_path))
    assert to_multiset(read_csv_entries(spark, f"{tmp_path}/gold")) == to_multiset(
        [
            (1, "point", 5, 3, 2, Decimal("15.50")),
            (1, "recharge", 4, 2, None, None),
            (2, "transit", 1, 1, None, None),
            (2, "recharge", None, None, 1, 3),
        ]
    )
    assert spark.read.text(f"{tmp_path}/gold/prints_clicked.json").count() == 13


def test_joining_taps_does_not_duplicate_prints(spark, example):
    clicked_flags = [row.clicked for row in prints_clicked(spark, example).collect()]
    assert sorted(clicked_flags) == [0] * 2 + [1] * 5


def test_json_export_includes_null_fields(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", prints=[("2020-11-30", None, None)])
    last_week_prints(spark, data_dir, output_dir=str(tmp_path))
    text = "".join(
        part.read_text() for part in tmp_path.glob("last_week_prints.json/part-*")
    )
    assert json.loads(text) == {
        "day": "2020-11-30",
        "event_data": {"value_prop": None},
        "user_id": None,
    }


def test_wide_table_logs_row_count_and_quarantines_invalid_dates(
    spark, example, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "offertrail"):
        wide_df = silver_daily(spark, example, output_dir=str(tmp_path))
    assert wide_df.where("user_id = 1 AND day_prints = '2020-11-09'").count() == 8
    assert f"Wrote 13 rows to {tmp_path}/prints_taps_and_pays_daily" in caplog.text
    quarantine_df = spark.read.parquet(f"{tmp_path}/_audit/bad_dates")
    assert to_multiset(quarantine_df.select("log_name", "day")) == to_multiset(
        [("prints", "2020-12-7")]
    )


def test_wide_table_is_not_written_on_strict_failure_or_missing_or_empty_input(
    spark, example, empty_dir, tmp_path
):
    silver_dir = tmp_path / "silver"
    with pytest.raises(BadDataError, match="prints"):
        silver_daily(spark, example, output_dir=str(silver_dir), strict=True)
    add_rows(tmp_path, "prints", PRINTS)
    with pytest.raises(MissingTableError, match="taps, pays"):
        silver_daily(spark, str(tmp_path), output_dir=str(silver_dir))
    silver_daily(spark, empty_dir, output_dir=str(silver_dir))
    assert not silver_dir.exists()


def test_gold_is_not_written_when_wide_table_is_empty(spark, empty_dir, tmp_path):
    gold_reports(spark, empty_dir, output_dir=str(tmp_path))
    assert not (tmp_path / "gold").exists()
