"""Tests for the sorted export and the per-user matrix."""

import csv

from hypothesis import given
from hypothesis import strategies as st

from offertrail.operators.activity import METRIC_COLUMNS
from offertrail.plans.gold.matrix import column_suffix, user_prop_matrix
from offertrail.plans.gold.ordered import order_by_keys
from tests.support import to_multiset, event, fetch_sql_rows, write_tables

HISTORY_SQL = "-- uses: logs\nFROM history"


def test_export_is_globally_sorted_across_part_files(spark, awkward_dir, tmp_path):
    rows = order_by_keys(spark, awkward_dir, output_dir=str(tmp_path)).collect()
    part_files = sorted(tmp_path.glob("payment_amounts.csv/part-*"))
    assert len(part_files) > 1
    csv_rows = [
        row
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert [list(row.values()) for row in csv_rows] == [
        list(map(str, row)) for row in sorted(rows)
    ]


def unpivot_matrix(matrix_rows, offers):
    for row in matrix_rows:
        row_dict = row.asDict()
        for offer in offers:
            metrics = [
                row_dict[f"{metric}_{column_suffix(offer)}"]
                for metric in METRIC_COLUMNS
            ]
            if metrics != [0] * 4:
                yield row.user_id, offer, *metrics


def test_matrix_matches_report_entries(spark, awkward_dir):
    expected = fetch_sql_rows(awkward_dir, HISTORY_SQL)
    offers = {entry[1] for entry in expected}
    matrix_df = user_prop_matrix(spark, awkward_dir)
    assert len(set(matrix_df.columns)) == 1 + 4 * len(offers)
    assert to_multiset(unpivot_matrix(matrix_df.collect(), offers)) == to_multiset(
        expected
    )


def test_matrix_pivots_all_offers_at_high_cardinality(spark, tmp_path):
    offers = [f"offer_{i}" for i in range(600)]
    prints = [event("2020-11-20", i % 3, offer) for i, offer in enumerate(offers)]
    data_dir = write_tables(tmp_path, prints=[*prints, event("2020-11-30", 1, "new")])
    matrix_rows = user_prop_matrix(spark, data_dir).collect()
    assert len(matrix_rows[0]) == 1 + 2400
    assert to_multiset(unpivot_matrix(matrix_rows, offers)) == to_multiset(
        fetch_sql_rows(data_dir, HISTORY_SQL)
    )


def test_matrix_accepts_explicit_offer_list(spark, awkward_dir):
    expected = [
        entry
        for entry in fetch_sql_rows(awkward_dir, HISTORY_SQL)
        if entry[1] == "point"
    ]
    matrix_df = user_prop_matrix(spark, awkward_dir, offers=["unused", "point"])
    assert matrix_df.columns[1::4] == ["views_unused", "views_point"]
    assert to_multiset(
        unpivot_matrix(matrix_df.collect(), ["unused", "point"])
    ) == to_multiset(expected)


@given(st.sets(st.text("aA_ é`.", max_size=4) | st.text(), min_size=2))
def test_offer_column_names_are_unique_ascii_identifiers(offers):
    suffixes = {column_suffix(offer).lower() for offer in offers}
    assert len(suffixes) == len(offers)
    assert all(
        suffix.isascii() and f"views_{suffix}".isidentifier() for suffix in suffixes
    )
