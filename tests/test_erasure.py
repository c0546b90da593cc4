"""Tests for erasing users from a bronze archive."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from offertrail import cli
from offertrail.operators.joins import BROADCAST_BYTES_CONF_KEY, HOT_KEY_ROWS_CONF_KEY
from offertrail.plans.bronze.erasure import erase_dormant_users
from offertrail.plans.silver.conform import silver_conform
from offertrail.sources.files import write_parquet
from offertrail.streaming.running_totals import stream_corrected_spend
from tests.support import (
    to_multiset,
    event,
    get_file_mtimes,
    load,
    payment,
    stopped_before_marker,
    write_tables,
)

# Users 2 and 3 are dormant. The second payments load contains only their rows.
EXPECTED_ERASURE_REPORT = [
    ("prints", "shown", datetime(2020, 11, 10), 2, 1, 3),
    ("pays", "paid", datetime(2020, 11, 2), 1, 1, 1),
    ("pays", "paid", datetime(2020, 11, 3), 2, 2, 0),
]


@pytest.fixture
def archive(tmp_path):
    prints = [
        ("2020-11-09", 1),
        ("2020-11-08", 2),
        ("2020-12-1", 2),
        ("bad", 1),
        ("bad", None),
    ]
    return write_tables(
        tmp_path / "archive",
        print_loads=load(
            "shown", "2020-11-10", [event(day, user, "a") for day, user in prints]
        ),
        pay_loads=load(
            "paid", "2020-11-02", [payment("2020-11-01", u, "a", 1) for u in (1, 2)]
        )
        + load(
            "paid", "2020-11-03", [payment("2020-11-01", u, "a", 1) for u in (2, 3)]
        ),
    )


def read_stored_user_ids(directory):
    tables = [pq.read_table(path) for path in Path(directory).rglob("part-*.parquet")]
    return {row.get("user_id") for table in tables for row in table.to_pylist()} - {
        None
    }


def test_erasure_deletes_rows_without_restoring_superseded_loads(spark, archive):
    assert to_multiset(erase_dormant_users(spark, archive)) == to_multiset(
        EXPECTED_ERASURE_REPORT
    )
    assert read_stored_user_ids(archive) == {1}
    assert silver_conform(spark, archive).select("log_name", "user_id").collect() == [
        ("prints", 1)
    ]
    assert stream_corrected_spend(spark, archive).collect() == []
    mtimes_before = get_file_mtimes(archive)
    assert to_multiset(erase_dormant_users(spark, archive)) == to_multiset(
        EXPECTED_ERASURE_REPORT
    )
    assert get_file_mtimes(archive) == mtimes_before


def test_erasure_resumes_after_interrupted_overwrite(spark, archive):
    with stopped_before_marker("_erasure/status", "staged"):
        erase_dormant_users(spark, archive)
    with stopped_before_marker("_erasure/status", "replaced"):
        erase_dormant_users(spark, archive)
    write_parquet(spark.range(0), f"{archive}/print_loads.parquet")
    assert to_multiset(erase_dormant_users(spark, archive)) == to_multiset(
        EXPECTED_ERASURE_REPORT
    )
    assert spark.read.parquet(f"{archive}/print_loads.parquet").count() == 3


def test_subsequent_bulk_erasure_accumulates_audit_counts(
    spark, settings, archive, tmp_path
):
    erase_dormant_users(spark, archive)
    settings(BROADCAST_BYTES_CONF_KEY, 0)
    settings(HOT_KEY_ROWS_CONF_KEY, 2)
    write_parquet(spark.range(1000).toDF("user_id"), f"{tmp_path}/users")
    cli.main(["erase", archive, f"{tmp_path}/users"])
    assert read_stored_user_ids(archive) == set()
    audit_df = spark.read.parquet(f"{archive}/_audit/erasure").orderBy("load_timestamp")
    assert [row[3:] for row in audit_df.collect()] == [(2, 2, 0), (2, 2, 0), (4, 2, 1)]
