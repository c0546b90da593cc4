"""Test that streaming jobs match batch results regardless of arrival order or failure point."""

import random
from contextlib import nullcontext
from dataclasses import replace
from datetime import date

import pytest

from offertrail import storage
from offertrail.operators.loads import union_loads
from offertrail.plans.layers import run_layer
from offertrail.sources.inputs import read_logs, stream_input, stream_logs
from offertrail.streaming import attribution, ingest, running_totals, serving
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_rows,
    assert_matches_reference_sql,
    to_multiset,
    make_landing_lines,
    load,
    payment,
    fetch_sql_rows,
    stopped_before_marker,
)


def make_job(name, spark, stream_dir, static_dir, output_dir):
    def read_log_stream(*log_names):
        return stream_logs(spark, stream_dir, *log_names, files_per_batch=1)

    def read_table_stream(table_name):
        return stream_input(spark, stream_dir, table_name, files_per_batch=1)

    match name:
        case "stream_bronze_ingest":
            return ingest.bronze_ingest_job(
                read_table_stream("landing_lines"), output_dir
            )
        case "stream_dedup_taps":
            return ingest.distinct_taps_job(read_log_stream("taps"), output_dir)
        case "stream_click_attribution":
            return attribution.click_attribution_job(
                read_log_stream("prints", "taps"), output_dir
            )
        case "stream_daily_totals":
            return running_totals.daily_totals_job(read_log_stream(), output_dir)
        case "stream_trailing_payments":
            return running_totals.trailing_payments_job(
                read_log_stream("pays"), output_dir
            )
        case "stream_corrected_spend":
            loads_df = union_loads({"pays": read_table_stream("pay_loads")})
            return running_totals.corrected_spend_job(loads_df, output_dir)
        case "stream_user_prop_state":
            return serving.user_offer_state_job(read_log_stream(), output_dir)
        case "stream_print_enrichment":
            history = read_logs(spark, static_dir)
            return serving.print_enrichment_job(
                read_log_stream("prints"), history, date(2020, 11, 30), output_dir
            )


@pytest.mark.parametrize(
    "name",
    [
        "stream_bronze_ingest",
        "stream_dedup_taps",
        "stream_click_attribution",
        "stream_daily_totals",
        "stream_trailing_payments",
        "stream_corrected_spend",
        "stream_user_prop_state",
        "stream_print_enrichment",
    ],
)
def test_out_of_order_stream_recovers_before_and_after_commit(
    spark, awkward_dir, tmp_path, name
):
    stream_dir = f"{tmp_path}/arriving"
    tables = generate_edge_case_tables()
    for rows in tables.values():
        random.Random(3).shuffle(rows)

    def write_input_batch(batch_index):
        for table, rows in tables.items():
            add_rows(stream_dir, table, rows[batch_index::3])

    def create_job():
        return make_job(name, spark, stream_dir, awkward_dir, f"{tmp_path}/out")

    initial_scratch_entries = storage.list_names(spark, storage.get_shared_root(spark))
    write_input_batch(0)
    write_input_batch(1)
    job = create_job()
    with stopped_before_marker(f"{job.table.path}/_commits/{1:012d}"):
        job.catch_up()
    assert job.table.batches() == [0]

    def commit_and_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise RuntimeError("simulated stop")

    with pytest.raises(Exception, match="simulated stop"):
        replace(job, apply_batch=commit_and_fail).catch_up()
    assert job.table.batches() == [0, 1]

    write_input_batch(2)
    assert_matches_reference_sql(create_job().catch_up(), name, awkward_dir)
    assert job.table.batches() == [0, 1, 2]
    assert (
        storage.list_names(spark, storage.get_shared_root(spark))
        == initial_scratch_entries
    )


def test_silver_reads_all_committed_batches_of_streamed_file(spark, tmp_path):
    lines = make_landing_lines(
        "d", "prints.json", ['{"day": "2020-12-01", "user_id": 1}'] * 12
    )
    for batch_lines in (lines[:7], lines[7:10], lines[10:]):
        add_rows(tmp_path / "in", "landing_lines", batch_lines)
        job = make_job(
            "stream_bronze_ingest", spark, f"{tmp_path}/in", None, f"{tmp_path}/bronze"
        )
        is_last = batch_lines == lines[10:]
        with stopped_before_marker("prints/_commits") if is_last else nullcontext():
            job.catch_up()
    assert spark.read.parquet(f"{tmp_path}/bronze/prints").count() == 12
    header = "pay_date,total,user_id,value_prop,source_file,load_timestamp\n"
    (tmp_path / "bronze" / "pays.csv").write_text(header)
    assert (
        run_layer(spark, "silver", f"{tmp_path}/bronze", f"{tmp_path}/silver")["prints"]
        == 10
    )


def test_reload_rewrites_only_changed_totals(spark, tmp_path):
    def make_load(file, loaded_at, **totals):
        return load(
            file,
            loaded_at,
            [payment("2020-11-01", 1, *item) for item in totals.items()],
        )

    initial = make_load("a", "2020-11-02", x=1, same=2) + make_load(
        "b", "2020-11-02", x=4, other=8
    )
    for rows in (initial, make_load("a", "2020-11-03", x=16, same=2)):
        add_rows(tmp_path, "pay_loads", rows)
        job = make_job(
            "stream_corrected_spend", spark, str(tmp_path), None, f"{tmp_path}/out"
        )
        job.catch_up()
    rewritten_df = spark.read.parquet(f"{job.table.path}/batch=1")
    assert rewritten_df.select("value_prop", "pay_count", "pay_sum").collect() == [
        ("x", 2, 20)
    ]


def test_stream_rejects_table_ahead_of_checkpoint(spark, awkward_dir, tmp_path):
    job = make_job("stream_dedup_taps", spark, awkward_dir, None, str(tmp_path))
    for batch_id in (0, 1):
        job.table.append(job.table.read(), batch_id)
    with pytest.raises(Exception, match="ahead of its checkpoint"):
        job.catch_up()


def test_invalid_lines_are_quarantined_with_source_location(
    spark, awkward_dir, tmp_path
):
    job = make_job("stream_bronze_ingest", spark, awkward_dir, None, str(tmp_path))
    job.catch_up()
    expected = fetch_sql_rows(
        awkward_dir,
        """-- uses: landing
        SELECT delivery, file_name, line_no, line_text, fault
        FROM landed WHERE fault IS NOT NULL AND log_name <> 'pays'""",
    )
    assert to_multiset(job.table.read()) == to_multiset(expected)


def test_reload_with_only_invalid_rows_deletes_spend_from_running_stream(
    spark, tmp_path
):
    add_rows(
        tmp_path,
        "pay_loads",
        load("a", "2020-11-02", [payment("2020-11-01", 1, "x", 5)]),
    )
    job = make_job(
        "stream_corrected_spend", spark, str(tmp_path), None, f"{tmp_path}/out"
    )
    query = job.start()
    try:
        query.processAllAvailable()
        assert job.result().collect() == [(date(2020, 11, 1), "x", 1, 5)]
        add_rows(
            tmp_path,
            "pay_loads",
            load("a", "2020-11-03", [payment("never", 1, "x", 5)]),
        )
        query.processAllAvailable()
        assert job.result().collect() == []
    finally:
        query.stop()
