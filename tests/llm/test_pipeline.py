"""Tests for the end-to-end pipeline, empty input tables and recovery from executor loss."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from offertrail.llm import jobs
from offertrail.storage import materialize
from tests.llm.support import (
    run_reference_sql,
    documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.support import to_multiset
from tests.test_lost_executors import losing_executor_data

ALL_JOBS = [
    jobs.packed_sequences,
    jobs.document_languages,
    jobs.near_duplicate_components,
    jobs.document_token_counts,
    jobs.personal_data_report,
    jobs.mixed_documents,
    jobs.repeated_passage_report,
    jobs.exact_duplicate_report,
    jobs.quality_verdicts,
    jobs.rotated_dialogues,
    corpus_pipeline.run,
]


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    rows = [tuple(row.values())[:4] for row in read_table_rows(sample_dir)]
    _, text, *metadata = max(rows, key=lambda row: len(set(row[1].split())))
    original = " ".join(reversed(text.split()))
    injected_texts = [original, original, original + " more", "12 34"]
    rows += [
        (doc_id, doc_text, *metadata)
        for doc_id, doc_text in enumerate(injected_texts, 5000)
    ] + make_edge_case_rows()
    docs = documents(spark, rows)
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, sample_dir))
        first_chunks = docs.where("piece = 0") if "piece" in docs.columns else docs
        ids_by_stage[name] = [
            row.doc_id for row in first_chunks.select("doc_id").collect()
        ]

    def get_injected_ids_after(stage_name):
        return set(ids_by_stage[stage_name]) & set(range(5000, 5004))

    assert get_injected_ids_after("language_id") == {5000, 5001, 5002}
    assert len(set(ids_by_stage["language_id"]) & set(range(1000))) >= 995
    assert get_injected_ids_after("exact_dedup") == {5001, 5002}
    assert get_injected_ids_after("jaccard_join") == {5001}
    assert (
        set(ids_by_stage["source_mixing"])
        < set(ids_by_stage["jaccard_join"])
        < set(ids_by_stage["exact_dedup"])
    )
    assert len(set(ids_by_stage["source_mixing"])) < len(ids_by_stage["source_mixing"])
    assert to_multiset(zip(ids_by_stage["best_fit_packing"])) == to_multiset(
        zip(ids_by_stage["source_mixing"])
    )


def test_empty_tables_produce_no_rows(spark, sample_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "conversations.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir) / name).empty_table(), tmp_path / name
        )
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda job: job(spark, str(tmp_path)).collect(), ALL_JOBS)
        assert list(results) == [[]] * len(ALL_JOBS)


@pytest.mark.parametrize(
    "job",
    [jobs.exact_duplicate_report, jobs.repeated_passage_report],
    ids=lambda job: job.__name__,
)
def test_jobs_recover_from_lost_shuffle_output(spark, sample_dir, job):
    with losing_executor_data(spark, seconds_between=3):
        result = materialize(job(spark, sample_dir))
    assert to_multiset(result) == to_multiset(
        run_reference_sql(job.__name__, sample_dir)
    )
