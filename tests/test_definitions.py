"""Tests that jobs with exact results match their reference SQL and use scalable physical plans."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from tests.jobs import SQL_REFERENCE_JOBS, JOBS
from tests.support import assert_matches_reference_sql, get_physical_plan

CASES = [
    *[("awkward_dir", name) for name in SQL_REFERENCE_JOBS],
    *[
        ("sample_dir", name)
        for name in SQL_REFERENCE_JOBS
        if ".steps." not in JOBS[name].__module__
    ],
    *[("empty_dir", name) for name in JOBS],
]


def assert_valid_plan(df):
    plan = get_physical_plan(df)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
    return df


def check(spark, data_dir, name):
    result = assert_valid_plan(JOBS[name](spark, data_dir))
    if name in SQL_REFERENCE_JOBS:
        assert_matches_reference_sql(result, name, data_dir)
    else:
        assert result.collect() == []


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently, since a single small job leaves most cores idle.

    Many jobs materialize their result, so each DataFrame's plan is validated before it is written.
    """
    validating_writer = property(lambda df: DataFrameWriter(assert_valid_plan(df)))
    selected = [item for item in request.session.items if item.module is request.module]
    with (
        mock.patch.object(type(spark.range(0)), "write", validating_writer),
        ThreadPoolExecutor(4) as pool,
    ):
        yield {
            (data_fixture, name): pool.submit(
                check, spark, request.getfixturevalue(data_fixture), name
            )
            for data_fixture, name in (
                item.callspec.params["case"] for item in selected
            )
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_result_and_plan(checks, case):
    checks[case].result()
