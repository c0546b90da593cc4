"""Tests that results stay correct when simulated executor loss drops shuffle and cached blocks."""

import threading
from contextlib import contextmanager

import pytest

from tests.jobs import JOBS
from tests.support import assert_matches_reference_sql

EXECUTOR_LOSS_INTERVAL_SECONDS = 0.7


@contextmanager
def losing_executor_data(spark, seconds_between=EXECUTOR_LOSS_INTERVAL_SECONDS):
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def drop_executor_data():
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, False)

    def drop_data_periodically():
        while not stop_event.wait(seconds_between):
            drop_executor_data()

    thread = threading.Thread(target=drop_data_periodically)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    drop_executor_data()


@pytest.mark.parametrize(
    "name",
    [
        "print_features",
        "order_by_keys",
        "feature_auc",
        "silver_conform",
        "prop_pair_lift",
        "stream_corrected_spend",
        "stream_dedup_taps",
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward_dir, name):
    with losing_executor_data(spark):
        result_df = JOBS[name](spark, awkward_dir)
    assert_matches_reference_sql(result_df, name, awkward_dir)
