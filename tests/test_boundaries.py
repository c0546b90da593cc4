"""Boundary tests for job time windows and cutoffs, with hand-computed expected results."""

from datetime import date, datetime

from offertrail.plans.features.as_known import print_features_as_known
from offertrail.plans.insights.payments import payment_attribution
from offertrail.plans.silver.daily import silver_reprocess
from offertrail.streaming.serving import stream_user_prop_state
from tests.support import to_multiset, event, load, payment, write_tables


def test_point_in_time_features_use_only_loads_before_noon(spark, tmp_path):
    def make_payment_load(source_file, load_timestamp, *payments):
        return load(
            source_file,
            load_timestamp,
            [payment(day, 1, "a", total) for day, total in payments],
        )

    boundary_payments = [
        ("2020-11-08", 1),
        ("2020-11-09", 2),
        ("2020-11-29", 4),
        ("2020-11-30", 8),
    ]
    data_dir = write_tables(
        tmp_path,
        print_loads=load("shown", "2020-12-01", [event("2020-11-30", 1, "a")] * 2),
        pay_loads=make_payment_load(
            "in time", "2020-11-30T11:59:59", *boundary_payments
        )
        + make_payment_load("at noon", "2020-11-30T12:00", ("2020-11-20", 16))
        + make_payment_load("corrected", "2020-11-21", ("2020-11-20", 32))
        + make_payment_load("corrected", "2020-12-01", ("2020-11-20", 64)),
    )
    assert print_features_as_known(spark, data_dir).collect() == [
        (date(2020, 11, 30), 1, "a", 4, 2 + 4 + 16 + 64, 3, 2 + 4 + 32)
    ]


def test_attribution_window_covers_click_day_through_day_21(spark, tmp_path):
    days = [
        "2020-10-31",
        "2020-11-01",
        "2020-11-22",
        "2020-11-23",
        "2020-12-01",
        "2020-12-02",
    ]
    data_dir = write_tables(
        tmp_path,
        prints=[event("2020-11-01", 1, "a"), event("2020-11-10", 1, "a")],
        taps=[event("2020-11-01", 1, "a"), event("2020-11-11", 1, "a")],
        pays=[payment(day, 1, "a", 1) for day in days],
    )
    attributed = payment_attribution(spark, data_dir).orderBy("pay_date")
    assert attributed.select("credited_to", "lag_days").collect() == [
        *[("none", None), ("click", 0), ("click", 21)],
        *[("view", 13), ("view", 21), ("none", None)],
    ]


def test_reprocessing_derives_last_week_from_as_of_snapshot(spark, tmp_path):
    days = ["2020-11-01", "2020-11-02", "2020-11-22", "2020-11-23"]
    data_dir = write_tables(
        tmp_path,
        print_loads=load(
            "known", "2020-11-30T12:00", [event(day, 1, "a") for day in days]
        )
        + load("too late", "2020-11-30T12:00:01", [event("2020-11-30", 1, "a")]),
        tap_loads=load("taps", "2020-11-24", [event("2020-11-23", 1, "a")])
        + load("taps", "2020-12-01", [event("2020-11-22", 1, "a")]),
    )
    result = silver_reprocess(spark, data_dir, as_of=datetime(2020, 11, 30, 12))
    assert to_multiset(
        result.selectExpr("day(day_prints)", "week_prints", "clicked")
    ) == to_multiset([(2, "last-3", 0), (22, "last-3", 0), (23, "last", 1)])


def test_serving_state_covers_21_days_ending_at_latest_print_or_payment(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        prints=[event("2020-11-01", 1, "a"), *[event("2020-11-02", 1, "a")] * 2],
        taps=[event(day, 1, "a") for day in ("2020-11-01", "2020-11-02", "2020-12-24")]
        + [event("2020-11-02", 2, "a")],
        pays=[payment("2020-11-01", 1, "a", 1), payment("2020-11-22", 1, "a", 2)],
    )
    assert stream_user_prop_state(spark, data_dir).collect() == [
        (1, "a", date(2020, 11, 22), 2, 2, 1, 2)
    ]
