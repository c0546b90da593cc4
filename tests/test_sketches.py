"""Test that sketch estimates stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from offertrail.plans.sketches.audiences import (
    approx_audience_overlap,
    approx_trailing_reach,
)
from offertrail.plans.sketches.distributions import (
    approx_heavy_users,
    approx_payment_quantiles,
)
from tests.support import event, payment, fetch_sql_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write logs with enough distinct users and amounts to exceed every sketch's capacity."""
    prints = [
        event(f"2020-11-{10 + 7 * week}", user, offer)
        for week, (offer, first_user) in enumerate(
            [("a", 0), ("a", 20_000), ("b", 50_000)]
        )
        for user in range(first_user, first_user + 40_000)
    ]
    prints += [event("2020-11-10", -1, "c")] * 410 + [
        event("2020-11-10", -2, "c")
    ] * 200
    prints += [event("2020-11-30", 1, "a")]
    pays = [payment("2020-11-10", 1, "a", (n * 7919) % 100_003) for n in range(100_000)]
    return write_tables(tmp_path_factory.mktemp("crowded"), prints=prints, pays=pays)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, exact, scale):
    return abs(estimate - exact) <= max(2, 0.05 * scale)


def test_trailing_reach_is_within_error_bounds(spark, data, tmp_path):
    exact = fetch_sql_rows(
        data,
        """-- uses: logs
        SELECT d.day, d.value_prop, count(*) FILTER (s.day = d.day),
               count(DISTINCT user_id) FILTER (s.day = d.day),
               count(DISTINCT user_id) FILTER (s.day < d.day)
        FROM (SELECT DISTINCT day, value_prop FROM daily WHERE views > 0) d
        JOIN shown s ON s.value_prop = d.value_prop AND d.day - s.day BETWEEN 0 AND 21
        WHERE user_id IS NOT NULL GROUP BY ALL""",
    )
    estimated = approx_trailing_reach(spark, data, output_dir=str(tmp_path)).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:3] == expected[:3]
        for estimate, count in zip(actual[3:], expected[3:]):
            assert is_close(estimate, count, count)
            assert (estimate == 0) == (count == 0)
    sketches = spark.read.parquet(f"{tmp_path}/daily_audiences").collect()
    assert max(len(row.audience) for row in sketches) < 17_000


def test_audience_overlap_is_within_error_bounds(spark, data):
    audiences = fetch_sql_rows(
        data,
        """-- uses: logs
        SELECT value_prop, list(user_id) FROM history WHERE views > 0 GROUP BY ALL""",
    )
    pairs = combinations(sorted(audiences), 2)
    estimated = sorted(approx_audience_overlap(spark, data).collect())
    for actual, ((offer_a, users_a), (offer_b, users_b)) in zip(
        estimated, pairs, strict=True
    ):
        union_size = len(set(users_a) | set(users_b))
        overlap = len(set(users_a) & set(users_b))
        assert actual[:2] == (offer_a, offer_b)
        assert is_close(actual.users_either, union_size, union_size)
        assert is_close(actual.users_both, overlap, union_size)
        assert 0 <= actual.users_both <= actual.users_either


def test_payment_quantiles_are_within_rank_error_bounds(spark, data):
    amounts = fetch_sql_rows(
        data,
        """-- uses: logs
        SELECT value_prop, list(total ORDER BY total) FROM paid
        WHERE total IS NOT NULL AND value_prop IS NOT NULL GROUP BY ALL""",
    )
    estimated = sorted(approx_payment_quantiles(spark, data).collect())
    for actual, (offer, totals) in zip(estimated, sorted(amounts), strict=True):
        count = len(totals)
        assert (*actual[:3], actual.max_total) == (offer, count, totals[0], totals[-1])
        for quantile, amount in [
            (0.5, actual.p50),
            (0.9, actual.p90),
            (0.99, actual.p99),
        ]:
            ranks = range(
                bisect_left(totals, amount) + 1, bisect_right(totals, amount) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_heavy_user_counts_are_within_error_bounds(spark, data):
    exact = fetch_sql_rows(
        data,
        """-- uses: logs
        SELECT date_trunc('week', day)::DATE AS monday, user_id, count(*),
               (sum(count(*)) OVER (PARTITION BY monday))::BIGINT
        FROM shown WHERE user_id IS NOT NULL GROUP BY monday, user_id""",
    )
    heavy_hitters = {row[:2]: row for row in approx_heavy_users(spark, data).collect()}
    for week, user, views, week_views in exact:
        actual = heavy_hitters.pop((week, user), None)
        if actual:
            assert views >= 0.005 * week_views
            assert abs(actual.views - views) <= 0.0025 * week_views
            assert actual.week_views == week_views
        else:
            assert views < 0.01 * week_views
    assert not heavy_hitters
