"""Compare model fits with Python references, and predictions with baselines on held-out days."""

from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from offertrail.plans.models.clicks import click_model
from offertrail.plans.models.forecast import forecast_week, payment_volume_forecast
from offertrail.plans.models.position_bias import position_bias_fit
from offertrail.plans.models.preference import prop_preference_rank
from offertrail.plans.models.propensity import payment_propensity
from offertrail.plans.models.recommendations import prop_recommendations
from offertrail.plans.models.segments import user_segments
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    event,
    payment,
    run_sql,
    fetch_sql_rows,
    write_tables,
)

KNOWN_PRINTS_SQL = """-- uses: logs
    SELECT day, user_id, position, value_prop, clicked, day - (FROM anchor) AS days_in
    FROM shown WHERE user_id IS NOT NULL AND value_prop IS NOT NULL"""


def test_position_bias_matches_python_reference(spark, awkward_dir, tmp_path):
    prints = [
        ((user, offer), position, clicked)
        for _, user, position, offer, clicked, _ in fetch_sql_rows(
            awkward_dir, KNOWN_PRINTS_SQL
        )
        if position is not None
    ]
    examination, appeal = defaultdict(lambda: 0.5), defaultdict(lambda: 0.5)
    for _ in range(10):
        examination_posteriors, appeal_posteriors = defaultdict(list), defaultdict(list)
        for pair, position, clicked in prints:
            e, a = examination[position], appeal[pair]
            examination_posteriors[position].append(
                1 if clicked else e * (1 - a) / (1 - e * a)
            )
            appeal_posteriors[pair].append(1 if clicked else a * (1 - e) / (1 - e * a))
        examination, appeal = (
            {
                key: (1 + sum(values)) / (2 + len(values))
                for key, values in posteriors.items()
            }
            for posteriors in (examination_posteriors, appeal_posteriors)
        )

    fitted = position_bias_fit(spark, awkward_dir, output_dir=str(tmp_path)).collect()
    assert {row.position for row in fitted} == set(examination)
    for row in fitted:
        views = [
            (pair, clicked)
            for pair, position, clicked in prints
            if position == row.position
        ]
        assert (row.views, row.clicks) == (
            len(views),
            sum(clicked for _, clicked in views),
        )
        assert row.examination == pytest.approx(examination[row.position], rel=1e-10)
        assert row.mean_appeal == pytest.approx(
            fmean(appeal[pair] for pair, _ in views), rel=1e-10
        )
    stored = spark.read.parquet(f"{tmp_path}/offer_appeal").collect()
    assert {row[:2]: row.appeal for row in stored} == pytest.approx(appeal, rel=1e-10)


def test_preference_rank_matches_python_reference(spark, awkward_dir):
    comparisons = fetch_sql_rows(
        awkward_dir,
        """-- uses: logs
        SELECT w.value_prop AS winner, l.value_prop AS loser
        FROM daily w JOIN daily l USING (user_id, day)
        WHERE w.clicks > 0 AND l.views > 0 AND l.clicks = 0""",
    )
    wins, losses = (Counter(side) for side in zip(*comparisons))
    strengths = dict.fromkeys(wins | losses, 1.0)
    for _ in range(30):
        denominators = {
            offer: 2 / (strength + 1) for offer, strength in strengths.items()
        }
        for comparison in comparisons:
            for offer in comparison:
                denominators[offer] += 1 / sum(strengths[side] for side in comparison)
        strengths = {
            offer: (1 + wins[offer]) / denominators[offer] for offer in strengths
        }

    total = sum(strengths.values())
    assert sorted(prop_preference_rank(spark, awkward_dir).collect()) == [
        (offer, wins[offer], losses[offer], pytest.approx(strength / total, rel=1e-10))
        for offer, strength in sorted(strengths.items())
    ]


def test_click_model_beats_position_ctr_baseline(spark, sample_dir, tmp_path):
    scored = click_model(spark, sample_dir, output_dir=str(tmp_path)).collect()
    prints = fetch_sql_rows(sample_dir, KNOWN_PRINTS_SQL)
    assert to_multiset(row[:5] for row in scored) == to_multiset(
        row[:5] for row in prints if row[5] >= 0
    )
    assert all(0 <= row.score <= 1 for row in scored)

    labels_by_position = defaultdict(list)
    for _, _, position, _, clicked, days_in in prints:
        if -21 <= days_in < 0:
            labels_by_position[position].append(clicked)
    position_ctr = {
        position: fmean(clicks) for position, clicks in labels_by_position.items()
    }
    model_brier = fmean((row.score - row.clicked) ** 2 for row in scored)
    baseline_brier = fmean(
        (position_ctr.get(row.position, 0) - row.clicked) ** 2 for row in scored
    )
    assert model_brier < 0.95 * baseline_brier
    audit_row = spark.read.parquet(f"{tmp_path}/_audit/click_model").first()
    assert tuple(audit_row) == pytest.approx((len(scored), model_brier, baseline_brier))


def test_propensity_ranks_payers_better_than_payment_count_baseline(
    spark, sample_dir, tmp_path
):
    scored = (
        payment_propensity(spark, sample_dir, output_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    expected = fetch_sql_rows(
        sample_dir,
        """-- uses: logs
        SELECT user_id, value_prop, pay_count,
               EXISTS (FROM daily d WHERE d.user_id = h.user_id AND d.value_prop = h.value_prop
                       AND d.days_in BETWEEN 0 AND 6 AND d.pay_count > 0)::INTEGER
        FROM history h""",
    )
    assert to_multiset(scored.drop(columns="score").values) == to_multiset(expected)
    assert scored.score.between(0, 1).all()
    mean_payer_rank = scored[["score", "pays_3w"]].rank()[scored.paid == 1].mean()
    assert mean_payer_rank.score > mean_payer_rank.pays_3w
    assert (tmp_path / "payment_model").exists()


def test_forecast_beats_previous_week_baseline(spark, sample_dir):
    rows = payment_volume_forecast(spark, sample_dir).collect()
    payments = fetch_sql_rows(
        sample_dir, "-- uses: logs\nSELECT value_prop, day FROM paid"
    )
    counts = Counter((offer, day.toordinal()) for offer, day in payments)
    monday = date(2020, 11, 30).toordinal()
    offers = {
        offer for offer, day in counts if offer is not None and 1 <= monday - day <= 21
    }
    assert to_multiset(row[:4] for row in rows) == to_multiset(
        (offer, date.fromordinal(day), counts[offer, day], counts[offer, day - 7])
        for offer in offers
        for day in range(monday, monday + 7)
    )
    assert all(0 <= row.forecast < float("inf") for row in rows)
    # Exclude Friday onward: the previous Friday was a sales day, which inflates the baseline error.
    eval_rows = [row for row in rows if row.day < date(2020, 12, 4)]
    error = sum(abs(row.forecast - row.actual) for row in eval_rows)
    assert error < sum(abs(row.week_before - row.actual) for row in eval_rows)


def test_forecast_captures_weekly_seasonality_and_ignores_single_outlier():
    weekly_pattern = np.array([100, 100, 100, 110, 130, 90, 0], dtype=float)
    totals = np.tile(weekly_pattern, 4)
    totals[25] *= 3
    assert forecast_week(totals) == pytest.approx(weekly_pattern)


def test_recommendations_beat_popularity_baseline(spark, sample_dir, tmp_path):
    rows = prop_recommendations(spark, sample_dir, output_dir=str(tmp_path)).collect()
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, offer, days_in in fetch_sql_rows(
        sample_dir,
        """-- uses: logs
        SELECT user_id, value_prop, days_in FROM daily
        WHERE clicks + pay_count > 0 AND days_in BETWEEN -21 AND 6""",
    ):
        (history if days_in < 0 else holdout)[user].add(offer)
    user_counts = Counter(offer for offers in history.values() for offer in offers)
    top_offers = set(
        sorted(user_counts, key=lambda offer: (-user_counts[offer], offer))[:3]
    )

    user_recs = defaultdict(list)
    for row in sorted(rows):
        user_recs[row.user_id].append(row)
    assert user_recs.keys() == history.keys()
    for slots in user_recs.values():
        assert [row.slot for row in slots] == [1, 2, 3]
        assert len({row.value_prop for row in slots} & user_counts.keys()) == 3
        assert slots[0].score >= slots[1].score >= slots[2].score
    hits = sum(
        any(row.value_prop in holdout[user] for row in user_recs[user])
        for user in history
    )
    baseline_hits = sum(bool(top_offers & holdout[user]) for user in history)
    assert hits > 1.1 * baseline_hits
    assert spark.read.parquet(f"{tmp_path}/_audit/recommendations").first() == (
        hits,
        baseline_hits,
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (click_model, ["day", "user_id", "position", "value_prop", "score"]),
        (payment_propensity, ["user_id", "value_prop", "score"]),
        (payment_volume_forecast, ["value_prop", "day", "forecast"]),
        (prop_recommendations, ["user_id", "slot", "score"]),
    ],
)
def test_predictions_have_no_target_leakage(spark, awkward_dir, tmp_path, job, columns):
    tables = generate_edge_case_tables()
    for user in (1, 2, 3):
        for offer in ("point", "it's", "", "brand new"):
            tables["taps"].append(event("2021-01-06", user, offer))
            tables["pays"] += [payment("2021-01-06", user, offer, 500)] * 20

    def get_predictions(data_dir):
        return {
            row[:-1]: row[-1] for row in job(spark, data_dir).select(columns).collect()
        }

    expected = get_predictions(awkward_dir)
    assert expected
    assert get_predictions(write_tables(tmp_path, **tables)) == pytest.approx(
        expected, abs=1e-6
    )


def test_users_who_differ_only_in_rare_offers_get_different_segments(spark, tmp_path):
    def make_payments(users, offers):
        return [
            payment("2020-11-20", user, offer, 1) for user in users for offer in offers
        ]

    # Each of the 520 common offers has a higher weight than either of the two rare ones.
    common_offers = [f"common {i}" for i in range(520)]
    pays = make_payments(range(100, 1700), common_offers)
    pays += make_payments([1, 2, 3], ["a"]) + make_payments([4, 5, 6], ["b"])
    data_dir = write_tables(tmp_path, prints=[event("2020-11-30", 1, "a")], pays=pays)
    segment_by_user = dict(
        user_segments(spark, data_dir).select("user_id", "segment").collect()
    )
    assert len({segment_by_user[1], segment_by_user[4], segment_by_user[100]}) == 3


@pytest.mark.parametrize(
    "folder, segments_used", [("sample_dir", 6), ("awkward_dir", None)]
)
def test_segment_cohesion_and_centroid_distances(
    spark, request, tmp_path, folder, segments_used
):
    data_dir = request.getfixturevalue(folder)
    segments_df = user_segments(spark, data_dir, output_dir=str(tmp_path))
    users = segments_df.toArrow().to_pandas().set_index("user_id").sort_index()
    engagements = run_sql(
        data_dir,
        """-- uses: logs
        SELECT user_id, value_prop, clicks + pay_count AS n FROM history WHERE n > 0""",
    ).to_pandas()
    counts = engagements.pivot(
        index="user_id", columns="value_prop", values="n"
    ).fillna(0)
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assert users.engagements.to_dict() == counts.sum(axis=1).to_dict()

    centroids = profiles.groupby(users.segment).transform("mean")
    distances = ((profiles - centroids) ** 2).sum(axis=1)
    assert users.distance.to_dict() == pytest.approx(distances.to_dict(), abs=1e-9)
    assert distances.sum() <= 0.85 * ((profiles - profiles.mean()) ** 2).values.sum()
    assert users.segment.groupby(profiles.apply(tuple, axis=1)).nunique().max() == 1
    assert set(users.segment) <= set(range(6))
    assert segments_used in (None, users.segment.nunique())
    stored_df = spark.read.parquet(f"{tmp_path}/segment_profiles").select(
        "segment", "users"
    )
    assert dict(stored_df.collect()) == users.segment.value_counts().to_dict()
