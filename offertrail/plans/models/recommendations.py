"""Per-user offer recommendations. An engagement is a click or a payment."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, explode, greatest, some

from offertrail.functions.constants import typed_literal
from offertrail.operators.events import USER_OFFER_KEYS, resolve_calendar
from offertrail.operators.frames import union_all
from offertrail.operators.joins import lookup_join
from offertrail.operators.ordering import get_top_n_per_group
from offertrail.operators.spreading import spread
from offertrail.plans.models.examples import (
    TRAINING_WEEKS,
    build_pair_features,
    select_scoring_rows,
    select_training_rows,
    build_weekly_examples,
)
from offertrail.plans.models.logistic import fit_and_save, with_scores
from offertrail.session import run_concurrently
from offertrail.sources.files import store
from offertrail.sources.inputs import read_logs
from offertrail.sources.layers import report_figures
from offertrail.storage import materialize, new_temp_path


def prop_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    slots: int = 3,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Write the offers that each recently engaged user is most likely to engage with next.

    Offers in a user's history are scored by a model trained on the last ``training_weeks``. Each
    score is floored at the offer's global adoption rate, so only the user's own offers and the
    most adopted ones can rank at the top, and no other pair needs scoring.
    ``_audit/recommendations`` compares the target week's hits with a popularity baseline.
    """
    gold_dir = output_dir or new_temp_path(spark, "gold")
    model_path = f"{gold_dir}/_models/engagement"
    logs = read_logs(spark, data_dir)
    is_engaged_user = col("user_clicks") + col("user_pay_days") > 0
    calendar = resolve_calendar(logs, week_start)
    examples = materialize(
        build_weekly_examples(logs, calendar, training_weeks).where(is_engaged_user)
    )
    candidates, _ = run_concurrently(
        spark,
        [
            partial(_build_candidates, examples),
            partial(
                fit_and_save,
                select_training_rows(examples, "engaged"),
                build_pair_features(),
                model_path,
            ),
        ],
    )
    scored_df = with_scores(
        select_scoring_rows(examples), build_pair_features(), model_path
    )
    recommendations = store(
        _get_top_offers_per_user(scored_df, candidates, slots),
        f"{gold_dir}/recommendations",
    )
    popular_offers = list(_get_top_offers(candidates, "users", slots))
    report_figures(
        _compute_hits(recommendations, popular_offers, examples),
        gold_dir,
        "recommendations",
    )
    return recommendations


def _build_candidates(examples: DataFrame) -> DataFrame:
    """Return offers with an engagement in the history period, with ``users`` and ``adoption``.

    ``adoption`` is the training-week engagement rate of users with no recent engagement with it.
    """
    is_training_week = col("weeks_ago") > 0
    was_engaged = col("clicks_3w") + col("pays_3w") > 0
    user_week_count = _distinct_by_user(
        examples.where(is_training_week), "weeks_ago"
    ).count()
    adoption_count = count_if(is_training_week & ~was_engaged & (col("engaged") == 1))
    eligible_count = user_week_count - count_if(is_training_week & was_engaged)
    offer_stats = examples.groupBy("value_prop").agg(
        count_if(~is_training_week & was_engaged).alias("users"),
        (adoption_count / (eligible_count + 1)).alias("adoption"),
    )
    return materialize(offer_stats.where(col("users") > 0))


def _distinct_by_user(df: DataFrame, *columns: str) -> DataFrame:
    return spread(df.select("user_id", *columns), "user_id").distinct()


def _get_top_offers(
    candidates: DataFrame, metric_col: str, limit: int
) -> dict[str, float]:
    ranked_df = candidates.select("value_prop", metric_col).orderBy(
        desc(metric_col), "value_prop"
    )
    return dict(ranked_df.take(limit))


def _get_top_offers_per_user(
    scored_df: DataFrame, candidates: DataFrame, slots: int
) -> DataFrame:
    personalized_scores = lookup_join(scored_df, candidates, ["value_prop"]).select(
        *USER_OFFER_KEYS, greatest("score", "adoption").alias("score")
    )
    most_adopted = typed_literal(
        _get_top_offers(candidates, "adoption", slots), "map<string, double>"
    )
    users = _distinct_by_user(scored_df)
    fallback_scores = users.select(
        "user_id", explode(most_adopted).alias("value_prop", "score")
    )
    scores = (
        spread(personalized_scores.unionByName(fallback_scores), "user_id")
        .groupBy(*USER_OFFER_KEYS)
        .agg(F.max("score").alias("score"))
    )
    ranked_df = get_top_n_per_group(
        scores, ["user_id"], [desc("score"), "value_prop"], slots, "slot"
    )
    return ranked_df.select("user_id", "slot", "value_prop", "score")


def _compute_hits(
    recommendations: DataFrame, popular_offers: list[str], examples: DataFrame
) -> DataFrame:
    """Count users who engaged in the target week with a recommended offer versus a popular one."""
    engaged_df = examples.where((col("weeks_ago") == 0) & (col("engaged") == 1))
    combined_df = union_all(
        [engaged_df.select(*USER_OFFER_KEYS, "engaged"), recommendations.drop("score")]
    )
    grouped_pairs = spread(combined_df, "user_id").groupBy(*USER_OFFER_KEYS)
    outcomes = grouped_pairs.agg(
        F.max("engaged").alias("engaged"), F.max("slot").alias("slot")
    )
    hit_conditions = {
        "hits": col("slot").isNotNull(),
        "baseline_hits": col("value_prop").isin(popular_offers),
    }
    return (
        outcomes.where("engaged = 1")
        .groupBy("user_id")
        .agg(*[some(is_hit).alias(name) for name, is_hit in hit_conditions.items()])
        .agg(*[count_if(name).alias(name) for name in hit_conditions])
    )
