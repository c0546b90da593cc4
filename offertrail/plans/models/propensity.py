"""Payment propensity model for user-offer pairs with recent activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offertrail.operators.events import USER_OFFER_KEYS, resolve_calendar
from offertrail.plans.models.examples import (
    TRAINING_WEEKS,
    build_pair_features,
    select_scoring_rows,
    select_training_rows,
    build_weekly_examples,
)
from offertrail.plans.models.logistic import fit_and_save, with_scores
from offertrail.sources.inputs import read_logs
from offertrail.storage import materialize, new_temp_path


def payment_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict the target-week payment probability for each user-offer pair with history.

    The model is trained on the preceding ``training_weeks`` and saved as ``payment_model``.
    Scores use only data from before the target week, and ``paid`` is the observed outcome.
    """
    output_dir = output_dir or new_temp_path(spark, "models")
    model_path = f"{output_dir}/payment_model"
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    examples = materialize(
        build_weekly_examples(logs, calendar, training_weeks).where("has_history")
    )
    fit_and_save(
        select_training_rows(examples, "paid"), build_pair_features(), model_path
    )
    scored_df = with_scores(
        select_scoring_rows(examples), build_pair_features(), model_path
    )
    return scored_df.select(*USER_OFFER_KEYS, "pays_3w", "paid", "score")
