"""Click probability model for prints."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint

from offertrail.functions.numbers import zero_if_null, ratio
from offertrail.operators.activity import (
    FEATURE_COLUMNS,
    build_print_features,
    expand_to_prints,
)
from offertrail.operators.events import (
    USER_OFFER_DAY_KEYS,
    resolve_calendar,
    is_attributable,
)
from offertrail.operators.frames import union_all
from offertrail.plans.models.logistic import (
    fit_and_save,
    signed_log_bucket,
    with_scores,
)
from offertrail.session import run_concurrently
from offertrail.sources.files import store
from offertrail.sources.inputs import read_logs
from offertrail.sources.layers import report_figures
from offertrail.storage import materialize, new_temp_path


def click_model(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
) -> DataFrame:
    """Train a click model on prints in the history period and score the target week's prints.

    The features are a print's position, its offer and four three-week aggregates that end the day
    before the print. The model is saved as ``click_model``. ``_audit/click_model`` compares its
    error on the target week with a baseline that predicts each position's click rate.
    """
    output_dir = output_dir or new_temp_path(spark, "models")
    model_path = f"{output_dir}/click_model"
    logs = read_logs(spark, data_dir)
    calendar = resolve_calendar(logs, week_start)
    prints = materialize(
        build_print_features(
            logs.where(is_attributable()), calendar.span, by_position=True
        ).select(*USER_OFFER_DAY_KEYS, "position", "views", "clicks", *FEATURE_COLUMNS)
    )
    training_df = prints.where(calendar.history.holds())
    label_counts = {
        "positives": col("clicks"),
        "negatives": col("views") - col("clicks"),
    }
    fit_and_save(
        training_df.withColumns(label_counts), build_click_features(), model_path
    )

    scored_df = with_scores(
        prints.where(calendar.target.holds()), build_click_features(), model_path
    )
    print_scores = expand_to_prints(
        scored_df, "day", "user_id", "position", "value_prop", "clicked", "score"
    )
    stored_df, _ = run_concurrently(
        spark,
        [
            partial(store, print_scores, f"{output_dir}/click_scores"),
            partial(
                report_figures,
                compute_mean_squared_errors(training_df, scored_df),
                output_dir,
                "click_model",
            ),
        ],
    )
    return stored_df


def build_click_features() -> dict[str, Column]:
    """Return the click model's feature expressions over the print feature columns."""
    unclicked_views = col("views_3w") - col("clicks_3w")
    return {
        "position": coalesce(col("position").cast("string"), lit("none")),
        "offer": col("value_prop"),
        "unclicked": signed_log_bucket(unclicked_views),
        "clicks": signed_log_bucket(col("clicks_3w")),
        "pays": signed_log_bucket(col("pays_3w")),
        "amount": rint(signed_log_bucket(col("amount_3w")) / 2),
    }


def compute_mean_squared_errors(
    training_df: DataFrame, scored_df: DataFrame
) -> DataFrame:
    """Compute the MSE of the model and of a baseline using each position's training click rate."""
    views, clicks = col("views"), col("clicks")

    def sum_squared_errors(prediction: Column) -> Column:
        return clicks * (1 - prediction) ** 2 + (views - clicks) * prediction**2

    combined_df = union_all(
        [
            training_df.select(
                "position", views.alias("past_views"), clicks.alias("past_clicks")
            ),
            scored_df.select(
                "position",
                views,
                clicks,
                sum_squared_errors(col("score")).alias("error"),
            ),
        ]
    )
    position_totals = combined_df.groupBy("position").agg(
        *[F.sum(c).alias(c) for c in combined_df.columns[1:]]
    )
    baseline_rate = zero_if_null(ratio(col("past_clicks"), col("past_views")))
    return position_totals.agg(
        zero_if_null(F.sum(views)).alias("prints"),
        ratio(F.sum("error"), F.sum(views)).alias("model_error"),
        ratio(F.sum(sum_squared_errors(baseline_rate)), F.sum(views)).alias(
            "baseline_error"
        ),
    )
