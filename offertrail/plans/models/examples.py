"""Weekly training examples: historical features and next-week labels per user-offer pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, rint, sequence, some, when

from offertrail.functions.events import to_flag
from offertrail.functions.numbers import zero_if_null
from offertrail.operators.activity import aggregate_daily_activity
from offertrail.operators.events import USER_OFFER_KEYS, filter_attributable_events
from offertrail.operators.spreading import spread
from offertrail.periods import DAYS_PER_WEEK, Calendar
from offertrail.plans.models.logistic import signed_log_bucket

TRAINING_WEEKS = 2


def build_weekly_examples(
    logs: DataFrame, calendar: Calendar, training_weeks: int = TRAINING_WEEKS
) -> DataFrame:
    """Build user-offer examples for the target week and the preceding ``training_weeks``.

    For each value of ``weeks_ago``, the counts cover the history before that week, and the
    labels ``paid`` and ``engaged`` cover the week itself. ``has_history`` is false for a pair
    that only appears in the week itself.
    """
    period = calendar.span.with_days_before(training_weeks * DAYS_PER_WEEK)
    # Repartition by user so the aggregation and the per-user window share one shuffle.
    daily_activity = spread(
        aggregate_daily_activity(filter_attributable_events(logs, period)), "user_id"
    )
    offset = calendar.offset() + col("weeks_ago") * DAYS_PER_WEEK
    has_payment = col("pay_count") > 0
    has_click = col("clicks") > 0

    def sum_over_history(count: Column) -> Column:
        return zero_if_null(F.sum(when(offset < 0, count)))

    examples = (
        daily_activity.withColumn(
            "weeks_ago", explode(sequence(lit(0), lit(training_weeks)))
        )
        .where(offset.between(-calendar.history_days, DAYS_PER_WEEK - 1))
        .groupBy(*USER_OFFER_KEYS, "weeks_ago")
        .agg(
            some(offset < 0).alias("has_history"),
            sum_over_history(col("views")).alias("views_3w"),
            sum_over_history(col("clicks")).alias("clicks_3w"),
            sum_over_history(col("pay_count")).alias("pays_3w"),
            sum_over_history(to_flag(has_payment)).alias("pay_days"),
            F.max(to_flag((offset >= 0) & has_payment)).alias("paid"),
            F.max(to_flag((offset >= 0) & (has_payment | has_click))).alias("engaged"),
        )
    )
    user_week_window = Window.partitionBy("user_id", "weeks_ago")
    user_totals = {
        "user_clicks": F.sum("clicks_3w"),
        "user_pay_days": F.sum("pay_days"),
    }
    return examples.withColumns(
        {name: total.over(user_week_window) for name, total in user_totals.items()}
    )


def select_training_rows(examples: DataFrame, label_col: str) -> DataFrame:
    """Return examples with history from before the target week, labelled by ``label_col``."""
    training_df = examples.where(col("has_history") & (col("weeks_ago") > 0))
    return training_df.withColumns(
        {"positives": col(label_col), "negatives": 1 - col(label_col)}
    )


def select_scoring_rows(examples: DataFrame) -> DataFrame:
    """Return the target week's examples for user-offer pairs that have history."""
    return examples.where(col("has_history") & (col("weeks_ago") == 0))


def build_pair_features() -> dict[str, Column]:
    """Return user-offer features, counting payment days so that retries do not inflate them."""
    return {
        "offer": col("value_prop"),
        "views": rint(signed_log_bucket(col("views_3w"))),
        "clicks": signed_log_bucket(col("clicks_3w")),
        "pay_days": signed_log_bucket(col("pay_days")),
        "user_clicks": rint(signed_log_bucket(col("user_clicks"))),
        "user_pay_days": rint(signed_log_bucket(col("user_pay_days"))),
    }
