"""Feature tables: one row per print, with its click label and the user's prior activity.

``views_3w``, ``clicks_3w``, ``pays_3w`` and ``amount_3w`` cover the print's user and offer over
the preceding 21 days. The day of the print is excluded to prevent label leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from offertrail.functions.numbers import to_money
from offertrail.operators.activity import (
    FEATURE_COLUMNS,
    METRIC_COLUMNS,
    aggregate_daily_activity,
    build_print_features,
    expand_to_prints,
    with_trailing_totals,
)
from offertrail.operators.events import (
    USER_OFFER_DAY_KEYS,
    filter_attributable_events,
    get_latest_print_date,
    report_invalid_dates,
)
from offertrail.periods import HISTORY_DAYS, Calendar
from offertrail.sources.files import store
from offertrail.sources.inputs import read_logs
from offertrail.storage import new_temp_path


def print_features(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Write each print in the last week with its click flag and three-week features.

    Duplicate prints are kept, and prints without a user or an offer get zeros. Counts of rows
    skipped for invalid dates are logged.
    """
    logs = read_logs(spark, data_dir)
    calendar = report_invalid_dates(logs).calendar(week_start, history_days)
    features = build_print_features(logs, calendar.target, calendar.history_days)
    prints = expand_to_prints(
        features, "day", "user_id", "value_prop", "clicked", *FEATURE_COLUMNS
    )
    output_dir = output_dir or new_temp_path(spark, "gold")
    return store(prints, f"{output_dir}/print_features")


def print_features_rolling(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Write features for prints in the latest seven days, including their screen position.

    Intended for daily runs: the rolling window covers a full week on any weekday.
    """
    logs = read_logs(spark, data_dir)
    calendar = Calendar.ending_on(last_day or get_latest_print_date(logs))
    features = build_print_features(logs, calendar.target, by_position=True)
    prints = expand_to_prints(
        features,
        "day",
        "user_id",
        "position",
        "value_prop",
        "clicked",
        *FEATURE_COLUMNS,
    )
    output_dir = output_dir or new_temp_path(spark, "gold")
    return store(prints, f"{output_dir}/print_features_rolling")


def trailing_window(
    spark: SparkSession, data_dir: str, *, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Compute daily and trailing totals for each user, offer and day with a view or payment."""
    daily_activity = aggregate_daily_activity(
        filter_attributable_events(read_logs(spark, data_dir))
    )
    return (
        with_trailing_totals(daily_activity, history_days)
        .withColumn("pay_sum", to_money(col("pay_sum")))
        .select(*USER_OFFER_DAY_KEYS, *METRIC_COLUMNS, *FEATURE_COLUMNS)
    )
