"""Point-in-time payment features, based on the data available when a print was served."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from offertrail.functions.numbers import to_money, zero_if_null
from offertrail.operators.activity import aggregate_payments
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_attributable_events,
    resolve_calendar,
)
from offertrail.operators.loads import (
    current_rows,
    parse_valid_logs,
    with_replacement_time,
)
from offertrail.schemas import PAYS, PRINTS
from offertrail.session import run_concurrently
from offertrail.sources.inputs import read_loads


def print_features_as_known(
    spark: SparkSession, data_dir: str, *, cutoff_hour: int = 12
) -> DataFrame:
    """Compare final and point-in-time payment features for each print in the last week.

    Point-in-time values use each file's latest load before ``cutoff_hour`` on the print's day.
    A difference indicates training-serving skew: a model trained on final values learns from
    late-arriving or corrected payments that are unavailable at serving time.
    """
    prints, payments = run_concurrently(
        spark,
        [
            partial(current_rows, read_loads(spark, data_dir, PRINTS)),
            partial(with_replacement_time, read_loads(spark, data_dir, PAYS)),
        ],
    )
    prints = parse_valid_logs(prints)
    calendar = resolve_calendar(prints)
    target_prints = (
        filter_attributable_events(prints, calendar.target)
        .select("day", *USER_OFFER_KEYS)
        .distinct()
    )
    versions = _build_payment_versions(
        filter_attributable_events(payments, calendar.span), cutoff_hour
    )

    day = col("day")
    in_history = datediff(day, "pay_date").between(1, calendar.history_days)
    is_final = col("replaced_from").isNull()
    was_known = (col("known_from") <= day) & (is_final | (day < col("replaced_from")))

    def build_aggregates(condition: Column, prefix: str) -> list[Column]:
        pays, amount = (
            F.sum(when(in_history & condition, col(name)))
            for name in ("pay_count", "pay_sum")
        )
        return [
            zero_if_null(pays).alias(f"{prefix}pays_3w"),
            to_money(amount).alias(f"{prefix}amount_3w"),
        ]

    return (
        target_prints.join(versions, list(USER_OFFER_KEYS), "left")
        .groupBy("day", *USER_OFFER_KEYS)
        .agg(*build_aggregates(is_final, ""), *build_aggregates(was_known, "known_"))
    )


def _build_payment_versions(payments: DataFrame, cutoff_hour: int) -> DataFrame:
    """Aggregate daily payment totals by validity interval, ``[known_from, replaced_from)``.

    The daily grain leaves few rows per user and offer, regardless of payment and load volume.
    """

    def to_effective_date(timestamp_col: str) -> Column:
        return (col(timestamp_col) + timedelta(hours=24 - cutoff_hour)).cast("date")

    return aggregate_payments(
        payments,
        *USER_OFFER_KEYS,
        col("day").alias("pay_date"),
        to_effective_date("load_timestamp").alias("known_from"),
        to_effective_date("replaced_at").alias("replaced_from"),
    )
