"""A CSV export that is globally sorted across its part files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from offertrail.operators.counts import collect_distinct_amounts
from offertrail.operators.events import (
    filter_attributable_events,
    resolve_calendar,
    is_from_logs,
)
from offertrail.operators.ordering import with_row_numbers
from offertrail.schemas import PAYS, PRINTS
from offertrail.sources.files import write_csv
from offertrail.sources.inputs import read_logs
from offertrail.storage import new_temp_path

PERIOD_KEYS = ("user_id", "week_prints", "value_prop")


def order_by_keys(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
) -> DataFrame:
    """Export each user's distinct payment amounts per period and offer, sorted by those keys.

    Reading the CSV files in file name order yields the rows in ``row_no`` order.
    """
    payments = label_payments_by_period(
        read_logs(spark, data_dir, PRINTS, PAYS), week_start
    )
    distinct_amounts = collect_distinct_amounts(payments, PERIOD_KEYS)
    formatted = distinct_amounts.withColumn(
        "amounts", array_join(col("amounts").cast("array<string>"), ",")
    )
    numbered = with_row_numbers(formatted, PERIOD_KEYS, "row_no")
    output_dir = output_dir or new_temp_path(spark, "gold")
    write_csv(numbered, f"{output_dir}/payment_amounts.csv")
    return numbered


def label_payments_by_period(
    logs: DataFrame, week_start: date | None = None
) -> DataFrame:
    """Return history and target period payments, with the period label in ``week_prints``."""
    calendar = resolve_calendar(logs, week_start)
    payments = filter_attributable_events(logs.where(is_from_logs(PAYS)), calendar.span)
    return payments.withColumn("week_prints", calendar.label())
