"""The three reports in wide format, one row per user, for tools that cannot read map columns."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    map_from_entries,
    struct,
    when,
)

from offertrail.functions.constants import typed_literal
from offertrail.operators.activity import (
    METRIC_COLUMNS,
    aggregate_activity,
    aggregate_daily_activity,
)
from offertrail.operators.events import USER_OFFER_KEYS, is_from_logs
from offertrail.operators.spreading import spread
from offertrail.plans.gold.reports import filter_history_events
from offertrail.schemas import PAYS, PRINTS
from offertrail.sources.inputs import read_logs

_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")
_MAX_NAME_LENGTH = 48


def user_prop_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    week_start: date | None = None,
    offers: Sequence[str] | None = None,
) -> DataFrame:
    """Pivot each user's three-week history into four columns per offer.

    The columns are ``views_X``, ``clicks_X``, ``pay_count_X`` and ``pay_sum_X``, where X is the
    offer's :func:`column_suffix`. They default to 0 when there is no activity. Pass ``offers``
    to keep the schema stable from week to week.
    """
    events = filter_history_events(read_logs(spark, data_dir), week_start)
    if offers is None:
        distinct_offers = (
            events.where(is_from_logs(PRINTS, PAYS)).select("value_prop").distinct()
        )
        offers = sorted(row.value_prop for row in distinct_offers.collect())
    offers = list(dict.fromkeys(offers))

    # Both aggregations share one shuffle by user. pivot() would hold every cell of every user in
    # memory, so collect a sparse map and expand it into columns in the final projection.
    totals = aggregate_activity(
        spread(aggregate_daily_activity(events), "user_id"), *USER_OFFER_KEYS
    )
    offer_index = array_position(
        typed_literal(offers, "array<string>"), col("value_prop")
    )
    entry = when(col("slot") > 0, struct("slot", struct(*METRIC_COLUMNS)))
    user_metrics = (
        totals.withColumn("slot", offer_index)
        .groupBy("user_id")
        .agg(map_from_entries(collect_list(entry)).alias("cells"))
    )
    columns = [
        f"coalesce(cells[{offer_index}L].{metric}, 0) AS {metric}_{column_suffix(offer)}"
        for offer_index, offer in enumerate(offers, 1)
        for metric in METRIC_COLUMNS
    ]
    return user_metrics.selectExpr("user_id", *columns)


def column_suffix(offer: str) -> str:
    """Return a deterministic column name suffix for an offer.

    Column names are case-insensitive and allow few characters, but offers may differ only in case
    or special characters. Unsafe or overlong names are sanitized and get a hash suffix to avoid
    collisions.
    """
    if len(offer) <= _MAX_NAME_LENGTH and _SAFE_NAME_PATTERN.fullmatch(offer):
        return offer
    slug = "_".join(re.findall(r"[a-z0-9]+", offer.lower()))[:_MAX_NAME_LENGTH]
    return f"{slug}__{hashlib.sha256(offer.encode()).hexdigest()[:12]}"
