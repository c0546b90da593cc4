"""Streaming jobs that provide recent user-offer activity features for online scoring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from offertrail.operators.activity import (
    aggregate_activity,
    aggregate_daily_activity,
    fill_missing_metrics,
)
from offertrail.operators.copies import count_row_occurrences
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_attributable_events,
    filter_by_period,
    is_attributable,
)
from offertrail.operators.joins import can_broadcast, hot_key_join
from offertrail.operators.spreading import spread, estimate_tasks_for_inputs
from offertrail.periods import Calendar
from offertrail.schemas import PRINTS
from offertrail.sources.inputs import read_logs, stream_logs
from offertrail.sources.tables import AppendTable, SmallGroupUpsertTable, UpsertTable
from offertrail.storage import new_temp_path
from offertrail.streaming.job import StreamJob, cached
from offertrail.streaming.recent_activity import (
    DAILY_STATE_SCHEMA,
    SUMMARY_SCHEMA,
    compute_daily_state_updates,
    extract_summaries,
)

# An unbounded stream has no latest print to infer the target week from, so it is a parameter.
DEFAULT_WEEK = date(2020, 11, 30)

_MEASURES_SCHEMA = (
    "views bigint, clicks bigint, pay_count bigint, pay_sum decimal(38,2)"
)


def stream_user_prop_state(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain activity per user and offer for the 21 days up to their latest print or payment."""
    logs = stream_logs(spark, data_dir)
    return user_offer_state_job(
        logs, output_dir or new_temp_path(spark, "serving")
    ).catch_up()


def user_offer_state_job(logs: DataFrame, serving_dir: str) -> StreamJob:
    """Build a job that updates ``user_offer_state`` from the union of the three log streams."""
    spark = logs.sparkSession
    table = UpsertTable(
        spark, f"{serving_dir}/user_offer_state", SUMMARY_SCHEMA, USER_OFFER_KEYS
    )
    state_table = SmallGroupUpsertTable(
        spark, f"{table.path}/_ledger", DAILY_STATE_SCHEMA, USER_OFFER_KEYS
    )

    def update_state(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id and not state_table.has_batch(batch_id - 1):
            raise RuntimeError(f"{table.path} is ahead of its ledger; rebuild it")
        if not state_table.has_batch(batch_id):
            previous_state = (
                state_table.versions(state_table.batches()) if batch_id else None
            )
            state_table.upsert(
                compute_daily_state_updates(batch_df, previous_state), batch_id
            )
        table.upsert(extract_summaries(state_table.versions([batch_id])), batch_id)

    return StreamJob(logs.where(is_attributable()), update_state, table, table.read)


def stream_print_enrichment(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date = DEFAULT_WEEK,
) -> DataFrame:
    """Enrich the target week's incoming prints with a static three-week history snapshot."""
    prints = stream_logs(spark, data_dir, PRINTS)
    serving_dir = output_dir or new_temp_path(spark, "serving")
    job = print_enrichment_job(
        prints, read_logs(spark, data_dir), week_start, serving_dir
    )
    return job.catch_up()


def print_enrichment_job(
    prints: DataFrame, historical_logs: DataFrame, week_start: date, serving_dir: str
) -> StreamJob:
    """Build a job that enriches prints and appends them to the week's ``enriched_prints`` table.

    A history snapshot is computed from ``historical_logs`` and written before the stream first
    starts. Restarts reuse it, so all of the week's prints are joined to the same snapshot.
    """
    spark = prints.sparkSession
    calendar = Calendar(week_start)
    history_table = AppendTable(
        spark,
        f"{serving_dir}/weekly_history/{week_start}",
        f"user_id bigint, value_prop string, {_MEASURES_SCHEMA}",
    )
    if not history_table.has_batch(0):
        daily_activity = spread(
            aggregate_daily_activity(
                filter_attributable_events(historical_logs, calendar.history)
            ),
            *USER_OFFER_KEYS,
        )
        history_table.append(aggregate_activity(daily_activity, *USER_OFFER_KEYS), 0)
    enriched_table = AppendTable(
        spark,
        f"{serving_dir}/enriched_prints/{week_start}",
        f"day date, user_id bigint, position bigint, value_prop string, {_MEASURES_SCHEMA}",
    )

    history_snapshot = history_table.read()

    def enrich_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            count_row_occurrences(batch_df.select(*USER_OFFER_KEYS), "count")
        ) as key_counts:
            enriched_table.append(
                fill_missing_metrics(
                    _join_history(batch_df, key_counts, history_snapshot)
                ),
                batch_id,
            )

    target_prints = filter_by_period(prints, calendar.target)
    return StreamJob(
        target_prints,
        enrich_batch,
        enriched_table,
        enriched_table.read,
        [history_snapshot],
    )


def _join_history(
    prints: DataFrame, key_counts: DataFrame, history: DataFrame
) -> DataFrame:
    """Left-join a batch to the history, given each join key's ``count`` in ``key_counts``.

    For a small batch, neither side is shuffled.
    """
    keys = list(USER_OFFER_KEYS)
    if not can_broadcast(key_counts):
        tasks = estimate_tasks_for_inputs(prints, history)
        return hot_key_join(
            prints, history, keys, "left", frequencies=key_counts, tasks=tasks
        )
    # Safe to broadcast: at most one row of four metrics per key, and the keys passed the size check.
    matched_history = history.join(broadcast(key_counts), keys, "semi")
    return prints.join(broadcast(matched_history), keys, "left")
