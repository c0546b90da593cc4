"""Running totals. Each batch upserts only the totals that it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode, spark_partition_id

from offertrail.functions.dates import start_of_week, strict_date
from offertrail.functions.numbers import to_money
from offertrail.operators.activity import (
    to_event_counts,
    aggregate_payments,
    sum_counts,
)
from offertrail.operators.events import (
    USER_OFFER_KEYS,
    filter_attributable_events,
    filter_by_period,
)
from offertrail.operators.frames import union_all
from offertrail.operators.spreading import estimate_tasks_for_bytes
from offertrail.periods import HISTORY_DAYS, DAYS_PER_WEEK
from offertrail.schemas import PAYS
from offertrail.sources.inputs import stream_loads, stream_logs, table_path
from offertrail.sources.tables import DELETED_COLUMN, UpsertTable
from offertrail.storage import new_temp_path, total_bytes
from offertrail.streaming.job import StreamJob, cached

_PAYMENT_TOTALS_SCHEMA = "pay_count bigint, pay_sum decimal(38,2)"

# Number of weekly reports each payment contributes to.
_HISTORY_WEEKS = HISTORY_DAYS // DAYS_PER_WEEK


def stream_daily_totals(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily prints, taps, payments and spend per offer, including late-arriving rows."""
    logs = stream_logs(spark, data_dir)
    return daily_totals_job(logs, output_dir or new_temp_path(spark, "gold")).catch_up()


def daily_totals_job(logs: DataFrame, gold_dir: str) -> StreamJob:
    """Build a job that aggregates the union of the three logs into ``offer_daily_totals``."""
    keys = ["day", "value_prop"]
    schema = f"day date, value_prop string, views bigint, tap_count bigint, {_PAYMENT_TOTALS_SCHEMA}"
    table = UpsertTable(
        logs.sparkSession, f"{gold_dir}/offer_daily_totals", schema, keys
    )
    counts = sum_counts(
        to_event_counts(filter_by_period(logs).where(col("value_prop").isNotNull())),
        *keys,
    )
    totals = counts.withColumn("pay_sum", to_money(col("pay_sum")))
    return StreamJob(totals, table.upsert, table, table.read)


def stream_trailing_payments(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the trailing three-week payments report for each Monday."""
    payments = stream_logs(spark, data_dir, PAYS)
    tasks = estimate_tasks_for_bytes(
        spark, _HISTORY_WEEKS * total_bytes(spark, table_path(data_dir, PAYS))
    )
    gold_dir = output_dir or new_temp_path(spark, "gold")
    return trailing_payments_job(payments, gold_dir, tasks=tasks).catch_up()


def trailing_payments_job(
    payments: DataFrame, gold_dir: str, *, tasks: int | None = None
) -> StreamJob:
    """Build a job that adds each payment to ``trailing_payments`` for the next three Mondays.

    For large streams, set ``tasks`` to the number of partitions for the batches and the state.
    """
    keys = ["week_start", *USER_OFFER_KEYS]
    schema = (
        f"week_start date, user_id bigint, value_prop string, {_PAYMENT_TOTALS_SCHEMA}"
    )
    table = UpsertTable(
        payments.sparkSession, f"{gold_dir}/trailing_payments", schema, keys
    )
    week_starts = [
        date_add(start_of_week(col("day")), days)
        for days in range(DAYS_PER_WEEK, HISTORY_DAYS + 1, DAYS_PER_WEEK)
    ]
    events = filter_attributable_events(payments)
    if tasks:
        # Salt with the input partition ID so that a hot key is still spread across tasks.
        events = events.repartition(tasks, *USER_OFFER_KEYS, spark_partition_id())
    totals = aggregate_payments(
        events.withColumn("week_start", explode(array(*week_starts))), *keys
    )
    return StreamJob(totals, table.upsert, table, table.read, state_tasks=tasks)


def stream_corrected_spend(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily spend per offer, retracting a file's previous amounts when it is reloaded."""
    loads = stream_loads(spark, data_dir, PAYS)
    return corrected_spend_job(
        loads, output_dir or new_temp_path(spark, "gold")
    ).catch_up()


def corrected_spend_job(loads: DataFrame, gold_dir: str) -> StreamJob:
    """Build a job that aggregates a stream of payment loads into the ``daily_spend`` table.

    Subtotals are tracked per load, so loads may span batches and arrive out of order. Each batch
    processes only the files it contains: it subtracts the subtotals of their latest loads before
    the batch and adds those of their latest loads after it. Invalid rows also get a subtotal,
    because a load with only invalid rows still supersedes the previous load.
    """
    spark = loads.sparkSession
    keys = ["pay_date", "value_prop"]
    schema = f"pay_date date, value_prop string, {_PAYMENT_TOTALS_SCHEMA}"
    spend_table = UpsertTable(spark, f"{gold_dir}/daily_spend", schema, keys)
    subtotals_table = UpsertTable(
        spark,
        f"{gold_dir}/_ledgers/daily_spend",
        f"source_file string, load_timestamp timestamp_ntz, {schema}",
        ["source_file", "load_timestamp", *keys],
    )

    def read_latest_subtotals(
        updates: DataFrame, before_batch_id: int, sign: int
    ) -> DataFrame:
        file_subtotals = subtotals_table.read_matching(
            updates, ["source_file"], before_batch_id
        )
        latest_timestamp = F.max("load_timestamp").over(
            Window.partitionBy("source_file")
        )
        latest_loads = file_subtotals.withColumn("latest", latest_timestamp).where(
            "load_timestamp = latest"
        )
        signed_metrics = [
            (col(name) * sign).alias(name) for name in ("pay_count", "pay_sum")
        ]
        return latest_loads.dropna(subset=keys).select(*keys, *signed_metrics)

    def sum_spend(*dfs: DataFrame) -> DataFrame:
        sums = F.sum("pay_count").alias("pay_count"), to_money(F.sum("pay_sum")).alias(
            "pay_sum"
        )
        return union_all(dfs).groupBy(*keys).agg(*sums)

    def apply_corrections(subtotals: DataFrame, batch_id: int) -> None:
        with cached(subtotals):
            subtotals_table.upsert(
                subtotals.sortWithinPartitions("source_file"), batch_id
            )
            retractions = read_latest_subtotals(subtotals, batch_id, -1)
            additions = read_latest_subtotals(subtotals, batch_id + 1, +1)
            with cached(
                sum_spend(retractions, additions).where(
                    "pay_count != 0 OR pay_sum != 0"
                )
            ) as deltas:
                totals = sum_spend(deltas, spend_table.read_matching(deltas, keys))
                spend_table.upsert(
                    totals.withColumn(DELETED_COLUMN, col("pay_count") == 0), batch_id
                )

    dated_loads = loads.withColumn("pay_date", strict_date(col("day")))
    return StreamJob(
        aggregate_payments(dated_loads, *subtotals_table.keys),
        apply_corrections,
        spend_table,
        spend_table.read,
    )
