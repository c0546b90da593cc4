"""The two JSON Lines exports of prints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from offertrail.functions.dates import date_text
from offertrail.functions.events import build_event_data
from offertrail.operators.activity import aggregate_daily_activity, expand_to_prints
from offertrail.operators.events import filter_by_period, resolve_calendar, is_from_logs
from offertrail.operators.frames import union_all
from offertrail.periods import Calendar
from offertrail.schemas import PRINTS, TAPS
from offertrail.session import run_concurrently
from offertrail.sources.files import read_jsonl, read_text, write_jsonl
from offertrail.sources.inputs import read_logs
from offertrail.storage import new_temp_path

LAST_WEEK_PRINTS = "last_week_prints"
PRINTS_CLICKED = "prints_clicked"


def last_week_prints(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
) -> DataFrame:
    """Export the last week's prints as nested JSON and return the flattened rows."""
    logs = read_logs(spark, data_dir, PRINTS)
    prints = build_nested_target_prints(logs, resolve_calendar(logs, week_start))
    exported = _write_export(
        prints, output_dir or new_temp_path(spark, "gold"), LAST_WEEK_PRINTS
    )
    return exported.select("day", "event_data.value_prop", "user_id")


def prints_clicked(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
) -> DataFrame:
    """Export each print from the last four weeks with its ``clicked`` flag."""
    logs = read_logs(spark, data_dir, PRINTS, TAPS)
    prints = flagged_prints(logs, resolve_calendar(logs, week_start))
    return _write_export(
        prints, output_dir or new_temp_path(spark, "gold"), PRINTS_CLICKED
    )


def read_json_text(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    week_start: date | None = None,
) -> DataFrame:
    """Write both exports and return their raw JSON lines, exactly as consumers receive them."""
    gold_dir = output_dir or new_temp_path(spark, "gold")
    logs = read_logs(spark, data_dir, PRINTS, TAPS)
    row_counts = write_exports(
        spark, build_print_exports(logs, resolve_calendar(logs, week_start)), gold_dir
    )
    return union_all(
        read_text(spark, export_path(gold_dir, name)).select(
            lit(name).alias("export_name"), "*"
        )
        for name in row_counts
    )


def build_nested_target_prints(logs: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the target week's prints in the landing file's schema, without ``position``."""
    return filter_by_period(logs.where(is_from_logs(PRINTS)), calendar.target).select(
        date_text(col("day")).alias("day"),
        build_event_data(col("value_prop")).alias("event_data"),
        "user_id",
    )


def flagged_prints(logs: DataFrame, calendar: Calendar) -> DataFrame:
    """Return history and target period prints with ``clicked``. Taps never duplicate a print."""
    daily_activity = aggregate_daily_activity(
        filter_by_period(logs.where(is_from_logs(PRINTS, TAPS)), calendar.span),
        mark_busy=True,
    )
    prints = expand_to_prints(daily_activity, "user_id", "day", "value_prop", "clicked")
    return prints.withColumnRenamed("day", "day_prints")


def build_print_exports(logs: DataFrame, calendar: Calendar) -> dict[str, DataFrame]:
    """Build both export DataFrames, keyed by export name."""
    return {
        LAST_WEEK_PRINTS: build_nested_target_prints(logs, calendar),
        PRINTS_CLICKED: flagged_prints(logs, calendar),
    }


def write_exports(
    spark: SparkSession, exports: Mapping[str, DataFrame], gold_dir: str
) -> dict[str, int]:
    """Overwrite the named exports and return the number of rows written to each."""
    write_tasks = [
        partial(write_jsonl, df, export_path(gold_dir, name))
        for name, df in exports.items()
    ]
    return dict(zip(exports, run_concurrently(spark, write_tasks)))


def export_path(gold_dir: str, name: str) -> str:
    """Return the output path of an export."""
    return f"{gold_dir}/{name}.json"


def _write_export(df: DataFrame, gold_dir: str, name: str) -> DataFrame:
    path = export_path(gold_dir, name)
    write_jsonl(df, path)
    return read_jsonl(df.sparkSession, path, df.schema)
