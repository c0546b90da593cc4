"""Convert JSON Lines to CSV for consumers that cannot read nested records."""

from __future__ import annotations

from posixpath import basename, splitext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, nullif

from offertrail.schemas import (
    EVENT_DATA_TYPE,
    SCREEN_EVENT_SCHEMA,
    SCREEN_EVENT_TEXT_SCHEMA,
)
from offertrail.sources.files import read_csv, read_jsonl, write_csv


def json_to_csv(
    spark: SparkSession, json_path: str, output_dir: str, schema: str | None = None
) -> str:
    """Convert a JSON Lines table to a CSV table with the same file stem, and return its path.

    Existing output is overwritten, and nested values are serialized as JSON strings. The schema
    is inferred if none is given.
    """
    stem, _ = splitext(basename(json_path.rstrip("/")))
    csv_path = f"{output_dir}/{stem}.csv"
    write_csv(read_jsonl(spark, json_path, schema), csv_path)
    return csv_path


def convert_screen_events(
    spark: SparkSession, json_path: str, output_dir: str
) -> DataFrame:
    """Convert a prints or taps log to CSV, and read it back with ``event_data`` parsed.

    The round trip is lossless, except that an empty ``day`` is returned as null.
    """
    csv_path = json_to_csv(spark, json_path, output_dir, SCREEN_EVENT_SCHEMA)
    csv_df = read_csv(
        spark, csv_path, SCREEN_EVENT_TEXT_SCHEMA, line_breaks_in_cells=True
    )
    parsed_df = csv_df.withColumns(
        {
            "day": nullif("day", lit("")),
            "event": from_json("event_data", EVENT_DATA_TYPE),
        }
    )
    return parsed_df.select(*csv_df.columns, "event.position", "event.value_prop")
