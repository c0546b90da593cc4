"""Select loads from a bronze archive and conform their rows.

A load is a snapshot of one source file at one ``load_timestamp``. Reloading a file fully replaces
its earlier loads, so loads are selected before any row is validated.

Unioned loads have the columns ``log_name, day, user_id, position, value_prop, total, source_file,
load_timestamp``, where ``day`` is a string. Tables that store ``event_data`` as a string add it
unparsed, and tables that store numbers as strings add ``bad_number``, the first value in the row
that failed to parse.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from offertrail.functions import dict_text
from offertrail.functions.csv_text import csv_amount, csv_integer, strip_zero_fraction
from offertrail.functions.dates import timestamp_literal, strict_date
from offertrail.operators.events import flattened_event_columns
from offertrail.operators.frames import union_all
from offertrail.operators.joins import lookup_join, materialize_lookup
from offertrail.schemas import EVENT_DATA_TYPE

FILE_KEYS = ("log_name", "source_file")
LOAD_KEYS = (*FILE_KEYS, "load_timestamp")


def union_loads(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flatten and union bronze tables keyed by log name, with typed or all-string schemas."""
    return union_all(_flatten(log_name, df) for log_name, df in tables.items())


def filter_loaded_before(loads: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Keep rows loaded strictly before ``cutoff``, or all rows if it is None."""
    if cutoff is None:
        return loads
    return loads.where(col("load_timestamp") < timestamp_literal(cutoff))


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return the latest ``load_timestamp`` for each file."""
    return loads.groupBy(*FILE_KEYS).agg(
        F.max("load_timestamp").alias("load_timestamp")
    )


def get_current_rows_with_count(loads: DataFrame) -> tuple[DataFrame, int]:
    """Return :func:`current_rows` and their count, using one pass over the lineage columns."""
    file_stats = (
        loads.groupBy(*LOAD_KEYS)
        .count()
        .groupBy(*FILE_KEYS)
        .agg(
            F.max("load_timestamp").alias("load_timestamp"),
            max_by("count", struct("load_timestamp")).alias("current"),
            F.sum("count").alias("all"),
        )
    )
    observation = Observation()
    sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in ("current", "all")]
    latest_loads = materialize_lookup(file_stats.observe(observation, *sums))
    has_replaced_rows = observation.get["current"] < observation.get["all"]
    return (
        latest_loads.join(loads, LOAD_KEYS, "semi") if has_replaced_rows else loads
    ), observation.get["current"]


def rows_of(loads: DataFrame, chosen: DataFrame) -> DataFrame:
    """Return the rows of the ``chosen`` loads. Large files do not skew the join."""
    return lookup_join(loads, chosen.select(*LOAD_KEYS), LOAD_KEYS, "semi")


def current_rows(loads: DataFrame) -> DataFrame:
    """Return the rows of each file's latest load."""
    return rows_of(loads, get_latest_loads(loads))


def with_replacement_time(loads: DataFrame) -> DataFrame:
    """Add ``replaced_at``: the timestamp of the file's next load, or null if there is none."""
    file_window = Window.partitionBy(*FILE_KEYS).orderBy("load_timestamp")
    replacement_times = (
        loads.select(*LOAD_KEYS)
        .distinct()
        .withColumn("replaced_at", lead("load_timestamp").over(file_window))
    )
    return lookup_join(loads, replacement_times, LOAD_KEYS)


def diff_consecutive_loads(loads: DataFrame) -> DataFrame:
    """Return records whose count differs from the file's previous load; ``change`` is the delta.

    Each row contributes +1 to its own load and -1 to the next, so a single aggregation replaces a
    self-join of the archive.
    """
    deltas = expr("stack(2, load_timestamp, 1, replaced_at, -1)").alias(
        "load_timestamp", "step"
    )
    record_columns = [name for name in loads.columns if name != "load_timestamp"]
    return (
        with_replacement_time(loads)
        .select(*record_columns, deltas)
        .where(col("load_timestamp").isNotNull())
        .groupBy(*record_columns, "load_timestamp")
        .agg(F.sum("step").alias("change"))
        .where(col("change") != 0)
    )


def with_event_field(df: DataFrame, key: str = "value_prop") -> DataFrame:
    """Extract ``key`` from the ``event_data`` string into ``field_value``, with a parse status.

    ``field_status`` is ok, missing (no string value for the key), unparseable (not a single dict
    literal) or absent (no payload). Payloads hold little more than a position and an offer, so
    their cardinality is low. Each distinct payload is parsed once and joined back, so the input
    rows never leave the JVM.
    """
    payloads = df.select("event_data").dropna().distinct()
    fields = payloads.withColumn(
        "field", dict_text.extract_dict_field(col("event_data"), key)
    ).select(
        "event_data",
        col("field.value").alias("field_value"),
        col("field.status").alias("field_status"),
    )
    joined = lookup_join(df, fields, ["event_data"], "left")
    return joined.fillna(dict_text.ABSENT, ["field_status"])


def with_faults(loads: DataFrame) -> DataFrame:
    """Fill ``value_prop`` from ``event_data`` and add a rejection ``reason``, null if valid."""
    reason = when(strict_date(col("day")).isNull(), "bad_date").when(
        _is_unparseable(), "unparseable_event_data"
    )
    if "bad_number" in loads.columns:
        reason = reason.when(col("bad_number").isNotNull(), "bad_number")
    return _with_value_prop(loads).withColumn("reason", reason).drop("field_status")


def parse_valid_logs(loads: DataFrame) -> DataFrame:
    """Parse loads into unioned logs, dropping rows with unparseable ``event_data``.

    Date validation is left to ``filter_by_period``.
    """
    return (
        _with_value_prop(loads)
        .where(~_is_unparseable())
        .drop("field_status", "event_data")
    )


def _with_value_prop(loads: DataFrame) -> DataFrame:
    if "event_data" not in loads.columns:
        return loads.withColumn("field_status", lit(dict_text.ABSENT))
    value_prop = coalesce("value_prop", "field_value")
    return (
        with_event_field(loads).withColumn("value_prop", value_prop).drop("field_value")
    )


def _is_unparseable() -> Column:
    return col("field_status") == dict_text.UNPARSEABLE


def _flatten(log_name: str, df: DataFrame) -> DataFrame:
    dtypes = dict(df.dtypes)
    extra_columns = []
    if dtypes.get("event_data") == "string":
        null_event_data = lit(None).cast(EVENT_DATA_TYPE)
        df = df.withColumns(
            {"event_text": col("event_data"), "event_data": null_event_data}
        )
        extra_columns.append(col("event_text").alias("event_data"))
    if dtypes["user_id"] == "string":
        df = _parse_numeric_columns(df)
        extra_columns.append(col("bad_number"))
    if "delivery" in dtypes:
        # Every delivery has its own prints.json; qualify the name so they don't count as reloads.
        df = df.withColumn("source_file", concat_ws("/", "delivery", "source_file"))
    if "batch" in dtypes:
        # Streaming appends a file in micro-batches with separate timestamps; treat them as one load.
        df = df.withColumn("load_timestamp", timestamp_literal(datetime(1970, 1, 1)))
    return df.select(
        *flattened_event_columns(log_name),
        *extra_columns,
        "source_file",
        col("load_timestamp").cast("timestamp_ntz"),
    )


def _parse_numeric_columns(df: DataFrame) -> DataFrame:
    """Parse ``user_id`` and ``total`` (if present); ``bad_number`` gets the first invalid value."""
    parsed_columns = {"user_id": csv_integer(strip_zero_fraction(col("user_id")))}
    if "total" in df.columns:
        parsed_columns["total"] = csv_amount(col("total").cast("string"))
    invalid_values = [
        when(
            parsed.isNull() & (col(name).cast("string") != ""), col(name).cast("string")
        )
        for name, parsed in parsed_columns.items()
    ]
    return df.withColumns({**parsed_columns, "bad_number": coalesce(*invalid_values)})
