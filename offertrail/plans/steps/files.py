"""File I/O steps. Each export returns its output as a downstream consumer would read it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from offertrail.operators.frames import union_all
from offertrail.plans.gold.reports import payments_by_prop
from offertrail.schemas import LOGS, PAYS, SCHEMAS, TAPS
from offertrail.sources.files import read_csv, read_jsonl, write_csv, write_jsonl
from offertrail.sources.inputs import read_input
from offertrail.sources.layers import read_layer
from offertrail.storage import new_temp_path


def export_payments_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the full payments log as CSV, keeping empty strings distinct from nulls."""
    output_dir = output_dir or new_temp_path(spark, "export")
    path = f"{output_dir}/{PAYS}.csv"
    write_csv(read_input(spark, data_dir, PAYS), path)
    return read_csv(spark, path, SCHEMAS[PAYS], line_breaks_in_cells=True)


def export_taps_jsonl(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the full taps log as nested JSON Lines and return it flattened."""
    output_dir = output_dir or new_temp_path(spark, "export")
    path = f"{output_dir}/{TAPS}.json"
    write_jsonl(read_input(spark, data_dir, TAPS), path)
    return read_jsonl(spark, path, SCHEMAS[TAPS]).select(
        "day", "event_data.*", "user_id"
    )


def export_payments_report_csv(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export the payments report as CSV, with its two map columns serialized as strings."""
    return payments_by_prop(spark, data_dir, output_dir=output_dir, file_format="csv")


def describe_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three logs of any layer by name and return their column names and row counts."""
    return union_all(
        df.select(
            lit(table_name).alias("table_name"),
            lit(",".join(df.columns)).alias("column_names"),
            count("*").alias("row_count"),
        )
        for table_name, df in read_layer(spark, data_dir, LOGS).items()
    )
