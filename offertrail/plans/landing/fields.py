"""Schema inference for landing tables, used to detect upstream schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    every,
    explode,
    inline,
    min_by,
    struct,
    when,
)

from offertrail.functions.csv_text import infer_csv_type
from offertrail.functions.json_fields import extract_json_fields, json_shape
from offertrail.operators.landing import JSON, parse_csv_records, filter_by_route
from offertrail.schemas import LANDING_LINES
from offertrail.sources.inputs import read_input


def landing_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of every landing table and the first delivery containing each field.

    Nested objects are flattened to dotted paths, and duplicate keys resolve to the last value.
    Numeric types are inferred from the literal text. ``usual_type`` is a field's most frequent
    type, and ``inferred_type`` is the narrowest type that can represent all of its values.
    """
    return infer_fields(read_input(spark, data_dir, LANDING_LINES))


def infer_fields(lines: DataFrame) -> DataFrame:
    """Infer types per file name and field, skipping fields with no value on any well-formed line."""
    type_counts = _count_csv_types(lines).unionByName(_count_json_types(lines))
    field_type = col("type")
    common_type = (
        when(F.min(field_type) == F.max(field_type), F.min(field_type))
        .when(every(field_type.isin("integer", "decimal")), "decimal")
        .otherwise("string")
    )
    return type_counts.groupBy("file_name", "field").agg(
        F.sum("count").alias("value_count"),
        min_by(field_type, struct(-col("count"), field_type)).alias("usual_type"),
        common_type.alias("inferred_type"),
        F.min("delivery").alias("first_delivery"),
    )


def _count_csv_types(lines: DataFrame) -> DataFrame:
    field_values = inline(arrays_zip("names", "values")).alias("field", "value")
    counts_by_delivery = (
        parse_csv_records(lines)
        .select("delivery", "file_name", field_values)
        .groupBy(
            "delivery", "file_name", "field", infer_csv_type(col("value")).alias("type")
        )
        .count()
    )
    return _sum_type_counts(counts_by_delivery)


def _count_json_types(lines: DataFrame) -> DataFrame:
    """Count JSON field types, grouping lines by shape to parse each shape only once per file."""
    shape_counts = (
        filter_by_route(lines, JSON)
        .groupBy("file_name", "delivery", json_shape(col("line_text")).alias("shape"))
        .count()
    )
    fields = explode(extract_json_fields(col("shape"), open_lists=False)).alias(
        "field", "values"
    )
    return _sum_type_counts(
        shape_counts.select("*", fields).withColumn("type", explode("values.kind"))
    )


def _sum_type_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.where(col("type").isNotNull())
        .groupBy("file_name", "field", "type")
        .agg(F.sum("count").alias("count"), F.min("delivery").alias("delivery"))
    )
