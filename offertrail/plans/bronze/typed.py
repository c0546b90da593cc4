"""Bronze tables with inferred column types, for landing files without a declared schema.

Fields are inferred per file name, and each becomes a column. A field is a CSV header name or the
dotted path to a JSON value. Its type is bigint if all values are 64-bit integers, double if all are
numeric, boolean if all are booleans, and string otherwise. List elements, whose path ends in
``[]``, form an array.

Column metadata stores the original name under ``field``. If a later run finds values that no longer
fit the stored type, it adds another column for the field so that existing deliveries stay readable.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    get,
    inline,
    lit,
    some,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField

from offertrail import storage
from offertrail.operators import landing
from offertrail.operators.frames import union_all
from offertrail.plans.bronze.layout import (
    LINEAGE_COLUMNS,
    replace_deliveries,
    table_name,
    with_lineage,
)
from offertrail.plans.landing.validation import select_quarantine_rows
from offertrail.schemas import LANDING_LINES, LOGS
from offertrail.session import run_concurrently
from offertrail.sources.files import create_empty_df
from offertrail.sources.inputs import read_input, table_path
from offertrail.sources.layers import audit_path, read_layer

STORED_TYPES = ("bigint", "double", "boolean", "string")

_VALUE_SCHEMA = ", ".join(
    ["delivery string, source_file string, field string, stored_type string"]
    + [f"{name}_value {name}" for name in STORED_TYPES]
)

_NARROWEST_TYPE_SQL = """
    CASE WHEN count(value) = 0 THEN NULL
         WHEN count_if(value.kind = 'integer' AND try_cast(value.text AS bigint) IS NOT NULL)
              = count(value) THEN 'bigint'
         WHEN every(value.kind IN ('integer', 'decimal')) THEN 'double'
         WHEN every(value.kind = 'boolean') THEN 'boolean'
         ELSE 'string' END"""

# (file name, field name, SQL type). The type is None if the field has no values.
Field = tuple[str, str, str | None]


def bronze_typed_tables(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load all landing tables except the three logs, inferring their column types.

    Returns one row per stored value, with the value in the column for its type. Malformed lines
    are quarantined in ``_audit/typed_quarantine``. A rerun overwrites the deliveries it reads.
    """
    bronze_dir = output_dir or storage.new_temp_path(spark, "bronze")
    lines = read_input(spark, data_dir, LANDING_LINES).where(
        ~landing.file_stem().isin(*LOGS)
    )
    parsed = storage.materialize(landing.parse_schemaless_lines(lines))
    files = (
        parsed.select(*landing.LANDING_FILE_KEYS)
        .distinct()
        .withColumn("table_name", table_name())
    )
    valid_lines = parsed.where(col("fields").isNotNull() & ~landing.is_blank())
    row_counts = write_typed_tables(
        with_lineage(valid_lines, datetime.now(UTC)), files, bronze_dir
    )
    quarantined = select_quarantine_rows(parsed.where(landing.is_record()))
    replace_deliveries(quarantined, audit_path(bronze_dir, "typed_quarantine"), files)
    tables = (
        read_layer(spark, bronze_dir, list(row_counts)).values() if row_counts else ()
    )
    return union_all(
        [create_empty_df(spark, _VALUE_SCHEMA), *map(stored_values, tables)]
    )


def write_typed_tables(
    lines: DataFrame, files: DataFrame, bronze_dir: str
) -> dict[str, int]:
    """Write the non-log ``files`` to typed tables and return the number of rows written to each.

    ``lines`` holds those files' well-formed lines with their ``fields`` and lineage. It includes
    CSV headers so that a file without records still gets its columns.
    """
    spark = lines.sparkSession
    fields_by_table: dict[str, list[Field]] = defaultdict(list)
    files_by_table: dict[str, set[str]] = defaultdict(set)
    for table, file_name, field, data_type in _infer_fields(lines, files).collect():
        files_by_table[table].add(file_name)
        if field is not None:
            fields_by_table[table].append((file_name, field, data_type))

    def write_table(table: str) -> int:
        path = table_path(bronze_dir, table)
        table_exists = storage.has_content(spark, f"{path}/delivery=*")
        existing_schema = (
            spark.read.parquet(path, mergeSchema=True).schema if table_exists else ()
        )
        records = lines.where(
            col("file_name").isin(*files_by_table[table]) & ~landing.is_header()
        )
        typed_df = records.select(
            *_build_typed_columns(fields_by_table[table], existing_schema),
            *LINEAGE_COLUMNS,
        )
        return replace_deliveries(
            typed_df, path, files.where(col("table_name") == table)
        )

    return dict(
        zip(
            files_by_table,
            run_concurrently(
                spark, [partial(write_table, name) for name in files_by_table]
            ),
        )
    )


def stored_values(table: DataFrame) -> DataFrame:
    """Unpivot a typed table to one row per non-null value, with its original field name."""
    entry_arrays = [
        _to_value_entries(column)
        for column in table.schema
        if "field" in column.metadata
    ]
    if not entry_arrays:
        return create_empty_df(table.sparkSession, _VALUE_SCHEMA)
    return table.select("delivery", "source_file", inline(concat(*entry_arrays)))


def _infer_fields(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return (table, file name, field, type) for each field, plus a null-field row per file."""
    fields = lines.select(
        "file_name", "line_no", explode("fields").alias("field", "values")
    )
    values = fields.select(
        "file_name",
        "field",
        expr("size(values) > 1 OR contains(field, '[]') AS is_list"),
        explode_outer(when(~landing.is_header(), col("values"))).alias("value"),
    )
    return (
        union_all([values, files.where(~landing.is_log_file()).select("file_name")])
        .groupBy("file_name", "field")
        .agg(expr(_NARROWEST_TYPE_SQL).alias("type"), some("is_list").alias("is_list"))
        .select(
            table_name(),
            "file_name",
            "field",
            expr("IF(is_list, 'array<' || type || '>', type)"),
        )
    )


def _build_typed_columns(
    fields: Sequence[Field], existing_schema: Sequence[StructField]
) -> list[Column]:
    """Build one column per field and type, reusing the existing column name if there is one."""
    existing_columns = {
        (
            column.metadata.get("field", column.name),
            column.dataType.simpleString(),
        ): column.name
        for column in existing_schema
        if column.name not in LINEAGE_COLUMNS
    }
    source_files: dict[tuple[str, str], list[str]] = defaultdict(list)
    for file_name, field, data_type in fields:
        source_files[
            field, _resolve_column_type(field, data_type, existing_columns)
        ].append(file_name)

    used_names = {*LINEAGE_COLUMNS, *map(str.lower, existing_columns.values())}
    columns = []
    for (field, data_type), file_names in sorted(source_files.items()):
        name = existing_columns.get((field, data_type)) or _make_unique_column_name(
            field, used_names
        )
        used_names.add(name.lower())
        raw_values = when(
            col("file_name").isin(file_names), col("fields")[lit(field)]["text"]
        )
        value = raw_values if data_type.startswith("array") else get(raw_values, 0)
        columns.append(value.cast(data_type).alias(name, metadata={"field": field}))
    return columns


def _resolve_column_type(
    field: str,
    inferred_type: str | None,
    existing_columns: Mapping[tuple[str, str], str],
) -> str:
    """Return the inferred type, unless the field already has a column of a compatible type."""
    existing_types = [
        data_type for name, data_type in existing_columns if name == field
    ]
    if inferred_type is None:
        return (
            "string"
            if "string" in existing_types or not existing_types
            else existing_types[0]
        )
    widened_type = inferred_type.replace("bigint", "double")
    return (
        widened_type
        if inferred_type not in existing_types and widened_type in existing_types
        else inferred_type
    )


def _make_unique_column_name(field: str, used_names: set[str]) -> str:
    """Sanitize a field name, avoiding case-insensitive collisions with ``used_names``."""
    name = re.sub(r"\W", "_", field.replace("[]", "")) or "_"
    while name.lower() in used_names:
        name += "_"
    return name


def _to_value_entries(column: StructField) -> Column:
    is_array = isinstance(column.dataType, ArrayType)
    value_type = (
        column.dataType.elementType if is_array else column.dataType
    ).simpleString()

    def build_entry(value: Column) -> Column:
        value_columns = [
            (value if name == value_type else lit(None).cast(name)).alias(
                f"{name}_value"
            )
            for name in STORED_TYPES
        ]
        field = lit(column.metadata["field"]).alias("field")
        return struct(field, lit(value_type).alias("stored_type"), *value_columns)

    values = coalesce(column.name, array()) if is_array else array(column.name)
    return transform(array_compact(values), build_entry)
