"""Route and parse the lines of landing files.

Lines have the columns ``delivery, file_name, line_no, line_text``. A delivery is one landing
folder. Each line is parsed independently, so a file of any size can be split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
    map_from_entries,
    reverse,
    size,
    struct,
    substring_index,
    when,
    zip_with,
)

from offertrail.functions.constants import is_in_literals
from offertrail.functions.csv_text import (
    csv_amount,
    csv_cells,
    csv_integer,
    infer_csv_type,
    get_value_by_name,
)
from offertrail.functions.json_fields import extract_json_fields
from offertrail.functions.json_text import parse_json_object
from offertrail.operators.frames import union_all, with_columns_evaluated_once
from offertrail.operators.joins import LookupTable, materialize_lookup
from offertrail.schemas import LOGS, PAYS, PRINTS, SCREEN_EVENT_SCHEMA, TAPS

LANDING_FILE_KEYS = ("delivery", "file_name")
LINE_KEYS = (*LANDING_FILE_KEYS, "line_no")

LOG_FILES = {PRINTS: "prints.json", TAPS: "taps.json", PAYS: "pays.csv"}

JSON = "json"
CSV = "csv"
SKIPPED = "skipped"

MALFORMED = "malformed"
BAD_NUMBER = "bad_number"

_ROUTE_SQL = f"""
    CASE WHEN contains(file_name, '/') THEN '{SKIPPED}'
         WHEN endswith(file_name, '.{JSON}') THEN '{JSON}'
         WHEN endswith(file_name, '.{CSV}') THEN '{CSV}'
         ELSE '{SKIPPED}' END"""

# Minimal schema of a well-formed print or tap, regardless of whether its numbers are valid.
_LENIENT_SCREEN_EVENT_SCHEMA = "struct<event_data: struct<position: string>>"


def route() -> Column:
    """Route a file by its case-sensitive extension. Files in subfolders are skipped."""
    return expr(_ROUTE_SQL)


def file_stem() -> Column:
    """Return the file name without its extension, or null for a skipped file."""
    stem = f"left(file_name, length(file_name) - length({_ROUTE_SQL}) - 1)"
    return expr(f"CASE WHEN {_ROUTE_SQL} != '{SKIPPED}' THEN {stem} END")


def is_log_file() -> Column:
    """Return whether the file name exactly matches one of the three log files."""
    return is_in_literals("file_name", LOG_FILES.values())


def is_blank() -> Column:
    """Return whether a line is empty or contains only spaces."""
    return expr("trim(line_text) = ''")


def is_header() -> Column:
    """Return whether a line is the first line of a CSV file."""
    return expr(f"{_ROUTE_SQL} = '{CSV}' AND line_no = 1")


def is_record() -> Column:
    """Return whether a line should hold a record: not blank, a header or in a skipped file."""
    return (route() != SKIPPED) & ~is_blank() & ~is_header()


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Return one row per file with ``route, table_name, records, clash, delivery_complete``."""
    files = lines.groupBy(*LANDING_FILE_KEYS).agg(
        count_if(is_record()).alias("records")
    )
    table = col("table_name")
    files_per_table = count(table).over(Window.partitionBy("delivery", table))
    delivered_logs = collect_set(when(table.isin(*LOGS), table)).over(
        Window.partitionBy("delivery")
    )
    return files.withColumn("table_name", file_stem()).select(
        *LANDING_FILE_KEYS,
        route().alias("route"),
        "table_name",
        "records",
        (files_per_table > 1).alias("clash"),
        (size(delivered_logs) == len(LOGS)).alias("delivery_complete"),
    )


def filter_by_route(lines: DataFrame, file_format: str) -> DataFrame:
    """Keep the lines of files routed to ``file_format``, either ``CSV`` or ``JSON``."""
    # The extension check is logically redundant, but it lets the scan prune files.
    return lines.where(
        f"endswith(file_name, '.{file_format}') AND {_ROUTE_SQL} = '{file_format}'"
    )


def parse_csv_headers(lines: DataFrame) -> LookupTable:
    """Return a lookup table of the column ``names`` of each CSV file."""
    headers = filter_by_route(lines, CSV).where(is_header())
    return materialize_lookup(
        headers.select(*LANDING_FILE_KEYS, csv_cells(col("line_text")).alias("names"))
    )


def parse_csv_records(lines: DataFrame) -> DataFrame:
    """Parse the records of CSV files with :func:`split_csv_lines`."""
    return split_csv_lines(
        filter_by_route(lines, CSV).where(is_record()), parse_csv_headers(lines)
    )


def parse_screen_event_records(lines: DataFrame) -> DataFrame:
    """Parse the records of the prints and taps files."""
    is_screen_event_file = col("file_name").isin(LOG_FILES[PRINTS], LOG_FILES[TAPS])
    return parse_screen_events(lines.where(is_screen_event_file & is_record()))


def parse_log_records(lines: DataFrame) -> DataFrame:
    """Parse and union the records of all three logs."""
    payments = parse_csv_records(lines.where(col("file_name") == LOG_FILES[PAYS]))
    return union_all([parse_screen_event_records(lines), parse_payments(payments)])


def parse_schemaless_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON Lines and CSV files without a schema, including header and blank lines."""
    parsed_csv = parse_schemaless_csv(
        split_csv_lines(filter_by_route(lines, CSV), parse_csv_headers(lines))
    )
    return parsed_csv.unionByName(parse_schemaless_json(filter_by_route(lines, JSON)))


def split_csv_lines(lines: DataFrame, headers: LookupTable) -> DataFrame:
    """Split each CSV line into ``values`` and add the column ``names`` from its file's header.

    ``values`` is null if the line's field count does not match the header.
    """
    with_headers = headers.join(lines, LANDING_FILE_KEYS, "left")
    split_lines = with_columns_evaluated_once(
        with_headers, {"values": csv_cells(col("line_text"))}
    )
    field_count_matches = array_size("values") == array_size("names")
    return split_lines.withColumn("values", when(field_count_matches, col("values")))


def parse_screen_events(lines: DataFrame) -> DataFrame:
    """Parse lines of the prints and taps files, adding the flattened event columns.

    ``reason`` holds the rejection reason, or null for a valid line. Missing and empty values
    become null and are not errors. Dates are not validated.
    """
    is_malformed = parse_json_object(
        col("line_text"), _LENIENT_SCREEN_EVENT_SCHEMA
    ).isNull()
    reject_reason = when(is_malformed, MALFORMED).otherwise(BAD_NUMBER)
    record = parse_json_object(col("line_text"), f"struct<{SCREEN_EVENT_SCHEMA}>")
    return with_columns_evaluated_once(lines, {"record": record}).select(
        *lines.columns,
        substring_index("file_name", ".", 1).alias("log_name"),
        "record.day",
        "record.user_id",
        "record.event_data.position",
        "record.event_data.value_prop",
        col("record.event_data").isNotNull().alias("has_event_data"),
        when(col("record").isNull(), reject_reason).alias("reason"),
    )


def parse_payments(split_lines: DataFrame) -> DataFrame:
    """Parse payment lines from :func:`split_csv_lines`, as in :func:`parse_screen_events`."""
    day, user, value_prop, total = (
        get_value_by_name(col("names"), col("values"), name)
        for name in ("pay_date", "user_id", "value_prop", "total")
    )
    typed = with_columns_evaluated_once(
        split_lines, {"user_id": csv_integer(user), "total": csv_amount(total)}
    )
    has_bad_number = _has_type_mismatch("user_id", user) | _has_type_mismatch(
        "total", total
    )
    return typed.select(
        *split_lines.drop("names", "values").columns,
        lit(PAYS).alias("log_name"),
        day.alias("day"),
        "user_id",
        value_prop.alias("value_prop"),
        "total",
        when(col("values").isNull(), MALFORMED)
        .when(has_bad_number, BAD_NUMBER)
        .alias("reason"),
    )


def parse_schemaless_json(lines: DataFrame) -> DataFrame:
    """Add ``fields``, a map from field name to the type and text of its values, and ``reason``."""
    return _with_fields(lines, extract_json_fields(col("line_text")))


def parse_schemaless_csv(split_lines: DataFrame) -> DataFrame:
    """Parse lines from :func:`split_csv_lines`, as in :func:`parse_schemaless_json`."""

    def build_entry(name: Column, cell: Column) -> Column:
        value = when(
            cell != "", struct(infer_csv_type(cell).alias("kind"), cell.alias("text"))
        )
        return struct(name.alias("name"), array_compact(array(value)).alias("values"))

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return array_position(reverse("names"), entry["name"]) == size("names") - index

    entries = F.filter(zip_with("names", "values", build_entry), is_last_occurrence)
    return _with_fields(split_lines, map_from_entries(entries)).drop("names", "values")


def _with_fields(lines: DataFrame, fields: Column) -> DataFrame:
    parsed = with_columns_evaluated_once(lines, {"fields": fields})
    return parsed.withColumn("reason", when(col("fields").isNull(), MALFORMED))


def _has_type_mismatch(parsed_col: str, raw_value: Column) -> Column:
    """Return whether a non-null raw value failed to parse as the declared type."""
    return col(parsed_col).isNull() & raw_value.isNotNull()
