"""Strict parsing of a single CSV line with standard quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from offertrail.functions.numbers import AMOUNT_TYPE

# A cell is either quoted, with embedded quotes doubled, or unquoted up to the next comma.
_CELL_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+'

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]{1,3})?\z"


def csv_cells(line: Column) -> Column:
    """Split a line into unquoted cells; null if the quoting is malformed (e.g. truncated)."""
    raw_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CELL_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A(?:{_CELL_PATTERN})(?:,(?:{_CELL_PATTERN}))*+\z"),
        transform(raw_cells, _unquote),
    )


def get_value_by_name(names: Column, values: Column, name: str) -> Column:
    """Return the value at the position of ``name`` in ``names``; null if missing or empty."""
    position = array_position(names, name).cast("int")
    return nullif(get(values, position - 1), lit(""))


def infer_csv_type(cell: Column) -> Column:
    """Infer a cell's type as integer, decimal or string; null for an empty cell."""
    return (
        when(cell.rlike(r"\A-?[0-9]+\z"), "integer")
        .when(cell.rlike(r"\A-?[0-9]+\.[0-9]+\z"), "decimal")
        .when(cell != "", "string")
    )


def csv_integer(cell: Column) -> Column:
    """Parse a cell as a bigint; null if it is not an integer or overflows."""
    return when(cell.rlike(_INTEGER_PATTERN), cell.try_cast("bigint"))


def strip_zero_fraction(cell: Column) -> Column:
    """Normalize 7.0 to 7. Tools that store nullable integers as floats write them that way."""
    return regexp_replace(cell, r"\.0+\z", "")


def csv_amount(cell: Column) -> Column:
    """Parse a cell as an amount rounded to the cent, half away from zero; null if not numeric."""
    return when(cell.rlike(_DECIMAL_PATTERN), cell.try_cast(AMOUNT_TYPE))


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.startswith('"'), unquoted).otherwise(cell)
