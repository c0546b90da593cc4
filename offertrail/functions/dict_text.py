"""Extract a field from a stringified Python dict without executing it.

Dict literals are not JSON: they use None, True and False, either quote style, and Python escapes.
Flat dicts without escapes, by far the most common case, are parsed with a regex in the JVM. The
rest fall back to Python's parser, and only literals are accepted from the AST.
"""

from __future__ import annotations

import ast
import re
import sys
import warnings

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    left,
    length,
    lit,
    regexp_extract,
    struct,
    when,
)

# Lets executors run this module's functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OK = "ok"
MISSING = "missing"
UNPARSEABLE = "unparseable"
ABSENT = "absent"

_SIMPLE_STRING_PATTERN = r"'[^'\\\r\n\x00]*+'" + "|" + r'"[^"\\\r\n\x00]*+"'
_SIMPLE_VALUE_PATTERN = (
    rf"{_SIMPLE_STRING_PATTERN}|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?|None|True|False"
)


def extract_dict_field(text: Column, key: str) -> Column:
    """Apply :func:`parse_dict_field` to a column, returning ``struct<value, status>``."""

    def parse_batch(texts: pa.Array) -> pa.Array:
        fields = [parse_dict_field(raw_text, key) for raw_text in texts.to_pylist()]
        return pa.array(
            fields, pa.struct([("value", pa.string()), ("status", pa.string())])
        )

    raw_value = regexp_extract(text, _flat_dict_pattern(key), 1)
    is_string = left(raw_value, lit(1)).isin("'", '"')
    regex_result = struct(
        when(is_string, raw_value.substr(lit(2), length(raw_value) - 2)).alias("value"),
        when(is_string, OK).otherwise(MISSING).alias("status"),
    )
    parse_udf = arrow_udf(parse_batch, "value string, status string")
    return when(raw_value != "", regex_result).otherwise(
        parse_udf(when(raw_value == "", text))
    )


def parse_dict_field(text: str | None, key: str) -> tuple[str | None, str]:
    """Return the string value of a dict literal's top-level ``key`` and the parse status."""
    if text is None:
        return None, ABSENT
    record = _parse_dict_literal(text)
    if record is None:
        return None, UNPARSEABLE
    value = record.get(key)
    if not isinstance(value, str):
        return None, MISSING
    # Escape sequences can produce surrogates, which UTF-8 cannot encode until pairs are combined.
    return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace"), OK


def _flat_dict_pattern(key: str) -> str:
    """Build a regex that matches an entire flat dict and captures the last raw value of ``key``."""
    escaped_key = re.escape(key)
    target_entry = f"""(?:'{escaped_key}'|"{escaped_key}"): ({_SIMPLE_VALUE_PATTERN})"""
    other_entry = f"(?:{_SIMPLE_STRING_PATTERN}): (?:{_SIMPLE_VALUE_PATTERN})"
    return rf"\A\{{(?:(?:{target_entry}|{other_entry})(?:, |(?=\}})))*+\}}\z"


def _parse_dict_literal(text: str) -> dict | None:
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            tree = ast.parse(text.strip(), mode="eval").body
        # Reject calls explicitly, because literal_eval accepts set().
        has_call = "(" in text and any(
            isinstance(node, ast.Call) for node in ast.walk(tree)
        )
        return (
            ast.literal_eval(tree)
            if isinstance(tree, ast.Dict) and not has_call
            else None
        )
    except (
        SyntaxError,
        ValueError,
        TypeError,
        OverflowError,
        MemoryError,
        RecursionError,
    ):
        return None
