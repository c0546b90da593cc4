"""Extract raw values from JSON records with an unknown schema.

Spark's built-in parsers lose number formatting, and either reject duplicate keys or keep both.
Python's parser is used instead, as it preserves raw numbers and keeps the last value of each key.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator
from typing import Any, NoReturn

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace

# Lets executors run this module's functions without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIELDS_TYPE = "map<string, array<struct<kind: string, text: string>>>"

_STRING_CONTENT_PATTERN = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_STRING_PATTERN = f'"{_STRING_CONTENT_PATTERN}*+"'

# Each pattern captures everything before the next token to mask: a string value or a run of digits.
_TEXT_VALUE_PATTERN = (
    rf'\G(?<kept>(?:[^"]++|{_STRING_PATTERN}\s*+:|"")*+)"{_STRING_CONTENT_PATTERN}++"'
)
_DIGITS_PATTERN = rf'\G(?<kept>(?:[^"1-9]++|{_STRING_PATTERN})*+)[0-9]++'

Fields = dict[str, list[tuple[str, str | None]]]


def extract_json_fields(line: Column, *, open_lists: bool = True) -> Column:
    """Apply :func:`parse_json_fields` to a column, returning ``FIELDS_TYPE``."""

    def parse_batch(lines: pa.Array) -> pa.Array:
        values_type = pa.list_(
            pa.struct([("kind", pa.string()), ("text", pa.string())])
        )
        records = [
            parse_json_fields(raw_line, open_lists) for raw_line in lines.to_pylist()
        ]
        return pa.array(records, pa.map_(pa.string(), values_type))

    return arrow_udf(parse_batch, FIELDS_TYPE)(line)


def json_shape(line: Column) -> Column:
    """Replace string values and numbers with placeholders, leaving few distinct lines to parse.

    The result preserves fields and value types, and is well formed only if the input is.
    """
    return regexp_replace(
        regexp_replace(line, _TEXT_VALUE_PATTERN, '${kept}"s"'),
        _DIGITS_PATTERN,
        "${kept}1",
    )


def parse_json_fields(line: str, open_lists: bool = True) -> Fields | None:
    """Map each dotted path to its (kind, text) values; None unless the line is one JSON object.

    Kinds are integer, decimal, boolean and string. Nulls and empty strings are omitted. With
    ``open_lists``, array elements are flattened under ``path[]``; otherwise arrays have kind array.
    """
    try:
        record = json.loads(
            line,
            parse_int=lambda text: ("integer", text),
            parse_float=lambda text: ("decimal", text),
            parse_constant=_reject_json_constant,
        )
        if not isinstance(record, dict):
            return None
        fields: Fields = {}
        for key, member in record.items():
            for path, value in _iter_leaf_fields(key, member, open_lists):
                fields.setdefault(_sanitize_surrogates(path), []).append(value)
        return fields
    except (ValueError, RecursionError):
        return None


def _iter_leaf_fields(
    path: str, value: Any, open_lists: bool
) -> Iterator[tuple[str, tuple]]:
    match value:
        case dict():
            for key, member in value.items():
                yield from _iter_leaf_fields(f"{path}.{key}", member, open_lists)
        case list() if open_lists:
            for element in value:
                yield from _iter_leaf_fields(f"{path}[]", element, open_lists)
        case list():
            yield path, ("array", None)
        case tuple():
            yield path, value
        case bool():
            yield path, ("boolean", json.dumps(value))
        case str() if value:
            yield path, ("string", _sanitize_surrogates(value))


def _sanitize_surrogates(text: str) -> str:
    """Replace unpaired surrogates, which JSON escapes can produce but UTF-8 cannot encode."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _reject_json_constant(constant: str) -> NoReturn:
    raise ValueError(f"{constant} is not JSON")
