"""Strict parsing of a single JSON line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
    xxhash64,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}

# Matches an empty string value, starting at the closing quote of its key.
_EMPTY_FIELD_PATTERN = r'"\s*:\s*""(?=\s*[,}])'


def parse_json_object(line: Column, data_type: str) -> Column:
    """Parse ``line`` as a struct or map; null unless it is exactly one object matching the schema.

    Fields containing an empty string become null, regardless of their declared type.

    Spark's parser ignores trailing content after the first value. To detect it, the line is
    embedded in a wrapper object whose final sentinel field is reached only if nothing follows
    the line's object. The sentinel is the line's hash, so the input cannot spoof it.
    """
    normalized = when(
        line.contains('""'), regexp_replace(line, _EMPTY_FIELD_PATTERN, '":null')
    )
    line_hash = xxhash64(line)
    wrapped = concat(
        lit('{"values":['),
        normalized.otherwise(line),
        lit('],"seal":'),
        line_hash,
        lit("}"),
    )
    wrapper_schema = f"values array<{data_type}>, seal bigint, rejected string"
    parsed = from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)
    is_single_value = (parsed["seal"] == line_hash) & (size(parsed["values"]) == 1)
    return when(is_single_value & parsed["rejected"].isNull(), get(parsed["values"], 0))
