"""Pass large collections of literals to Spark in one JVM call instead of one per element."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit


def typed_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single array or map literal."""
    return from_json(lit(json.dumps(value)), data_type)


def is_in_literals(expression: str, values: Iterable[int | date | str]) -> Column:
    """Build an IN predicate that tests a SQL expression against integers, dates or names.

    Do not pass strings from the logs: they may contain quotes, and values are not SQL-escaped.
    """
    in_list = ", ".join(
        f"DATE '{v}'" if isinstance(v, date) else repr(v) for v in values
    )
    return expr(f"{expression} IN ({in_list})" if in_list else "false")
