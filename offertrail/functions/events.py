"""Column expressions over the fields of a single event."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, struct, when

from offertrail.functions.dates import date_text


def to_flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def offer_match_flag(shown_offer: Column, tapped_offer: Column) -> Column:
    """Return 1 if both value props are non-null and equal. Two nulls do not count as a click."""
    return to_flag(shown_offer == tapped_offer)


def day_offer_key(day: Column, value_prop: Column) -> Column:
    """Concatenate the date and value prop with no separator; null if the value prop is null."""
    return concat(date_text(day), value_prop)


def build_event_data(value_prop: Column) -> Column:
    """Build a non-null ``event_data`` struct containing only the value prop."""
    return struct(value_prop.alias("value_prop"))
