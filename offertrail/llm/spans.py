"""Locating and rewriting parts of a text with built-in functions alone.

Positions count code points from 0, and ends are exclusive. The time that these expressions take
grows about linearly with the text, however many spans it has.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    concat,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from offertrail.llm.columns import bind, prefix_scan

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

TextSlicer = Callable[[Column, Column], Column]


def find_matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``value`` of each leftmost, non-overlapping, non-empty match."""

    def located(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        gaps = when(size(values) > 0, gaps).otherwise(values)
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        return zip_with(
            values,
            prefix_scan(steps, add),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return bind(regexp_extract_all(text, lit(pattern), 0), located)


def with_text_slicer(text: Column, body: Callable[[TextSlicer], Column]) -> Column:
    """Call ``body`` with a function that gives the text between two positions.

    ``substring`` would walk the UTF-8 text from its start each time; UTF-32 has a fixed width.
    """

    def cutter(wide: Column) -> TextSlicer:
        def cut(start: Column, end: Column) -> Column:
            part = substring(wide, 4 * start + 1, 4 * (end - start))
            # The decoder drops one leading mark, which must not be the text's own.
            return decode(concat(lit(_BYTE_ORDER_MARK), part), "UTF-32")

        return cut

    return bind(encode(text, "UTF-32"), lambda wide: body(cutter(wide)))


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """The text with each span replaced. The spans' first field is ``start``, and they may overlap.

    ``replacement`` gets a span and the number of its characters that no earlier span covers. A
    span with none is skipped.
    """

    def rewritten(cut: TextSlicer, ordered: Column, reach: Column) -> Column:
        def up_to_end(span: Column, place: Column) -> Column:
            done = coalesce(get(reach, place - 1), lit(0))
            start = greatest(span["start"], done)
            stand_in = replacement(span, span["end"] - start)
            return when(span["end"] > done, concat(cut(done, start), stand_in))

        rest = cut(array_max(reach), length(text))
        return concat(array_join(transform(ordered, up_to_end), ""), rest)

    def in_order(ordered: Column) -> Column:
        changed = bind(
            prefix_scan(ordered["end"], greatest),
            lambda reach: with_text_slicer(
                text, lambda cut: rewritten(cut, ordered, reach)
            ),
        )
        return when(size(ordered) > 0, changed).otherwise(text)

    return bind(sort_array(spans), in_order)
