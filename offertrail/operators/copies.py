"""Collapse duplicate rows into counts, and expand those counts back into rows.

The logs have no event id, and a shared account can repeat one row billions of times. Jobs
therefore work on counts, which are pre-aggregated before the shuffle, and expand them last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from offertrail.operators.spreading import sum_by_keys
from offertrail.session import get_shuffle_partitions

MIN_CHUNK_ROWS = 256


def count_row_occurrences(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Return each distinct row with its occurrence count in ``count_col``."""
    return sum_by_keys(df.withColumn(count_col, lit(1)), df.columns, [count_col])


def replicate_rows(
    df: DataFrame,
    count_col: str = "copies",
    number: str | None = None,
    *,
    busy: str | None = None,
) -> DataFrame:
    """Replicate each row by the count in ``count_col``, and drop that column.

    ``number`` names an optional output column holding the zero-based index of each copy.

    Small counts are expanded without a shuffle. Large counts are split into chunks, which are
    repartitioned across all tasks before being exploded. Neither the number of chunks nor their
    size grows faster than the square root of the count. Both branches reuse the shuffle that
    produced ``df``.

    ``busy`` names the hot key flag column from :func:`sum_by_keys`, which is also dropped.
    Unflagged rows are expanded without a shuffle regardless of count: their task has already read
    that many rows, and the count is then computed only once.
    """
    columns = [name for name in df.columns if name not in (count_col, busy)]
    is_large = f"{count_col} > {MIN_CHUNK_ROWS}" + (f" AND {busy}" if busy else "")
    chunk_size = f"greatest(ceil(sqrt({count_col})), {MIN_CHUNK_ROWS})"
    chunks = (
        df.where(is_large)
        .selectExpr(
            "*", f"explode(sequence(0L, {count_col} - 1, {chunk_size})) AS piece_start"
        )
        .withColumn(count_col, expr(f"least({chunk_size}, {count_col} - piece_start)"))
        # Fix the partition count, or AQE would coalesce the chunks because they are small in bytes.
        .repartition(get_shuffle_partitions(df.sparkSession), *columns, "piece_start")
    )
    index_exprs = [f"piece_start + in_piece AS {number}"] if number else []
    return (
        df.where(f"{count_col} >= 1 AND NOT ({is_large})")
        .selectExpr("*", "0L AS piece_start")
        .unionByName(chunks)
        .selectExpr("*", f"explode(sequence(0, int({count_col}) - 1)) AS in_piece")
        .selectExpr(*columns, *index_exprs)
    )
