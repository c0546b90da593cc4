"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced.

    Spark inlines a projected expression into every filter on it, which repeats expensive parsing.
    It does not inline through generators, so the values are emitted by a single-row generator.
    """
    values = struct(*[column.alias(name) for name, column in columns.items()])
    computed = df.withColumn("costly", values)
    return computed.select("*", inline(array("costly"))).drop("costly")
