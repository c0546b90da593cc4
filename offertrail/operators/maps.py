"""Aggregate rows into category-to-number map columns, and explode them back into rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    map_filter,
    map_from_arrays,
    sort_array,
    struct,
    try_element_at,
)


def collect_to_maps(
    df: DataFrame, keys: Sequence[str], category_col: str, map_cols: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and build a map for each (map name, value column) pair in ``map_cols``.

    ``df`` must already be aggregated to one row per key and category, so map size depends on
    the number of categories rather than the number of events. Null categories and null values
    are dropped, and entries are sorted by category.
    """
    entry = struct(category_col, *map_cols.values())
    grouped_df = (
        df.where(col(category_col).isNotNull())
        .groupBy(*keys)
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )
    map_exprs = [
        map_filter(
            map_from_arrays(f"entries.{category_col}", f"entries.{value_col}"),
            lambda _, value: value.isNotNull(),
        ).alias(map_col)
        for map_col, value_col in map_cols.items()
    ]
    return grouped_df.select(*keys, *map_exprs)


def explode_maps(
    df: DataFrame, keys: Sequence[str], category_col: str, map_cols: Mapping[str, str]
) -> DataFrame:
    """Explode maps with the same categories into rows. Inverse of :func:`collect_to_maps`."""
    (first_map_col, first_value_col), *other_maps = map_cols.items()
    exploded_df = df.select("*", explode(first_map_col).alias("map_key", "map_value"))
    return exploded_df.select(
        *keys,
        col("map_key").alias(category_col),
        col("map_value").alias(first_value_col),
        *[
            try_element_at(map_col, col("map_key")).alias(value_col)
            for map_col, value_col in other_maps
        ],
    )


def build_histogram(
    df: DataFrame, keys: Sequence[str], category_col: str, output_col: str
) -> DataFrame:
    """Group by ``keys`` and build a map of row counts by category in ``output_col``."""
    return collect_to_maps(
        df.groupBy(*keys, category_col).count(),
        keys,
        category_col,
        {output_col: "count"},
    )
