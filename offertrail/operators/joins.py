"""Many-to-one joins that handle key skew on the large side."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from offertrail.functions.constants import is_in_literals
from offertrail.session import get_shuffle_partitions
from offertrail.storage import materialize_with_metrics

# Session config keys and their defaults.
BROADCAST_BYTES_CONF_KEY = "spark.offertrail.maxBroadcastBytes"
HOT_KEY_ROWS_CONF_KEY = "spark.offertrail.hotKeyRows"
DEFAULT_MAX_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 50_000

MAX_HOT_KEYS = 10_000

_BYTES_PER_FIELD = 16
_SALT_COLUMN = "hot_key_salt"


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the row count at which a key is considered too large for a single task."""
    return int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_CONF_KEY, str(DEFAULT_HOT_KEY_ROWS))
    )


class LookupTable(NamedTuple):
    """A materialized table with unique join keys, and whether it is small enough to broadcast."""

    rows: DataFrame
    is_small: bool

    def join(self, df: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
        """Join ``df`` to this table. Supports inner, left, semi and anti joins."""
        if self.is_small:
            return df.join(broadcast(self.rows), list(keys), how)
        return hot_key_join(df, self.rows, keys, how)


def materialize_lookup(lookup: DataFrame) -> LookupTable:
    """Materialize ``lookup`` and estimate its size in the same pass."""
    materialized, metrics = materialize_with_metrics(
        lookup, bytes=_estimate_total_bytes(lookup)
    )
    return LookupTable(
        materialized, metrics["bytes"] <= _get_broadcast_threshold(lookup)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast. It should be cached or cheap to recompute."""
    return df.agg(_estimate_total_bytes(df)).first()[0] <= _get_broadcast_threshold(df)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup with unique join keys. Supports inner, left, semi and anti joins.

    The lookup is broadcast if its measured size is within the threshold. Otherwise this falls back
    to :func:`hot_key_join`.
    """
    return materialize_lookup(lookup).join(df, keys, how)


def hot_key_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    frequencies: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a materialized lookup of any size. Join key types must match on both sides.

    Hot keys use a broadcast join to avoid a shuffle, or a salted join if their lookup rows are too
    large to broadcast. All other rows use a shuffle join; each of their keys is either below the
    hot key threshold or accounts for at most ``1 / MAX_HOT_KEYS`` of the rows. Pass ``frequencies``
    to reuse a precomputed ``count`` per key. ``tasks`` sets the number of shuffle partitions,
    which is otherwise determined by the session.
    """
    keys = list(keys)
    key_hash = f"xxhash64({', '.join(keys)})"
    if frequencies is None:
        frequencies = df.groupBy(keys).count()
    hot_keys = frequencies.where(col("count") >= get_hot_key_threshold(df)).orderBy(
        desc("count")
    )
    hot_key_hashes = hot_keys.selectExpr(key_hash).take(MAX_HOT_KEYS)
    if not hot_key_hashes:
        return _shuffle_join(df, lookup, keys, how, tasks)
    is_hot = is_in_literals(key_hash, [row[0] for row in hot_key_hashes])
    hot_rows = df.where(is_hot)
    hot_lookup = lookup.where(is_hot)
    if can_broadcast(hot_lookup):
        hot_joined = hot_rows.join(broadcast(hot_lookup), keys, how)
    else:
        hot_joined = _salted_join(hot_rows, hot_lookup, keys, how)
    return hot_joined.unionByName(
        _shuffle_join(df.where(~is_hot), lookup, keys, how, tasks)
    )


def _shuffle_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str, tasks: int | None
) -> DataFrame:
    if tasks:
        df = df.repartition(tasks, *keys)
        lookup = lookup.repartition(tasks, *keys)
    return df.join(lookup, keys, how)


def _salted_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Salt ``df`` by row hash and join it to ``lookup``, replicated once per salt value."""
    n_salts = get_shuffle_partitions(df.sparkSession)
    row_string = struct("*").cast("string")
    salted = df.withColumn(_SALT_COLUMN, pmod(F.hash(row_string), lit(n_salts)))
    replicated_lookup = lookup.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), lit(n_salts - 1)))
    )
    return salted.join(replicated_lookup, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(
            BROADCAST_BYTES_CONF_KEY, str(DEFAULT_MAX_BROADCAST_BYTES)
        )
    )


def _estimate_total_bytes(df: DataFrame) -> Column:
    return expr(f"coalesce(sum({' + '.join(map(_field_size_sql, df.schema))}), 0)")


def _field_size_sql(field: StructField) -> str:
    """Return SQL that conservatively estimates a value's in-memory size in a broadcast table."""
    if isinstance(field.dataType, (StringType, BinaryType)):
        payload_size = f"octet_length({field.name})"
    elif isinstance(field.dataType, AtomicType):
        payload_size = "0"
    else:
        payload_size = f"8L * octet_length(CAST({field.name} AS string))"
    return f"{_BYTES_PER_FIELD}L + coalesce({payload_size}, 0)"
