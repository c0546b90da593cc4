"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    transform,
    xxhash64,
)

from offertrail.operators.copies import count_row_occurrences, replicate_rows
from offertrail.operators.joins import materialize_lookup
from offertrail.session import get_shuffle_partitions


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def deterministic_uniform(*key_cols: Column | str) -> Column:
    """Hash the key columns to a pseudorandom number in [0, 1), stable across task retries."""
    return shiftrightunsigned(xxhash64(*key_cols), 11) / float(1 << 53)


def evaluate_once(value: Column) -> Column:
    """Make Spark evaluate a new column once per row instead of inlining it at each reference."""
    return explode(F.array(value))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return get(transform(F.array(value), lambda bound: func(bound)), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the prefix sums of a numeric array, or the prefix maxima of a non-negative one.

    The stride doubles on each pass. Appending to an array instead would take quadratic time.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        max_exponent = log2(greatest(size(array), lit(1))).cast("int")
        return aggregate(sequence(lit(0), max_exponent), array, scan_step)

    return bind(values, scan)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate an expensive struct once and add its fields, replacing columns of the same names."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, evaluate_once(struct_expr))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def disambiguate_row_hashes(df: DataFrame, hash_col: str) -> DataFrame:
    """Deterministically rehash rows that collide on ``hash_col`` so each gets its own hash.

    The new hash covers the row's content and its index among identical rows. Indices are generated
    from the duplicate count, so no task has to collect the duplicates. Other rows keep their hash.
    """
    collisions = materialize_lookup(
        count_row_occurrences(df.select(hash_col)).where("copies > 1").drop("copies")
    )
    if collisions.rows.isEmpty():
        return df
    colliding_df = collisions.join(df, [hash_col], "semi").select(
        struct("*").alias("row")
    )
    numbered_df = replicate_rows(count_row_occurrences(colliding_df), number="copy")
    rehashed_row = col("row").withField(
        hash_col, xxhash64(col("row").cast("string"), "copy")
    )
    rehashed_df = numbered_df.select(rehashed_row.alias("row")).select("row.*")
    return collisions.join(df, [hash_col], "anti").unionByName(rehashed_df)


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the join keys to spread skewed keys across all tasks.

    Rows of ``right_df`` are replicated only for salts that occur with their key, so rare keys add
    no extra copies. The salt is a hash of the ``salt_by`` column. ``left_df`` is evaluated twice.
    """
    n_salts = lit(get_shuffle_partitions(left_df.sparkSession))
    salted_df = left_df.withColumn("salt", pmod(xxhash64(salt_by), n_salts))
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(right_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")
