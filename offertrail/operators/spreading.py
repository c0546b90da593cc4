"""Scale shuffle partition counts with input size to keep the data per task bounded.

By default, Spark sizes tasks by compressed bytes and core count. An event takes about four bytes
in Parquet but over a hundred in an aggregation, so those tasks can need gigabytes of memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from offertrail.functions.constants import is_in_literals

# Session config keys and their defaults.
BYTES_PER_TASK_CONF = "spark.offertrail.inputBytesPerTask"
ROWS_PER_TASK_CONF = "spark.offertrail.rowsPerTask"
HOT_KEY_ROWS_CONF = "spark.offertrail.busyKeyRows"
DEFAULT_BYTES_PER_TASK = 4 * 1024 * 1024
DEFAULT_ROWS_PER_TASK = 500_000
DEFAULT_HOT_KEY_ROWS = 1_000_000

# The file open cost is lowered along with the split size, so that small files still share a task.
SCAN_DEFAULTS = {
    "spark.sql.files.maxPartitionBytes": 8 * 1024 * 1024,
    "spark.sql.files.openCostInBytes": 1024 * 1024,
}

# Flags aggregates that may represent more rows than their task has read.
HOT_KEY_COLUMN = "is_busy"

_NUM_HASH_BUCKETS = 4096

# Spark reports a size above this threshold for sources it cannot estimate, such as RDDs.
_UNKNOWN_SIZE_BYTES = 1 << 50


def estimate_tasks_for_bytes(spark: SparkSession, size_bytes: int) -> int | None:
    """Estimate the task count for ``size_bytes`` of input, or None if one per core is enough."""
    return _compute_task_count(
        spark,
        size_bytes,
        int(spark.conf.get(BYTES_PER_TASK_CONF, str(DEFAULT_BYTES_PER_TASK))),
    )


def estimate_tasks_for_inputs(*dfs: DataFrame) -> int | None:
    """Apply :func:`estimate_tasks_for_bytes` to the source file sizes in the plan statistics."""
    sizes = {}
    for df in dfs:
        sources = df._jdf.queryExecution().analyzed().collectLeaves()
        for source in map(sources.apply, range(sources.size())):
            sizes[source.semanticHash()] = source.stats().sizeInBytes()
    known_bytes = sum(size for size in sizes.values() if size < _UNKNOWN_SIZE_BYTES)
    return estimate_tasks_for_bytes(dfs[0].sparkSession, known_bytes)


def apply_scan_defaults(spark: SparkSession) -> None:
    """Apply any ``SCAN_DEFAULTS`` that are not already set on the session.

    A scan that feeds more than 200 shuffle partitions buffers all its rows in memory to sort them
    by partition, and Spark's default split holds over thirty million events. Spark reads these
    settings only when an action or a micro-batch runs, so they are left set on the session.
    """
    for key, value in SCAN_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for downstream aggregations and window functions.

    An upstream partition count is never reduced, so an earlier shuffle on the same keys is reused.
    """
    if not (num_tasks := estimate_tasks_for_inputs(rows)):
        return rows.repartition(*keys)
    return rows.repartition(
        max(num_tasks, _get_repartition_count(rows._jdf.queryExecution().analyzed())),
        *keys,
    )


def sum_by_keys(
    rows: DataFrame,
    keys: Sequence[str],
    count_cols: Sequence[str],
    partition_keys: Sequence[str] = (),
    *,
    mark_busy: bool = False,
) -> DataFrame:
    """Sum ``count_cols`` by ``keys``, whose cardinality may approach the row count.

    Large inputs are shuffled before aggregation, since map-side aggregation would hold all of a
    scan's groups in memory. Hot keys, which are too large for one task, are still pre-aggregated.
    If ``partition_keys`` is given, the shuffle uses those keys and a later :func:`spread` can reuse
    it. The task count scales with the actual row count, which file size predicts poorly.

    ``mark_busy`` excludes hot keys from that shuffle and adds ``HOT_KEY_COLUMN``. The flag is true
    for hot keys, and for all keys of a small input, where hot key detection is skipped.
    """

    def aggregate(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in count_cols])

    default_agg_df = aggregate(rows)
    num_tasks = None if rows.isStreaming else estimate_tasks_for_inputs(rows)
    if not num_tasks:
        return (
            default_agg_df.withColumn(HOT_KEY_COLUMN, lit(True))
            if mark_busy
            else default_agg_df
        )
    partition_keys = partition_keys or keys
    rows = rows.select(*keys, *count_cols)
    is_hot, regular_row_count = _find_hot_keys(rows, partition_keys)
    rows_per_task = int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK))
    )
    num_tasks = max(
        num_tasks,
        _compute_task_count(rows.sparkSession, regular_row_count, rows_per_task) or 0,
    )
    if mark_busy:
        is_hot = lit(False) if is_hot is None else is_hot
        hot_df = aggregate(rows.where(is_hot)).withColumn(HOT_KEY_COLUMN, lit(True))
        regular_df = aggregate(
            rows.where(~is_hot).repartition(num_tasks, *partition_keys)
        )
        return regular_df.withColumn(HOT_KEY_COLUMN, lit(False)).unionByName(hot_df)
    if is_hot is not None:
        rows = rows.where(~is_hot).unionByName(aggregate(rows.where(is_hot)))
    casts = {
        name: col(name).cast(default_agg_df.schema[name].dataType)
        for name in count_cols
    }
    return aggregate(rows.repartition(num_tasks, *partition_keys)).withColumns(casts)


def _compute_task_count(spark: SparkSession, total: int, per_task: int) -> int | None:
    num_tasks = -(-total // per_task)
    num_cores = spark.sparkContext.defaultParallelism
    return -(-num_tasks // num_cores) * num_cores if num_tasks > num_cores else None


def _get_repartition_count(plan: JavaObject) -> int:
    """Return the last explicit partition count of a ``repartition`` by keys, or 0 if none."""
    if (
        plan.nodeName() == "RepartitionByExpression"
        and plan.optNumPartitions().isDefined()
    ):
        return plan.numPartitions()
    children = plan.children()
    return max(
        map(_get_repartition_count, map(children.apply, range(children.size()))),
        default=0,
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> tuple[Column | None, int]:
    """Return a predicate that matches all hot keys, and the number of rows it does not match.

    The predicate is None if there are no hot keys. Rows are counted per hash bucket to limit
    memory use, so the predicate may also match a few other keys.
    """
    bucket_expr = (
        f"pmod(xxhash64({', '.join(f'`{key}`' for key in keys)}), {_NUM_HASH_BUCKETS})"
    )
    bucket_sizes = dict(rows.groupBy(expr(bucket_expr)).count().collect())
    hot_key_rows = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    threshold = sum(bucket_sizes.values()) / _NUM_HASH_BUCKETS + hot_key_rows
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size >= threshold
    ]
    regular_row_count = sum(size for size in bucket_sizes.values() if size < threshold)
    return (
        is_in_literals(bucket_expr, hot_buckets) if hot_buckets else None
    ), regular_row_count
