"""Run streaming queries that write each micro-batch to tables exactly once.

Spark replays an unfinished batch from its checkpoint with the same batch ID, and the tables
ignore IDs they have already committed. No job sets a watermark: rows can be weeks late or
future-dated, and none may be dropped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from offertrail.session import get_shuffle_partitions
from offertrail.sources.tables import BatchTable

# Without a watermark, state grows with the number of keys, so keep it on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# With changelog checkpointing, a commit leaves rows in each partition's off-heap write buffer.
# That suits small state, but state with many partitions must flush its buffers on every commit.
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and result reader.

    ``table`` is the table that ``apply_batch`` commits last. It holds the checkpoint, so a job
    recreated on the same directory resumes where the previous one stopped. ``fixed`` lists static
    DataFrames that every batch reads, which are cached while the job runs. ``state_tasks`` is the
    minimum number of state partitions; Spark fixes the partition count on the first start.
    """

    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]
    table: BatchTable
    result: Callable[[], DataFrame]
    fixed: Sequence[DataFrame] = ()
    state_tasks: int | None = None

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start in the background, with a trigger such as ``processingTime="1 minute"``."""
        for static_df in self.fixed:
            static_df.persist()
        writer = (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.table.path}/_checkpoint")
            .foreachBatch(self._apply_once)
        )
        with _use_state_defaults(self.stream.sparkSession, self.state_tasks):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the result."""
        try:
            self.start(availableNow=True).awaitTermination()
        finally:
            for static_df in self.fixed:
                static_df.unpersist()
        return self.result()

    def _apply_once(self, rows: DataFrame, batch_id: int) -> None:
        if not self.table.has_batch(batch_id):
            self.apply_batch(rows, batch_id)
        elif self.table.has_batch(batch_id + 1):
            # Spark only ever replays the last batch. Continuing would skip new rows.
            raise RuntimeError(
                f"{self.table.path} is ahead of its checkpoint; rebuild it"
            )
        else:
            # The batch's state is committed only when its rows are consumed.
            rows.write.format("noop").mode("overwrite").save()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across a batch's writes. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def _use_state_defaults(spark: SparkSession, tasks: int | None) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them on start."""
    with _QUERY_START_LOCK:
        defaults = _STATE_STORE_DEFAULTS | {
            _SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(spark)),
            _CHANGELOG_CHECKPOINTING_KEY: "false" if tasks else "true",
        }
        original_conf = {key: spark.conf.get(key, None) for key in defaults}
        query_conf = {
            key: original_conf[key] or default for key, default in defaults.items()
        }
        query_conf[_SHUFFLE_PARTITIONS_KEY] = str(
            max(int(query_conf[_SHUFFLE_PARTITIONS_KEY]), tasks or 0)
        )
        for key, value in query_conf.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
