"""Parquet tables with atomic batch commits for fault-tolerant jobs.

Each batch is written to its own directory and becomes visible only once its commit marker exists.
Readers never see a partial batch, and retrying an interrupted batch overwrites its partial output.
Each table supports a single writer at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, rank, row_number
from pyspark.sql.types import StructType

from offertrail import storage
from offertrail.operators.joins import can_broadcast, lookup_join
from offertrail.operators.spreading import estimate_tasks_for_inputs
from offertrail.sources.files import create_empty_df, write_parquet

DELETED_COLUMN = "deleted"

_SNAPSHOT_SUFFIX = ".snapshot"

# Maximum number of key values pushed down to the Parquet reader for file skipping.
_MAX_PUSHDOWN_VALUES = 200


def list_committed_batches(
    spark: SparkSession, path: str, before: int | None = None
) -> list[int]:
    """List committed batch IDs from the latest snapshot onward.

    If ``before`` is given, only batches with a lower ID are considered.
    """
    active_batches: list[int] = []
    for marker in storage.list_names(spark, f"{path}/_commits"):
        batch_id = int(marker.removesuffix(_SNAPSHOT_SUFFIX))
        if before is not None and batch_id >= before:
            break
        if marker.endswith(_SNAPSHOT_SUFFIX):
            active_batches.clear()
        active_batches.append(batch_id)
    return active_batches


@dataclass(frozen=True)
class BatchTable:
    """A table of numbered, committed batches under ``path``. ``schema`` is a DDL string."""

    spark: SparkSession
    path: str
    schema: str

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def batches(self) -> list[int]:
        """Return the IDs of the batches that make up the current table."""
        return list_committed_batches(self.spark, self.path)

    def next_batch(self) -> int:
        """Return the ID following the highest committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has been committed."""
        marker = self._marker(batch_id)
        return any(
            storage.exists(self.spark, marker + suffix)
            for suffix in ("", _SNAPSHOT_SUFFIX)
        )

    def _commit(self, df: DataFrame, batch_id: int, *, snapshot: bool = False) -> None:
        write_parquet(df, f"{self.path}/batch={batch_id}")
        suffix = _SNAPSHOT_SUFFIX if snapshot else ""
        storage.write_marker(self.spark, self._marker(batch_id) + suffix)

    def _read(self, batches: Sequence[int], schema: str) -> DataFrame:
        schema = f"{schema}, batch bigint"
        if not batches:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *[f"{self.path}/batch={batch_id}" for batch_id in batches]
        )

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_commits/{batch_id:012d}"


@dataclass(frozen=True)
class AppendTable(BatchTable):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append ``df`` unless ``batch_id`` is already committed."""
        if not self.has_batch(batch_id):
            self._commit(df.select(*self.columns), batch_id)

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._read(self.batches(), self.schema).drop("batch")


@dataclass(frozen=True)
class UpsertTable(BatchTable):
    """A merge-on-read table with one row per key, where later batches upsert or delete by key.

    Each batch stores only its changes, so write cost is independent of table size. Once
    ``snapshot_every`` batches have accumulated, the next one writes a full snapshot to bound the
    read cost. Batch directories older than the latest snapshot are no longer read.
    """

    keys: Sequence[str]
    snapshot_every: int = 32

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply ``changes`` unless ``batch_id`` is already committed.

        An optional boolean column ``deleted`` marks keys to remove.
        """
        if self.has_batch(batch_id):
            return
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)
        )
        changes = changes.select(*self.columns, is_deleted.alias(DELETED_COLUMN))
        batches = self.batches()
        if len(batches) < self.snapshot_every:
            self._commit(changes, batch_id)
            return
        versions = self.versions(batches).unionByName(
            changes.withColumn("batch", lit(batch_id))
        )
        snapshot_df = self._newest(versions).where(~col(DELETED_COLUMN))
        self._commit(
            snapshot_df.select(*self.columns, DELETED_COLUMN), batch_id, snapshot=True
        )

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        batches = self.batches()
        return self._current(self.versions(batches), batches)

    def read_matching(
        self, df: DataFrame, keys: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read rows matching ``df`` on ``keys``, optionally as of just before batch ``before``.

        The join is null-safe. ``df`` is evaluated several times, so it should be cached. A small
        ``df`` is broadcast to avoid shuffling the table. If it has few distinct values for the
        first key, they are pushed down so that only files containing those values are read.
        """
        batches = list_committed_batches(self.spark, self.path, before)
        if not batches:
            return create_empty_df(self.spark, self.schema)
        versions = self.versions(batches)
        key_values = [
            row[0]
            for row in df.select(keys[0]).distinct().take(_MAX_PUSHDOWN_VALUES + 1)
        ]
        if len(key_values) <= _MAX_PUSHDOWN_VALUES and None not in key_values:
            data_type = versions.schema[keys[0]].dataType
            literals = [lit(str(value)).cast(data_type) for value in key_values]
            versions = versions.where(col(keys[0]).isin(literals))
        keys_df = df.select(
            [col(key).alias(f"wanted_{key}") for key in keys]
        ).distinct()
        join_conditions = [col(key).eqNullSafe(col(f"wanted_{key}")) for key in keys]
        keys_df = broadcast(keys_df) if can_broadcast(keys_df) else keys_df
        return self._current(versions.join(keys_df, join_conditions, "semi"), batches)

    def versions(self, batches: Sequence[int]) -> DataFrame:
        """Read the given committed batches, including superseded rows and the ``batch`` column."""
        return self._read(batches, f"{self.schema}, {DELETED_COLUMN} boolean")

    def _current(self, versions: DataFrame, batches: Sequence[int]) -> DataFrame:
        latest_df = self._newest(versions) if len(batches) > 1 else versions
        return latest_df.where(~col(DELETED_COLUMN)).select(*self.columns)

    def _newest(self, versions: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self.keys).orderBy(desc("batch"))
        if num_partitions := estimate_tasks_for_inputs(versions):
            versions = versions.repartition(num_partitions, *self.keys)
        return versions.withColumn("age", self._age().over(recency_window)).where(
            "age = 1"
        )

    def _age(self) -> Column:
        return row_number()


@dataclass(frozen=True)
class SmallGroupUpsertTable(UpsertTable):
    """An upsert table with a few rows per key, all replaced together."""

    def _age(self) -> Column:
        return rank()


@dataclass(frozen=True)
class GroupUpsertTable(UpsertTable):
    """An upsert table with any number of rows per key, all replaced together."""

    def _newest(self, versions: DataFrame) -> DataFrame:
        # Avoid a window: a skewed key could put most of the table in a single partition.
        latest_batches = versions.groupBy(*self.keys).agg(F.max("batch").alias("batch"))
        return lookup_join(versions, latest_batches, [*self.keys, "batch"], "semi")
