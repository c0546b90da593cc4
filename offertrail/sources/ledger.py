"""Track which bronze loads an incremental job has already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import count, every, lit, some

from offertrail.operators.loads import FILE_KEYS, LOAD_KEYS
from offertrail.sources.tables import AppendTable
from offertrail.storage import materialize_with_metrics

LOAD_SCHEMA = "log_name string, source_file string, load_timestamp timestamp_ntz"


class LoadLedger:
    """A ledger of processed loads.

    A job records loads only after writing their output, and that write must be idempotent.
    If the job is interrupted at any earlier point, the same loads remain pending.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = AppendTable(spark, path, LOAD_SCHEMA)

    def recorded(self) -> DataFrame:
        """Return one row per recorded load."""
        return self._table.read()

    def changed_files(self, loads: DataFrame) -> DataFrame | None:
        """Return all known loads for files with a new load, or None if there are no new loads.

        ``is_new`` flags loads that appear in ``loads`` but have not been recorded yet.
        """
        incoming_df = loads.select(*LOAD_KEYS, lit(True).alias("is_new"))
        known_df = (
            incoming_df.unionByName(self.recorded().withColumn("is_new", lit(False)))
            .groupBy(*LOAD_KEYS)
            .agg(every("is_new").alias("is_new"))
        )
        flagged_df = known_df.withColumn(
            "changed", some("is_new").over(Window.partitionBy(*FILE_KEYS))
        )
        changed_df, metrics = materialize_with_metrics(
            flagged_df.where("changed").drop("changed"), loads=count("*")
        )
        return changed_df if metrics["loads"] else None

    def record(self, changed_files: DataFrame) -> None:
        """Mark the new loads returned by :meth:`changed_files` as processed."""
        self._table.append(changed_files.where("is_new"), self._table.next_batch())
