"""A bronze payments table that holds only the latest load of each file."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from offertrail.operators.joins import lookup_join
from offertrail.operators.loads import FILE_KEYS, filter_loaded_before, rows_of
from offertrail.schemas import LOAD_TABLES, PAYS, SCHEMAS
from offertrail.sources.inputs import read_loads
from offertrail.sources.ledger import LoadLedger
from offertrail.sources.tables import GroupUpsertTable
from offertrail.storage import new_temp_path

# Default batch boundaries for a catch-up run over the archived loads.
WEEKLY_CUTOFFS = (datetime(2020, 11, 23), datetime(2020, 11, 30))


def bronze_merge_loads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoffs: Sequence[datetime] = WEEKLY_CUTOFFS,
) -> DataFrame:
    """Upsert payment loads into the current table, replacing the rows of reloaded files.

    Runs one merge per cutoff for the loads before it, then a final merge for the remaining loads.
    """
    loads = read_loads(spark, data_dir, PAYS)
    payments_table = CurrentPaymentsTable(
        spark, output_dir or new_temp_path(spark, "bronze")
    )
    for cutoff in (*cutoffs, None):
        payments_table.merge(filter_loaded_before(loads, cutoff))
    return payments_table.read()


class CurrentPaymentsTable:
    """The current payments table and its ledger. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, bronze_dir: str) -> None:
        schema = SCHEMAS[LOAD_TABLES[PAYS]]
        self.rows = GroupUpsertTable(
            spark, f"{bronze_dir}/current_pays", schema, ["source_file"]
        )
        self.ledger = LoadLedger(spark, f"{bronze_dir}/_ledgers/current_pays")

    def merge(self, loads: DataFrame) -> None:
        """Insert new files and replace reloaded ones, skipping loads that are already merged."""
        changed_files = self.ledger.changed_files(loads)
        if changed_files is None:
            return
        latest_loads = changed_files.groupBy(*FILE_KEYS).agg(
            F.max("load_timestamp").alias("load_timestamp"),
            max_by("is_new", "load_timestamp").alias("is_new"),
        )
        updates = rows_of(loads, latest_loads.where("is_new")).withColumnRenamed(
            "day", "pay_date"
        )
        self.rows.upsert(updates, self.rows.next_batch())
        self.ledger.record(changed_files)

    def read(self) -> DataFrame:
        """Return the current rows, each with the ``load_count`` of its source file."""
        load_counts = (
            self.ledger.recorded()
            .groupBy("source_file")
            .agg(count("*").alias("load_count"))
        )
        joined = lookup_join(self.rows.read(), load_counts, ["source_file"], "left")
        return joined.select(*self.rows.columns, "load_count")
