"""Change data capture (CDC) for payments, derived by diffing consecutive loads of each file.

Payments have no primary key, so loads are compared as multisets, by the number of occurrences of
each full record. A corrected amount appears as one delete and one insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from offertrail.operators.loads import diff_consecutive_loads, rows_of
from offertrail.schemas import PAYMENT_SCHEMA, PAYS
from offertrail.sources.inputs import read_loads
from offertrail.sources.ledger import LoadLedger
from offertrail.sources.tables import GroupUpsertTable
from offertrail.storage import new_temp_path

CHANGE_FEED_SCHEMA = (
    f"source_file string, load_timestamp timestamp_ntz, {PAYMENT_SCHEMA}, "
    "change_type string, copies bigint"
)


def bronze_change_capture(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Maintain a change feed of the payments inserted or deleted by each load of a file."""
    output_dir = output_dir or new_temp_path(spark, "bronze")
    return update_change_feed(read_loads(spark, data_dir, PAYS), output_dir)


def update_change_feed(loads_df: DataFrame, output_dir: str) -> DataFrame:
    """Incrementally update the stored change feed from the archive, and return it.

    Only files with a new load are diffed. Their rows in the feed are replaced, so reruns are
    idempotent and a late-arriving load is placed correctly in the load sequence.
    """
    spark = loads_df.sparkSession
    feed_table = GroupUpsertTable(
        spark, f"{output_dir}/pay_changes", CHANGE_FEED_SCHEMA, ["source_file"]
    )
    ledger = LoadLedger(spark, f"{output_dir}/_ledgers/pay_changes")
    changed_files = ledger.changed_files(loads_df)
    if changed_files is not None:
        diff_df = diff_consecutive_loads(rows_of(loads_df, changed_files))
        changes_df = diff_df.withColumnRenamed("day", "pay_date").withColumns(
            {
                "change_type": when(col("change") > 0, "insert").otherwise("delete"),
                "copies": F.abs("change"),
            }
        )
        feed_table.upsert(changes_df, feed_table.next_batch())
        ledger.record(changed_files)
    return feed_table.read()
