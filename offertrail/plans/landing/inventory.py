"""Landing file inventory: files to ingest, their target tables and delivery completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offertrail.operators.frames import union_all
from offertrail.operators.landing import build_file_inventory
from offertrail.schemas import LANDING_LINES
from offertrail.sources.inputs import read_input
from offertrail.sources.landing import list_landing, read_landing


def scan_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landing file with its route, table name and record count.

    ``clash`` flags files in a delivery that target the same table, and ``delivery_complete``
    indicates whether the delivery contains all three logs.
    """
    return build_file_inventory(read_input(spark, data_dir, LANDING_LINES))


def scan_landing_folders(spark: SparkSession, landing: str) -> DataFrame:
    """Build the :func:`scan_landing` inventory from landing folders given as a path or glob."""
    return build_file_inventory(
        union_all([read_landing(spark, landing), list_landing(spark, landing)])
    )
