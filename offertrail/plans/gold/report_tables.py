"""Schemas, readers and writers for the three per-user reports.

A report has one row per user, with map columns from value prop to a metric value. Reports are
built from entries: long-format rows of ``user_id``, ``value_prop`` and metrics. A null metric
excludes the offer from that metric's map.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat,
    explode,
    lit,
    map_keys,
    size,
    try_element_at,
)

from offertrail.functions.numbers import AMOUNT_SUM_TYPE
from offertrail.operators.activity import METRIC_COLUMNS
from offertrail.operators.counts import validate_unique_key
from offertrail.operators.events import USER_OFFER_KEYS
from offertrail.operators.frames import union_all
from offertrail.operators.maps import collect_to_maps, explode_maps
from offertrail.periods import HISTORY_LABEL
from offertrail.session import run_concurrently
from offertrail.sources.files import FileFormat, read_csv, write_table
from offertrail.storage import materialize


@dataclass(frozen=True)
class ReportSpec:
    """A report's table name, the source metric of each map column, and its key columns."""

    name: str
    maps: Mapping[str, str]
    keys: Sequence[str] = ("user_id",)

    @property
    def schema(self) -> str:
        """The report's schema as a DDL string."""
        key_types = {"user_id": "bigint", "week_prints": "string"}
        columns = [f"{key} {key_types[key]}" for key in self.keys]
        for name, metric in self.maps.items():
            value_type = AMOUNT_SUM_TYPE if metric == "pay_sum" else "bigint"
            columns.append(f"{name} map<string, {value_type}>")
        return ", ".join(columns)

    def rows(self, user_maps: DataFrame) -> DataFrame:
        """Select this report from :func:`collect_user_maps` output, dropping users with no entries."""
        has_entries = size(next(iter(self.maps))) > 0
        labelled_df = user_maps.withColumn("week_prints", lit(HISTORY_LABEL))
        return labelled_df.where(has_entries).select(*self.keys, *self.maps)

    def entries(self, report_df: DataFrame) -> DataFrame:
        """Explode the report's maps into one row per user and offer."""
        return explode_maps(report_df, self.keys, "value_prop", self.maps)

    def write(
        self, user_maps: DataFrame, gold_dir: str, file_format: FileFormat
    ) -> int:
        """Overwrite the report, validate that ``user_id`` is unique, and return the row count."""
        row_count = write_table(
            self.rows(user_maps), self._path(gold_dir, file_format), file_format
        )
        stored_df = self.read(user_maps.sparkSession, gold_dir, file_format)
        validate_unique_key(stored_df, "user_id", self.name)
        return row_count

    def read(
        self, spark: SparkSession, gold_dir: str, file_format: FileFormat
    ) -> DataFrame:
        """Read the report with typed map columns. In CSV, maps are stored as JSON strings."""
        path = self._path(gold_dir, file_format)
        if file_format == "csv":
            return read_csv(spark, path, self.schema)
        return spark.read.schema(self.schema).parquet(path)

    def _path(self, gold_dir: str, file_format: FileFormat) -> str:
        return f"{gold_dir}/{self.name}.{file_format}"


# Downstream consumers depend on these column names.
VIEWS = ReportSpec(
    "views_by_prop", {"value_prop_prints": "views"}, ("user_id", "week_prints")
)
CLICKS = ReportSpec("clicks_by_prop", {"clicked": "clicks"})
PAYMENTS = ReportSpec(
    "payments_by_prop",
    {
        "count_of_pays_for_each_value_props": "pay_count",
        "sum_of_pays_for_each_value_props": "pay_sum",
    },
)
REPORTS = (VIEWS, CLICKS, PAYMENTS)


def collect_user_maps(entries: DataFrame, *reports: ReportSpec) -> DataFrame:
    """Aggregate entries into one row per user with the map columns of the given reports."""
    maps = {name: metric for report in reports for name, metric in report.maps.items()}
    return collect_to_maps(entries, ["user_id"], "value_prop", maps)


def materialize_user_maps(entries: DataFrame) -> DataFrame:
    """Build the map columns of all three reports and materialize them for reuse."""
    return materialize(collect_user_maps(entries, *REPORTS))


def write_csv_reports(user_maps: DataFrame, gold_dir: str) -> dict[str, int]:
    """Overwrite all three reports from :func:`materialize_user_maps` output; return row counts."""
    write_tasks = [
        partial(report.write, user_maps, gold_dir, "csv") for report in REPORTS
    ]
    row_counts = run_concurrently(user_maps.sparkSession, write_tasks)
    return {report.name: row_count for report, row_count in zip(REPORTS, row_counts)}


def explode_user_maps(user_maps: DataFrame) -> DataFrame:
    """Explode :func:`materialize_user_maps` output back into entries without a shuffle."""
    maps = {name: metric for report in REPORTS for name, metric in report.maps.items()}
    offers = array_distinct(concat(*map(map_keys, maps)))
    metrics = [
        try_element_at(name, "value_prop").alias(metric)
        for name, metric in maps.items()
    ]
    return user_maps.withColumn("value_prop", explode(offers)).select(
        *USER_OFFER_KEYS, *metrics
    )


def read_csv_entries(spark: SparkSession, gold_dir: str) -> DataFrame:
    """Read the three CSV reports and merge their entries by user and offer."""
    return merge_entries(
        [report.entries(report.read(spark, gold_dir, "csv")) for report in REPORTS]
    )


def merge_entries(dfs: Sequence[DataFrame]) -> DataFrame:
    """Merge DataFrames that each hold a subset of the metrics into one row per user and offer."""
    return (
        union_all(dfs)
        .groupBy(*USER_OFFER_KEYS)
        .agg(*[F.max(m).alias(m) for m in METRIC_COLUMNS])
    )
