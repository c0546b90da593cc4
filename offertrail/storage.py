"""Utilities for shared storage, marker files and intermediate tables.

All paths go through the Hadoop FileSystem API, so any URI that Spark can write to is supported.
Intermediate results are written to shared storage so that they survive executor loss.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from offertrail.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder, which goes away
    when the process ends.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="offertrail-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate Parquet table and read it back to avoid recomputation."""
    path = new_temp_path(rows.sparkSession, "scratch")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` to disk for the duration of the ``with`` block.

    The first action populates the cache. Like shuffle output, the data is stored on executor
    disks, and lost partitions are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def checkpoint_partitions(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike writing a table, this preserves partitioning and row order."""
    get_shared_root(rows.sparkSession)
    return rows.checkpoint()


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``rows``, raising if there are more than ``limit`` to protect driver memory."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"More than {limit} {description}")
    return collected


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def has_content(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path or glob matches any file or directory with a nonzero total size."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return any(
        fs.getContentSummary(match.getPath()).getLength()
        for match in fs.globStatus(hadoop_path) or ()
    )


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including the scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def path_depth(spark: SparkSession, path: str) -> int:
    """Return the number of segments in the absolute form of ``path``."""
    return urlsplit(qualify_path(spark, path)).path.count("/")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [
        path.rpartition("/")[2]
        for path in _extract_paths(spark, fs.listStatus(hadoop_path))
    ]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of the files and directories matching a glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return _extract_paths(spark, matches) if matches else []


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file within or across file systems."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a marker file that records progress."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _extract_paths(spark: SparkSession, statuses: Any) -> list[str]:
    # Join the paths in the JVM so a large listing takes one Py4J call instead of several per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path for path in joined_paths.split("\0") if path)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
