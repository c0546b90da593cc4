"""Set up the executors' Python workers for the text operators."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import offertrail
from offertrail import storage

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20

_lock = threading.Lock()
_prepared_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on the workers and limit their memory usage.

    Unless the session already sets a limit, Arrow batches are capped at ``BATCH_BYTES``, since
    several copies of each text batch are held off-heap. Arrow is also configured to share the
    system allocator with NumPy, so that each can reuse memory the other has freed.
    """
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    sc.environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    with _lock:
        if sc.applicationId not in _prepared_app_ids:
            _ship_package(spark)
            _prepared_app_ids.add(sc.applicationId)


def _ship_package(spark: SparkSession) -> None:
    """Distribute the package source to current and future executors.

    Workers import the package instead of receiving pickled functions, so their caches persist
    across tasks. A package loaded from an archive was already distributed by ``--py-files``.
    """
    package_dir = Path(offertrail.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = f"{storage.new_temp_path(spark, package_dir.name)}.zip"
    storage.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(storage.qualify_path(spark, path))
