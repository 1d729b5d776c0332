"""Making the library importable by the Python workers of a Spark session.

Operators that run Python on the executors (workbook decoding, CSV export parsing and
the feed's stateful deduplication) need this package on the workers. When it is not
installed there, it is zipped once per driver process and added to the session with
``SparkContext.addPyFile``, which is what ``--py-files`` does at submit time. Set
``TILLROLL_INSTALLED_ON_WORKERS=1`` where the package is installed on every worker.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[int] = set()
_archive: str | None = None


def _package_archive() -> str:
    global _archive
    if _archive is None:
        package_dir = os.path.dirname(os.path.abspath(__file__))
        root = os.path.dirname(package_dir)
        target = os.path.join(tempfile.mkdtemp(prefix="tillroll-pyfiles-"), "tillroll.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, files in os.walk(package_dir):
                for name in files:
                    if name.endswith(".py") or name.endswith(".sql"):
                        full = os.path.join(folder, name)
                        z.write(full, os.path.relpath(full, root))
        _archive = target
    return _archive


def ship_library(spark: SparkSession) -> None:
    """Add this package to the session's Python workers, once per Spark context."""
    sc = spark.sparkContext
    key = id(sc._jsc)
    with _lock:
        if key in _shipped:
            return
        if os.environ.get("TILLROLL_INSTALLED_ON_WORKERS") != "1":
            sc.addPyFile(_package_archive())
        _shipped.add(key)
