"""Distribute this package's source code to the Python workers on the executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from spendlens.plans.scratch import get_scratch_dir
from spendlens.sources import filesystem

_lock = threading.Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    with _lock:
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        fs, path = filesystem.resolve(
            spark, f"{get_scratch_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        stream = fs.create(path, False)
        stream.write(buffer.getvalue())
        stream.close()
        spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
        _shipped_contexts.add(spark.sparkContext)
