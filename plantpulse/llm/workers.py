"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]
_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Hand the package's source (well under 1 MB) to all workers, once per application.

    Executors then need no installation of their own, only its requirements.
    """
    application = spark.sparkContext.applicationId
    if application not in _sent:
        base = Path(tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")) / PACKAGE.name
        spark.sparkContext.addPyFile(shutil.make_archive(str(base), "zip", PACKAGE.parent, PACKAGE.name))
        _sent.add(application)
