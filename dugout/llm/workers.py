"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shared: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send the package's source to all workers through Spark, once for each application."""
    app = spark.sparkContext.applicationId
    if app in _shared:
        return
    package = Path(__file__).resolve().parents[1]
    archive = os.path.join(tempfile.mkdtemp(prefix="dugout-source-"), "dugout.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted(package.rglob("*.py")):
            out.write(path, path.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)
    _shared.add(app)
