"""Makes this library importable in Python workers, wherever the driver imported it from."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

import barrelcast

_sent: set[str] = set()


def share_code(spark: SparkSession) -> None:
    """Send the library's source to the executors, once per application.

    Texts can be long, so they also go to Python in smaller batches than Spark's default.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    context = spark.sparkContext
    if context.applicationId not in _sent:
        source = Path(barrelcast.__file__).parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{source.name}", "zip", source.parent, source.name)
        context.addPyFile(archive)
        _sent.add(context.applicationId)
