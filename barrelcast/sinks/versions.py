"""Stores whose content is named by a list, so that readers go from one version to the next in one step.

Each version is one Parquet file in the list's folder. Spark moves a file there only when its job has
succeeded, so a run that fails before leaves the version before it in force. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.sinks.files import read_written


def publish_version(entries: DataFrame, versions: str) -> int:
    """Put ``entries``, which say what a store consists of, in force as its next version; returns its number.

    One writer at a time: of two that publish at once, neither sees the other's entries.
    """
    spark = entries.sparkSession
    known = read_written(spark, versions, "version bigint").agg(F.max("version")).first()[0]
    version = (known or 0) + 1
    entries.withColumn("version", F.lit(version).cast("bigint")).coalesce(1).write.mode("append").parquet(versions)
    return version


def current_version(spark: SparkSession, versions: str, schema: str) -> DataFrame:
    """The entries in force; none if nothing has been published."""
    listed = read_written(spark, versions, f"{schema}, version bigint")
    newest = listed.agg(F.max("version")).first()[0]
    return listed.where(F.col("version") == F.lit(newest)).drop("version")
