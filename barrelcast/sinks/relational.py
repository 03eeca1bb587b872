"""Relational tables over JDBC, with a Parquet folder standing in when no URL is given.

A table reference is a dict: ``{"url": ..., "dbtable": ..., **jdbc_options}`` for a
database, or ``{"path": ...}`` for a Parquet table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_relational(spark: SparkSession, ref: dict) -> DataFrame:
    """Read a table. For JDBC, ``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions``
    in ``ref`` give a parallel read; filters and projections are pushed to the database."""
    if "url" in ref:
        return spark.read.format("jdbc").options(**ref).load()
    return spark.read.parquet(ref["path"])


def append_relational(df: DataFrame, ref: dict, batch_size: int = 1000, max_connections: int | None = None) -> None:
    """Append rows; each task commits its own JDBC transaction (at-least-once on retry)."""
    if "url" in ref:
        out = df.coalesce(max_connections) if max_connections else df
        out.write.format("jdbc").options(**ref).option("batchsize", batch_size).mode("append").save()
        return
    df.write.mode("append").parquet(ref["path"])


def overwrite_relational(df: DataFrame, ref: dict) -> None:
    if "url" in ref:
        df.write.format("jdbc").options(**ref).option("truncate", True).mode("overwrite").save()
        return
    df.write.mode("overwrite").parquet(ref["path"])
