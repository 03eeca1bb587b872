"""Parquet table access by name inside a tables folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from barrelcast.session import pin_settings


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of ``<tables_dir>/<name>.parquet``; filters and projections reach the scan."""
    pin_settings(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same table read as a file stream.

    A file stream source lists a folder; a single Parquet file is addressed with a
    one-alternative glob so only that file is picked up.
    """
    pin_settings(spark)
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    parent, base = posixpath.split(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{parent}/{{{base}}}")
