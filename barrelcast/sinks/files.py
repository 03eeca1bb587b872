"""File sinks: one-file CSV reports and day-partitioned JSON stores."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Microsecond timestamps survive a JSON round trip only with an explicit format.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
DAY_PARTITIONS = ["year", "month", "day"]
#: Hadoop settings for local folders; other file systems aren't affected.
WITHOUT_CHECKSUM_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


@contextmanager
def no_checksum_files(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block write local files without a checksum file beside each.

    For stores of many small files, where making a file takes longer than filling it.
    """
    before = {key: spark.conf.get(key, None) for key in WITHOUT_CHECKSUM_FILES}
    for key, value in WITHOUT_CHECKSUM_FILES.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def read_written(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """A Parquet table that a job wrote; with a ``schema``, no rows if nothing has been written."""
    if schema is None:
        return spark.read.parquet(path)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def write_single_csv(df: DataFrame, path: str, num_files: int = 1) -> None:
    """Overwrite ``path`` with ``num_files`` CSV part files that carry a header.

    Values are written as they are: the CSV writer would otherwise trim surrounding
    spaces. ``num_files=1`` is meant for small, aggregated reports; their rows are gathered
    after the aggregation, which itself stays spread out.
    """
    (
        df.repartition(num_files).write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).csv(path)


def write_day_partitioned_json(df: DataFrame, path: str, max_records_per_file: int = 200) -> None:
    """Batch append to the same layout the streaming store uses."""
    (
        df.write.mode("append").partitionBy(*DAY_PARTITIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .json(path)
    )


def write_whole_days(df: DataFrame, path: str) -> None:
    """Write a new day-partitioned store with as few files a day as its size needs.

    A day's rows meet in one task; days of more than Spark's advised partition size are split.
    """
    df.hint("rebalance", *DAY_PARTITIONS).write.partitionBy(*DAY_PARTITIONS).option("timestampFormat", JSON_TIME_FORMAT).json(path)


def stream_day_partitioned_json(
    df: DataFrame, path: str, checkpoint: str, trigger: dict, max_records_per_file: int = 200
) -> StreamingQuery:
    """Exactly-once append of a stream into ``year=/month=/day=`` JSON files.

    The file sink's commit log and the checkpoint make a restart pick up only new
    input. Rows keep their event day, so late rows land in old partitions; rows
    without a day go to the default partition. A batch's rows of a day meet in one task, so
    that its files fill up, however many small files or broker partitions the rows come from.
    There are a few tasks for each core, as some get more days than others.
    """
    spark = df.sparkSession
    writer = (
        df.repartition(4 * spark.sparkContext.defaultParallelism, *DAY_PARTITIONS)
        .writeStream.format("json").outputMode("append")
        .partitionBy(*DAY_PARTITIONS)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("timestampFormat", JSON_TIME_FORMAT)
        .trigger(**trigger)
    )
    with no_checksum_files(spark):
        return writer.start()


def read_day_partitioned_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a store written above. Filters on year/month/day prune partitions."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIME_FORMAT).json(path)


def stream_rows_to_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (
        df.writeStream.format("parquet").outputMode("append")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )
