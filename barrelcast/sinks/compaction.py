"""Merging the small files of a day-partitioned stream store, while the stream may go on writing.

The stream's own commit log says which of its files count, and only the stream writes there. A
compaction leaves log and files alone: it writes merged copies beside the store and publishes a list of
the merged files in force and of the stream's files that they replace. A reader takes the
merged files and whatever the stream has written besides. So the stream resumes from its checkpoint as before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.sinks.files import DAY_PARTITIONS, JSON_TIME_FORMAT, read_day_partitioned_json, write_whole_days
from barrelcast.sinks.versions import current_version, publish_version

#: What a version lists: files, each ``merged`` (in force) or ``replaced`` (of the stream, and no longer read).
ENTRIES = "file string, state string"


def _beside(store: str, name: str) -> str:
    return f"{store.rstrip('/')}-compacted/{name}"


def _listed(spark: SparkSession, store: str) -> tuple[list[str], set[str]]:
    """Merged files in force, and files of the stream that they replace; as many names as Spark lists to read a store."""
    entries = current_version(spark, _beside(store, "versions"), ENTRIES).collect()
    return [e.file for e in entries if e.state == "merged"], {e.file for e in entries if e.state == "replaced"}


def _read_files(spark: SparkSession, files: list[str], base: str, schema: str) -> DataFrame:
    """Rows of these files under ``base``, where the folders of several runs may lie side by side."""
    nothing = spark.createDataFrame([], schema)
    if not files:
        return nothing
    reader = spark.read.schema(schema).option("basePath", base).option("timestampFormat", JSON_TIME_FORMAT)
    return reader.json(files).select(nothing.columns)


def _unmerged(spark: SparkSession, store: str, schema: str, replaced: set[str]) -> tuple[DataFrame, list[str]]:
    """Rows and names of the stream's files that no merged file replaces."""
    stored = read_day_partitioned_json(spark, store, schema)
    fresh = [file for file in stored.inputFiles() if file not in replaced]
    return (_read_files(spark, fresh, store, schema) if replaced else stored), fresh


def read_compacted(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """All rows of a store, compacted or not. Filters on year, month and day prune partitions.

    Before the first compaction, the stream's log alone says what to read: no file is looked up by its name.
    """
    merged, replaced = _listed(spark, store)
    if not replaced:
        return read_day_partitioned_json(spark, store, schema)
    return _unmerged(spark, store, schema, replaced)[0].unionByName(_read_files(spark, merged, _beside(store, "data"), schema))


def _files_per_day(spark: SparkSession, files: list[str], column: str) -> DataFrame:
    """How many of the files each day has, by the partition folders in their paths."""
    def part(name: str):
        return F.regexp_extract("file", f"/{name}=([0-9]+)/", 1).try_cast("int").alias(name)

    listed = spark.createDataFrame([(file,) for file in files], "file string").select(*(part(name) for name in DAY_PARTITIONS))
    return listed.groupBy(*DAY_PARTITIONS).agg(F.count("*").alias(column))


def _day(file: str) -> tuple[str, ...]:
    return tuple(folder for folder in file.split("/") if folder.partition("=")[0] in DAY_PARTITIONS)


def compact_store(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """Merge each day's files into as few as its size needs, and report the days.

    Only days with files that the stream wrote since the last run, or with none merged yet, are rewritten. The rows
    stay as they are. A run that fails leaves the store as it was, apart from files that no list names.

    Returns ``year``, ``month``, ``day``, ``n_rows``, ``files_before`` and ``files_after`` for every day of the store.
    """
    merged, replaced = _listed(spark, store)
    unmerged, fresh = _unmerged(spark, store, schema, replaced)
    touched = {_day(file) for file in fresh}
    rewritten = [file for file in merged if _day(file) in touched]
    after = [file for file in merged if _day(file) not in touched]
    if fresh:
        data = _beside(store, "data")
        rows = unmerged.unionByName(_read_files(spark, rewritten, data, schema))
        run = f"{data}/run={uuid.uuid4().hex}"
        write_whole_days(rows, run)
        after += read_day_partitioned_json(spark, run, schema).inputFiles()
        entries = [(file, "merged") for file in after] + [(file, "replaced") for file in [*replaced, *fresh]]
        publish_version(spark.createDataFrame(entries, ENTRIES), _beside(store, "versions"))
    counts = read_compacted(spark, store, schema).groupBy(*DAY_PARTITIONS).agg(F.count("*").alias("n_rows"))
    days = counts.alias("c")
    for column, files in (("files_before", merged + fresh), ("files_after", after)):
        other = _files_per_day(spark, files, column).alias(column)
        same = [F.col(f"c.{name}").eqNullSafe(F.col(f"{column}.{name}")) for name in DAY_PARTITIONS]
        days = days.join(other, same)
    return days.select(*(F.col(f"c.{name}") for name in DAY_PARTITIONS), "n_rows", "files_before", "files_after")
