"""Copying new indicator readings from one relational database to another."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.session import run_folder
from barrelcast.sinks.relational import append_relational, read_relational
from barrelcast.sinks.versions import current_version, publish_version
from barrelcast.sources.tables import table_path

#: What each run leaves in the marks: the time up to which everything is copied, and its counts.
MARKS = "until timestamp, n_read bigint, n_added bigint, n_total bigint, newest_load timestamp"


def _loaded_between(readings: DataFrame, since: dt.datetime | None, until: dt.datetime) -> DataFrame:
    """A plain range of ``loaded_at``, which databases and Parquet scans filter by themselves."""
    new = readings.where(F.col("loaded_at") < F.lit(until))
    return new if since is None else new.where(F.col("loaded_at") >= F.lit(since))


def copy_new_readings(spark: SparkSession, source_ref: dict, target_ref: dict, marks: str, until: dt.datetime) -> None:
    """Add the readings loaded before ``until`` and not before the last run's ``until`` to the target.

    ``until`` must lie in the past, so that no row can still arrive before it. Rows that share a load
    time fall on the same side of it, and so are neither missed nor read twice. The target table must
    exist; it gets each ``reading_id`` once. The mark moves after the rows are written, so a run that
    failed is repeated over the same range, and adds only what the target lacks by then. Only ids of the range
    are looked up in the target, so that Spark can send them to it rather than move its rows.
    """
    last = current_version(spark, marks, MARKS).first()
    since = last.until if last else None
    if since and until <= since:
        return
    source, target = read_relational(spark, source_ref), read_relational(spark, target_ref)
    new = _loaded_between(source, since, until)
    held = target.select("reading_id").join(new.select("reading_id"), "reading_id", "left_semi")
    append_relational(new.dropDuplicates(["reading_id"]).join(held, "reading_id", "left_anti").select(target.columns), target_ref)
    added = _loaded_between(read_relational(spark, target_ref), since, until).agg(
        F.count(F.lit(1)).alias("n_added"), F.max("loaded_at").alias("newest_load")
    )
    before = F.lit(last.n_total if last else 0)
    report = new.agg(F.count(F.lit(1)).alias("n_read")).join(added).select(
        F.lit(until).alias("until"), "n_read", "n_added", (before + F.col("n_added")).alias("n_total"),
        F.coalesce("newest_load", F.lit(last.newest_load if last else None).cast("timestamp")).alias("newest_load"),
    )
    publish_version(report, marks)


def copy_by_month(spark: SparkSession, source_ref: dict, target_ref: dict, marks: str) -> DataFrame:
    """Catch up with the source in one run for each month of load times, oldest first; a row for each run so far."""
    ends = read_relational(spark, source_ref).select(F.add_months(F.trunc("loaded_at", "month"), 1).alias("end")).distinct()
    for month in ends.orderBy("end").select(F.col("end").cast("timestamp").alias("end")).collect():
        copy_new_readings(spark, source_ref, target_ref, marks, month.end)
    runs = spark.read.schema(MARKS).parquet(marks)
    return runs.select(F.add_months(F.to_date("until"), -1).alias("run_month"), "n_read", "n_added", "n_total", "newest_load")


def run_readings_incremental_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the readings table into a new one month by month."""
    base, source = run_folder(spark, "readings_incremental_copy"), {"path": table_path(tables_dir, "kri_readings")}
    target = {"path": f"{base}/readings"}
    append_relational(read_relational(spark, source).limit(0), target)
    return copy_by_month(spark, source, target, f"{base}/marks")
