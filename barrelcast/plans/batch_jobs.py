"""Batch jobs that also write: page extraction with publishing, the mid-rate merge,
the indicator alert outbox and the daily database job."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.operators import fx as FX
from barrelcast.operators import indicators as I
from barrelcast.operators import midrates as MR
from barrelcast.operators import pages as P
from barrelcast.session import run_folder
from barrelcast.sinks.files import read_written
from barrelcast.sinks.messages import publish
from barrelcast.sinks.relational import append_relational, overwrite_relational, read_relational
from barrelcast.sources.tables import read_table, table_path

FX_QUOTE_TOPIC = "feed.fx.quotes"
POLICY_TOPIC = "feed.policy.rates"


def extract_fx_rates(spark: SparkSession, pages: DataFrame, work: str, kafka_options: dict | None = None) -> DataFrame:
    """Quotes from rate pages, stored once, then published as one JSON message each."""
    quotes_path = f"{work}/quotes"
    P.fx_quotes_from_pages(pages).write.mode("overwrite").parquet(quotes_path)
    quotes = spark.read.parquet(quotes_path)
    publish(P.fx_quote_messages(quotes), FX_QUOTE_TOPIC, kafka_options, f"{work}/topics")
    return quotes


def run_fx_rate_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_folder(spark, "fx_rate_extract")
    return extract_fx_rates(spark, read_table(spark, tables_dir, "fx_pages"), work)


def extract_policy_rates(spark: SparkSession, pages: DataFrame, work: str, kafka_options: dict | None = None) -> DataFrame:
    """Every page of every crawl, in page order, to (date text, rate text) records and messages."""
    records_path = f"{work}/records"
    P.policy_records(pages).write.mode("overwrite").parquet(records_path)
    records = spark.read.parquet(records_path)
    ordered = records.orderBy("crawl_id", "page_no", "row_no")
    publish(P.policy_messages(ordered), POLICY_TOPIC, kafka_options, f"{work}/topics")
    return records.select("page_id", "crawl_id", "page_no", "row_no", "date_text", "rate_text")


def run_policy_rate_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_folder(spark, "policy_rate_extract")
    return extract_policy_rates(spark, read_table(spark, tables_dir, "policy_pages"), work)


def merge_midrates(spark: SparkSession, messages: DataFrame, table_ref: dict, target_ref: dict) -> DataFrame:
    """Merge loadable FX messages into the mid-rate table, one row per (curr, timestamp).

    The merged table is written to ``target_ref`` (a new version, since a table
    cannot be overwritten while it is being read) and read back. The same table as
    source and target is refused, since its rows would be lost.
    """
    if all(table_ref.get(k) == target_ref.get(k) for k in ("url", "dbtable", "path")):
        raise ValueError("the merged table needs a target of its own")
    merged = MR.merged_table(FX.loadable_rows(messages), read_relational(spark, table_ref))
    overwrite_relational(merged, target_ref)
    return read_relational(spark, target_ref).select("curr", "timestamp", "midrate")


def write_midrate_days(midrates: DataFrame, table: str) -> None:
    """Lay out a mid-rate table by UTC day, with one row per key; the form that ``merge_midrate_days`` keeps up."""
    rows = MR.merged_table(MR.no_messages(midrates.sparkSession), midrates)
    rows.withColumn("day", F.to_date("timestamp")).repartition("day").write.partitionBy("day").parquet(table)


def read_midrate_days(spark: SparkSession, table: str) -> DataFrame:
    return read_written(spark, table, "curr string, timestamp timestamp, midrate double, day date")


def merge_midrate_days(messages: DataFrame, table: str, work: str) -> None:
    """Merge loadable FX messages into a mid-rate table laid out by day.

    Only days that messages name are read, and only those in which a row changes are written, so merging the same
    messages again leaves every file alone. The new days are complete under ``work`` before any is replaced.
    """
    spark = messages.sparkSession
    incoming = FX.loadable_rows(messages)
    days = incoming.select(F.to_date("timestamp").alias("day")).distinct()
    current = read_midrate_days(spark, table).join(days, "day", "left_semi")
    merged = MR.merged_rows(incoming, current).withColumn("day", F.to_date("timestamp"))
    merged.write.parquet(work)
    staged = spark.read.schema(merged.schema).parquet(work)
    touched = staged.join(staged.where("changed").select("day").distinct(), "day", "left_semi").drop("changed")
    touched.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table)


def run_fx_rate_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_folder(spark, "fx_rate_upsert")
    write_midrate_days(read_table(spark, tables_dir, "midrates"), f"{work}/midrates")
    merge_midrate_days(read_table(spark, tables_dir, "broker_messages"), f"{work}/midrates", f"{work}/merged")
    return read_midrate_days(spark, f"{work}/midrates").drop("day")


def fill_midrate_gaps(pages: DataFrame, table: str, work: str) -> DataFrame:
    """Insert the last page rate of each currency and day that a mid-rate table laid out by day lacks; returns the rows.

    Rows are only ever added, in files of their own, so other days and existing rows stay as they are. What
    to insert is settled under ``work`` first. A repeated run inserts what is still missing, and so nothing twice.
    """
    spark = pages.sparkSession
    MR.page_rates_by_day(P.fx_quotes_from_pages(pages)).write.parquet(f"{work}/rates")
    MR.missing_days(spark.read.parquet(f"{work}/rates"), read_midrate_days(spark, table)).write.parquet(f"{work}/missing")
    missing = spark.read.parquet(f"{work}/missing")
    missing.repartition("day").write.mode("append").partitionBy("day").parquet(table)
    return missing.select("timestamp", "midrate", "curr")


def run_midrate_gap_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the gaps of the mid-rate table, copied as it is into a layout by day."""
    work = run_folder(spark, "midrate_gap_fill")
    midrates = read_table(spark, tables_dir, "midrates").select("curr", "timestamp", "midrate")
    midrates.withColumn("day", F.to_date("timestamp")).repartition("day").write.partitionBy("day").parquet(f"{work}/midrates")
    return fill_midrate_gaps(read_table(spark, tables_dir, "fx_pages"), f"{work}/midrates", f"{work}/run")


def indicator_alert(spark: SparkSession, readings_ref: dict, rules_ref: dict, outbox_ref: dict, n: int = 10,
                    alert_date: str | None = None) -> DataFrame:
    """Digest rows for breaching indicators, written to the outbox table for ``alert_date``.

    Readings and rules come from relational tables; no SQL text is built from data. A
    Parquet outbox is partitioned by alert date and the day's partition is replaced, so
    rerunning the day's alert does not duplicate it; a JDBC outbox, which must exist, gets the
    indicators that it lacks for the day.
    """
    digests = I.alert_digests(read_relational(spark, readings_ref), read_relational(spark, rules_ref), n)
    return write_outbox(digests, outbox_ref, alert_date)


def write_outbox(digests: DataFrame, outbox_ref: dict, alert_date: str | None = None, key: str = "kri_id") -> DataFrame:
    """Put digest rows, one for each ``key``, into the outbox of a day, today by default, and return that day's rows.

    The day is fixed once, so a run over midnight stays whole. No digests give no rows.
    """
    spark = digests.sparkSession
    day = alert_date or spark.sql("select string(current_date())").first()[0]
    stamped = digests.withColumn("created_at", F.current_timestamp()).withColumn("alert_date", F.lit(day).cast("date"))
    if "url" in outbox_ref:
        sent = read_relational(spark, outbox_ref).where(F.col("alert_date") == F.lit(day).cast("date")).select(key)
        append_relational(stamped.join(sent, key, "left_anti"), outbox_ref)
        written = read_relational(spark, outbox_ref)
    else:
        # The day's own folder, so that a run without alerts replaces earlier ones too.
        stamped.drop("alert_date").write.mode("overwrite").parquet(f"{outbox_ref['path']}/alert_date={day}")
        written = read_written(spark, outbox_ref["path"], stamped.schema)
    return written.where(F.col("alert_date") == F.lit(day).cast("date")).drop("created_at", "alert_date")


def run_indicator_digest_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recent readings of every ruled indicator, breaching or not, as outbox rows."""
    digests = I.all_digests(read_table(spark, tables_dir, "kri_readings"), read_table(spark, tables_dir, "kri_rules"), 10)
    return write_outbox(digests, {"path": f"{run_folder(spark, 'indicator_digest_all')}/outbox"})


def run_indicator_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_folder(spark, "indicator_alert")
    return indicator_alert(
        spark,
        {"path": table_path(tables_dir, "kri_readings")},
        {"path": table_path(tables_dir, "kri_rules")},
        {"path": f"{work}/outbox"},
    )


def run_indicator_alert_mail(spark: SparkSession, tables_dir: str, report_date: str = "2025-12-31") -> DataFrame:
    """The alert messages of a report date, in an outbox from which a mail sender takes them."""
    readings, rules = read_table(spark, tables_dir, "kri_readings"), read_table(spark, tables_dir, "kri_rules")
    outbox = {"path": f"{run_folder(spark, 'indicator_alert_mail')}/outbox"}
    return write_outbox(I.alert_mails(readings, rules, report_date), outbox, report_date)


def daily_load_report(midrates: DataFrame, readings: DataFrame) -> DataFrame:
    """Per UTC day and source table: rows, distinct keys and the time range they cover.

    Mid-rate rows are dated by capture time and keyed by currency; readings are dated
    by load time and keyed by indicator, counted once per reading.
    """
    m = midrates.where(F.col("timestamp").isNotNull()).select(
        F.lit("midrates").alias("source_table"), F.to_date("timestamp").alias("day"),
        F.trim(F.col("curr")).alias("key"), F.col("timestamp").alias("t"),
    )
    r = readings.dropDuplicates(["reading_id"]).select(
        F.lit("kri_readings").alias("source_table"), F.to_date("loaded_at").alias("day"),
        F.col("kri_id").alias("key"), F.col("loaded_at").alias("t"),
    )
    return m.unionByName(r).groupBy("source_table", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("key").alias("n_keys"),
        F.min("t").alias("first_time"),
        F.max("t").alias("last_time"),
    )


def daily_database_job(spark: SparkSession, midrates_ref: dict, readings_ref: dict, report_ref: dict,
                       attempts: int = 3, backoff_seconds: float = 30.0) -> DataFrame:
    """The once-a-day job: read both relational tables, write the load report, retry on failure."""
    for attempt in range(1, attempts + 1):
        try:
            report = daily_load_report(read_relational(spark, midrates_ref), read_relational(spark, readings_ref))
            overwrite_relational(report, report_ref)
            return read_relational(spark, report_ref)
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(backoff_seconds * attempt)
    raise RuntimeError("unreachable")


def run_daily_database_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = run_folder(spark, "daily_database_job")
    return daily_database_job(
        spark,
        {"path": table_path(tables_dir, "midrates")},
        {"path": table_path(tables_dir, "kri_readings")},
        {"path": f"{work}/daily_load_report"},
    )
