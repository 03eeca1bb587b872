"""Jobs that read several feeds together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.operators import feeds
from barrelcast.plans.batch_jobs import write_outbox
from barrelcast.session import run_folder
from barrelcast.sources.tables import read_table


def run_crude_value_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("volume_rows", "broker_messages", "midrates")
    return feeds.crude_value_daily(*(read_table(spark, tables_dir, name) for name in names))


def run_feed_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("volume_rows", "broker_messages", "fx_pages", "policy_pages", "kri_readings")
    return feeds.feed_daily_health(*(read_table(spark, tables_dir, name) for name in names))


def run_market_daily_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("volume_rows", "broker_messages", "midrates", "policy_pages", "kri_readings", "kri_rules")
    return feeds.market_daily_table(*(read_table(spark, tables_dir, name) for name in names))


def site_volume_alert(rows: DataFrame, outbox_ref: dict, work: str) -> DataFrame:
    """Every site's newest volume against its usual one; sites that have halved get a message in the outbox.

    Messages are dated by the newest day reported, so a rerun over the same data replaces them.
    """
    spark = rows.sparkSession
    feeds.site_volumes(rows).write.parquet(work)
    sites = spark.read.parquet(work)
    newest = sites.agg(F.max("latest_day")).first()[0]
    message = F.format_string("%s reported %s on %s, at most half of its usual %.2f", "site", "latest_volume", "latest_day", "usual_volume")
    if newest:
        write_outbox(sites.where("alert").select("site", message.alias("message")), outbox_ref, str(newest), key="site")
    silent = F.date_diff(F.lit(newest).cast("date"), "latest_day").alias("days_silent")
    return sites.select("site", "latest_day", "latest_volume", "usual_volume", silent, "alert")


def run_site_volume_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "site_volume_alert")
    return site_volume_alert(read_table(spark, tables_dir, "volume_rows"), {"path": f"{base}/outbox"}, f"{base}/sites")
