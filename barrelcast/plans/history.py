"""Replacing stored history that earlier jobs damaged by exact rows from the same sources.

Earlier jobs stored volumes as whole numbers, so fractional ones became null, and cut tick times to the
hour. The sources still hold what was lost. The replacement is built beside the old store and put in force in one step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.functions import numbers as N
from barrelcast.functions.text import strip_ws
from barrelcast.functions.times import date_parts
from barrelcast.operators import ticks as TK
from barrelcast.sinks.files import read_day_partitioned_json, write_whole_days
from barrelcast.sinks.versions import current_version, publish_version
from barrelcast.streaming.ingest import volume_store_rows

#: What a version of a store names: the folder that holds its rows.
ENTRIES = "folder string"


def exact_volumes(rows: DataFrame) -> DataFrame:
    """Volume rows as they should be stored, and whether the old store had lost the volume."""
    lost = N.volume_exact(F.col("volume")).isNotNull() & N.volume_whole_only(F.col("volume")).isNull()
    return volume_store_rows(rows.withColumn("restored", lost), "restored")


def exact_prices(messages: DataFrame) -> DataFrame:
    """Valid ticks as they should be stored, and whether the old store had another time or price."""
    ticks = TK.decoded_ticks(messages).where(F.col("reason").isNull())
    time, price = TK.legacy_fields(F.col("raw_text"))
    old_price = F.when(N.is_plain_decimal(price), strip_ws(price).try_cast("decimal(38,18)"))
    intact = F.coalesce((time == F.col("event_time")) & (old_price == F.col("price")), F.lit(False))
    return ticks.select(F.col("event_time").alias("timestamp_value"), "price", (~intact).alias("restored")).withColumns(
        date_parts(F.col("timestamp_value"))
    )


def stored_history(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """The rows of a store's version in force."""
    folder = current_version(spark, f"{store}/versions", ENTRIES).first().folder
    return read_day_partitioned_json(spark, folder, schema)


def replace_history(exact: DataFrame, store: str, time: str) -> DataFrame:
    """Put ``exact`` rows in force as a store's content; returns per day how many there are and were ``restored``.

    Readers use the old rows until all new ones are written. A failed run changes nothing for them, and
    the old rows stay on disk. Rows without a time form a day of their own, null.
    """
    spark = exact.sparkSession
    run = f"{store}/{uuid.uuid4().hex}"
    exact.write.parquet(f"{run}/checked")
    checked = spark.read.schema(exact.schema).parquet(f"{run}/checked")
    write_whole_days(checked.drop("restored"), f"{run}/rows")
    publish_version(spark.createDataFrame([(f"{run}/rows",)], ENTRIES), f"{store}/versions")
    return checked.groupBy(F.to_date(time).alias("day")).agg(
        F.count("*").alias("n_rows"), F.count_if("restored").alias("n_restored")
    )


def repair_history(volume_rows: DataFrame, messages: DataFrame, volume_store: str, price_store: str) -> DataFrame:
    """Replace the history of both stores; a row per store and day with what was restored."""
    volumes = replace_history(exact_volumes(volume_rows), volume_store, "timestamp")
    prices = replace_history(exact_prices(messages), price_store, "timestamp_value")
    columns = ["store", "day", "n_rows", "n_restored"]
    return volumes.withColumn("store", F.lit("volume")).select(columns).unionByName(
        prices.withColumn("store", F.lit("price")).select(columns)
    )
