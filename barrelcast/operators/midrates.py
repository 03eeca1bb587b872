"""The mid-rate table: duplicate keys, reconciliation against messages, and merge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelcast.functions.text import strip_ws


def keyed_table_rows(midrates: DataFrame) -> DataFrame:
    """Table rows keyed by (trimmed curr, timestamp); rows lacking either are dropped."""
    return midrates.select(strip_ws(F.col("curr")).alias("curr"), "timestamp", "midrate").where(
        F.col("curr").isNotNull() & F.col("timestamp").isNotNull()
    )


def duplicate_keys(midrates: DataFrame) -> DataFrame:
    return keyed_table_rows(midrates).groupBy("curr", "timestamp").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("midrate").alias("n_distinct_midrates"),
        F.min("midrate").alias("min_midrate"),
        F.max("midrate").alias("max_midrate"),
    ).where(F.col("n_rows") >= 2)


def latest_message_per_key(loadable: DataFrame) -> DataFrame:
    """Per (curr, timestamp): midrate of the last delivery (broker time, partition, offset)."""
    last = F.max(F.struct("broker_time", "partition", "offset", "midrate"))
    return loadable.groupBy("curr", "timestamp").agg(last["midrate"].alias("midrate"), F.count(F.lit(1)).alias("n_messages"))


def missing_loads(loadable: DataFrame, midrates: DataFrame) -> DataFrame:
    """Message keys absent from the table. Both sides are reduced to keys before the anti-join."""
    table_keys = keyed_table_rows(midrates).select("curr", "timestamp").distinct()
    return latest_message_per_key(loadable).join(table_keys, ["curr", "timestamp"], "left_anti").select(
        "curr", "timestamp", "midrate", "n_messages"
    )


def no_messages(spark: SparkSession) -> DataFrame:
    """Loadable rows of a feed without any."""
    columns = "timestamp timestamp, midrate double, curr string, broker_time timestamp, partition int, offset bigint"
    return spark.createDataFrame([], columns)


def merged_table(loadable: DataFrame, midrates: DataFrame) -> DataFrame:
    """The table after merging messages by key: messages win, duplicates collapse.

    Rerunning with the same messages yields the same table, and the result has one
    row per key.
    """
    return merged_rows(loadable, midrates).drop("changed")


def merged_rows(loadable: DataFrame, midrates: DataFrame) -> DataFrame:
    """The merged table, each row with whether the table held anything else for its key."""
    incoming = latest_message_per_key(loadable).select("curr", "timestamp", F.col("midrate").alias("m_mid"))
    current = keyed_table_rows(midrates).groupBy("curr", "timestamp").agg(
        F.max("midrate").alias("t_mid"), F.count(F.lit(1)).alias("n_rows")
    )
    midrate = F.coalesce("m_mid", "t_mid")
    same = (F.col("n_rows") == 1) & F.col("t_mid").eqNullSafe(midrate)
    return incoming.join(current, ["curr", "timestamp"], "full_outer").select(
        "curr", "timestamp", midrate.alias("midrate"), (~F.coalesce(same, F.lit(False))).alias("changed")
    )


def page_rates_by_day(quotes: DataFrame) -> DataFrame:
    """The last usable page quote of each currency and UTC day, as mid-rate rows with their ``day``."""
    usable = quotes.select(strip_ws(F.col("currency")).alias("curr"), "observed_at", "page_id", "row_no", "mid").where(
        (F.col("curr") != "") & F.col("mid").isNotNull() & F.col("observed_at").isNotNull()
    )
    last = F.max(F.struct("observed_at", "page_id", "row_no", "mid"))
    return usable.groupBy("curr", F.to_date("observed_at").alias("day")).agg(last.alias("q")).select(
        F.col("q.observed_at").alias("timestamp"), F.col("q.mid").cast("double").alias("midrate"), "curr", "day"
    )


def missing_days(rates: DataFrame, midrates: DataFrame) -> DataFrame:
    """Those of ``rates`` whose currency has no usable rate on their day; both tables have a ``day``.

    Only the days of ``rates`` are read of a table laid out by day.
    """
    usable = midrates.where(F.col("midrate").isNotNull() & ~F.isnan("midrate")).join(
        rates.select("day").distinct(), "day", "left_semi"
    )
    held = usable.select(strip_ws(F.col("curr")).alias("curr"), "day").distinct()
    return rates.join(held, ["curr", "day"], "left_anti")


def value_mismatches(loadable: DataFrame, midrates: DataFrame) -> DataFrame:
    """Keys held by both the table and the messages where a table row disagrees with the message.

    The message value per key is the last delivery's, as in the merge. Both sides are
    reduced to one row per key before the join.
    """
    incoming = latest_message_per_key(loadable).select("curr", "timestamp", F.col("midrate").alias("message_midrate"))
    rows = keyed_table_rows(midrates).join(incoming, ["curr", "timestamp"])
    differs = F.col("midrate").isNull() | (F.col("midrate") != F.col("message_midrate"))
    return (
        rows.groupBy("curr", "timestamp", "message_midrate")
        .agg(
            F.count(F.lit(1)).alias("n_table_rows"),
            F.count(F.when(differs, F.lit(1))).alias("n_differing"),
            F.max(F.abs(F.col("midrate") - F.col("message_midrate"))).alias("max_abs_diff"),
        )
        .where(F.col("n_differing") > 0)
        .select("curr", "timestamp", "message_midrate", "n_table_rows", "n_differing", "max_abs_diff")
    )
