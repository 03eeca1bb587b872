"""FX quote messages: decoding, snapshot dedup, latest and daily mids, spreads, loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.functions import messages as M
from barrelcast.operators.broker import FX_TOPIC


def decoded_quotes(messages: DataFrame, topic: str = FX_TOPIC) -> DataFrame:
    """One row per FX-topic message: encoding, typed fields and ``complete`` (batch or stream).

    Each message is unwrapped and parsed once (see ``messages.evaluate_once``).
    """
    base = messages.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), M.payload_text(F.col("value")).alias("raw_text")
    )
    keep = ["partition", "offset", "broker_time", "raw_text"]
    parsed = M.evaluate_once(base, keep, {"parsed": M.unwrap(F.col("raw_text"))})
    stage2 = M.evaluate_once(
        parsed, keep, {"encoding": F.col("parsed.encoding"), "f": M.json_fields(F.col("parsed.found"), M.FX_FIELDS)}
    )
    typed = M.typed_fx_fields(F.col("f"))
    return M.evaluate_once(stage2, keep + ["encoding"], typed).select(
        "partition", "offset", "broker_time", "encoding", "currency", "units", "sell", "buy", "mid",
        "observed_at", "complete", "raw_text",
    )


def message_decode(messages: DataFrame) -> DataFrame:
    return decoded_quotes(messages).select(
        "partition", "offset", "encoding", "currency", "units", "sell", "buy", "mid", "observed_at", "complete"
    )


def complete_quotes(messages: DataFrame) -> DataFrame:
    return decoded_quotes(messages).where(F.col("complete"))


def snapshot_quotes(messages: DataFrame) -> DataFrame:
    """One row per (currency, observed_at); values from the earliest delivery.

    ``min`` over a struct led by the delivery order picks that message in a single
    partial/final aggregation, so resends of a hot currency are combined map-side.
    """
    first = F.min(F.struct("broker_time", "partition", "offset", "units", "sell", "buy", "mid"))
    return complete_quotes(messages).groupBy("currency", "observed_at").agg(
        first.alias("f"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("broker_time").alias("first_delivery"),
        F.max("broker_time").alias("last_delivery"),
    ).select(
        "currency", "observed_at", "f.units", "f.sell", "f.buy", "f.mid",
        "n_messages", "first_delivery", "last_delivery",
    )


def latest_mid(quotes: DataFrame) -> DataFrame:
    """Per currency, the quote with the greatest observed_at (ties the largest mid).

    ``quotes`` are complete quotes; n_snapshots counts distinct observed_at values.
    """
    return quotes.groupBy("currency").agg(
        F.max(F.struct("observed_at", "mid")).alias("m"),
        F.count_distinct("observed_at").alias("n_snapshots"),
    ).select("currency", "m.observed_at", "m.mid", "n_snapshots")


def daily_close_mid(quotes: DataFrame) -> DataFrame:
    return quotes.withColumn("day", F.to_date("observed_at")).groupBy("currency", "day").agg(
        F.max(F.struct("observed_at", "mid")).alias("m"),
        F.count_distinct("observed_at").alias("n_snapshots"),
    ).select("currency", "day", F.col("m.mid").alias("close_mid"),
             F.col("m.observed_at").alias("last_observed_at"), "n_snapshots")


def mid_per_unit(snapshots: DataFrame) -> DataFrame:
    per_unit = F.when(F.col("units").isNotNull() & (F.col("units") != 0),
                      F.col("mid") / F.col("units").cast("double"))
    return snapshots.select("currency", "observed_at", "units", "mid", per_unit.alias("mid_per_unit"))


def spread_stats(snapshots: DataFrame) -> DataFrame:
    counted = snapshots.where(
        F.col("sell").isNotNull() & F.col("buy").isNotNull() & ((F.col("sell") + F.col("buy")) > 0)
    )
    bp = (F.col("sell") - F.col("buy")) / ((F.col("sell") + F.col("buy")) / 2) * 10000
    return counted.withColumn("bp", bp).groupBy("currency").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg("bp").alias("avg_spread_bp"),
        F.min("bp").alias("min_spread_bp"),
        F.max("bp").alias("max_spread_bp"),
    )


def loadable_rows(messages: DataFrame) -> DataFrame:
    """Rows appended to the mid-rate table, one per complete message (at-least-once)."""
    return complete_quotes(messages).select(
        F.col("observed_at").alias("timestamp"), F.col("mid").alias("midrate"), F.col("currency").alias("curr"),
        "broker_time", "partition", "offset",
    )


def quarantined_messages(messages: DataFrame) -> DataFrame:
    return decoded_quotes(messages).where(~F.col("complete")).select(
        "partition", "offset", "broker_time", "encoding", "raw_text"
    )


def page_topic_reconcile(snapshots: DataFrame, page_quotes: DataFrame, tolerance_seconds: int = 900,
                         match_within: float = 1e-6) -> DataFrame:
    """Each published snapshot quote against the page quote it was most likely scraped from.

    For a snapshot (currency, observed_at), the candidate page quotes are those of the
    same currency fetched within ``tolerance_seconds`` of the capture time; the nearest
    wins (ties: earlier fetch, lower page_id, lower row_no). This is an as-of join done
    as an equi-join on (currency, time bucket): buckets are ``tolerance_seconds`` wide
    and each snapshot probes its own and both neighbouring buckets, so only nearby
    quotes are paired. status is ``matched``, ``differs``, ``page_unreadable`` (the page
    quote has no mid) or ``no_page``.
    """
    t = F.lit(tolerance_seconds)
    snaps = snapshots.select("currency", "observed_at", F.col("mid").alias("topic_mid")).withColumn(
        "__b", F.floor(F.unix_seconds("observed_at") / t)
    )
    probes = snaps.withColumn("__probe", F.explode(F.array(F.col("__b") - 1, F.col("__b"), F.col("__b") + 1)))
    quotes = page_quotes.select(
        "currency", "page_id", "row_no", F.col("observed_at").alias("fetched_at"),
        F.col("mid").cast("double").alias("page_mid"),
    ).withColumn("__probe", F.floor(F.unix_seconds("fetched_at") / t))
    dt = F.abs(F.unix_seconds("fetched_at") - F.unix_seconds("observed_at"))
    pairs = probes.join(quotes, ["currency", "__probe"]).where(dt <= t).withColumn("__dt", dt)
    w = Window.partitionBy("currency", "observed_at").orderBy("__dt", "fetched_at", "page_id", "row_no")
    nearest = pairs.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(
        "currency", "observed_at", "page_id", "row_no", "fetched_at", "page_mid"
    )
    joined = snaps.drop("__b").join(nearest, ["currency", "observed_at"], "left")
    diff = F.col("topic_mid") - F.col("page_mid")
    status = (
        F.when(F.col("page_id").isNull(), F.lit("no_page"))
        .when(F.col("page_mid").isNull(), F.lit("page_unreadable"))
        .when(F.abs(diff) <= F.lit(match_within), F.lit("matched"))
        .otherwise(F.lit("differs"))
    )
    return joined.select(
        "currency", "observed_at", "topic_mid", "page_id", "row_no", "fetched_at", "page_mid",
        diff.alias("mid_diff"), status.alias("status"),
    )
