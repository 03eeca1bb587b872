"""Crude price ticks from the broker's tick topic: validation, dedup, bars and daily stats."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.functions import messages as M
from barrelcast.functions import numbers as N
from barrelcast.functions import times as TM
from barrelcast.operators.broker import TICK_TOPIC


def exact_mean(col: str):
    """Mean of a decimal column as double: the sum stays exact, one division at the end."""
    return F.sum(col).cast("double") / F.count(col)


def decoded_ticks(messages: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """One row per tick-topic message with its decoded fields (batch or stream).

    The payload is parsed once per message: text and unwrapping first, then the
    JSON fields, then typing; each stage is evaluated once (see ``evaluate_once``).
    """
    base = messages.where(F.col("topic") == topic).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), M.payload_text(F.col("value")).alias("raw_text")
    )
    keep = ["partition", "offset", "broker_time", "raw_text"]
    parsed = M.evaluate_once(base, keep, {"parsed": M.unwrap(F.col("raw_text"))})
    stage2 = M.evaluate_once(
        parsed, keep, {"encoding": F.col("parsed.encoding"), "f": M.json_fields(F.col("parsed.found"), M.TICK_FIELDS)}
    )
    ts_text = F.col("f")["timestamp"]
    p_text = F.col("f")["price"]
    stage3 = M.evaluate_once(
        stage2, keep + ["encoding"],
        {"ts_text": ts_text, "p_text": p_text, **M.typed_tick_fields(ts_text, p_text)},
    )
    reason = M.tick_reject_reason(
        F.col("encoding") == "invalid", F.col("ts_text"), F.col("p_text"), F.col("event_time"), F.col("price")
    )
    return stage3.select(
        "partition", "offset", "broker_time", "encoding", "event_time", "price", reason.alias("reason"), "raw_text"
    )


def valid_ticks(messages: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    return decoded_ticks(messages, topic).where(F.col("reason").isNull()).drop("reason", "raw_text", "encoding")


def tick_rejects(messages: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    return decoded_ticks(messages, topic).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "reason", "raw_text"
    )


def distinct_ticks(messages: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """One row per (event_time, price) with delivery counts and times."""
    return valid_ticks(messages, topic).groupBy("event_time", "price").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("broker_time").alias("first_delivery"),
        F.max("broker_time").alias("last_delivery"),
    )


def _ohlc(ticks: DataFrame, bucket_col: str) -> DataFrame:
    """Open (earliest, ties lowest price), close (latest, ties highest price), extremes."""
    return ticks.groupBy(bucket_col).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean("price").alias("avg_price"),
        F.min(F.struct("event_time", "price"))["price"].alias("open_price"),
        F.max(F.struct("event_time", "price"))["price"].alias("close_price"),
    )


def daily_stats(ticks: DataFrame) -> DataFrame:
    """``ticks`` holds distinct (event_time, price) rows."""
    return _ohlc(ticks.withColumn("day", F.to_date("event_time")), "day").select(
        "day", "n_ticks", "min_price", "max_price", "avg_price", "open_price", "close_price"
    )


def hourly_bars(ticks: DataFrame) -> DataFrame:
    bars = _ohlc(ticks.withColumn("hour", F.date_trunc("hour", "event_time")), "hour")
    return bars.select(
        "hour", F.col("open_price").alias("open"), F.col("max_price").alias("high"),
        F.col("min_price").alias("low"), F.col("close_price").alias("close"), "n_ticks",
    )


def hourly_filled(ticks: DataFrame) -> DataFrame:
    """Every hour from the first tick's hour to the last's, carrying the last close forward.

    The spine and the fill window are sized by the number of hours spanned, which is
    bounded by the calendar, not by the number of ticks.
    """
    closes = hourly_bars(ticks).select("hour", F.col("close").alias("close_price"))
    bounds = closes.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).where(F.col("lo").isNotNull())
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    joined = spine.join(closes, "hour", "left")
    w = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        "hour",
        F.last("close_price", ignorenulls=True).over(w).alias("close_price"),
        F.col("close_price").isNotNull().alias("has_ticks"),
    )


def daily_quantiles(ticks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.95], accuracy)
    return ticks.withColumn("day", F.to_date("event_time")).groupBy("day").agg(
        F.count(F.lit(1)).alias("n_ticks"), q.alias("q")
    ).select("day", "n_ticks", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def late_arrivals(messages: DataFrame, max_delay_seconds: int = 3600) -> DataFrame:
    """Per event day, messages that reached the broker more than an hour after the event."""
    v = valid_ticks(messages)
    delay_us = F.unix_micros("broker_time") - F.unix_micros("event_time")
    late = delay_us > F.lit(max_delay_seconds * 1_000_000)
    return (
        v.withColumn("day", F.to_date("event_time"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_messages"),
            F.count(F.when(late, F.lit(1))).alias("n_late"),
            F.max(F.when(late, delay_us)).alias("__max_us"),
        )
        .where(F.col("n_late") > 0)
        .select("day", "n_messages", "n_late",
                F.floor(F.col("__max_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds"))
    )


def legacy_fields(text: Column) -> tuple[Column, Column]:
    """Time and price as the old positional parser took them: split on commas and colons, the hour kept, price as text."""
    s = F.regexp_replace(text, '"', "")
    event_text = F.get(F.split(F.substring_index(s, ",", 1), ":"), 1)
    price_piece = F.get(F.split(F.get(F.split(s, ", "), 1), ":"), 1)
    price_text = F.trim(F.regexp_replace(price_piece, "}", ""))
    hour_text = F.trim(event_text)
    legacy_time = F.coalesce(
        F.when(hour_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}$"),
               F.try_to_timestamp(hour_text, F.lit("yyyy-MM-dd HH"))),
        F.when(hour_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$"),
               F.try_to_timestamp(hour_text, F.lit("yyyy-MM-dd'T'HH"))),
    )
    return legacy_time, price_text


def legacy_parse(messages: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """What the old parser made of each message."""
    time, price = legacy_fields(M.payload_text(F.col("value")))
    return messages.where(F.col("topic") == topic).select(
        "partition", "offset", time.alias("legacy_time"), price.alias("legacy_price")
    )


def time_render(messages: DataFrame) -> DataFrame:
    return valid_ticks(messages).select(
        "partition", "offset", "event_time",
        TM.render_message_time(F.col("event_time")).alias("message_text"),
        TM.render_report_time(F.col("event_time")).alias("report_text"),
    )


def price_round(messages: DataFrame) -> DataFrame:
    rounded = F.bround("price", 2).cast("decimal(18,2)")
    return valid_ticks(messages).select(
        "partition", "offset", "price", rounded.alias("rounded"), N.price_text(rounded).alias("price_text")
    )


def stored_tick_rows(messages: DataFrame, topic: str = TICK_TOPIC) -> DataFrame:
    """Rows of the day-partitioned tick store: one per valid message, redeliveries included."""
    v = valid_ticks(messages, topic)
    return v.select(F.col("event_time").alias("timestamp_value"), "price").withColumns(
        TM.date_parts(F.col("timestamp_value"))
    )


def daily_price_in_local_currency(ticks: DataFrame, midrates: DataFrame, currency: str = "USD") -> DataFrame:
    """Daily mean tick price times the currency's mid rate in force at the day's end.

    A rate captured at ``t`` is in force at the end of day ``d`` when ``t`` falls
    before the next midnight, i.e. on day ``d`` or earlier. Both sides are first
    reduced to one row per day (tick days; for rates, the day's last capture, ties
    the largest mid), then a running maximum over their union ordered by day picks
    the latest capture up to each tick day. The window is sized by days, not rows.
    """
    days = ticks.withColumn("day", F.to_date("event_time")).groupBy("day").agg(
        exact_mean("price").alias("avg_price")
    )
    rate_days = (
        midrates.where((N.strip_ws(F.col("curr")) == currency) & F.col("midrate").isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"))
        .agg(F.max(F.struct("timestamp", "midrate")).alias("best"))
    )
    events = days.select("day", F.lit(1).alias("kind"), "avg_price", F.lit(None).alias("best"))
    rate_events = rate_days.select("day", F.lit(0).alias("kind"), F.lit(None).cast("double").alias("avg_price"), "best")
    w = Window.orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = events.unionByName(rate_events, allowMissingColumns=False).withColumn("__in_force", F.max("best").over(w))
    return merged.where(F.col("kind") == 1).select(
        "day", "avg_price", F.col("__in_force.midrate").alias("usd_mid"),
        (F.col("avg_price") * F.col("__in_force.midrate")).alias("avg_price_local"),
    )
