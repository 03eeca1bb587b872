"""The message-broker feed itself: per-partition profile, offset gaps and the types of its records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.functions import messages as M

# Topic names of the feed: crude price ticks, FX quotes, policy-rate records.
TICK_TOPIC = "feed.crude.ticks"
FX_TOPIC = "feed.fx.quotes"
POLICY_TOPIC = "feed.policy.rates"

# Offsets are grouped into fixed ranges so consecutive-offset comparisons run in many
# small window partitions instead of one per topic partition.
OFFSET_BUCKET = 1 << 20


def topic_profile(messages: DataFrame) -> DataFrame:
    empty = F.col("value").isNull() | (F.octet_length("value") == 0)
    return messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
        F.count(F.when(empty, F.lit(1))).alias("n_empty"),
        F.count_distinct("value").alias("n_distinct_values"),
    )


def offset_gaps(messages: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Runs of missing offsets between consecutive present offsets of each topic partition.

    Gaps inside an offset bucket come from a window over that bucket; gaps that
    straddle buckets come from the per-bucket min/max table, which has one row per
    non-empty bucket.
    """
    present = messages.select("topic", "partition", "offset").withColumn(
        "__b", F.floor(F.col("offset") / F.lit(bucket))
    )
    w = Window.partitionBy("topic", "partition", "__b").orderBy("offset")
    inner = present.withColumn("__prev", F.lag("offset").over(w)).select(
        "topic", "partition", F.col("__prev").alias("a"), F.col("offset").alias("b")
    )
    edges = present.groupBy("topic", "partition", "__b").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    wb = Window.partitionBy("topic", "partition").orderBy("__b")
    across = edges.withColumn("__prev_hi", F.lag("hi").over(wb)).select(
        "topic", "partition", F.col("__prev_hi").alias("a"), F.col("lo").alias("b")
    )
    pairs = inner.unionByName(across).where(F.col("a").isNotNull() & (F.col("b") > F.col("a") + 1))
    return pairs.select(
        "topic", "partition",
        (F.col("a") + 1).alias("gap_start"),
        (F.col("b") - 1).alias("gap_end"),
        (F.col("b") - F.col("a") - 1).alias("n_missing"),
    )


def typed_records(messages: DataFrame) -> DataFrame:
    """Every message with the type of record that its own fields show, whatever its topic (batch or stream).

    ``content`` is the decoded object's text, or the raw text of a message of ``unknown`` type.
    ``misrouted`` marks records of a known type on another type's topic.
    """
    base = messages.select("topic", "partition", "offset", M.payload_text(F.col("value")).alias("raw_text"))
    keep = ["topic", "partition", "offset", "raw_text"]
    parsed = M.evaluate_once(base, keep, {"parsed": M.unwrap(F.col("raw_text"))})

    def has(name: str):
        return M.has_field(F.col("parsed.found"), name)

    record_type = (
        F.when(has(M.FX_CURRENCY), "fx_quote")
        .when(has(M.FX_DATE), "policy_record")
        .when(has("timestamp") | has("price"), "tick")
        .otherwise("unknown")
    )
    content = F.coalesce(F.when(record_type != "unknown", F.col("parsed.content")), "raw_text")
    typed = M.evaluate_once(parsed, keep[:3], {"record_type": record_type, "content": content})
    own_topic = (
        F.when(F.col("record_type") == "fx_quote", FX_TOPIC)
        .when(F.col("record_type") == "policy_record", POLICY_TOPIC)
        .when(F.col("record_type") == "tick", TICK_TOPIC)
    )
    return typed.withColumn("misrouted", F.coalesce(F.col("topic") != own_topic, F.lit(False)))
