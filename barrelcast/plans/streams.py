"""Streaming jobs over the broker feed, run to completion over all available input.

Each ``run_*`` function replays the stored broker table as a stream into a fresh
folder under the session's checkpoint root, waits for the ``availableNow`` run to
finish, and returns what the job stored. In production the same jobs take a Kafka
stream (``sources.broker.kafka_stream``) and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelcast.operators import fx as FX
from barrelcast.operators import policy as PO
from barrelcast.operators.broker import FX_TOPIC, typed_records
from barrelcast.session import run_folder
from barrelcast.sinks import upsert_log
from barrelcast.sinks.compaction import compact_store, read_compacted
from barrelcast.sinks.files import read_written, stream_rows_to_parquet
from barrelcast.sources.broker import table_stream
from barrelcast.streaming import ingest, running

RUN_ONCE = {"availableNow": True}


def _await(queries) -> None:
    for q in queries:
        q.awaitTermination()


def price_store(spark: SparkSession, tables_dir: str) -> str:
    """Ingest the tick topic into a day-partitioned store; returns the store path."""
    base = run_folder(spark, "price_ingest")
    messages = table_stream(spark, tables_dir)
    _await(ingest.ingest_prices(messages, f"{base}/store", f"{base}/quarantine", f"{base}/checkpoint", RUN_ONCE))
    return f"{base}/store"


def read_price_store(spark: SparkSession, store: str) -> DataFrame:
    """The stored ticks, whether or not the store was compacted."""
    return read_compacted(spark, store, ingest.PRICE_STORE_SCHEMA)


def read_price_month(spark: SparkSession, store: str, year: int, month: int) -> DataFrame:
    """One month of stored ticks; the year/month filter prunes to that month's partitions."""
    rows = read_price_store(spark, store).where((F.col("year") == year) & (F.col("month") == month))
    return rows.select("timestamp_value", "price", "day")


def run_price_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_price_store(spark, price_store(spark, tables_dir))


def run_tick_month_slice(spark: SparkSession, tables_dir: str, year: int = 2025, month: int = 2) -> DataFrame:
    return read_price_month(spark, price_store(spark, tables_dir), year, month)


def run_price_store_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the tick topic, then merge the store's small files; a row per stored day."""
    return compact_store(spark, price_store(spark, tables_dir), ingest.PRICE_STORE_SCHEMA)


def run_tick_stream_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "tick_daily_stream")
    state = running.daily_tick_state(table_stream(spark, tables_dir))
    _await([running.start_update_stream(state, f"{base}/daily", f"{base}/checkpoint", RUN_ONCE)])
    return upsert_log.current_rows(spark, f"{base}/daily", ["day"], state.schema).select(
        "day", "n_ticks", "min_price", "max_price", "avg_price", "open_price", "close_price"
    )


def run_fx_latest_mid_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two checkpointed aggregations of the FX topic: newest quote, and distinct snapshot count."""
    base = run_folder(spark, "fx_latest_stream")
    latest = running.fx_latest_state(table_stream(spark, tables_dir))
    counts = running.fx_snapshot_count_state(table_stream(spark, tables_dir))
    _await([
        running.start_update_stream(latest, f"{base}/latest", f"{base}/checkpoint_latest", RUN_ONCE),
        running.start_update_stream(counts, f"{base}/counts", f"{base}/checkpoint_counts", RUN_ONCE),
    ])
    current = upsert_log.current_rows(spark, f"{base}/latest", ["currency"], latest.schema)
    n = upsert_log.current_rows(spark, f"{base}/counts", ["currency"], counts.schema)
    return current.join(n, "currency").select("currency", "observed_at", "mid", "n_snapshots")


def fx_load_writer(table_ref: dict, quarantine: str):
    """``foreachBatch`` loader: complete quotes appended to the mid-rate table, the rest quarantined."""
    from barrelcast.sinks.relational import append_relational

    def write(batch: DataFrame, batch_id: int) -> None:
        decoded = FX.decoded_quotes(batch).persist()
        rows = decoded.where(F.col("complete")).select(
            F.col("observed_at").alias("timestamp"), F.col("mid").alias("midrate"), F.col("currency").alias("curr")
        )
        bad = decoded.where(~F.col("complete")).select("partition", "offset", "broker_time", "encoding", "raw_text")
        if "url" in table_ref:
            append_relational(rows, table_ref)
        else:
            rows.withColumn(upsert_log.BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).partitionBy(upsert_log.BATCH_COLUMN).parquet(table_ref["path"])
        bad.withColumn(upsert_log.BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(upsert_log.BATCH_COLUMN).parquet(quarantine)
        decoded.unpersist()

    return write


def load_fx_rates(messages: DataFrame, table_ref: dict, quarantine: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Load the FX quotes of any stream of broker messages into the mid-rate table.

    Other topics are left out at the source. A restart from ``checkpoint`` goes on where it ended.
    """
    quotes = messages.where(F.col("topic") == FX_TOPIC)
    return (
        quotes.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(fx_load_writer(table_ref, quarantine))
        .trigger(**trigger).start()
    )


def run_fx_rate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "fx_rate_load")
    table = f"{base}/midrates"
    _await([load_fx_rates(table_stream(spark, tables_dir), {"path": table}, f"{base}/quarantine", f"{base}/checkpoint", RUN_ONCE)])
    loaded = read_written(spark, table, "timestamp timestamp, midrate double, curr string")
    return loaded.select("timestamp", "midrate", "curr")


def load_policy_rates(messages: DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict) -> list[StreamingQuery]:
    """Keep a table of policy rates by decision date from any stream of broker messages.

    A date's rate is that of the message with the latest broker time, in whatever order they
    arrive; the checkpoint holds the counts, so a restart counts no message twice. Messages
    without a readable date and rate go to ``quarantine`` with their raw text.
    """
    unreadable = PO.decoded_policy_messages(messages).where(~F.col("complete")).select(
        "partition", "offset", "broker_time", "raw_text"
    )
    return [
        running.start_update_stream(running.policy_rate_state(messages), table, f"{checkpoint}/table", trigger),
        stream_rows_to_parquet(unreadable, quarantine, f"{checkpoint}/quarantine", trigger),
    ]


def run_policy_rate_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "policy_rate_load")
    messages = table_stream(spark, tables_dir)
    _await(load_policy_rates(messages, f"{base}/rates", f"{base}/quarantine", f"{base}/checkpoint", RUN_ONCE))
    schema = running.policy_rate_state(messages).schema
    rates = upsert_log.current_rows(spark, f"{base}/rates", ["decision_date"], schema)
    return rates.select("decision_date", "rate", "n_messages")


ARCHIVED = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary, archive_day date"


def archive_messages(messages: DataFrame, archive: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Store every message of a stream, unparsed, by topic and UTC day of its broker time.

    Readable or not, a message is kept with its key and value as they are. The checkpoint and the sink's commit log
    keep a restart from storing one twice, and nothing leaves the archive when the broker drops it.
    """
    rows = messages.select("topic", "partition", "offset", "timestamp", "key", "value", F.to_date("timestamp").alias("archive_day"))
    return (
        rows.writeStream.format("parquet").outputMode("append").partitionBy("topic", "archive_day")
        .option("path", archive).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived messages; filters on topic and archive_day prune partitions."""
    return read_written(spark, archive, ARCHIVED)


def replay(spark: SparkSession, archive: str, topic: str, day: str) -> DataFrame:
    """One topic's messages of a day, each broker partition in offset order."""
    wanted = (F.col("topic") == topic) & (F.col("archive_day") == F.lit(day).cast("date"))
    return read_archive(spark, archive).where(wanted).orderBy("partition", "offset")


def run_broker_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all topics, and list what the archive holds with a digest of each value."""
    base = run_folder(spark, "broker_archive")
    _await([archive_messages(table_stream(spark, tables_dir), f"{base}/archive", f"{base}/checkpoint", RUN_ONCE)])
    return read_archive(spark, f"{base}/archive").select(
        "topic", "partition", "offset", "archive_day", F.octet_length("value").cast("bigint").alias("value_bytes"),
        F.sha2("value", 256).alias("value_digest"),
    )


def split_records(messages: DataFrame, tables: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Sort the records of a shared feed into a table per type, each a partition of ``tables``.

    Messages of no known type form the ``unknown`` table, with their raw text. The sink's commit
    log keeps a restart from writing a message twice; read the tables with ``read_records``.
    """
    return (
        typed_records(messages).writeStream.format("parquet").outputMode("append")
        .partitionBy("record_type")
        .option("path", tables).option("checkpointLocation", checkpoint)
        .trigger(**trigger).start()
    )


def read_records(spark: SparkSession, tables: str, record_type: str | None = None) -> DataFrame:
    """The records of one type, or of all types."""
    schema = "topic string, partition int, offset bigint, content string, misrouted boolean, record_type string"
    records = read_written(spark, tables, schema)
    return records if record_type is None else records.where(F.col("record_type") == record_type)


def run_shared_topic_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = run_folder(spark, "shared_topic_split")
    _await([split_records(table_stream(spark, tables_dir), f"{base}/records", f"{base}/checkpoint", RUN_ONCE)])
    return read_records(spark, f"{base}/records").select("topic", "partition", "offset", "record_type", "misrouted")
