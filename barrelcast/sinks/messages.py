"""Message publishing: a Kafka topic when broker settings are given, else a topic folder.

A topic folder holds Parquet files with Kafka's ``key``/``value`` columns, so the
same readers consume it as they would consume the broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, topic: str, kafka_options: dict | None = None, folder: str | None = None) -> None:
    """Write rows with binary ``key`` and ``value`` as messages of ``topic``."""
    if kafka_options:
        (
            messages.select("key", "value").write.format("kafka")
            .options(**kafka_options).option("topic", topic).save()
        )
        return
    if folder is None:
        raise ValueError("either kafka_options or folder is required")
    messages.select("key", "value").write.mode("append").parquet(f"{folder.rstrip('/')}/{topic}")


def publish_stream(messages: DataFrame, topic: str, checkpoint: str, trigger: dict,
                   kafka_options: dict | None = None, folder: str | None = None):
    """Streaming publish of ``key``/``value`` rows; the checkpoint makes a restart resume."""
    writer = messages.select("key", "value").writeStream.option("checkpointLocation", checkpoint).trigger(**trigger)
    if kafka_options:
        return writer.format("kafka").options(**kafka_options).option("topic", topic).start()
    if folder is None:
        raise ValueError("either kafka_options or folder is required")
    return writer.format("parquet").option("path", f"{folder.rstrip('/')}/{topic}").start()
