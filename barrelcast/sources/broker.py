"""Message-broker feeds in Kafka's column layout (key, value, topic, partition, offset, timestamp).

``kafka_stream`` subscribes to a topic; ``table_stream`` replays a stored copy of the
feed (a Parquet table with the same columns) as a file stream, which is how the jobs
here are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelcast.session import pin_settings
from barrelcast.sources.tables import stream_table


def kafka_options(bootstrap_servers: str, topic: str, starting_offsets: str = "earliest",
                  fail_on_data_loss: bool = False, **extra: str) -> dict:
    """Source settings: read from the earliest offset and tolerate offsets lost to retention."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    opts.update(extra)
    return opts


def kafka_stream(spark: SparkSession, options: dict) -> DataFrame:
    pin_settings(spark)
    return spark.readStream.format("kafka").options(**options).load()


def table_stream(spark: SparkSession, tables_dir: str, name: str = "broker_messages",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, tables_dir, name, max_files_per_trigger)
