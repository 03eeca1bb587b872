"""Streaming jobs: equal to batch, restart adds nothing, late rows keep their day, file cap holds."""

import datetime as dt
import glob
import json
import os
import tempfile

from pyspark.sql import functions as F
from barrelcast.plans import streams

ONCE = {"availableNow": True}


def write_csv(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        fh.write("timestamp,Volume,Province,City\n" + "".join(line + "\n" for line in lines))


def test_store_splits_files_at_the_cap_and_routes_null_days(spark):
    import datetime as dt

    from barrelcast.sinks.files import write_day_partitioned_json

    base = tempfile.mkdtemp(prefix="cap-") + "/store"
    rows = [(dt.datetime(2025, 2, 1, 0, 0, i % 60), 1.0) for i in range(201)] + [(None, 2.0)]
    df = spark.createDataFrame(rows, "ts timestamp, v double").coalesce(1)
    df = df.withColumns({"year": F.year("ts"), "month": F.month("ts"), "day": F.dayofmonth("ts")})
    write_day_partitioned_json(df, base, max_records_per_file=200)
    day_files = glob.glob(f"{base}/year=2025/month=2/day=1/*.json")
    assert len(day_files) == 2
    assert glob.glob(f"{base}/year=__HIVE_DEFAULT_PARTITION__/*/*/*.json")


def test_archive_keeps_messages_once_and_replays_a_day(spark, tmp_path):
    """Made-up messages: unreadable, empty and null values, and one at the end of a day."""
    feed, archive, checkpoint = (str(tmp_path / name) for name in ("feed", "archive", "checkpoint"))
    schema = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"

    def run(*rows):
        if rows:
            spark.createDataFrame(
                [(t, p, o, dt.datetime.fromisoformat(at), 0, None, v) for t, p, o, at, v in rows], schema
            ).write.mode("append").parquet(feed)
        messages = spark.readStream.schema(schema).parquet(feed)
        streams.archive_messages(messages, archive, checkpoint, {"availableNow": True}).awaitTermination()
        return streams.read_archive(spark, archive).count()

    assert run(("1", 0, 2, "2025-03-01T23:59:59", b"\xff{"), ("1", 0, 1, "2025-03-01T10:00:00", b""), ("1", 1, 1, "2025-03-02T00:00:00", None)) == 3
    assert run() == 3
    assert run(("1", 0, 3, "2025-03-01T12:00:00", b"late"), ("x/y", 0, 1, "2025-03-01T12:00:00", b"other")) == 5
    assert [(r.offset, bytes(r.value)) for r in streams.replay(spark, archive, "1", "2025-03-01").collect()] == [(1, b""), (2, b"\xff{"), (3, b"late")]
    assert streams.replay(spark, archive, "x/y", "2025-03-01").count() == 1
