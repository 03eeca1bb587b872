"""Jobs that touch only what changed. All rows are made up."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from barrelcast.operators.indicators import rolling_day_mean
from barrelcast.plans import batch_jobs as B
from barrelcast.plans import readings_copy as C


def quotes(spark, *rows):
    values = [(k, f'{{"Mata Uang": "{c}", "Middle Rate": {mid}, "Tanggal": "{t}"}}') for k, (c, t, mid) in enumerate(rows)]
    return spark.createDataFrame(values, "offset long, text string").select(
        F.lit("feed.fx.quotes").alias("topic"), F.lit(0).alias("partition"), "offset", F.lit("2025-04-01").cast("timestamp").alias("timestamp"),
        F.encode("text", "UTF-8").alias("value"),
    )


def files(folder):
    return {(f, os.stat(f).st_mtime_ns) for d, _, names in os.walk(folder) for n in names if n.endswith(".parquet") for f in [f"{d}/{n}"]}


def test_merge_replaces_only_days_that_change(spark, tmp_path):
    table = str(tmp_path / "midrates")
    old = [("2025-03-01 10:00:00", 1.0, "USD"), ("2025-03-01 10:00:00", 2.0, "USD "), ("2025-03-02 10:00:00", 3.0, "USD"), (None, 4.0, "USD")]
    B.write_midrate_days(spark.createDataFrame(old, "timestamp string, midrate double, curr string").withColumn("timestamp", F.col("timestamp").cast("timestamp")), table)
    before = files(table)
    messages = quotes(spark, ("USD", "2025-03-02 10:00:00", 3.5), ("EUR", "2025-03-03 09:00:00", 7), ("USD", "2025-03-01 10:00:00", 2))
    B.merge_midrate_days(messages, table, str(tmp_path / "first"))
    rows = {(r.curr, str(r.timestamp), r.midrate) for r in B.read_midrate_days(spark, table).collect()}
    assert rows == {("USD", "2025-03-01 10:00:00", 2.0), ("USD", "2025-03-02 10:00:00", 3.5), ("EUR", "2025-03-03 09:00:00", 7.0)}
    after = files(table)
    assert {f for f, _ in before & after} == {f for f, _ in before if "day=2025-03-01" in f} and len(after) == 3
    B.merge_midrate_days(messages, table, str(tmp_path / "second"))
    assert files(table) == after


def test_a_run_without_alerts_clears_the_day(spark, tmp_path):
    outbox = {"path": str(tmp_path / "outbox")}
    alerts = spark.createDataFrame([("K1", "x"), ("K2", "y")], "kri_id string, digest string")
    assert B.write_outbox(alerts, outbox, "2025-03-01").count() == 2
    assert B.write_outbox(alerts.limit(1), outbox, "2025-03-02").count() == 1
    assert B.write_outbox(alerts.limit(0), outbox, "2025-03-01").count() == 0
    assert B.write_outbox(alerts, outbox, "2025-03-03").count() == 2
    assert spark.read.parquet(outbox["path"]).count() == 3


def test_rolling_mean_over_midnight_and_equal_times(spark):
    times = [0, 3600, 3600, 86399, 86400, 90000, 90001, 200000, 300000]
    rows = [(k, "K", t, float(2**k)) for k, t in enumerate(times)]
    frame = spark.createDataFrame(rows, "reading_id long, kri_id string, s long, volume double").withColumn("timestamp", F.timestamp_seconds("s"))
    for r in rolling_day_mean(frame).collect():
        t = times[r.reading_id]
        wanted = [2.0**k for k, other in enumerate(times) if t - 86400 < other <= t]
        assert (r.n_window, r.mean_24h) == (len(wanted), sum(wanted) / len(wanted))


READINGS = "reading_id long, kri_id string, volume double, loaded_at timestamp"


def put(spark, path, *rows):
    values = [(i, "K", v, dt.datetime.fromisoformat(t)) for i, v, t in rows]
    spark.createDataFrame(values, READINGS).write.mode("append").parquet(path)


def test_copy_reads_new_readings_only_and_survives_failures(spark, tmp_path, monkeypatch):
    source, target, marks = (str(tmp_path / name) for name in ("source", "target", "marks"))
    spark.createDataFrame([], READINGS).write.parquet(target)

    def copy(until):
        C.copy_new_readings(spark, {"path": source}, {"path": target}, marks, dt.datetime.fromisoformat(until))
        last = C.current_version(spark, marks, C.MARKS).first()
        return last.n_read, last.n_added, last.n_total, str(last.newest_load)

    # Two readings share a load time with the end of the first run; one is a copy, one has no number for a volume.
    put(spark, source, (1, 1.0, "2025-01-05"), (1, 1.0, "2025-01-05"), (2, float("nan"), "2025-01-06"), (3, None, "2025-02-01"), (4, 4.0, "2025-02-01"))
    with monkeypatch.context() as broken:
        broken.setattr(C, "publish_version", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            copy("2025-02-01")
    assert copy("2025-02-01") == (3, 2, 2, "2025-01-06 00:00:00")
    assert copy("2025-02-01") == (3, 2, 2, "2025-01-06 00:00:00")
    put(spark, source, (1, 1.0, "2025-02-03"))  # loaded again later
    assert copy("2025-03-01") == (3, 2, 4, "2025-02-01 00:00:00")
    assert copy("2025-04-01") == (0, 0, 4, "2025-02-01 00:00:00")
    rows = spark.read.parquet(target).orderBy("reading_id").collect()
    assert [(r.reading_id, str(r.volume)) for r in rows] == [(1, "1.0"), (2, "nan"), (3, "None"), (4, "4.0")]
