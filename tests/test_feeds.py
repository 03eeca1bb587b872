"""Policy-rate loading, record types, alert messages and cross-feed reports on rows made up for the tests."""

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from barrelcast.operators import broker as B
from barrelcast.operators import feeds
from barrelcast.operators import indicators as I
from barrelcast.plans import streams
from barrelcast.plans.feeds import site_volume_alert

ONCE = {"availableNow": True}
MESSAGES = "topic string, partition int, offset bigint, timestamp timestamp, value binary"
NOON = dt.datetime(2025, 3, 1, 12)


def messages(spark, topic, *texts, start=0, at=NOON):
    rows = [(topic, 0, start + i, at, None if t is None else t.encode()) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, MESSAGES)


def policy(date, rate):
    return json.dumps({"Tanggal": date, "Middle Rate": rate})


def test_record_type_follows_the_fields(spark):
    quote = '{"price": 1, "Mata Uang": null}'
    texts = [quote, json.dumps(quote), '{"Tanggal": 1}', '{"price": null}', '{"Price": 1}', "[1]", '{"price": 1', "", None]
    got = B.typed_records(messages(spark, B.TICK_TOPIC, *texts)).orderBy("offset").collect()
    assert [r.record_type for r in got] == ["fx_quote"] * 2 + ["policy_record", "tick"] + ["unknown"] * 5
    assert [r.misrouted for r in got] == [True] * 3 + [False] * 6
    assert [r.content for r in got] == [quote, quote] + texts[2:]


def test_record_split_restarts_without_repeats(spark):
    base = tempfile.mkdtemp(prefix="split-")
    messages(spark, B.TICK_TOPIC, '{"price": 1}', "junk").write.parquet(f"{base}/in")
    for _ in range(2):
        source = spark.readStream.schema(MESSAGES).parquet(f"{base}/in")
        streams.split_records(source, f"{base}/out", f"{base}/cp", ONCE).awaitTermination()
        assert streams.read_records(spark, f"{base}/out").count() == 2
    assert [r.content for r in streams.read_records(spark, f"{base}/out", "unknown").collect()] == ["junk"]


def test_alert_message_is_whole_and_escaped(spark):
    readings = spark.createDataFrame(
        [(1, "K<1>", NOON, 5.0, "A & <b>B</b>"), (2, "K<1>", NOON + dt.timedelta(hours=1), 9.0, "C"), (3, "K2", NOON, 1.0, "D")],
        "reading_id bigint, kri_id string, timestamp timestamp, volume double, city string",
    )
    rules = spark.createDataFrame([("K<1>", "Lower Better", 8.0), ("K2", "Lower Better", 8.0)], "kri_id string, kri_type string, trigger double")
    (mail,) = I.alert_mails(readings, rules, "2025-03-02").collect()
    assert (mail.kri_id, mail.report_date, mail.n_rows) == ("K<1>", "02 March, 2025", 2)
    parts = ["<!DOCTYPE html>", "Dear", "K&lt;1&gt;", "<table>", "A &amp; &lt;b&gt;B", "<td>C</td>", "This is the updated data on 02 March, 2025", "Kind regards", "</html>"]
    places = [mail.body.index(p) for p in parts]
    assert places == sorted(places) and mail.body.count("<table>") == 1


def test_value_needs_a_price_and_a_rate_in_force(spark):
    lines = [("a", 1, "2025-03-01", "2.5", "P"), ("a", 2, "2025-03-03", "4", None), ("b", 1, "2025-03-01", "2.5", "P"), ("b", 2, "2025-03-03", "4", None)]
    rows = spark.createDataFrame(lines, "file_name string, line_no int, timestamp string, volume string, province string")
    rows = rows.withColumns({"city": F.lit("C"), "file_time": F.when(F.col("file_name") == "a", F.lit(NOON)).otherwise(F.lit(NOON + dt.timedelta(days=1)))})
    ticks = messages(spark, B.TICK_TOPIC, '{"timestamp": "2025-03-02 00:00:00", "price": 10}')
    mids = spark.createDataFrame([(NOON, 100.0, " USD "), (NOON, float("nan"), "USD")], "timestamp timestamp, midrate double, curr string")
    got = {str(r.day): (r.province, float(r.total_volume), r.usd_mid, r.value_usd, r.value_local)
           for r in feeds.crude_value_daily(rows, ticks, mids).collect()}
    assert got == {"2025-03-01": ("P", 2.5, 100.0, None, None), "2025-03-03": (None, 4.0, 100.0, 40.0, 4000.0)}


def test_sites_that_halved_get_one_message(spark, tmp_path):
    """Made-up volumes: exactly half of the usual mean, just above it, a single day, a resent file, and a city without a name."""
    lines = [("a", 1, f"2025-03-{d:02}", v, c) for c, v in ((" Tuban", "10"), ("DUMAI", "10")) for d in range(1, 12)]
    lines += [("b", 1, "2025-03-12", "5", "tuban "), ("c", 1, "2025-03-12", "5.00001", "Dumai"), ("d", 1, "2025-03-09", "7", "New  Site")]
    lines += [("e", 1, "2025-03-12", "5", "tuban "), ("f", 1, "2025-03-12", "1", " "), ("g", 1, "2025-03-13", "n/a", "Tuban")]
    rows = spark.createDataFrame(
        [(f, dt.datetime(2025, 4, 1, ord(f) - 97), n * k, t, v, "P", c) for k, (f, n, t, v, c) in enumerate(lines, 1)],
        "file_name string, file_time timestamp, line_no int, timestamp string, volume string, province string, city string",
    ).withColumn("line_no", F.when(F.col("file_name") == "a", F.col("line_no")).otherwise(1))
    outbox = {"path": str(tmp_path / "outbox")}
    for run in ("first", "again"):
        sites = {r.site: r for r in site_volume_alert(rows, outbox, str(tmp_path / run)).collect()}
        assert [r.site for r in spark.read.parquet(outbox["path"]).collect()] == ["tuban"]
    assert {s: (str(r.latest_volume), r.usual_volume, r.days_silent, r.alert) for s, r in sites.items()} == {
        "tuban": ("5.00000", 10.0, 0, True), "dumai": ("5.00001", 10.0, 0, False), "new site": ("7.00000", None, 3, False),
    }
    assert site_volume_alert(rows.limit(0), outbox, str(tmp_path / "empty")).count() == 0
