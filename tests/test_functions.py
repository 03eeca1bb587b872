"""Edge cases of the column functions, on small rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from barrelcast.functions import numbers as N
from barrelcast.functions import text as T
from barrelcast.functions import times as TM
from barrelcast.operators.broker import FX_TOPIC, TICK_TOPIC
from barrelcast.operators.fx import decoded_quotes
from barrelcast.operators.ticks import decoded_ticks


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def feed(spark, topic, texts):
    """Broker messages of one topic with these texts."""
    rows = [(topic, 0, k, None, t.encode() if t else None) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")


def test_volume_casts(spark):
    df = one_col(spark, ["12", "12.75", "-12.75", "x", "3000000000", None, " 7 ", "1,234", "n/a", "-"])
    rows = df.select(N.volume_truncated(F.col("v")), N.volume_whole_only(F.col("v")), N.volume_exact(F.col("v"))).collect()
    assert [r[0] for r in rows] == [12, 12, -12, None, None, None, 7, None, None, None]
    assert [r[1] for r in rows] == [12, None, None, None, None, None, 7, None, None, None]
    assert [r[2] for r in rows] == [Decimal("12"), Decimal("12.75"), Decimal("-12.75"), None, Decimal("3000000000"),
                                    None, Decimal("7"), None, None, None]


def test_indonesian_numbers_and_mid(spark):
    df = one_col(spark, ["14.400,50", "14.200,00", "1.000", "-", "0,73", "  12,14 "])
    got = [r[0] for r in df.select(N.indonesian_number(F.col("v"))).collect()]
    assert got == [Decimal("14400.5"), Decimal("14200"), Decimal("1000"), None, Decimal("0.73"), Decimal("12.14")]
    mid = spark.createDataFrame([(Decimal("14400.50"), Decimal("14200.00"))], "s decimal(18,4), b decimal(18,4)")
    assert mid.select(N.mid_rate(F.col("s"), F.col("b"))).first()[0] == Decimal("14300.25")


def test_price_text(spark):
    df = one_col(spark, ["60.10", "65.00", "60.12", "-3.50"])
    assert [r[0] for r in df.select(N.price_text(F.col("v").cast("decimal(18,2)"))).collect()] == ["60.1", "65.0", "60.12", "-3.5"]


def test_tick_decoding_never_raises(spark):
    # Made-up tick payloads for the test, including deliberately truncated and malformed ones.
    values = [
        '{"timestamp": "2025-03-05 13:45:10", "price": "65.4"}',
        '"{\\"timestamp\\": \\"2025-03-05 13:45:10\\", \\"price\\": \\"65.4\\"}"',
        '{"price": 65.4, "timestamp": "2025-03-05T13:45:10.250000Z"}',
        '{"timestamp": "2025-03-05 13:45:10", "price": "65.',
        '{"timestamp": "2025-03-05 13:45:10", "price": null}',
        '{"timestamp": "not a time", "price": "65.4"}',
        "heartbeat",
        None,
        '{"Mata Uang": "USD", "Middle Rate": 1.0}',
    ]
    rows = decoded_ticks(feed(spark, TICK_TOPIC, values)).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None, None, None, "not_json", "missing_field", "bad_value", "not_json",
                                        "not_json", "missing_field"]
    assert rows[0].event_time == dt.datetime(2025, 3, 5, 13, 45, 10)
    assert rows[2].event_time == dt.datetime(2025, 3, 5, 13, 45, 10, 250000)
    assert rows[1].price == Decimal("65.4") and rows[1].encoding == "double"


def test_only_whole_json_objects_are_messages(spark):
    # Made-up tick payloads for the test: one right, the others with something that JSON doesn't allow.
    right = '{"timestamp": "2025-03-05 13:45:10", "price": 12345678901234.5678}'
    values = [right, right.replace('"', "'"), right + " x", right + "] x", right + ', "end"', right.replace("12345678901234.5678", "NaN"), "[" + right + "]"]
    rows = decoded_ticks(feed(spark, TICK_TOPIC, values)).orderBy("offset").collect()
    assert [r.reason for r in rows] == [None] + ["not_json"] * 6
    assert rows[0].price == Decimal("12345678901234.5678")


def test_fx_quote_decoding(spark):
    # Made-up FX quote messages for the test.
    plain = '{"Mata Uang":" USD ","Nilai":"1","Kurs Jual":14400.5,"Kurs Beli":14200.0,"Middle Rate":14300.25,"Tanggal":"2021-12-23 01:02:03"}'
    double = '"' + plain.replace('"', '\\"') + '"'
    no_mid = '{"Mata Uang":"EUR","Nilai":"1","Kurs Jual":1,"Kurs Beli":null,"Tanggal":"2021-12-23 01:02:03"}'
    rows = decoded_quotes(feed(spark, FX_TOPIC, [plain, double, no_mid, "[1,2]"])).orderBy("offset").collect()
    assert [r.encoding for r in rows] == ["plain", "double", "plain", "invalid"]
    assert rows[0].currency == "USD" and rows[1].mid == 14300.25 and rows[1].units == Decimal("1")
    assert [r.complete for r in rows] == [True, True, False, False]


def test_strip_ws_and_escape(spark):
    df = one_col(spark, ['  <b>&"x\'\t'])
    row = df.select(T.strip_ws(F.col("v")), T.html_escape(T.strip_ws(F.col("v")))).first()
    assert row[0] == '<b>&"x\''
    assert row[1] == "&lt;b&gt;&amp;&quot;x&#x27;"


def test_times(spark):
    df = one_col(spark, ["2025-02-28", "2025-02-28 06:00:00", "28/02/2025", "2025-02-30", None])
    got = [r[0] for r in df.select(TM.report_timestamp(F.col("v"))).collect()]
    assert got == [dt.datetime(2025, 2, 28), dt.datetime(2025, 2, 28, 6), None, None, None]
    dates = one_col(spark, ["17 Desember 2024", "1 JANUARI 2025", "31 Februari 2025", "x"])
    assert [r[0] for r in dates.select(TM.indonesian_date(F.col("v"))).collect()] == [
        dt.date(2024, 12, 17), dt.date(2025, 1, 1), None, None]
    ts = spark.createDataFrame([(dt.datetime(2021, 2, 5, 13, 0, 0, 999999),)], "t timestamp")
    row = ts.select(TM.render_message_time(F.col("t")), TM.render_report_time(F.col("t"))).first()
    assert tuple(row) == ("2021-02-05 13:00:00", "05 February, 2021")


def test_time_spine_edges(spark):
    import datetime as dt

    from barrelcast.operators.spine import time_spine

    day = dt.datetime(2025, 1, 1)
    ranges = spark.createDataFrame(
        [("same", day, day), ("inverted", day + dt.timedelta(days=1), day), ("one_day", day, day + dt.timedelta(days=1))],
        "k string, lo timestamp, hi timestamp",
    )
    counts = {r.k: r.n for r in time_spine(ranges, ["k"], "lo", "hi").groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert counts == {"one_day": 24}
