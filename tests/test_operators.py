"""Operator semantics on small rows built here, including odd rows."""

import datetime as dt

from pyspark.sql import functions as F

from barrelcast.operators import indicators as I
from barrelcast.operators import ticks as TK

READING = "reading_id long, kri_id string, timestamp timestamp, volume double, city string, loaded_at timestamp"


def readings(spark, rows):
    """Indicator readings made up for the tests in this module."""
    return spark.createDataFrame(rows, READING)


def t(h, d=1):
    return dt.datetime(2025, 1, d, h)


def test_breach_rule(spark):
    rules = spark.createDataFrame(
        [("A", "Higher Better", 5.0), ("B", "higher better", 5.0), ("C", None, 5.0), ("D", "Higher Better", None),
         ("E", "Lower Better", 5.0), ("F", "Neutral", 5.0)],
        "kri_id string, kri_type string, trigger double",
    )
    rows = [(i, k, t(1), 5.0, "x", t(2)) for i, k in enumerate("ABCDE")] + [(9, "F", t(1), float("nan"), "x", t(2))]
    out = {r.kri_id: r.breach for r in I.breaches(readings(spark, rows), rules).collect()}
    # Equality breaches both ways; unknown or null types are lower-is-better; a NaN
    # reading is incomplete, so F has no latest reading; a null trigger never breaches.
    assert out == {"A": True, "B": True, "C": True, "D": False, "E": True, "F": False}


def test_latest_n_ties_and_copies(spark):
    rows = [(i, "K", t(10), float(i), "c", t(11)) for i in range(1, 13)]
    rows += [(12, "K", t(10), 12.0, "c", t(11)), (13, "K", None, 1.0, "c", t(11))]
    top = I.latest_per_indicator(readings(spark, rows), 10).orderBy("rank").collect()
    assert [r.reading_id for r in top] == [12, 11, 10, 9, 8, 7, 6, 5, 4, 3]
    assert [r.rank for r in top] == list(range(1, 11))


def test_digest_drops_incomplete_after_top_n(spark):
    rules = spark.createDataFrame([("K", "Lower Better", 1.0)], "kri_id string, kri_type string, trigger double")
    rows = [(i, "K", t(i), float(i), "<b>&", t(23)) for i in range(1, 11)]
    rows[9] = (10, "K", t(10), None, "<b>&", t(23))
    d = I.alert_digests(readings(spark, rows), rules, 10).first()
    assert d.n_rows == 9 and d.latest_reading_id == 9
    assert "&lt;b&gt;&amp;" in d.digest and "<b>&" not in d.digest.replace("<table>", "")
    assert d.digest.index("<td>1</td><td>1.0</td>") < d.digest.index("<td>9</td><td>9.0</td>")


def test_hour_spine_edges(spark):
    rows = [(1, "K", t(5, 1), 1.0, "same", t(6)), (2, "K", t(9, 1), 1.0, "same", t(6)),
            (3, "K", t(0, 1), 1.0, "two", t(6)), (4, "K", t(3, 2), 1.0, "two", t(6))]
    spine = I.hour_spine(readings(spark, rows))
    counts = {r.city: r.n for r in spine.groupBy("city").agg(F.count("*").alias("n")).collect()}
    assert counts == {"two": 24}
    silent = I.silent_hours(readings(spark, rows)).where("city = 'two'").count()
    assert silent == 23


def test_rolling_window_bounds(spark):
    rows = [(1, "K", t(0, 1), 1.0, "c", t(1)), (2, "K", t(0, 2), 3.0, "c", t(1)), (3, "K", t(0, 2), 5.0, "c", t(1)),
            (4, "K", t(1, 2), 7.0, "c", t(1))]
    out = {r.reading_id: (r.n_window, r.mean_24h) for r in I.rolling_day_mean(readings(spark, rows)).collect()}
    assert out == {1: (1, 1.0), 2: (2, 4.0), 3: (2, 4.0), 4: (3, 5.0)}


def test_hourly_filled_carries_close(spark):
    ticks = spark.createDataFrame(
        [(dt.datetime(2025, 1, 1, 0, 5), 1.0), (dt.datetime(2025, 1, 1, 0, 50), 2.0), (dt.datetime(2025, 1, 1, 3, 0), 4.0)],
        "event_time timestamp, price double",
    ).withColumn("price", F.col("price").cast("decimal(18,4)"))
    out = TK.hourly_filled(ticks).orderBy("hour").collect()
    assert [(r.close_price is not None and float(r.close_price), r.has_ticks) for r in out] == [
        (2.0, True), (2.0, False), (2.0, False), (4.0, True)]


def test_city_province_conflicts(spark):
    from barrelcast.operators import volume as V

    rows = spark.createDataFrame(
        [("a.csv", 1, "2025-01-01", "1", "P1", "C"), ("a.csv", 2, "2025-01-01", "1", "P2", "C"),
         ("a.csv", 3, "2025-01-01", "1", None, "C"), ("a.csv", 4, "2025-01-01", "1", "P1", "D"),
         ("a.csv", 5, "2025-01-01", "1", "P1", "C ")],
        "file_name string, line_no int, timestamp string, volume string, province string, city string",
    )
    out = [tuple(r) for r in V.city_province_conflicts(rows).collect()]
    assert out == [("C", 2, "P1 | P2", 2)]


def test_value_mismatches(spark):
    from barrelcast.operators import midrates as MR

    ts = dt.datetime(2025, 1, 1, 1)
    loadable = spark.createDataFrame(
        [(ts, 10.0, "USD", ts, 0, 1), (ts, 11.0, "USD", dt.datetime(2025, 1, 1, 2), 0, 2), (ts, 5.0, "EUR", ts, 0, 3)],
        "timestamp timestamp, midrate double, curr string, broker_time timestamp, partition int, offset long",
    )
    table = spark.createDataFrame(
        [(ts, 11.0, "USD "), (ts, 10.0, "USD"), (ts, 5.0, "EUR"), (ts, None, "EUR"), (ts, 1.0, "JPY")],
        "timestamp timestamp, midrate double, curr string",
    )
    out = {r.curr: (r.message_midrate, r.n_table_rows, r.n_differing) for r in MR.value_mismatches(loadable, table).collect()}
    assert out == {"USD": (11.0, 2, 1), "EUR": (5.0, 2, 1)}


def test_breach_streaks_cross_days(spark):
    rules = spark.createDataFrame([("K", "Lower Better", 5.0)], "kri_id string, kri_type string, trigger double")
    # Day 1: no, yes, yes | day 2: yes, yes | day 3: empty | day 4: yes, no, yes, yes(copy), no
    rows = [
        (1, "K", t(1, 1), 1.0, "c", t(1)), (2, "K", t(2, 1), 9.0, "c", t(1)), (3, "K", t(3, 1), 9.0, "c", t(1)),
        (4, "K", t(1, 2), 9.0, "c", t(1)), (5, "K", t(2, 2), 5.0, "c", t(1)),
        (6, "K", t(1, 4), 9.0, "c", t(1)), (7, "K", t(2, 4), 1.0, "c", t(1)), (8, "K", t(3, 4), 9.0, "c", t(1)),
        (8, "K", t(3, 4), 9.0, "c", t(1)), (9, "K", t(4, 4), 1.0, "c", t(1)),
    ]
    out = sorted((r.first_reading_id, r.last_reading_id, r.n_readings)
                 for r in I.breach_streaks(readings(spark, rows), rules).collect())
    assert out == [(2, 6, 5), (8, 8, 1)]


def test_page_topic_reconcile_statuses(spark):
    from decimal import Decimal

    from barrelcast.operators import fx as FX

    base = dt.datetime(2025, 1, 1, 12, 0, 0)
    snaps = spark.createDataFrame(
        [("USD", base, 100.0), ("EUR", base, 50.0), ("JPY", base, 1.0), ("GBP", base, 7.0)],
        "currency string, observed_at timestamp, mid double",
    )
    quotes = spark.createDataFrame(
        [(1, 1, "USD", Decimal("100.00000"), base + dt.timedelta(seconds=899)),   # nearest, in tolerance
         (2, 1, "USD", Decimal("99.00000"), base + dt.timedelta(seconds=1000)),   # outside tolerance
         (1, 2, "EUR", Decimal("50.50000"), base - dt.timedelta(seconds=60)),
         (1, 3, "JPY", None, base + dt.timedelta(seconds=5))],
        "page_id long, row_no int, currency string, mid decimal(19,5), observed_at timestamp",
    )
    out = {r.currency: (r.status, r.page_id) for r in FX.page_topic_reconcile(snaps, quotes).collect()}
    assert out == {"USD": ("matched", 1), "EUR": ("differs", 1), "JPY": ("page_unreadable", 1), "GBP": ("no_page", None)}


def test_rule_without_readings_has_no_digest(spark):
    rules = spark.createDataFrame([("K", "Lower Better", 1.0), ("EMPTY", "Lower Better", 1.0)],
                                  "kri_id string, kri_type string, trigger double")
    rows = [(1, "K", t(1), 5.0, "c", t(2))]
    ids = [r.kri_id for r in I.all_digests(readings(spark, rows), rules).collect()]
    assert ids == ["K"]


def test_tick_precision_and_legacy_hour(spark):
    msg = b'{"timestamp": "2025-03-05 13:45:10", "price": "65.4"}'  # made-up tick for the test
    messages = spark.createDataFrame(
        [("feed.crude.ticks", 0, 7, dt.datetime(2025, 3, 5, 13, 45, 11), msg)],
        "topic string, partition int, offset long, timestamp timestamp, value binary",
    )
    valid = TK.valid_ticks(messages).first()
    legacy = TK.legacy_parse(messages).first()
    assert valid.event_time == dt.datetime(2025, 3, 5, 13, 45, 10)
    assert legacy.legacy_time == dt.datetime(2025, 3, 5, 13, 0, 0) and legacy.legacy_price == "65.4"


def test_few_sites_of_an_indicator_are_counted_exactly(spark):
    readings = spark.range(100 * 150).selectExpr("string(id % 100) kri_id", "concat('site ', id) city")
    readings = readings.unionByName(spark.sql("select 'none' kri_id, string(null) city"))
    many = spark.range(50_000).selectExpr("'many' kri_id", "string(id) city")
    found = {r.kri_id: (r.n_readings, r.approx_cities) for r in I.distinct_cities_approx(readings.unionByName(many)).collect()}
    assert found.pop("none") == (1, 0)
    n, sites = found.pop("many")
    assert n == 50_000 and abs(sites - n) <= 0.05 * n
    assert set(found.values()) == {(150, 150)} and len(found) == 100
