"""Compacted and repaired stores: the same rows, failures without effect, streams that go on."""

import pytest
from pyspark.sql import functions as F

from barrelcast.plans import history, streams
BROKER = "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
ONCE = {"availableNow": True}


def messages(spark, folder, first, days):
    """Made-up ticks, ten a day, each delivered twice."""
    values = F.expr(f"""
        encode(concat('{{"timestamp": "2025-03-', lpad(string({days[0]} + (id div 20) % {len(days)}), 2, '0'), ' 10:00:', lpad(string(id div 2 % 60), 2, '0'),
        '", "price": "', string(60 + id div 2 % 7), '.5"}}'), 'UTF-8')""")
    rows = spark.range(first, first + 20 * len(days), numPartitions=4).select(
        F.lit("feed.crude.ticks").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"),
        F.lit("2025-04-01").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestamp_type"),
        F.lit(None).cast("binary").alias("key"), values.alias("value"),
    )
    rows.write.mode("append").parquet(folder)


def contents(df):
    return sorted(map(tuple, df.select("timestamp_value", "price", "year", "month", "day").collect()))


def test_exact_prices_tell_what_the_old_parser_changed(spark):
    texts = ['{"timestamp": "2025-03-01 10:00:00", "price": "65.5"}', '{"timestamp": "2025-03-01 10:05:00", "price": "65.5"}',
             '{"price": "65.5", "timestamp": "2025-03-01 10:00:00"}', "junk"]
    feed = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "offset long, text string").select(
        F.lit("feed.crude.ticks").alias("topic"), F.lit(0).alias("partition"), "offset", F.lit("2025-04-01").cast("timestamp").alias("timestamp"),
        F.encode("text", "UTF-8").alias("value"),
    )
    assert sorted(r.restored for r in history.exact_prices(feed).collect()) == [False, True, True]


def test_volumes_too_large_to_add_up_leave_other_totals_alone(spark):
    from barrelcast.functions import numbers as N
    from barrelcast.operators import volume as V

    cases = [("a", "1" * 26), ("b", "1" * 30), ("b", "5"), ("c", "2.5"), ("c", None), ("d", "9" * 28), ("d", "9" * 28)]
    rows = spark.createDataFrame([("2025-03-01", v, c, c) for c, v in cases], "timestamp string, volume string, province string, city string")
    assert {r.city: r.total_volume and float(r.total_volume) for r in V.daily_city_volume(rows).collect()} == {"a": None, "b": None, "c": 2.5, "d": None}
    assert {r.province: r.share for r in V.province_share(rows).collect()}["c"] == 1.0
    found = spark.createDataFrame([("1.00000000001",), ("1.50000000000",)], "v string").select(N.volume_exact(F.col("v")).cast("string"))
    assert [r[0] for r in found.collect()] == [None, "1.50000"]
