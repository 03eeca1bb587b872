"""Values at the edges of what the jobs accept, and jobs whose right result is empty."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from barrelcast.functions.messages import encode_json
from barrelcast.functions.numbers import plain_double
from barrelcast.functions.text import decode_entities
from barrelcast.functions.times import event_time
from barrelcast.operators.volume import daily_city_volume
from barrelcast.plans import batch_jobs, streams


def values(spark, texts, expression):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string")
    return [r[0] for r in rows.select("k", expression(F.col("t")).alias("v")).orderBy("k").select("v").collect()]


def test_large_and_fine_volumes_count_in_totals(spark):
    rows = [("2025-01-01", v, "p", "c") for v in ("1000000000000000", "12.123456", "5", "n/a")]
    total = daily_city_volume(spark.createDataFrame(rows, "timestamp string, volume string, province string, city string"))
    assert total.first()["total_volume"] == Decimal("1000000000000017.12346")


def test_long_time_fractions_are_cut_to_microseconds(spark):
    found = values(spark, ["2025-03-05T13:45:10.123456789Z", "2025-03-05 13:45:10.5", "2025-03-05 13:45:10Z"], event_time)
    assert found == [datetime(2025, 3, 5, 13, 45, 10, us) for us in (123456, 500000, 0)]


def test_character_references_decode_once(spark):
    texts = ["&eacute;&#8364;&#x1F600;", "&amp;#38; &amp;lt;", "a & b &nothing; &#0; &#99999999;", "plain", None]
    assert values(spark, texts, decode_entities) == ["é€😀", "&#38; &lt;", "a & b &nothing; &#0; &#99999999;", "plain", None]


def test_words_and_suffixes_are_no_rates(spark):
    assert values(spark, ["NaN", "12d", "Infinity", " 12.5 ", "1e3"], plain_double) == [None, None, None, 12.5, 1000.0]


def test_published_messages_keep_null_fields(spark):
    row = spark.range(1).select(encode_json(F.lit(None).cast("double").alias("sell"), F.lit(1).alias("buy")).alias("v")).first()
    assert bytes(row["v"]) == b'{"sell":null,"buy":1}'


@pytest.fixture
def empty_feed(spark, sf0001, tmp_path):
    for name in ("broker_messages", "kri_readings", "kri_rules"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", [
    streams.run_fx_rate_load, streams.run_fx_latest_mid_stream, streams.run_tick_stream_daily_stats,
    batch_jobs.run_indicator_alert, batch_jobs.run_indicator_digest_all,
])
def test_no_input_gives_no_rows(spark, empty_feed, job):
    assert job(spark, empty_feed).count() == 0


def test_merge_refuses_to_overwrite_its_source(spark, tmp_path):
    with pytest.raises(ValueError, match="target of its own"):
        batch_jobs.merge_midrates(spark, spark.range(0), {"path": str(tmp_path)}, {"path": str(tmp_path)})
