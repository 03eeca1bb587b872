"""Which message texts count as one JSON object. All payloads are made up."""

import pytest
from pyspark.sql import functions as F

from barrelcast.functions import messages as M
from barrelcast.session import pin_settings

CASES = [
    ('{"price": "1", "price": "2.50"}', "plain", "2.50"),
    ('  {"price": 65.12345678901234567} ', "plain", "65.12345678901234567"),
    (r'"{\"price\": \"3\"}"', "double", "3"),
    (r'"{\"price\": \"3\"} x"', "invalid", None),
    ('{"price": "1"},"end"] junk', "invalid", None),
    ('{"price": "1"} {"price": "2"}', "invalid", None),
    ('{"price": "1"', "invalid", None),
    ('["price"]', "invalid", None),
    ('"price"', "invalid", None),
    ("", "invalid", None),
    (None, "invalid", None),
]


@pytest.mark.parametrize("text, encoding, price", CASES)
def test_one_object_per_message(spark, text, encoding, price):
    pin_settings(spark)
    frame = M.evaluate_once(spark.createDataFrame([(text,)], "text string"), ["text"], {"parsed": M.unwrap(F.col("text"))})
    row = frame.select("parsed.encoding", M.json_fields(F.col("parsed.found"), ["price"])["price"].alias("price"), "parsed.content").first()
    assert (row.encoding, row.price) == (encoding, price)
    assert (row.content is None) == (encoding == "invalid")


def test_messages_are_parsed_once(spark):
    """Each text once, and once more for what a quoted text holds."""
    from barrelcast.operators.ticks import tick_rejects

    feed = spark.createDataFrame([], "topic string, partition int, offset long, timestamp timestamp, value binary")
    plan = tick_rejects(feed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.lower().count("parsejson") <= 3
