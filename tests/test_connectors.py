"""What the jobs ask of Spark's Kafka and JDBC sources, recorded by stand-ins for sessions and tables."""

from unittest.mock import MagicMock

from barrelcast.sinks.messages import publish, publish_stream
from barrelcast.sinks.relational import append_relational, overwrite_relational, read_relational

# Made-up connection settings for the test.
TABLE = {"url": "jdbc:postgresql://db/feed", "dbtable": "midrates", "user": "loader", "password": "made-up"}
BROKER = {"kafka.bootstrap.servers": "broker-1:9092"}


def steps(root):
    """Calls on a stand-in as (method, positional and named arguments)."""
    return [(name.rsplit(".", 1)[-1], args, named) for name, args, named in root.mock_calls]


def test_relational_read_passes_all_settings():
    spark = MagicMock()
    read_relational(spark, TABLE)
    assert steps(spark.read) == [("format", ("jdbc",), {}), ("options", (), TABLE), ("load", (), {})]


def test_relational_append_keeps_rows_and_bounds_connections():
    rows = MagicMock()
    append_relational(rows, TABLE, batch_size=500, max_connections=4)
    assert steps(rows) == [
        ("coalesce", (4,), {}), ("format", ("jdbc",), {}), ("options", (), TABLE),
        ("option", ("batchsize", 500), {}), ("mode", ("append",), {}), ("save", (), {}),
    ]


def test_relational_overwrite_keeps_the_table_definition():
    rows = MagicMock()
    overwrite_relational(rows, TABLE)
    assert ("option", ("truncate", True), {}) in steps(rows) and ("mode", ("overwrite",), {}) in steps(rows)


def test_messages_go_to_the_topic():
    rows = MagicMock()
    publish(rows, "feed.fx.quotes", BROKER)
    assert steps(rows) == [
        ("select", ("key", "value"), {}), ("format", ("kafka",), {}), ("options", (), BROKER),
        ("option", ("topic", "feed.fx.quotes"), {}), ("save", (), {}),
    ]


def test_streamed_messages_go_to_the_topic_and_resume():
    rows = MagicMock()
    publish_stream(rows, "feed.fx.quotes", "/checkpoints/fx", {"availableNow": True}, BROKER)
    assert steps(rows) == [
        ("select", ("key", "value"), {}), ("option", ("checkpointLocation", "/checkpoints/fx"), {}),
        ("trigger", (), {"availableNow": True}), ("format", ("kafka",), {}), ("options", (), BROKER),
        ("option", ("topic", "feed.fx.quotes"), {}), ("start", (), {}),
    ]
