"""Readers: Kafka options, CSV folders with a byte-order mark and header, table streams."""

import os
import tempfile
from barrelcast.sources.broker import kafka_options, table_stream


def test_kafka_options_read_from_earliest_and_tolerate_lost_offsets():
    opts = kafka_options("broker-1:9092", "feed.crude.ticks")
    assert opts == {
        "kafka.bootstrap.servers": "broker-1:9092",
        "subscribe": "feed.crude.ticks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
    }


def test_table_stream_is_streaming(spark, sf0001):
    df = table_stream(spark, sf0001)
    assert df.isStreaming and "value" in df.columns and "offset" in df.columns


# Made-up volume files for the test: other column orders, letter case, a byte-order mark, text in quotes, a missing column.
FILES = {
    "2025-03-01.csv": 'timestamp,Volume,Province,City\n2025-03-01,1.5,Jawa Timur," Tuban, ""A"" "\n2025-03-01,1.5,Jawa Timur," Tuban, ""A"" "\n',
    "2025-03-02.csv": '\ufeffCITY, Note ,Volume ,PROVINCE,TimeStamp\n"Two\nlines",-,2,,2025-03-02\n',
    "2025-03-03.csv": "timestamp,Volume,City\n2025-03-03,3,Tuban\n2025-03-04,4,Tuban\n",
    "2025-03-04.csv": "city,province,volume,timestamp\n",
}
GOOD = [
    ("2025-03-01", "1.5", "Jawa Timur", ' Tuban, "A" '),
    ("2025-03-01", "1.5", "Jawa Timur", ' Tuban, "A" '),
    ("2025-03-02", "2", None, "Two\nlines"),
]


def write_files(folder, names):
    folder.mkdir(exist_ok=True)
    for name in names:
        (folder / name).write_text(FILES[name], encoding="utf-8")
