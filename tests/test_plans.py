"""Physical plan shape: pushdown, pruning, partial limits, no Python evaluation."""

import re
import tempfile

from barrelcast.plans import broker, indicators, volume
from barrelcast.plans.streams import read_price_month
from barrelcast.sinks.files import write_day_partitioned_json
from barrelcast.operators import ticks as TK
from barrelcast.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_indicator_filter_is_pushed(spark, sf0001):
    text = plan(indicators.run_latest_for_watched_indicator(spark, sf0001))
    assert "EqualTo(kri_id,KRI-OPS-00001)" in text


def test_top_n_is_limited_before_shuffle(spark, sf0001):
    df = indicators.run_latest_per_indicator(spark, sf0001)
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text and "Partial" in text


def test_month_slice_prunes_partitions(spark, sf0001):
    store = tempfile.mkdtemp(prefix="store-") + "/s"
    write_day_partitioned_json(TK.stored_tick_rows(read_table(spark, sf0001, "broker_messages")), store)
    df = read_price_month(spark, store, 2025, 2)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in text and "(month#" in text
    assert df.count() > 0


def test_projection_reaches_scan(spark, sf0001):
    text = plan(volume.run_volume_total(spark, sf0001))
    assert "ReadSchema: struct<volume:string>" in text


def test_hot_indicator_is_split_by_day(spark, sf0001):
    for job in (indicators.run_rolling_day_mean, indicators.run_breach_streaks):
        text = plan(job(spark, sf0001))
        assert re.search(r"hashpartitioning\(kri_id#\d+L?, (__)?day#", text), job.__name__
        assert "SinglePartition" not in text, job.__name__


def test_latest_reading_combines_map_side(spark, sf0001):
    text = indicators.run_breaches(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
    assert "partial_max" in text


def test_offset_gaps_window_is_bucketed(spark, sf0001):
    text = plan(broker.run_offset_gaps(spark, sf0001))
    assert "hashpartitioning(topic" in text and "__b" in text
