"""Jobs over the broker feed: monitoring, ticks, FX quotes and mid-rate reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelcast.operators import broker as B
from barrelcast.operators import fx as FX
from barrelcast.operators import midrates as MR
from barrelcast.operators import ticks as TK
from barrelcast.sources.tables import read_table

MESSAGES = "broker_messages"
MIDRATES = "midrates"


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def run_topic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.topic_profile(_messages(spark, tables_dir))


def run_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.offset_gaps(_messages(spark, tables_dir))


def run_tick_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.distinct_ticks(_messages(spark, tables_dir))


def run_tick_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.tick_rejects(_messages(spark, tables_dir))


def run_tick_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.daily_stats(TK.distinct_ticks(_messages(spark, tables_dir)))


def run_tick_hourly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.hourly_bars(TK.distinct_ticks(_messages(spark, tables_dir)))


def run_tick_hourly_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.hourly_filled(TK.distinct_ticks(_messages(spark, tables_dir)))


def run_tick_daily_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.daily_quantiles(TK.distinct_ticks(_messages(spark, tables_dir)))


def run_tick_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.late_arrivals(_messages(spark, tables_dir))


def run_tick_legacy_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.legacy_parse(_messages(spark, tables_dir))


def run_tick_time_render(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.time_render(_messages(spark, tables_dir))


def run_tick_price_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TK.price_round(_messages(spark, tables_dir))


def run_tick_price_local_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    ticks = TK.distinct_ticks(_messages(spark, tables_dir))
    return TK.daily_price_in_local_currency(ticks, read_table(spark, tables_dir, MIDRATES))


def run_fx_message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.message_decode(_messages(spark, tables_dir))


def run_fx_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.snapshot_quotes(_messages(spark, tables_dir))


def run_fx_latest_mid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.latest_mid(FX.complete_quotes(_messages(spark, tables_dir)))


def run_fx_daily_mid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.daily_close_mid(FX.complete_quotes(_messages(spark, tables_dir)))


def run_fx_mid_per_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.mid_per_unit(FX.snapshot_quotes(_messages(spark, tables_dir)))


def run_fx_spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FX.spread_stats(FX.snapshot_quotes(_messages(spark, tables_dir)))


def run_midrate_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MR.duplicate_keys(read_table(spark, tables_dir, MIDRATES))


def run_midrate_missing_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    loadable = FX.loadable_rows(_messages(spark, tables_dir))
    return MR.missing_loads(loadable, read_table(spark, tables_dir, MIDRATES))


def run_midrate_value_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    loadable = FX.loadable_rows(_messages(spark, tables_dir))
    return MR.value_mismatches(loadable, read_table(spark, tables_dir, MIDRATES))


def run_fx_page_topic_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    from barrelcast.operators.pages import fx_quotes_from_pages

    snapshots = FX.snapshot_quotes(_messages(spark, tables_dir))
    quotes = fx_quotes_from_pages(read_table(spark, tables_dir, "fx_pages"))
    return FX.page_topic_reconcile(snapshots, quotes)
