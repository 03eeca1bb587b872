"""Risk-indicator jobs over the readings and rules tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelcast.operators import indicators as I
from barrelcast.sources.tables import read_table

READINGS = "kri_readings"
RULES = "kri_rules"
WATCHED_INDICATOR = "KRI-OPS-00001"


def _readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READINGS)


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RULES)


def run_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.orphans(_readings(spark, tables_dir), _rules(spark, tables_dir))


def run_breaches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.breaches(_readings(spark, tables_dir), _rules(spark, tables_dir))


def run_breach_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.breach_history(_readings(spark, tables_dir), _rules(spark, tables_dir))


def run_latest_per_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.latest_per_indicator(_readings(spark, tables_dir), 10)


def run_latest_for_watched_indicator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.latest_for_indicator(_readings(spark, tables_dir), WATCHED_INDICATOR, 10)


def run_all_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.all_digests(_readings(spark, tables_dir), _rules(spark, tables_dir), 10)


def run_reading_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.dedup_with_counts(_readings(spark, tables_dir))


def run_late_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.late_loads(_readings(spark, tables_dir))


def run_distinct_cities_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.distinct_cities_approx(_readings(spark, tables_dir))


def run_volume_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.volume_quantiles_approx(_readings(spark, tables_dir))


def run_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.daily_summary(_readings(spark, tables_dir))


def run_rolling_day_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.rolling_day_mean(_readings(spark, tables_dir))


def run_hour_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.hour_spine(_readings(spark, tables_dir))


def run_silent_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.silent_hours(_readings(spark, tables_dir))


def run_breach_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.breach_streaks(_readings(spark, tables_dir), _rules(spark, tables_dir))
