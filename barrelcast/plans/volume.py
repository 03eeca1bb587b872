"""Volume report jobs over the landed volume CSV rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelcast.operators import volume as V
from barrelcast.sources.tables import read_table

ROWS = "volume_rows"


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ROWS)


def run_max_volume_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.max_volume_by_city(_rows(spark, tables_dir))


def run_volume_cast_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.volume_cast_modes(_rows(spark, tables_dir))


def run_sum_volume_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.sum_volume_by_province(_rows(spark, tables_dir))


def run_volume_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.volume_total(_rows(spark, tables_dir))


def run_volume_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.table_profile(_rows(spark, tables_dir))


def run_volume_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return V.volume_sorted(_rows(spark, tables_dir), partitions)


def run_volume_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.volume_preview(_rows(spark, tables_dir), 20)


def run_daily_city_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.daily_city_volume(_rows(spark, tables_dir))


def run_city_peak_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.city_peak_day(V.daily_city_volume(_rows(spark, tables_dir)))


def run_province_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.province_share(_rows(spark, tables_dir))


def run_volume_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.rejected_rows(_rows(spark, tables_dir))


def run_late_volume_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.late_files(_rows(spark, tables_dir))


def run_resent_volume_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.resent_files(_rows(spark, tables_dir))


def run_city_province_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.city_province_conflicts(_rows(spark, tables_dir))
