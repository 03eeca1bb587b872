"""Crude-oil volume reports over the rows of daily volume CSV files.

Input rows carry the four CSV fields as text (``timestamp``, ``volume``,
``province``, ``city``), plus ``file_name``, ``line_no`` and ``file_time`` when
they come from the landed-file table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.functions import numbers as N
from barrelcast.functions import times as TM
from barrelcast.operators.ranking import global_rank


def with_volume_casts(rows: DataFrame, volume_col: str = "volume") -> DataFrame:
    v = F.col(volume_col)
    return rows.withColumns(
        {
            "truncated": N.volume_truncated(v),
            "whole_only": N.volume_whole_only(v),
            "exact": N.volume_exact(v),
        }
    )


def volume_cast_modes(rows: DataFrame) -> DataFrame:
    """Each volume text three ways: truncated int, int-or-null, exact decimal."""
    return with_volume_casts(rows).select(
        "file_name", "line_no", F.col("volume").alias("volume_text"), "truncated", "whole_only", "exact"
    )


def max_volume_by_city(rows: DataFrame) -> DataFrame:
    """Largest truncated volume per distinct city text (null city is one group)."""
    return rows.groupBy("city").agg(F.max(N.volume_truncated(F.col("volume"))).alias("max_volume"))


def sum_volume_by_province(rows: DataFrame) -> DataFrame:
    return rows.groupBy("province").agg(
        F.sum(N.volume_truncated(F.col("volume"))).cast("bigint").alias("sum_volume")
    )


def volume_total(rows: DataFrame) -> DataFrame:
    v = N.volume_truncated(F.col("volume"))
    return rows.agg(
        F.sum(v).cast("bigint").alias("total_volume"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count(v).alias("n_counted"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, type, with the table's row and column counts.

    The schema is metadata; the only data pass is the row count.
    """
    columns = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"))
        for i, f in enumerate(df.schema.fields)
    ]
    counted = df.agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.explode(F.array(*columns)).alias("c"), "row_count").select(
        F.col("c.position").cast("int").alias("position"),
        "c.column_name",
        "c.data_type",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.lit(len(df.schema.fields)).cast("int").alias("column_count"),
    )




def _sort_order() -> list:
    """Integer volume ascending (nulls first), then file and line: a total order."""
    return [F.col("volume").asc_nulls_first(), F.col("file_name").asc(), F.col("line_no").asc()]

_ROW_COLUMNS = ["file_name", "line_no", "timestamp", "volume", "province", "city"]


def _with_int_volume(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_name", "line_no", "timestamp", N.volume_truncated(F.col("volume")).alias("volume"), "province", "city"
    )


def volume_sorted(rows: DataFrame, num_partitions: int) -> DataFrame:
    """Every row in ascending integer volume (nulls first), then file and line, with its rank."""
    ranked = global_rank(_with_int_volume(rows), _sort_order(), num_partitions)
    return ranked.select("sort_rank", *_ROW_COLUMNS)


def volume_preview(rows: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the sorted order: a top-k, not a full sort."""
    top = _with_int_volume(rows).orderBy(*_sort_order()).limit(n)
    w = Window.orderBy(*_sort_order())
    return top.withColumn("sort_rank", F.row_number().over(w).cast("bigint")).select("sort_rank", *_ROW_COLUMNS)


def with_day_and_exact(rows: DataFrame) -> DataFrame:
    return rows.withColumns({
        "day": TM.report_day(F.col("timestamp")), "exact": N.volume_for_totals(F.col("volume")),
        "beyond": N.is_plain_decimal(F.col("volume")) & N.volume_for_totals(F.col("volume")).isNull(),
    })


def exact_total() -> Column:
    """Exact sum of a group of ``with_day_and_exact`` rows; null if it, or one of its volumes, is too large to hold."""
    total = F.try_sum("exact").try_cast("decimal(30,5)")
    return F.when(~F.bool_or("beyond"), total).alias("total_volume")


def daily_city_volume(rows: DataFrame) -> DataFrame:
    """Exact daily volume per (day, city); rows without a readable day are left out."""
    return (
        with_day_and_exact(rows)
        .where(F.col("day").isNotNull())
        .groupBy("day", "city")
        .agg(F.count(F.lit(1)).alias("n_rows"), exact_total())
    )


def city_peak_day(daily: DataFrame) -> DataFrame:
    """Per city, the day with the largest daily total (ties: earliest day).

    ``daily`` has one row per (day, city), so it is bounded by cities times days.
    """
    valid = daily.where(F.col("total_volume").isNotNull())
    w = Window.partitionBy("city").orderBy(F.col("total_volume").desc(), F.col("day").asc())
    counted = Window.partitionBy("city")
    return (
        valid.withColumn("__r", F.row_number().over(w))
        .withColumn("n_days", F.count(F.lit(1)).over(counted))
        .where(F.col("__r") == 1)
        .select("city", F.col("day").alias("peak_day"), F.col("total_volume").alias("peak_total"),
                F.col("n_days").cast("bigint"))
    )


def province_share(rows: DataFrame) -> DataFrame:
    """Exact volume per province and its share of the table's total.

    The share's denominator is summed over the per-province rows (one per province),
    never over the raw table a second time.
    """
    totals = with_day_and_exact(rows).groupBy("province").agg(exact_total())
    grand = F.sum("total_volume").over(Window.partitionBy(F.lit(1)))
    share = F.when(grand != 0, F.col("total_volume").cast("double") / grand.cast("double"))
    return totals.select("province", "total_volume", share.alias("share"))


def reject_reason() -> Column:
    """The first check that a row fails: time, then volume, then site; null for a valid row."""
    return (
        F.when(TM.report_timestamp(F.col("timestamp")).isNull(), F.lit("bad_timestamp"))
        .when(~N.is_plain_decimal(F.col("volume")), F.lit("bad_volume"))
        .when(F.col("province").isNull() | F.col("city").isNull(), F.lit("missing_site"))
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Rows failing validation, with the first reason."""
    return rows.select(
        "file_name", "line_no", reject_reason().alias("reason"),
        F.col("timestamp").alias("timestamp_text"), F.col("volume").alias("volume_text"),
    ).where(F.col("reason").isNotNull())


def late_files(rows: DataFrame) -> DataFrame:
    """Per report day, rows whose file landed on or after the second midnight after the day."""
    dated = rows.withColumn("day", TM.report_day(F.col("timestamp"))).where(F.col("day").isNotNull())
    late = F.col("file_time") >= F.date_add(F.col("day"), 2).cast("timestamp")
    return (
        dated.groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(late, F.lit(1))).alias("late_rows"),
            F.count_distinct(F.when(late, F.col("file_name"))).alias("n_late_files"),
            F.max(F.when(late, F.col("file_time"))).alias("last_arrival"),
        )
        .where(F.col("late_rows") > 0)
    )


def resent_files(rows: DataFrame) -> DataFrame:
    """Files whose full content repeats an earlier file, with the original they repeat.

    Each file gets an order-independent content fingerprint (line count and two
    exact sums of per-line hashes). Files sharing a fingerprint are candidates; the
    original is the earliest (then smallest name). Every candidate is then checked
    line by line against its original only, so no pairs are formed within a group
    and a hash collision cannot produce a false match.
    """
    fields = ["line_no", "timestamp", "volume", "province", "city"]
    nulls = [F.col(c).isNull() for c in fields]
    h1 = F.xxhash64(*[F.col(c) for c in fields], *nulls).cast("decimal(38,0)")
    h2 = F.hash(*[F.col(c) for c in fields], *nulls).cast("decimal(38,0)")
    files = rows.groupBy("file_name").agg(
        F.max("file_time").alias("file_time"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(h1).alias("h1"),
        F.sum(h2).alias("h2"),
    )
    fp = ["n_lines", "h1", "h2"]
    w = Window.partitionBy(*fp)
    first = F.min(F.struct("file_time", "file_name")).over(w)
    candidates = (
        files.withColumn("__orig", first)
        .where(F.col("__orig.file_name") != F.col("file_name"))
        .select("file_name", "file_time", "n_lines",
                F.col("__orig.file_name").alias("original_file"),
                F.col("__orig.file_time").alias("original_time"))
    )
    copy_lines = rows.select("file_name", *fields).join(candidates.select("file_name", "original_file"), "file_name")
    originals = candidates.select("original_file").distinct()
    orig_lines = rows.select(
        F.col("file_name").alias("original_file"), *[F.col(c).alias(f"o_{c}") for c in fields]
    ).join(originals, "original_file", "left_semi")
    cond = [copy_lines["original_file"] == orig_lines["original_file"]] + [
        copy_lines[c].eqNullSafe(orig_lines[f"o_{c}"]) for c in fields
    ]
    matched = copy_lines.join(orig_lines, cond, "inner").groupBy(copy_lines["file_name"]).agg(
        F.count(F.lit(1)).alias("n_matched")
    )
    return (
        candidates.join(matched, "file_name")
        .where(F.col("n_matched") == F.col("n_lines"))
        .select(
            "file_name", "original_file", F.col("n_lines").cast("bigint"),
            TM.whole_seconds_between(F.col("file_time"), F.col("original_time")).alias("delay_seconds"),
        )
    )


def city_province_conflicts(rows: DataFrame) -> DataFrame:
    """Sites (exact city text) reported under more than one province.

    The set collected per city is bounded by the number of provinces.
    """
    named = rows.where(F.col("city").isNotNull() & F.col("province").isNotNull())
    return (
        named.groupBy("city")
        .agg(
            F.count_distinct("province").alias("n_provinces"),
            F.array_join(F.array_sort(F.collect_set("province")), " | ").alias("provinces"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .where(F.col("n_provinces") > 1)
    )
