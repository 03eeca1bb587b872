"""Key risk indicators: readings, rules, breaches, recent-reading digests and summaries.

Readings may be reloaded, so a ``reading_id`` can appear on several identical rows;
every operator here counts a reading once. One indicator can hold a large share of
all rows, so per-indicator work is either map-side combined (aggregates), limited
before the shuffle (top-n), or split by time (rolling windows).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.functions import times as TM
from barrelcast.functions.text import html_escape
from barrelcast.operators.ranking import latest_n_per_key
from barrelcast.operators.spine import time_spine

HIGHER_BETTER = "Higher Better"


def newest_first() -> list[Column]:
    """Timestamp descending with nulls last, then reading_id descending: a total order."""
    return [F.col("timestamp").desc_nulls_last(), F.col("reading_id").desc()]

DAY_US = 86_400 * 1_000_000


def distinct_readings(readings: DataFrame) -> DataFrame:
    return readings.dropDuplicates(["reading_id"])


def is_complete(volume: Column | None = None, ts: Column | None = None) -> Column:
    volume = F.col("volume") if volume is None else volume
    ts = F.col("timestamp") if ts is None else ts
    return ts.isNotNull() & volume.isNotNull() & ~F.isnan(volume)


def breach(value: Column, trigger: Column, kri_type: Column) -> Column:
    """Higher-is-better breaches at or below the trigger; any other type at or above.

    A null value or trigger never breaches.
    """
    test = F.when(kri_type == F.lit(HIGHER_BETTER), value <= trigger).otherwise(value >= trigger)
    return F.coalesce(F.when(value.isNotNull() & trigger.isNotNull(), test), F.lit(False))


def latest_complete(readings: DataFrame) -> DataFrame:
    """Per indicator, the complete reading with the greatest (timestamp, reading_id).

    A ``max`` over a struct led by the ordering fields is combined map-side, so the
    hot indicator contributes one partial row per task to the shuffle.
    """
    latest = F.max(F.struct("timestamp", "reading_id", "volume"))
    return readings.where(is_complete()).groupBy("kri_id").agg(latest.alias("l")).select(
        "kri_id",
        F.col("l.reading_id").alias("latest_reading_id"),
        F.col("l.timestamp").alias("latest_timestamp"),
        F.col("l.volume").alias("latest_volume"),
    )


def breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    latest = latest_complete(readings)
    joined = rules.select("kri_id", "kri_type", "trigger").join(latest, "kri_id", "left")
    return joined.select(
        "kri_id", "kri_type", "trigger", "latest_reading_id", "latest_timestamp", "latest_volume",
        breach(F.col("latest_volume"), F.col("trigger"), F.col("kri_type")).alias("breach"),
    )


def breach_history(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Every complete reading that breaches its rule; the rules side is a small dimension."""
    complete = distinct_readings(readings.where(is_complete()))
    ruled = rules.where(F.col("trigger").isNotNull()).select("kri_id", "trigger", "kri_type")
    joined = complete.join(ruled, "kri_id")
    return joined.where(breach(F.col("volume"), F.col("trigger"), F.col("kri_type"))).select(
        "reading_id", "kri_id", "timestamp", "volume", "trigger", "kri_type"
    )


def latest_per_indicator(readings: DataFrame, n: int = 10) -> DataFrame:
    top = latest_n_per_key(readings, "kri_id", newest_first(), n, "reading_id")
    return top.select("kri_id", F.col("rank").cast("int"), "reading_id", "timestamp", "volume", "city")


def latest_for_indicator(readings: DataFrame, kri_id: str, n: int = 10) -> DataFrame:
    one = readings.where(F.col("kri_id") == kri_id)
    return latest_per_indicator(one, n).select("rank", "reading_id", "timestamp", "volume", "city")


def digest_html(rows: Column) -> Column:
    """HTML table of readings (array of structs, oldest first), numbered 1..n, escaped."""
    header = "<table><tr><th>No</th><th>Value</th><th>City</th><th>Date</th></tr>"
    numbered = F.transform(
        rows,
        lambda r, i: F.concat(
            F.lit("<tr><td>"), (i + 1).cast("string"),
            F.lit("</td><td>"), html_escape(r["volume"].cast("string")),
            F.lit("</td><td>"), html_escape(r["city"]),
            F.lit("</td><td>"), html_escape(TM.render_message_time(r["timestamp"])),
            F.lit("</td></tr>"),
        ),
    )
    return F.concat(F.lit(header), F.array_join(numbered, ""), F.lit("</table>"))


def recent_digests(readings: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    """Per ruled indicator: its n newest readings, incomplete ones then dropped, as a digest.

    Readings are ranked before they meet the rules: each task passes on at most ``n`` of an
    indicator, so a hot one stays split however large the rules table is.
    """
    top = latest_n_per_key(readings, "kri_id", newest_first(), n, "reading_id")
    kept = top.where(is_complete() & F.col("city").isNotNull())
    grouped = kept.groupBy("kri_id").agg(
        F.min(F.struct("rank", "reading_id", "timestamp", "volume")).alias("latest"),
        F.count(F.lit(1)).cast("int").alias("n_rows"),
        F.sort_array(F.collect_list(F.struct(F.col("rank").alias("r"), "timestamp", "volume", "city")), asc=False).alias("rows"),
    )
    with_rules = grouped.join(rules.select("kri_id", "kri_type", "trigger"), "kri_id")
    return with_rules.select(
        "kri_id", "kri_type", "trigger",
        F.col("latest.reading_id").alias("latest_reading_id"),
        F.col("latest.timestamp").alias("latest_timestamp"),
        F.col("latest.volume").alias("latest_volume"),
        breach(F.col("latest.volume"), F.col("trigger"), F.col("kri_type")).alias("breach"),
        "n_rows",
        digest_html(F.col("rows")).alias("digest"),
    )


def alert_digests(readings: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    """Digests of breaching indicators only: the outbox rows of the alert."""
    return recent_digests(readings, rules, n).where(F.col("breach")).select(
        "kri_id", "kri_type", "trigger", "latest_reading_id", "latest_timestamp", "latest_volume", "n_rows", "digest"
    )


def alert_mails(readings: DataFrame, rules: DataFrame, report_date: str, n: int = 10) -> DataFrame:
    """One complete HTML message per breaching indicator, dated ``report_date`` (yyyy-MM-dd)."""
    dated = TM.render_report_time(F.lit(report_date).cast("date"))
    body = F.concat(
        F.lit('<!DOCTYPE html><html lang="en"><head><meta charset="utf-8"><title>Risk indicator alert</title></head><body>'),
        F.lit("<p>Dear colleagues,</p><p>The latest reading of this indicator breaches its threshold: "),
        html_escape(F.col("kri_id")), F.lit("</p>"), F.col("digest"),
        F.lit("<p>This is the updated data on "), dated, F.lit("</p><p>Kind regards</p></body></html>"),
    )
    return alert_digests(readings, rules, n).select("kri_id", dated.alias("report_date"), "n_rows", body.alias("body"))


def all_digests(readings: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    return recent_digests(readings, rules, n).select(
        "kri_id", "latest_reading_id", "latest_timestamp", "latest_volume", "breach", "n_rows", "digest"
    )


def orphans(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Indicator ids present in only one of readings and rules."""
    rule_ids = rules.select("kri_id").distinct()
    no_rule = (
        readings.join(rule_ids, "kri_id", "left_anti")
        .groupBy("kri_id").agg(F.count_distinct("reading_id").alias("n_readings"))
        .select("kri_id", F.lit("no_rule").alias("side"), "n_readings")
    )
    reading_ids = readings.select("kri_id").distinct()
    no_readings = rule_ids.join(reading_ids, "kri_id", "left_anti").select(
        "kri_id", F.lit("no_readings").alias("side"), F.lit(0).cast("bigint").alias("n_readings")
    )
    return no_rule.unionByName(no_readings)


def dedup_with_counts(readings: DataFrame) -> DataFrame:
    return readings.groupBy("reading_id").agg(
        F.first("kri_id").alias("kri_id"),
        F.first("timestamp").alias("timestamp"),
        F.first("volume").alias("volume"),
        F.first("city").alias("city"),
        F.first("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def late_loads(readings: DataFrame, max_lag_seconds: int = 86_400) -> DataFrame:
    r = distinct_readings(readings.where(F.col("timestamp").isNotNull()))
    lag = F.unix_micros("loaded_at") - F.unix_micros("timestamp")
    late = lag > F.lit(max_lag_seconds * 1_000_000)
    return (
        r.groupBy("kri_id")
        .agg(F.count(F.lit(1)).alias("n_readings"), F.count(F.when(late, F.lit(1))).alias("n_late"),
             F.max(lag).alias("__max_us"))
        .where(F.col("n_late") > 0)
        .select("kri_id", "n_readings", "n_late",
                F.floor(F.col("__max_us") / F.lit(1_000_000)).cast("bigint").alias("max_lag_seconds"))
    )


def distinct_cities_approx(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Sketches of an indicator's site names, which hold no more than the names while these are few.

    A sketch of full size for each indicator, as ``approx_count_distinct`` keeps, would take about 13 KB at this ``rsd``.
    """
    log_registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return readings.groupBy("kri_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("city", log_registers)), F.lit(0)).cast("bigint").alias("approx_cities"),
    )


def volume_quantiles_approx(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    valid = distinct_readings(readings).where(F.col("volume").isNotNull() & ~F.isnan("volume"))
    q = F.percentile_approx("volume", [0.5, 0.95], accuracy)
    return valid.groupBy("kri_id").agg(F.count(F.lit(1)).alias("n_valid"), q.alias("q")).select(
        "kri_id", "n_valid", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def daily_summary(readings: DataFrame) -> DataFrame:
    r = distinct_readings(readings.where(F.col("timestamp").isNotNull()))
    valid = F.col("volume").isNotNull() & ~F.isnan("volume")
    v = F.when(valid, F.col("volume"))
    return r.withColumn("day", F.to_date("timestamp")).groupBy("kri_id", "day").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count(v).alias("n_valid"),
        F.min(v).alias("min_volume"),
        F.max(v).alias("max_volume"),
        F.avg(v).alias("avg_volume"),
    )


def rolling_day_mean(readings: DataFrame) -> DataFrame:
    """Mean and count of an indicator's complete readings in (t - 24h, t] for each reading.

    Such a window is the beginning of the reading's own UTC day and the end of the day before. Both are
    running sums, one from midnight onwards and one from midnight backwards, so the work is in proportion to the
    readings however many fall in a day, and nothing is subtracted. To compare the two days, readings of the
    earlier one are moved a day ahead. A hot indicator is spread over its days.
    """
    r = distinct_readings(readings.where(is_complete())).select("reading_id", "kri_id", "timestamp", "volume")
    time = F.unix_micros("timestamp")
    day = F.floor(time / F.lit(DAY_US)).cast("bigint")
    copies = F.inline(F.array(
        F.struct(day.alias("__day"), time.alias("__t"), F.lit(True).alias("__own")),
        F.struct((day + 1).alias("__day"), (time + DAY_US).alias("__t"), F.lit(False).alias("__own")),
    ))
    days = Window.partitionBy("kri_id", "__day")
    since_midnight = days.orderBy("__t").rangeBetween(Window.unboundedPreceding, 0)
    until_midnight = days.orderBy(F.desc("__t")).rangeBetween(Window.unboundedPreceding, -1)
    own, before = F.when(F.col("__own"), F.col("volume")), F.when(~F.col("__own"), F.col("volume"))
    n_window = F.count(own).over(since_midnight) + F.count(before).over(until_midnight)
    total = F.sum(own).over(since_midnight) + F.coalesce(F.sum(before).over(until_midnight), F.lit(0.0))
    return (
        r.select("*", copies).withColumns({"n_window": n_window, "__total": total}).where("__own")
        .select("reading_id", "kri_id", "timestamp", "volume", "n_window", (F.col("__total") / F.col("n_window")).alias("mean_24h"))
    )


def hour_spine(readings: DataFrame) -> DataFrame:
    """Per city, every hour in [midnight of its first reading day, midnight of its last)."""
    bounds = readings.where(F.col("timestamp").isNotNull() & F.col("city").isNotNull()).groupBy("city").agg(
        F.date_trunc("day", F.min("timestamp")).alias("lo"), F.date_trunc("day", F.max("timestamp")).alias("hi")
    )
    return time_spine(bounds, ["city"], "lo", "hi", "1 HOUR", "hour")


def silent_hours(readings: DataFrame) -> DataFrame:
    seen = (
        readings.where(F.col("timestamp").isNotNull() & F.col("city").isNotNull())
        .select("city", F.date_trunc("hour", "timestamp").alias("hour"))
        .distinct()
    )
    return hour_spine(readings).join(seen, ["city", "hour"], "left_anti")


def breach_streaks(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Maximal runs of consecutive breaching complete readings of each ruled indicator.

    Readings are ordered by (timestamp, reading_id). Runs are first found inside
    (indicator, UTC day) partitions, so a hot indicator is spread over its days. A
    run that touches neither end of its day is complete as it is; only runs touching
    a day boundary (at most two per indicator and day) are stitched across days,
    over a table bounded by indicators times days.
    """
    ruled = rules.where(F.col("trigger").isNotNull()).select("kri_id", "trigger", "kri_type")
    r = distinct_readings(readings.where(is_complete())).join(ruled, "kri_id").select(
        "kri_id", "reading_id", "timestamp",
        breach(F.col("volume"), F.col("trigger"), F.col("kri_type")).alias("b"),
        F.to_date("timestamp").alias("day"),
    ).repartition("kri_id", "day")  # a join that isn't broadcast leaves an indicator in one partition
    order = [F.col("timestamp"), F.col("reading_id")]
    w = Window.partitionBy("kri_id", "day").orderBy(*order)
    wb = Window.partitionBy("kri_id", "day", "b").orderBy(*order)
    ranked = r.withColumn("__i", F.row_number().over(w)).withColumn("__g", F.col("__i") - F.row_number().over(wb))
    ranked = ranked.withColumn("__n_day", F.count(F.lit(1)).over(Window.partitionBy("kri_id", "day")))
    runs = ranked.where(F.col("b")).groupBy("kri_id", "day", "__g").agg(
        F.min(F.struct("timestamp", "reading_id")).alias("first"),
        F.max(F.struct("timestamp", "reading_id")).alias("last"),
        F.count(F.lit(1)).alias("n_readings"),
        F.min("__i").alias("__lo"), F.max("__i").alias("__hi"), F.first("__n_day").alias("__n_day"),
    ).withColumns({"__at_start": F.col("__lo") == 1, "__at_end": F.col("__hi") == F.col("__n_day")})
    columns = [
        "kri_id",
        F.col("first.timestamp").alias("streak_start"), F.col("last.timestamp").alias("streak_end"),
        F.col("n_readings").cast("bigint").alias("n_readings"),
        F.col("first.reading_id").alias("first_reading_id"), F.col("last.reading_id").alias("last_reading_id"),
    ]
    interior = runs.where(~F.col("__at_start") & ~F.col("__at_end")).select(*columns)
    days = r.select("kri_id", "day").distinct().withColumn(
        "__prev_day", F.lag("day").over(Window.partitionBy("kri_id").orderBy("day"))
    )
    edge = runs.where(F.col("__at_start") | F.col("__at_end")).join(days, ["kri_id", "day"])
    we = Window.partitionBy("kri_id").orderBy("day", "__lo")
    linked = edge.withColumn(
        "__continues",
        F.col("__at_start")
        & F.coalesce(F.lag("__at_end").over(we), F.lit(False))
        & (F.lag("day").over(we) == F.col("__prev_day")),
    ).withColumn(
        "__streak", F.sum(F.when(F.col("__continues"), 0).otherwise(1)).over(we.rowsBetween(Window.unboundedPreceding, 0))
    )
    stitched = linked.groupBy("kri_id", "__streak").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n_readings").alias("n_readings")
    ).select(*columns)
    return interior.unionByName(stitched)
