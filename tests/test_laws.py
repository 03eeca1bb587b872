"""Laws the jobs must keep: totals add up, approximations stay in bounds, order holds."""

import duckdb
from pyspark.sql import functions as F

from barrelcast.plans import broker, indicators, volume


def test_province_sums_add_to_total(spark, sf001):
    total = volume.run_volume_total(spark, sf001).first().total_volume
    by_province = volume.run_sum_volume_by_province(spark, sf001).agg(F.sum("sum_volume")).first()[0]
    assert total == by_province


def test_sorted_rows_come_back_in_rank_order(spark, sf001):
    ranks = [r.sort_rank for r in volume.run_volume_sorted(spark, sf001).select("sort_rank").collect()]
    assert ranks == list(range(1, len(ranks) + 1))


def test_profile_matches_row_count(spark, sf001):
    prof = volume.run_volume_profile(spark, sf001).orderBy("position").collect()
    assert [p.column_name for p in prof][:3] == ["file_name", "line_no", "file_time"]
    assert {p.row_count for p in prof} == {volume.run_volume_total(spark, sf001).first().n_rows}


def test_approx_cities_within_bound(spark, odd):
    got = {r.kri_id: r.approx_cities for r in indicators.run_distinct_cities_approx(spark, odd).collect()}
    con = duckdb.connect()
    exact = dict(con.sql(f"SELECT kri_id, COUNT(DISTINCT city) FROM '{odd}/kri_readings.parquet' GROUP BY 1").fetchall())
    for k, e in exact.items():
        assert abs(got[k] - e) <= max(1, 0.05 * e), (k, got[k], e)


def test_quantiles_are_group_values_near_exact_rank(spark, sf001):
    got = {r.kri_id: r for r in indicators.run_volume_quantiles_approx(spark, sf001).collect()}
    con = duckdb.connect()
    vals = con.sql(
        f"SELECT kri_id, list(volume ORDER BY volume) FROM (SELECT DISTINCT ON (reading_id) * FROM "
        f"'{sf001}/kri_readings.parquet') WHERE volume IS NOT NULL AND NOT isnan(volume) GROUP BY 1"
    ).fetchall()
    for kri, values in vals:
        n = len(values)
        assert got[kri].n_valid == n
        for q, v in ((0.5, got[kri].p50), (0.95, got[kri].p95)):
            exact_rank = next(i for i in range(n) if i + 1 >= q * n)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks, (kri, v)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_daily_ticks_bars_are_consistent(spark, sf001):
    bars = broker.run_tick_hourly_bars(spark, sf001)
    assert bars.where((F.col("low") > F.col("open")) | (F.col("close") > F.col("high"))).count() == 0
    filled = broker.run_tick_hourly_filled(spark, sf001)
    lo, hi, n = filled.agg(F.min("hour"), F.max("hour"), F.count("*")).first()
    assert n == int((hi - lo).total_seconds() // 3600) + 1


def test_tick_quantiles_are_day_values_near_exact_rank(spark, sf001):
    got = {r.day: r for r in broker.run_tick_daily_quantiles(spark, sf001).collect()}
    prices = {}
    for r in broker.run_tick_dedup(spark, sf001).select(F.to_date("event_time").alias("d"), "price").collect():
        prices.setdefault(r.d, []).append(float(r.price))
    assert set(got) == set(prices)
    for day, values in prices.items():
        values.sort()
        n = len(values)
        assert got[day].n_ticks == n
        for q, v in ((0.5, got[day].p50), (0.95, got[day].p95)):
            exact_rank = next(i for i in range(n) if i + 1 >= q * n)
            ranks = [i for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (day, q, v)


def test_alert_rerun_does_not_duplicate(spark, sf0001):
    import tempfile

    from barrelcast.plans.batch_jobs import indicator_alert
    from barrelcast.sources.tables import table_path

    outbox = {"path": tempfile.mkdtemp(prefix="outbox-") + "/o"}
    refs = ({"path": table_path(sf0001, "kri_readings")}, {"path": table_path(sf0001, "kri_rules")})
    first = indicator_alert(spark, *refs, outbox, alert_date="2025-12-31").count()
    again = indicator_alert(spark, *refs, outbox, alert_date="2025-12-31").count()
    other = indicator_alert(spark, *refs, outbox, alert_date="2026-01-01").count()
    assert first == again == other and spark.read.parquet(outbox["path"]).count() == 2 * first
