"""Reports across feeds: the money value of reported volumes, and the daily health of every feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelcast.functions.text import strip_ws
from barrelcast.operators import fx as FX
from barrelcast.operators import indicators as I
from barrelcast.operators import pages as P
from barrelcast.operators import policy as PO
from barrelcast.operators import ticks as TK
from barrelcast.operators import volume as V


def _in_force(column: str) -> Column:
    """The latest of a column at each day's end; for tables that are already reduced to days."""
    return F.max(column).over(Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow))


def _counted_volumes(rows: DataFrame) -> DataFrame:
    """Volume rows with a readable day, without the files that repeat an earlier one."""
    resent = V.resent_files(rows).select("file_name")
    return V.with_day_and_exact(rows.join(resent, "file_name", "left_anti")).where(F.col("day").isNotNull())


def _closing_prices(messages: DataFrame) -> DataFrame:
    """The last tick of each day with any, as ``price``."""
    return TK.valid_ticks(messages).groupBy(F.to_date("event_time").alias("day")).agg(
        F.max(F.struct("event_time", "price")).alias("price")
    )


def _closing_rates(midrates: DataFrame, currency: str) -> DataFrame:
    """The currency's last usable mid rate of each day with any, as ``rate``."""
    usable = (strip_ws(F.col("curr")) == currency) & F.col("midrate").isNotNull() & ~F.isnan("midrate")
    return midrates.where(usable & F.col("timestamp").isNotNull()).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.max(F.struct("timestamp", "midrate")).alias("rate")
    )


def crude_value_daily(rows: DataFrame, messages: DataFrame, midrates: DataFrame, currency: str = "USD") -> DataFrame:
    """Per day and province, the exact volume and its value at the price and rate in force at the day's end.

    Files that repeat an earlier file count once. Prices and rates are first reduced to the last
    of each day; a running maximum over days then finds the one in force, so the only window
    without a partition is sized by the calendar.
    """
    totals = _counted_volumes(rows).groupBy("day", "province").agg(V.exact_total())
    by_day = (
        totals.groupBy("day").agg(F.collect_list(F.struct("province", "total_volume")).alias("provinces"))
        .unionByName(_closing_prices(messages), allowMissingColumns=True)
        .unionByName(_closing_rates(midrates, currency), allowMissingColumns=True)
        .withColumns({"price": _in_force("price"), "rate": _in_force("rate")})
    )
    in_force = by_day.select(
        "day", F.inline("provinces"), F.col("price.price").alias("price_usd"), F.col("rate.midrate").alias("usd_mid")
    )
    value = F.col("total_volume").cast("double") * F.col("price_usd").cast("double")
    return in_force.select(
        "day", "province", "total_volume", "price_usd", "usd_mid",
        value.alias("value_usd"), (value * F.col("usd_mid")).alias("value_local"),
    )


def market_daily_table(rows: DataFrame, messages: DataFrame, midrates: DataFrame, policy_pages: DataFrame,
                       readings: DataFrame, rules: DataFrame, currency: str = "USD") -> DataFrame:
    """One row for each day with a volume row, a tick or a breaching reading, with every feed's value side by side.

    Price, dollar rate and policy rate are those in force at the day's end, however old. Each feed is reduced to its
    days before they meet, so what is joined and ordered is sized by the calendar.
    """
    days_with = F.lit(True).alias("listed")
    volumes = _counted_volumes(rows).groupBy("day").agg(V.exact_total(), days_with)
    breaches = I.breach_history(readings, rules).groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count_distinct("kri_id").alias("n_breaching"), days_with
    )
    decisions = PO.rate_series(P.policy_records(policy_pages)).select(
        F.col("decision_date").alias("day"), F.struct("decision_date", F.col("rate").alias("policy_rate")).alias("decision")
    )
    feeds = volumes
    for other in (breaches, _closing_prices(messages).withColumn("listed", F.lit(True)), _closing_rates(midrates, currency), decisions):
        feeds = feeds.unionByName(other, allowMissingColumns=True)
    columns = ("total_volume", "n_breaching", "price", "rate", "decision", "listed")
    days = feeds.groupBy("day").agg(*(F.max(column).alias(column) for column in columns))
    in_force = days.withColumns({column: _in_force(column) for column in ("price", "rate", "decision")})
    return in_force.where("listed").select(
        "day", "total_volume", F.col("price.price").alias("close_price"), F.col("rate.midrate").alias("usd_mid"),
        "decision.policy_rate", F.coalesce("n_breaching", F.lit(0)).alias("n_breaching"),
    )


def site_volumes(rows: DataFrame, recent: int = 9) -> DataFrame:
    """Each site's newest daily volume against the mean of its ``recent`` daily volumes before, and whether it has halved.

    Sites are cities whatever their letter case and white space. Only days with a volume count, and files that
    repeat an earlier one don't. ``alert`` is judged on exact sums, and false without earlier days.
    """
    site = F.lower(F.regexp_replace(strip_ws(F.col("city")), r"[\s\p{Z}]+", " "))
    daily = _counted_volumes(rows).withColumn("site", site).where("site != ''").groupBy("site", "day").agg(V.exact_total())
    newest = Window.partitionBy("site").orderBy(F.col("day").desc())
    ranked = daily.where("total_volume is not null").withColumn("k", F.row_number().over(newest)).where(F.col("k") <= recent + 1)
    latest, before = (F.when(condition, F.col("total_volume")) for condition in (F.col("k") == 1, F.col("k") > 1))
    sites = ranked.groupBy("site").agg(
        F.max("day").alias("latest_day"), F.max(latest).alias("latest_volume"), F.sum(before).alias("sum"), F.count(before).alias("n")
    )
    return sites.select(
        "site", "latest_day", "latest_volume", F.try_divide(F.col("sum").cast("double"), F.col("n")).alias("usual_volume"),
        F.coalesce(F.col("latest_volume") * (2 * F.col("n")).cast("int") <= F.col("sum"), F.lit(False)).alias("alert"),
    )


def _daily_arrivals(feed: str, records: DataFrame, arrival: str, unusable: Column) -> DataFrame:
    """Records received and unusable per arrival day of one feed."""
    return records.where(F.col(arrival).isNotNull()).groupBy(F.to_date(arrival).alias("day")).agg(
        F.count(F.lit(1)).alias("n_received"),
        F.count_if(F.coalesce(unusable, F.lit(False))).alias("n_unusable"),
        F.max(arrival).alias("last_arrival"),
    ).withColumn("feed", F.lit(feed))


def feed_daily_health(volume_rows: DataFrame, messages: DataFrame, fx_pages: DataFrame, policy_pages: DataFrame,
                      readings: DataFrame) -> DataFrame:
    """Records received and unusable per feed and day, from a feed's first arrival to the latest of any feed.

    Days without arrivals have zero counts, so that a stalled feed shows. Each feed is reduced to
    its days first; the days in between are filled in from each day to the feed's next one.
    """
    feeds = [
        _daily_arrivals("volume", volume_rows, "file_time", V.reject_reason().isNotNull()),
        _daily_arrivals("ticks", TK.decoded_ticks(messages), "broker_time", F.col("reason").isNotNull()),
        _daily_arrivals("fx_quotes", FX.decoded_quotes(messages), "broker_time", ~F.col("complete")),
        _daily_arrivals("policy_rates", PO.decoded_policy_messages(messages), "broker_time", ~F.col("complete")),
        _daily_arrivals("fx_pages", P.checked_fx_pages(fx_pages), "fetched_at", F.col("reason").isNotNull()),
        _daily_arrivals("policy_pages", P.checked_policy_pages(policy_pages), "fetched_at", F.col("n_records") == 0),
        _daily_arrivals("readings", readings, "loaded_at", ~I.is_complete()),
    ]
    days = feeds[0]
    for other in feeds[1:]:
        days = days.unionByName(other)
    latest = F.max("day").over(Window.partitionBy(F.lit(1)))
    following = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    spans = days.withColumn("until", F.coalesce(F.date_sub(following, 1), latest))
    filled = spans.withColumn("each_day", F.explode(F.sequence("day", "until")))
    arrived = F.col("each_day") == F.col("day")
    return filled.select(
        "feed", F.col("each_day").alias("day"),
        F.when(arrived, F.col("n_received")).otherwise(0).alias("n_received"),
        F.when(arrived, F.col("n_unusable")).otherwise(0).alias("n_unusable"),
        F.when(arrived, F.col("last_arrival")).alias("last_arrival"),
    )
