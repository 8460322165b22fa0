"""Backfill a full year week by week within the market-data API's quotas,
resuming where a stopped backfill left off.

``complete_warehouse`` loads what has landed and the warehouse still lacks, day by
day, so a partly loaded week gets only its missing days and a second run adds
nothing. ``backfill_year`` does so for one year and returns what it loaded and
what is still to be fetched:

* ``fetch_prices``: a symbol without a usable full-history response that
  reaches the year's last full week;
* ``fetch_news``: a symbol and week (Monday starts) without a landed
  response holding a feed, from any run;
* ``load``: a symbol and week of which this run loaded at least one day.

Fetches are numbered in request order (prices, then news week by week) and
given a quota slot: ``per_minute`` requests per minute and ``per_day`` per
day. The numbering is distributed: requests are hashed into buckets, each
(group, bucket) is ranked on its own, and bucket offsets come from one small
table of counts whose size is fixed by the number of weeks and buckets.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import batch_key, compact_midnight, week_monday
from tickerlens.functions.stats import valid_price
from tickerlens.operators.fact import build_fact
from tickerlens.operators.ingest import explode_series, feed_articles, latest_by, named
from tickerlens.session import stored
from tickerlens.sources import tables, warehouse
from tickerlens.sources.payloads import with_news_feed, with_price_series

PER_MINUTE = 5
PER_DAY = 500


def year_weeks(year: int) -> list[dt.date]:
    """Mondays of the year's weeks: from the first Monday on or after
    January 1 up to the last Monday of the year."""
    day = dt.date(year, 1, 1)
    day += dt.timedelta(days=(7 - day.weekday()) % 7)
    weeks = []
    while day.year == year:
        weeks.append(day)
        day += dt.timedelta(days=7)
    return weeks


def _numbered(requests: DataFrame, spark: SparkSession, buckets: int) -> DataFrame:
    """Give every request a dense sequence number ordered by (group, bucket,
    symbol) without funnelling all requests through one task."""
    keyed = requests.withColumn("bucket", F.pmod(F.xxhash64("symbol"), F.lit(buckets)))
    counts = sorted((r.group, r.bucket, r["count"])
                    for r in keyed.groupBy("group", "bucket").count().collect())
    starts = list(itertools.accumulate([c for _, _, c in counts], initial=0))[:-1]
    offsets = spark.createDataFrame(
        [(g, b, s) for (g, b, _), s in zip(counts, starts)],
        "group int, bucket bigint, offset bigint")
    w = Window.partitionBy("group", "bucket").orderBy("symbol")
    return (keyed.join(F.broadcast(offsets), ["group", "bucket"])
            .withColumn("seq", F.col("offset") + F.row_number().over(w) - 1)
            .drop("bucket", "offset"))


def decoded_series(price_payloads: DataFrame) -> DataFrame:
    """Each symbol's latest daily series, stored without its response body."""
    return stored(latest_by(with_price_series(price_payloads), "series", "symbol")
                  .select("symbol", "series"), "price-series")


def decoded_feeds(news_payloads: DataFrame) -> DataFrame:
    """The latest feed of each symbol and week, stored without its response body."""
    return stored(latest_by(with_news_feed(news_payloads), "feed", "symbol", "week_start")
                  .select("symbol", "week_start", "feed"), "news-feeds")


def load_missing_days(series: DataFrame, feeds: DataFrame, symbols: DataFrame, fact: DataFrame,
                      target: str, partitions: tuple[str, ...] | None = None) -> DataFrame:
    """Append to the warehouse at ``target`` the fact rows of every priced day that a
    feed covers (five days from its week's start, articles or not) and of which
    ``fact`` has no row for the stock. Returns the rows appended."""
    window = F.sequence("week_start", F.date_add("week_start", 4))
    covered = feeds.select(F.col("symbol").alias("Stock"), F.explode(window).alias("Day")).distinct()
    missing = covered.join(fact.select("Stock", "Day").distinct(), ["Stock", "Day"], "left_anti")
    prices = explode_series(series.withColumnRenamed("symbol", "Stock"), "Stock").where(
        valid_price("Value")).join(missing, ["Stock", "Day"], "left_semi")
    rows = stored(build_fact(named(prices, symbols), feed_articles(feeds, symbols)), "fact-rows")
    warehouse.append_fact(rows, target, partitions=partitions)
    return rows


def complete_warehouse(spark: SparkSession, price_payloads: DataFrame, news_payloads: DataFrame,
                       symbols: DataFrame, target: str,
                       partitions: tuple[str, ...] | None = None) -> DataFrame:
    """Finish an interrupted backfill: load every covered day that the warehouse at
    ``target`` lacks. Run again at once, it returns no rows."""
    return load_missing_days(decoded_series(price_payloads), decoded_feeds(news_payloads),
                             symbols, warehouse.read_fact(spark, target), target, partitions)


def complete_warehouse_job(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Completes the warehouse at ``target`` from the responses under ``root``."""
    return complete_warehouse(spark, tables.price_payloads(spark, root),
                              tables.news_payloads(spark, root), tables.tickers(spark, root), target)


def backfill_year(spark: SparkSession, symbols: DataFrame, price_payloads: DataFrame,
                  news_payloads: DataFrame, target: str, year: int,
                  per_minute: int = PER_MINUTE, per_day: int = PER_DAY, buckets: int = 64,
                  partitions: tuple[str, ...] | None = None) -> DataFrame:
    """Load the year's landed weeks into the warehouse at ``target`` and return one
    row per symbol and week loaded, and one per request still to be made. Only news
    filed under the year's weeks and warehouse rows of their days are read."""
    weeks = year_weeks(year)
    first, last = weeks[0], weeks[-1] + dt.timedelta(days=4)
    last_full = max(w for w in weeks if (w + dt.timedelta(days=4)).year == year)
    names = symbols.select("symbol")
    series = decoded_series(price_payloads)
    feeds = decoded_feeds(news_payloads.where(F.col("week_start").isin(weeks)))
    days = warehouse.read_fact(spark, target).where(F.col("Day").between(first, last))
    loaded = load_missing_days(series, feeds, symbols, days, target, partitions)

    priced = (explode_series(series, "symbol").where(F.col("Day") >= F.lit(last_full))
              .select("symbol").distinct())
    fetch_prices = names.join(priced, "symbol", "left_anti").select(
        F.lit("fetch_prices").alias("action"), "symbol",
        F.lit(None).cast("date").alias("week_start"), F.lit(0).alias("group"))

    group = (F.datediff("week_start", F.lit(first)) / 7).cast("int") + 1
    fetch_news = (names.select("symbol", F.explode(F.array(*[F.lit(w) for w in weeks]))
                               .alias("week_start"))
                  .join(feeds, ["symbol", "week_start"], "left_anti")
                  .select(F.lit("fetch_news").alias("action"), "symbol", "week_start",
                          group.alias("group")))
    requests = stored(fetch_prices.unionByName(fetch_news), "requests")
    fetches = _numbered(requests, spark, buckets).select(
        "action", "symbol", "week_start", "seq",
        F.floor(F.col("seq") / per_day).cast("int").alias("quota_day"),
        F.floor((F.col("seq") % per_day) / per_minute).cast("int").alias("quota_minute"))
    loads = loaded.select(F.lit("load").alias("action"), F.col("Stock").alias("symbol"),
                          week_monday("Day").alias("week_start")).distinct()
    return fetches.unionByName(loads, allowMissingColumns=True).select(
        "action", "symbol", "week_start",
        F.when(F.col("week_start").isNotNull(), batch_key("symbol", "week_start"))
        .alias("batch_key"),
        compact_midnight("week_start").alias("time_from"),
        compact_midnight(F.date_add("week_start", 5)).alias("time_to"),
        "seq", "quota_day", "quota_minute")


def backfill_year_job(spark: SparkSession, root: str, target: str, year: int = 2024,
                      partitions: tuple[str, ...] | None = None) -> DataFrame:
    """Backfills the warehouse at ``target`` from the responses under ``root``."""
    return backfill_year(spark, tables.tickers(spark, root), tables.price_payloads(spark, root),
                         tables.news_payloads(spark, root), target, year, partitions=partitions)
