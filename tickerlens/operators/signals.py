"""Whether news tone is worth trading on: an event study, a long-short backtest,
relevance-weighted scores and the moves that follow each topic.

All of them reduce articles to one row per stock and day before any window, so
no window holds more than a stock's calendar or one row per day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import compact_day
from tickerlens.functions.stats import pearson
from tickerlens.operators.corpus import expected_label, mentioned_symbols
from tickerlens.operators.correlation import pair_with_next_return, pooled_daily_sentiment
from tickerlens.operators.ingest import article_columns, feed_items, latest_by
from tickerlens.operators.staged import daily_returns
from tickerlens.session import new_work_dir
from tickerlens.sources import tables
from tickerlens.sources.payloads import with_scored_news_feed

BULLISH, BEARISH = 0.15, -0.15


def news_event_study(fact: DataFrame, prices: DataFrame, reach: int = 5) -> DataFrame:
    """Per sentiment class of a news day's average score and trading day around it
    (``-reach`` to ``reach``): how many events have a return there, their mean return
    above the market's mean of that day, and the sum of the means so far.

    Every trading day looks up the events at each offset with ``lag``, so one sort
    per stock serves all offsets and nothing is joined by range."""
    events = pooled_daily_sentiment(fact).where(F.col("avg_sentiment").isNotNull()).select(
        "Stock", "Day", expected_label("avg_sentiment").alias("event"))
    returns = daily_returns(prices).select("Stock", "Day", "ret")
    market = returns.groupBy("Day").agg(F.avg("ret").alias("market"))
    w = Window.partitionBy("Stock").orderBy("Day")
    offsets = F.array(*[F.struct(F.lit(k).alias("day_offset"),
                                 F.lag("event", k).over(w).alias("sentiment_class"))
                        for k in range(-reach, reach + 1)])
    seen = (returns.join(market, "Day").join(events, ["Stock", "Day"], "left")
            .select((F.col("ret") - F.col("market")).alias("abnormal"), offsets.alias("o"))
            .where(F.col("abnormal").isNotNull())
            .select("abnormal", F.inline("o"))
            .where(F.col("sentiment_class").isNotNull()))
    means = seen.groupBy("sentiment_class", "day_offset").agg(
        F.count(F.lit(1)).alias("n_events"), F.avg("abnormal").alias("mean_abnormal"))
    so_far = Window.partitionBy("sentiment_class").orderBy("day_offset")
    return means.withColumn("cumulative", F.sum("mean_abnormal").over(so_far))


def news_event_study_job(spark: SparkSession, root: str) -> DataFrame:
    return news_event_study(tables.fact_history(spark, root), tables.price_rows(spark, root))


_RETURNS_SQL = """
v AS (
  SELECT Stock, "Day", max_by("Value", (source_file, "Value")) AS "Value"
  FROM price_rows WHERE "Value" > 0 AND NOT isnan("Value") GROUP BY Stock, "Day"),
r AS (
  SELECT Stock, "Day", lag("Day") OVER w AS prev_day, row_number() OVER w AS n,
         CAST("Value" AS DOUBLE) / CAST(lag("Value") OVER w AS DOUBLE) - 1 AS ret
  FROM v WINDOW w AS (PARTITION BY Stock ORDER BY "Day"))
"""

_SCORES_SQL = """
scores AS (
  SELECT Stock, "Day", sum(CAST(Sentiment AS DOUBLE)) / sum(Record_Count) AS score
  FROM fact_history GROUP BY Stock, "Day" HAVING sum(Record_Count) > 0)
"""

NEWS_EVENT_STUDY_SQL = "WITH " + _RETURNS_SQL + ", " + _SCORES_SQL + """,
e AS (
  SELECT s.Stock, r.n, CASE WHEN score <= -0.35 THEN 'Bearish'
                            WHEN score <= -0.15 THEN 'Somewhat-Bearish'
                            WHEN score < 0.15 THEN 'Neutral'
                            WHEN score < 0.35 THEN 'Somewhat-Bullish'
                            ELSE 'Bullish' END AS sentiment_class
  FROM scores s JOIN r ON r.Stock = s.Stock AND r."Day" = s."Day"),
a AS (SELECT Stock, n, ret - avg(ret) OVER (PARTITION BY "Day") AS abnormal FROM r),
m AS (
  SELECT e.sentiment_class, CAST(a.n - e.n AS INTEGER) AS day_offset, count(*) AS n_events,
         avg(a.abnormal) AS mean_abnormal
  FROM e JOIN a ON a.Stock = e.Stock AND a.n BETWEEN e.n - 5 AND e.n + 5
  WHERE a.abnormal IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(mean_abnormal) OVER (PARTITION BY sentiment_class ORDER BY day_offset) AS cumulative
FROM m
"""


def tone_portfolio(fact: DataFrame, prices: DataFrame) -> DataFrame:
    """Backtest per trading day: stocks whose news was bullish on their trading day
    before are held against those whose news was bearish, all weighing the same.
    ``growth`` compounds the difference without costs; an empty side counts as 0.

    The compounding runs in day order over one row per trading day."""
    scores = pooled_daily_sentiment(fact).select(
        "Stock", F.col("Day").alias("prev_day"), F.col("avg_sentiment").alias("score"))
    positions = (daily_returns(prices).where(F.col("ret").isNotNull())
                 .join(scores, ["Stock", "prev_day"])
                 .where((F.col("score") >= BULLISH) | (F.col("score") <= BEARISH)))
    long, short = (F.when(side, F.col("ret"))
                   for side in (F.col("score") >= BULLISH, F.col("score") <= BEARISH))
    days = positions.groupBy("Day").agg(
        F.count(long).alias("n_long"), F.count(short).alias("n_short"),
        F.avg(long).alias("long_return"), F.avg(short).alias("short_return"))
    gain = F.coalesce("long_return", F.lit(0.0)) - F.coalesce("short_return", F.lit(0.0))
    return days.withColumn("portfolio_return", gain).withColumn(
        "growth", F.product(F.col("portfolio_return") + 1).over(Window.orderBy("Day")))


def tone_portfolio_job(spark: SparkSession, root: str) -> DataFrame:
    return tone_portfolio(tables.fact_history(spark, root), tables.price_rows(spark, root))


TONE_PORTFOLIO_SQL = "WITH " + _RETURNS_SQL + ", " + _SCORES_SQL + """,
d AS (
  SELECT r."Day", count(*) FILTER (score >= 0.15) AS n_long,
         count(*) FILTER (score <= -0.15) AS n_short,
         avg(ret) FILTER (score >= 0.15) AS long_return,
         avg(ret) FILTER (score <= -0.15) AS short_return
  FROM r JOIN scores s ON s.Stock = r.Stock AND s."Day" = r.prev_day
  WHERE ret IS NOT NULL AND (score >= 0.15 OR score <= -0.15) GROUP BY r."Day"),
p AS (SELECT *, coalesce(long_return, 0) - coalesce(short_return, 0) AS portfolio_return FROM d)
SELECT *, product(1 + portfolio_return) OVER (ORDER BY "Day") AS growth FROM p
"""


def topic_move(corpus: DataFrame, symbols: DataFrame, prices: DataFrame) -> DataFrame:
    """Per archive topic: the mean absolute next-day return of the stocks it was
    mentioned with, over the news days that carry it and over those stocks' other
    news days, and the ratio of the two.

    The other days are each stock's total less its topic days. Sums are decimal, so
    the difference is exact and no topic is paired with every news day."""
    days = corpus.withColumn("Day", compact_day("time_published")).where(F.col("Day").isNotNull())
    mentions = mentioned_symbols(days, symbols, "Day", "topics")
    news_days = mentions.select("Stock", "Day", F.lit(1).alias("x")).distinct()
    moves = pair_with_next_return(news_days, prices).select(
        "Stock", "Day", F.abs("y").cast("decimal(38,18)").alias("move"))
    topics = mentions.select("Stock", "Day", F.explode("topics").alias("tag")).select(
        "Stock", "Day", F.lower(F.trim("tag")).alias("topic")).where(
        F.col("topic").isNotNull()).distinct()
    totals = moves.groupBy("Stock").agg(F.count(F.lit(1)).alias("all_days"),
                                        F.sum("move").alias("all_moves"))
    per_stock = topics.join(moves, ["Stock", "Day"]).groupBy("topic", "Stock").agg(
        F.count(F.lit(1)).alias("days"), F.sum("move").alias("moves"))
    sums = per_stock.join(totals, "Stock").groupBy("topic").agg(
        F.count(F.lit(1)).alias("n_stocks"), F.sum("days").alias("topic_days"),
        F.sum(F.col("all_days") - F.col("days")).alias("other_days"),
        F.sum("moves").cast("double").alias("moves"),
        F.sum(F.col("all_moves") - F.col("moves")).cast("double").alias("other_moves"))
    return (sums.withColumn("topic_move", F.try_divide("moves", "topic_days"))
            .withColumn("other_move", F.try_divide("other_moves", "other_days"))
            .select("topic", "n_stocks", "topic_days", "other_days", "topic_move", "other_move",
                    F.try_divide("topic_move", "other_move").alias("ratio")))


def topic_move_job(spark: SparkSession, root: str) -> DataFrame:
    return topic_move(tables.news_corpus(spark, root), tables.tickers(spark, root),
                      tables.price_rows(spark, root))


TOPIC_MOVE_SQL = "WITH " + _RETURNS_SQL + """,
c AS (
  SELECT topics, unnest(tickers) AS Stock,
         CASE WHEN regexp_matches(time_published, '^[0-9]{8}')
              THEN CAST(try_strptime(left(time_published, 8), '%Y%m%d') AS DATE) END AS "Day"
  FROM news_corpus),
m AS (SELECT * FROM c WHERE "Day" IS NOT NULL AND Stock IN (SELECT symbol FROM tickers)),
d AS (SELECT DISTINCT Stock, "Day" FROM m),
moves AS (
  SELECT d.Stock, d."Day", abs(r.ret) AS move
  FROM d ASOF JOIN r ON r.Stock = d.Stock AND r."Day" > d."Day" WHERE r.ret IS NOT NULL),
tags AS (SELECT Stock, "Day", lower(trim(unnest(topics))) AS topic FROM m),
t AS (SELECT DISTINCT topic, Stock, "Day" FROM tags JOIN moves USING (Stock, "Day")
      WHERE topic IS NOT NULL),
s AS (SELECT DISTINCT topic, Stock FROM t),
f AS (SELECT s.topic, s.Stock, move, t.topic IS NOT NULL AS tagged
      FROM s JOIN moves USING (Stock)
      LEFT JOIN t ON t.topic = s.topic AND t.Stock = s.Stock AND t."Day" = moves."Day")
SELECT topic, count(DISTINCT Stock) AS n_stocks, count(*) FILTER (tagged) AS topic_days,
       count(*) FILTER (NOT tagged) AS other_days, avg(move) FILTER (tagged) AS topic_move,
       avg(move) FILTER (NOT tagged) AS other_move,
       avg(move) FILTER (tagged) / nullif(avg(move) FILTER (NOT tagged), 0) AS ratio
FROM f GROUP BY topic
"""


def relevance_weighted_sentiment(payloads: DataFrame, prices: DataFrame) -> DataFrame:
    """Per stock and publish day, over the latest feeds of its weeks: the articles,
    their plain mean score, the stock's own scores weighted by relevance, and the
    return of the next valid trading day. An entry without two finite numbers or with
    no relevance has no weight; a day without any entry has a NULL weighted score."""
    latest = latest_by(with_scored_news_feed(payloads), "feed", "symbol", "week_start")
    items = feed_items(latest.withColumnRenamed("symbol", "Stock"), "Stock").where(
        F.col("Day").isNotNull())
    entries = F.transform(
        F.filter("item.ticker_sentiment", lambda t: t["ticker"] == F.col("Stock")),
        lambda t: F.struct(t["relevance_score"].try_cast("double").alias("weight"),
                           t["ticker_sentiment_score"].try_cast("double").alias("score")))
    # NaN compares greater than infinity, so one bound excludes both.
    usable = F.filter(entries, lambda e: (e["weight"] > 0) & (e["weight"] < float("inf"))
                      & (F.abs(e["score"]) < float("inf")))
    zero = F.lit(0.0)
    rows = items.select("Stock", *article_columns(items), usable.alias("own")).select(
        "Stock", "Day", F.coalesce(F.col("Sentiment").cast("double"), zero).alias("score"),
        F.aggregate("own", zero, lambda s, e: s + e["weight"] * e["score"]).alias("weighted"),
        F.aggregate("own", zero, lambda s, e: s + e["weight"]).alias("weight"))
    daily = rows.groupBy("Stock", "Day").agg(
        F.count(F.lit(1)).alias("n_articles"), F.avg("score").alias("x"),
        F.try_divide(F.sum("weighted"), F.sum("weight")).alias("weighted_sentiment"))
    return pair_with_next_return(daily, prices, keep_unpaired=True).select(
        "Stock", "Day", "n_articles", F.col("x").alias("avg_sentiment"), "weighted_sentiment",
        F.col("y").alias("next_return"))


def measure_correlations(days: DataFrame) -> DataFrame:
    """Per stock, over days with both measures and a next return: the correlation of
    the return with the plain mean score and with the relevance-weighted one."""
    whole = days.dropna(subset=["avg_sentiment", "weighted_sentiment", "next_return"])
    return whole.groupBy("Stock").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        pearson("next_return", "avg_sentiment").alias("r_avg"),
        pearson("next_return", "weighted_sentiment").alias("r_weighted"))


def relevance_weighted_sentiment_job(spark: SparkSession, root: str,
                                     target: str | None = None) -> DataFrame:
    """Writes the daily rows and the per-stock correlations as ``days`` and
    ``correlations`` under ``target``, by default a new folder under the shared
    folder, and returns the daily rows."""
    target = target or new_work_dir(spark, "relevance")
    days = os.path.join(target, "days")
    relevance_weighted_sentiment(tables.news_payloads(spark, root),
                                 tables.price_rows(spark, root)).write.parquet(days)
    rows = spark.read.parquet(days)
    measure_correlations(rows).write.parquet(os.path.join(target, "correlations"))
    return rows
