"""Checks and measures over the staged price and article rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import SECONDS_PER_DAY, is_weekday, iso_weekday, month_start, \
    publish_instant
from tickerlens.functions.stats import valid_price
from tickerlens.operators.fact import FACT_KEYS
from tickerlens.sources import tables

DEFAULT_FROM = "2024-01-01"
DEFAULT_TO = "2024-01-29"


def in_period(df: DataFrame, from_date: str, to_date: str, column: str = "Day") -> DataFrame:
    """Rows with ``from <= Day < to``; ``between`` would wrongly include the end.
    Literal date bounds reach the Parquet scan as pushed filters."""
    lo = F.lit(dt.date.fromisoformat(from_date))
    hi = F.lit(dt.date.fromisoformat(to_date))
    return df.where((F.col(column) >= lo) & (F.col(column) < hi))


def prices_in_period(prices: DataFrame, from_date: str = DEFAULT_FROM,
                     to_date: str = DEFAULT_TO) -> DataFrame:
    """Staged prices inside a run period, bad values and repeats included."""
    return in_period(prices, from_date, to_date).select(
        "Stock_Name", "Stock", "Day", "Value", "source_file")


def prices_in_period_job(spark: SparkSession, root: str) -> DataFrame:
    return prices_in_period(tables.price_rows(spark, root))


PRICES_IN_PERIOD_SQL = """
SELECT Stock_Name, Stock, "Day", "Value", source_file FROM price_rows
WHERE "Day" >= DATE '2024-01-01' AND "Day" < DATE '2024-01-29'
"""


def price_reject_reason(value: str = "Value"):
    v = F.col(value)
    return (F.when(v.isNull(), F.lit("null_value"))
            .when(F.isnan(v), F.lit("nan_value"))
            .when(v <= 0, F.lit("non_positive")))


def quarantine_price_rows(prices: DataFrame) -> DataFrame:
    """Staged price rows the transform would drop, each with its reason."""
    return (prices.withColumn("reason", price_reject_reason())
            .where(F.col("reason").isNotNull())
            .select("Stock_Name", "Stock", "Day", "Value", "source_file", "reason"))


QUARANTINE_PRICE_ROWS_SQL = """
SELECT Stock_Name, Stock, "Day", "Value", source_file,
       CASE WHEN "Value" IS NULL THEN 'null_value' WHEN isnan("Value") THEN 'nan_value'
            ELSE 'non_positive' END AS reason
FROM price_rows
WHERE "Value" IS NULL OR isnan("Value") OR "Value" <= 0
"""


def valid_price_keys(prices: DataFrame) -> DataFrame:
    """Distinct (Day, Stock, Stock_Name) with a positive, non-NaN price."""
    return prices.where(valid_price("Value")).select(*FACT_KEYS).distinct()


def unpriced_news(prices: DataFrame, articles: DataFrame) -> DataFrame:
    """Per stock and day, the staged articles the transform loses because the
    day has no positive price for that symbol and name."""
    lost = articles.select(*FACT_KEYS).join(valid_price_keys(prices), FACT_KEYS, "left_anti")
    return lost.groupBy("Stock", "Day").agg(F.count(F.lit(1)).alias("n_lost")).select(
        "Stock", "Day", "n_lost", iso_weekday("Day").alias("weekday"))


def unpriced_news_job(spark: SparkSession, root: str) -> DataFrame:
    return unpriced_news(tables.price_rows(spark, root), tables.article_rows(spark, root))


UNPRICED_NEWS_SQL = """
SELECT a.Stock, a."Day", count(*) AS n_lost, CAST(isodow(a."Day") AS INTEGER) AS weekday
FROM article_rows a
WHERE NOT EXISTS (SELECT 1 FROM price_rows p
                  WHERE p."Day" = a."Day" AND p.Stock = a.Stock AND p.Stock_Name = a.Stock_Name
                    AND p."Value" > 0 AND NOT isnan(p."Value"))
GROUP BY a.Stock, a."Day"
"""


def latest_valid_prices(prices: DataFrame) -> DataFrame:
    """One valid close per (Stock, Day): the row of the greatest staged file
    name, ties to the larger value. Names are pooled."""
    return (prices.where(valid_price("Value"))
            .groupBy("Stock", "Day")
            .agg(F.max(F.struct("source_file", "Value")).alias("pick"))
            .select("Stock", "Day", F.col("pick.Value").alias("Value")))


def daily_returns(prices: DataFrame) -> DataFrame:
    """Close-to-close return from the previous valid trading day of each
    symbol. The window holds one row per symbol and day, so its partitions
    are bounded by the calendar, not by the volume of staged rows."""
    w = Window.partitionBy("Stock").orderBy("Day")
    daily = latest_valid_prices(prices)
    prev_value = F.lag("Value").over(w)
    return daily.select(
        "Stock", "Day", "Value",
        F.lag("Day").over(w).alias("prev_day"),
        (F.col("Value").cast("double") / prev_value.cast("double") - 1).alias("ret"))


def daily_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_returns(tables.price_rows(spark, root))


DAILY_RETURNS_SQL = """
WITH v AS (
  SELECT Stock, "Day", max_by("Value", (source_file, "Value")) AS "Value"
  FROM price_rows WHERE "Value" > 0 AND NOT isnan("Value")
  GROUP BY Stock, "Day")
SELECT Stock, "Day", "Value",
       lag("Day") OVER w AS prev_day,
       CAST("Value" AS DOUBLE) / CAST(lag("Value") OVER w AS DOUBLE) - 1 AS ret
FROM v WINDOW w AS (PARTITION BY Stock ORDER BY "Day")
"""


def price_gaps(prices: DataFrame) -> DataFrame:
    """Weekdays without a valid price inside each symbol's priced range, with
    how many symbols whose range covers that date lack it too. The gaps are the
    days between a valid day and the symbol's next one, so the staged rows
    are read once; a day's window holds at most one row per symbol."""
    valid = prices.where(valid_price("Value")).select("Stock", "Day").distinct()
    following = F.lead("Day").over(Window.partitionBy("Stock").orderBy("Day"))
    gaps = (valid.withColumn("following", following)
            .where(F.datediff("following", "Day") > 1)
            .select("Stock", F.explode(F.sequence(F.date_add("Day", 1),
                                                  F.date_sub("following", 1))).alias("Day"))
            .where(is_weekday("Day")))
    missing = F.count(F.lit(1)).over(Window.partitionBy("Day"))
    return gaps.select("Stock", "Day", missing.alias("n_symbols_missing"))


def price_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return price_gaps(tables.price_rows(spark, root))


PRICE_GAPS_SQL = """
WITH v AS (SELECT DISTINCT Stock, "Day" FROM price_rows WHERE "Value" > 0 AND NOT isnan("Value")),
r AS (SELECT Stock, min("Day") AS lo, max("Day") AS hi FROM v GROUP BY Stock),
c AS (SELECT Stock, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS "Day" FROM r),
g AS (SELECT Stock, "Day" FROM c WHERE isodow("Day") <= 5
      AND NOT EXISTS (SELECT 1 FROM v WHERE v.Stock = c.Stock AND v."Day" = c."Day"))
SELECT Stock, "Day", count(*) OVER (PARTITION BY "Day") AS n_symbols_missing FROM g
"""


def sentiment_quantiles(articles: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per staged symbol and month, approximate 10th, 50th and 90th
    percentiles of article sentiment. The sketch merges partial results, so
    a symbol holding a large share of rows is summarised map-side."""
    s = F.col("Sentiment")
    q = F.percentile_approx("Sentiment", [0.1, 0.5, 0.9], accuracy)
    return (articles.where(s.isNotNull() & ~F.isnan(s))
            .groupBy("Stock", month_start("Day").alias("month"))
            .agg(q.alias("q"))
            .select("Stock", "month", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def sentiment_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return sentiment_quantiles(tables.article_rows(spark, root))


def article_dedup(articles: DataFrame) -> DataFrame:
    """How often each staged article URL repeats: rows, distinct symbols and
    distinct publish times, and whether rows outnumber symbols."""
    return (articles.where(F.col("URL").isNotNull())
            .groupBy("URL")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("Stock").alias("n_symbols"),
                 F.count_distinct("Time").alias("n_times"))
            .withColumn("repeated", F.col("n_rows") > F.col("n_symbols")))


def article_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    return article_dedup(tables.article_rows(spark, root))


ARTICLE_DEDUP_SQL = """
SELECT URL, count(*) AS n_rows, count(DISTINCT Stock) AS n_symbols,
       count(DISTINCT "Time") AS n_times, count(*) > count(DISTINCT Stock) AS repeated
FROM article_rows WHERE URL IS NOT NULL
GROUP BY URL
"""


CLOSE_HOUR, CLOSE_ZONE = 16, "America/New_York"


def close_second(day: Column | str, hour: int = CLOSE_HOUR, zone: str = CLOSE_ZONE) -> Column:
    """The second since the epoch at which the market closes on a day, summer time
    observed, whatever the session's time zone."""
    local = F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY + hour * 3600)
    return F.unix_seconds(F.to_utc_timestamp(local, zone))


def news_until_close(prices: DataFrame, articles: DataFrame) -> DataFrame:
    """Per stock and trading day, all news since the previous close beside the day's
    return: its articles, how many of them carry another date, and their average
    sentiment (a missing score counts as 0).

    News after a day's close belongs to the next day, so each article gets the first day
    whose close it could move and shrinks to counts per stock and such day. A trading day
    takes those of all days since the one before: an equi-join on days instead of a range
    of times. Articles match by stock alone; those without a valid time are left out.
    """
    at = F.unix_seconds(publish_instant("Time"))
    published = F.date_from_unix_date(F.floor(at / SECONDS_PER_DAY).cast("int"))
    score = F.coalesce(F.nanvl(F.col("Sentiment").cast("double"), F.lit(0.0)), F.lit(0.0))
    counts = (articles.select("Stock", F.col("Day").alias("dated"), score.alias("score"),
                              at.alias("at"), published.alias("published"))
              .where("at IS NOT NULL")
              .groupBy("Stock", "dated", F.when(F.col("at") > close_second("published"), F.date_add(
                  "published", 1)).otherwise(F.col("published")).alias("moves"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("score").alias("score")))
    days = daily_returns(prices).where("prev_day IS NOT NULL")
    since = days.select("Stock", "Day", F.explode(F.sequence(
        F.date_add("prev_day", 1), F.col("Day"))).alias("moves"))
    news = since.join(counts, ["Stock", "moves"]).groupBy("Stock", "Day").agg(
        F.sum("n").alias("n_articles"), F.sum("score").alias("score"),
        F.sum(F.when(F.col("dated").eqNullSafe(F.col("Day")), 0).otherwise(F.col("n"))).alias("n_carried"))
    return days.join(news, ["Stock", "Day"], "left").select(
        "Stock", "Day", "ret", *(F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
                                 for name in ("n_articles", "n_carried")),
        F.try_divide("score", "n_articles").alias("avg_sentiment"))


def news_until_close_job(spark: SparkSession, root: str) -> DataFrame:
    return news_until_close(tables.price_rows(spark, root), tables.article_rows(spark, root))
