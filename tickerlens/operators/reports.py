"""Dashboard reports over the warehouse fact table.

The fact table repeats a day's price on every article row and adds one
placeholder row (Sentiment 0, Record_Count 0) for a priced day without news.
The measures follow from that shape:

* close      = SUM(Value) / COUNT(Value), weighted by rows;
* sentiment  = SUM(Sentiment) / SUM(Record_Count), NULL when no article
               counts, so placeholders add nothing;
* extremes   = plain MAX / MIN of Sentiment, placeholders included.

Every report first reduces the fact rows to one row of partial sums per stock
and day. That aggregation runs map-side before the shuffle, so a stock that
holds a large share of the rows costs no more than any other stock, and the
coarser reports roll the small daily table up instead of rescanning facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.functions.dates import month_start, week_monday
from tickerlens.session import new_work_dir
from tickerlens.sources import tables

DAY_KEYS = ["Stock", "Stock_Name", "Day"]


def daily_partials(fact: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One row per group of the fact table with the sums every measure needs."""
    keys = keys or DAY_KEYS
    return fact.groupBy(*keys).agg(
        F.sum("Value").alias("sum_value"),
        F.count("Value").alias("n_value"),
        F.sum("Sentiment").alias("sum_sentiment"),
        F.sum("Record_Count").alias("n_articles"),
        F.max("Sentiment").alias("max_sentiment"),
        F.min("Sentiment").alias("min_sentiment"),
    )


def close_measure(sum_value: str = "sum_value", n_value: str = "n_value"):
    return F.try_divide(F.col(sum_value), F.col(n_value))


def sentiment_measure(sum_sentiment: str = "sum_sentiment", n_articles: str = "n_articles"):
    return F.try_divide(F.col(sum_sentiment), F.col(n_articles))


def daily_trend(fact: DataFrame) -> DataFrame:
    """Chart 1: per stock and day, the close beside the average sentiment and
    the number of articles."""
    return daily_partials(fact).select(
        "Stock", "Stock_Name", "Day",
        close_measure().alias("daily_close"),
        sentiment_measure().alias("avg_sentiment"),
        F.col("n_articles").cast("bigint").alias("n_articles"),
    )


def daily_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_trend(tables.fact_history(spark, root))


DAILY_TREND_SQL = """
SELECT Stock, Stock_Name, "Day",
       sum("Value") / count("Value") AS daily_close,
       sum(Sentiment) / nullif(sum(Record_Count), 0) AS avg_sentiment,
       CAST(sum(Record_Count) AS BIGINT) AS n_articles
FROM fact_history
GROUP BY Stock, Stock_Name, "Day"
"""


def daily_extremes(fact: DataFrame) -> DataFrame:
    """Chart 2: per stock and day, the highest and lowest score. A day with
    only a placeholder reports 0 and 0."""
    return fact.groupBy(*DAY_KEYS).agg(
        F.max("Sentiment").alias("max_sentiment"),
        F.min("Sentiment").alias("min_sentiment"),
    )


def daily_extremes_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_extremes(tables.fact_history(spark, root))


DAILY_EXTREMES_SQL = """
SELECT Stock, Stock_Name, "Day", max(Sentiment) AS max_sentiment, min(Sentiment) AS min_sentiment
FROM fact_history
GROUP BY Stock, Stock_Name, "Day"
"""


def ticker_summary(fact: DataFrame) -> DataFrame:
    """Per stock and name over the whole table: the four dashboard measures,
    row-weighted, plus article and day counts."""
    daily = daily_partials(fact)
    return daily.groupBy("Stock", "Stock_Name").agg(
        F.sum("sum_value").alias("sum_value"),
        F.sum("n_value").alias("n_value"),
        F.sum("sum_sentiment").alias("sum_sentiment"),
        F.sum("n_articles").alias("n_articles"),
        F.max("max_sentiment").alias("max_sentiment"),
        F.min("min_sentiment").alias("min_sentiment"),
        F.count(F.lit(1)).alias("n_days"),
    ).select(
        "Stock", "Stock_Name",
        close_measure().alias("close_measure"),
        sentiment_measure().alias("avg_sentiment"),
        "max_sentiment", "min_sentiment",
        F.col("n_articles").cast("bigint").alias("n_articles"),
        "n_days",
    )


def ticker_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return ticker_summary(tables.fact_history(spark, root))


TICKER_SUMMARY_SQL = """
SELECT Stock, Stock_Name,
       sum("Value") / count("Value") AS close_measure,
       sum(Sentiment) / nullif(sum(Record_Count), 0) AS avg_sentiment,
       max(Sentiment) AS max_sentiment, min(Sentiment) AS min_sentiment,
       CAST(sum(Record_Count) AS BIGINT) AS n_articles,
       count(DISTINCT "Day") AS n_days
FROM fact_history
GROUP BY Stock, Stock_Name
"""


def weekly_trend(fact: DataFrame) -> DataFrame:
    """Chart 1 at week grain (weeks start on Monday): the mean of the daily
    closes, the article-weighted sentiment, articles and priced days."""
    daily = daily_partials(fact).withColumn("daily_close", close_measure())
    return daily.groupBy("Stock", "Stock_Name", week_monday("Day").alias("week")).agg(
        F.avg("daily_close").alias("weekly_close"),
        F.try_divide(F.sum("sum_sentiment"), F.sum("n_articles")).alias("avg_sentiment"),
        F.sum("n_articles").cast("bigint").alias("n_articles"),
        F.count(F.lit(1)).alias("n_days"),
    )


def weekly_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_trend(tables.fact_history(spark, root))


WEEKLY_TREND_SQL = """
WITH daily AS (
  SELECT Stock, Stock_Name, "Day", sum("Value") / count("Value") AS daily_close,
         sum(Sentiment) AS s, sum(Record_Count) AS n
  FROM fact_history GROUP BY Stock, Stock_Name, "Day"
)
SELECT Stock, Stock_Name, CAST(date_trunc('week', "Day") AS DATE) AS week,
       avg(daily_close) AS weekly_close,
       sum(s) / nullif(sum(n), 0) AS avg_sentiment,
       CAST(sum(n) AS BIGINT) AS n_articles,
       count(*) AS n_days
FROM daily
GROUP BY Stock, Stock_Name, week
"""


def _ranked_articles(fact: DataFrame, k: int, descending: bool) -> DataFrame:
    """The k best or worst scored article rows, placeholders excluded, with a
    deterministic tie-break. ``orderBy().limit()`` plans as a distributed
    top-k: each partition keeps its own k rows before one small merge."""
    score = F.desc("Sentiment") if descending else F.asc("Sentiment")
    order = [score] + [F.asc_nulls_last(c) for c in
                       ("Stock", "Time", "URL", "Day", "Stock_Name", "Value", "Title")]
    top = fact.where(F.col("Record_Count") > 0).orderBy(*order).limit(k)
    # At most k rows reach this window, so a single partition is fine here.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_positive_articles(fact: DataFrame, k: int = 10) -> DataFrame:
    """Chart 3: the k highest-scoring articles; repeated rows can each rank."""
    return _ranked_articles(fact, k, descending=True)


def top_negative_articles(fact: DataFrame, k: int = 10) -> DataFrame:
    """Chart 3: the k lowest-scoring articles."""
    return _ranked_articles(fact, k, descending=False)


def top_positive_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return top_positive_articles(tables.fact_history(spark, root))


def top_negative_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return top_negative_articles(tables.fact_history(spark, root))


TOP_POSITIVE_ARTICLES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY Sentiment DESC, Stock, "Time" NULLS LAST,
        URL NULLS LAST, "Day", Stock_Name, "Value", Title NULLS LAST) AS INTEGER) AS rank
FROM fact_history WHERE Record_Count > 0
ORDER BY rank LIMIT 10
"""

TOP_NEGATIVE_ARTICLES_SQL = """
SELECT *, CAST(row_number() OVER (ORDER BY Sentiment ASC, Stock, "Time" NULLS LAST,
        URL NULLS LAST, "Day", Stock_Name, "Value", Title NULLS LAST) AS INTEGER) AS rank
FROM fact_history WHERE Record_Count > 0
ORDER BY rank LIMIT 10
"""


def stock_history(fact: DataFrame, stock: str = "NVLT") -> DataFrame:
    """The selected-stock control: every fact row of one stock, unchanged.
    The equality filter reaches the Parquet scan as a pushed filter."""
    return fact.where(F.col("Stock") == F.lit(stock))


def stock_history_job(spark: SparkSession, root: str, stock: str = "NVLT") -> DataFrame:
    return stock_history(tables.fact_history(spark, root), stock)


STOCK_HISTORY_SQL = "SELECT * FROM fact_history WHERE Stock = 'NVLT'"


def sector_sentiment(fact: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per sector and day: articles, article-weighted sentiment and stocks.
    Stocks without a known sector fall in 'unknown'."""
    daily = fact.groupBy("Stock", "Day").agg(
        F.sum("Sentiment").alias("sum_sentiment"),
        F.sum("Record_Count").alias("n_articles"),
    )
    sectors = symbols.select(F.col("symbol").alias("Stock"), "sector")
    joined = daily.join(sectors, "Stock", "left").withColumn(
        "sector", F.coalesce(F.col("sector"), F.lit("unknown")))
    return joined.groupBy("sector", "Day").agg(
        F.sum("n_articles").cast("bigint").alias("n_articles"),
        F.try_divide(F.sum("sum_sentiment"), F.sum("n_articles")).alias("avg_sentiment"),
        F.count(F.lit(1)).alias("n_stocks"),
    )


def sector_sentiment_job(spark: SparkSession, root: str) -> DataFrame:
    return sector_sentiment(tables.fact_history(spark, root), tables.tickers(spark, root))


SECTOR_SENTIMENT_SQL = """
SELECT coalesce(t.sector, 'unknown') AS sector, f."Day",
       CAST(sum(f.Record_Count) AS BIGINT) AS n_articles,
       sum(f.Sentiment) / nullif(sum(f.Record_Count), 0) AS avg_sentiment,
       count(DISTINCT f.Stock) AS n_stocks
FROM fact_history f LEFT JOIN tickers t ON f.Stock = t.symbol
GROUP BY 1, 2
"""


def weekly_sector_trend(fact: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per sector and Monday-starting week: the sector's articles and their
    article-weighted sentiment, beside the mean of its stocks' weekly closes
    (each the mean of the stock's daily closes that week) and the number of
    stocks priced. Stocks without a known sector fall in 'unknown'.

    The fact rows shrink to one row per stock and day (map-side), then per
    stock and week, before the sector lookup joins a table of at most one row
    per stock and week.
    """
    daily = daily_partials(fact, ["Stock", "Day"]).withColumn("daily_close", close_measure())
    weekly = daily.groupBy("Stock", week_monday("Day").alias("week")).agg(
        F.avg("daily_close").alias("weekly_close"),
        F.sum("sum_sentiment").alias("sum_sentiment"),
        F.sum("n_articles").alias("n_articles"),
    )
    sectors = symbols.select(F.col("symbol").alias("Stock"), "sector")
    joined = weekly.join(sectors, "Stock", "left").withColumn(
        "sector", F.coalesce(F.col("sector"), F.lit("unknown")))
    return joined.groupBy("sector", "week").agg(
        F.sum("n_articles").cast("bigint").alias("n_articles"),
        F.try_divide(F.sum("sum_sentiment"), F.sum("n_articles")).alias("avg_sentiment"),
        F.avg("weekly_close").alias("mean_weekly_close"),
        F.count(F.lit(1)).alias("n_stocks"),
    )


def weekly_sector_trend_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_sector_trend(tables.fact_history(spark, root), tables.tickers(spark, root))


WEEKLY_SECTOR_TREND_SQL = """
WITH daily AS (
  SELECT Stock, "Day", sum("Value") / count("Value") AS daily_close,
         sum(Sentiment) AS s, sum(Record_Count) AS n
  FROM fact_history GROUP BY Stock, "Day"
), weekly AS (
  SELECT Stock, CAST(date_trunc('week', "Day") AS DATE) AS week,
         avg(daily_close) AS weekly_close, sum(s) AS s, sum(n) AS n
  FROM daily GROUP BY 1, 2
)
SELECT coalesce(t.sector, 'unknown') AS sector, w.week,
       CAST(sum(w.n) AS BIGINT) AS n_articles,
       sum(w.s) / nullif(sum(w.n), 0) AS avg_sentiment,
       avg(w.weekly_close) AS mean_weekly_close,
       count(*) AS n_stocks
FROM weekly w LEFT JOIN tickers t ON w.Stock = t.symbol
GROUP BY 1, 2
"""


def weekly_sector_rotation(fact: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per Monday week and sector: the sector's articles and article-weighted
    sentiment, the same sentiment in the calendar week before (NULL when the
    sector had no articles then), the change, and the sector's rank among
    that week's sectors by change (1 = the largest rise; equal changes share a
    rank; NULL where the change is unknown).

    Built on the weekly sector table, one row per sector and week: the week
    before is an equi-join on the week shifted by seven days (so a gap week
    is never mistaken for the previous one), and the ranking window holds one
    week's sectors.
    """
    weekly = weekly_sector_trend(fact, symbols).select(
        "sector", "week", "n_articles", "avg_sentiment")
    before = weekly.select("sector", F.date_add("week", 7).alias("week"),
                           F.col("avg_sentiment").alias("prev_avg_sentiment"))
    joined = weekly.join(before, ["sector", "week"], "left").withColumn(
        "change", F.col("avg_sentiment") - F.col("prev_avg_sentiment"))
    by_rise = Window.partitionBy("week").orderBy(F.desc_nulls_last("change"))
    return joined.withColumn(
        "rise_rank", F.when(F.col("change").isNotNull(), F.rank().over(by_rise)))


def weekly_sector_rotation_job(spark: SparkSession, root: str) -> DataFrame:
    return weekly_sector_rotation(tables.fact_history(spark, root), tables.tickers(spark, root))


WEEKLY_SECTOR_ROTATION_SQL = """
WITH daily AS (
  SELECT Stock, "Day", sum(Sentiment) AS s, sum(Record_Count) AS n
  FROM fact_history GROUP BY Stock, "Day"
), weekly AS (
  SELECT Stock, CAST(date_trunc('week', "Day") AS DATE) AS week, sum(s) AS s, sum(n) AS n
  FROM daily GROUP BY 1, 2
), ws AS (
  SELECT coalesce(t.sector, 'unknown') AS sector, w.week,
         CAST(sum(w.n) AS BIGINT) AS n_articles,
         sum(w.s) / nullif(sum(w.n), 0) AS avg_sentiment
  FROM weekly w LEFT JOIN tickers t ON w.Stock = t.symbol
  GROUP BY 1, 2
), j AS (
  SELECT a.sector, a.week, a.n_articles, a.avg_sentiment,
         b.avg_sentiment AS prev_avg_sentiment,
         a.avg_sentiment - b.avg_sentiment AS change
  FROM ws a LEFT JOIN ws b
    ON a.sector = b.sector AND b.week = CAST(a.week - INTERVAL 7 DAY AS DATE)
)
SELECT *, CASE WHEN change IS NOT NULL
               THEN rank() OVER (PARTITION BY week ORDER BY change DESC NULLS LAST) END AS rise_rank
FROM j
"""


def top_caps_per_sector(symbols: DataFrame, k: int = 5) -> DataFrame:
    """The k largest symbols by market cap in each sector. The rank filter
    lets Spark cut every partition to k rows per sector before the shuffle."""
    w = Window.partitionBy("sector").orderBy(F.desc("market_cap_usd"), F.asc("symbol"))
    return (symbols.where(F.col("sector").isNotNull() & F.col("market_cap_usd").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("sector", "rank", "symbol", "company", "market_cap_usd"))


def top_caps_per_sector_job(spark: SparkSession, root: str) -> DataFrame:
    return top_caps_per_sector(tables.tickers(spark, root))


TOP_CAPS_PER_SECTOR_SQL = """
SELECT sector, rank, symbol, company, market_cap_usd FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY sector ORDER BY market_cap_usd DESC, symbol)
                 AS INTEGER) AS rank
  FROM tickers WHERE sector IS NOT NULL AND market_cap_usd IS NOT NULL)
WHERE rank <= 5
"""


LEVELS = {"all": [], "sector": ["sector"], "stock": ["sector", "Stock"]}


def dashboard_levels(fact: DataFrame, symbols: DataFrame) -> DataFrame:
    """The dashboard's measures for every selection: overall, per sector and per stock,
    each by month and over the whole table (null ``month``).

    The warehouse is read once and shrinks to one row per stock and day, of sums that all
    levels share; each level's measures are computed from them, never from other means.
    Stocks without a known sector fall in 'unknown'.
    """
    daily = fact.groupBy("Stock", "Day").agg(
        F.sum(F.col("Value").cast("double")).alias("values"), F.count("Value").alias("n_values"),
        F.sum(F.col("Sentiment").cast("double")).alias("sentiments"),
        F.sum("Record_Count").alias("articles"),
        F.max("Sentiment").alias("most"), F.min("Sentiment").alias("least"))
    sectors = symbols.select(F.col("symbol").alias("Stock"), "sector")
    rows = daily.join(sectors, "Stock", "left").select(
        "*", month_start("Day").alias("month")).withColumn("sector", F.coalesce("sector", F.lit("unknown")))
    groups = [[F.col(name) for name in names + month]
              for names in LEVELS.values() for month in ([], ["month"])]
    level = (F.when(F.grouping("sector") == 1, "all").when(F.grouping("Stock") == 1, "sector")
             .otherwise("stock"))
    return rows.groupingSets(groups, "sector", "Stock", "month").agg(
        level.alias("level"),
        F.try_divide(F.sum("values"), F.sum("n_values")).alias("close_measure"),
        F.try_divide(F.sum("sentiments"), F.sum("articles")).alias("avg_sentiment"),
        F.max("most").alias("max_sentiment"), F.min("least").alias("min_sentiment"),
        F.sum("articles").cast("bigint").alias("n_articles"),
        F.count_distinct("Day").alias("n_days")).where("n_days > 0").select(
        "level", "sector", "Stock", "month", "close_measure", "avg_sentiment", "max_sentiment",
        "min_sentiment", "n_articles", "n_days")


def dashboard_levels_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the table that the dashboard reads to the new folder ``target``, by default
    one under the shared folder, and returns it."""
    target = target or new_work_dir(spark, "dashboard")
    dashboard_levels(tables.fact_history(spark, root), tables.tickers(spark, root)).write.parquet(target)
    return spark.read.parquet(target)


DASHBOARD_LEVELS_SQL = """
WITH f AS (
  SELECT f.*, coalesce(t.sector, 'unknown') AS sector,
         CAST(date_trunc('month', "Day") AS DATE) AS month
  FROM fact_history f LEFT JOIN tickers t ON f.Stock = t.symbol)
SELECT CASE WHEN grouping(sector) = 1 THEN 'all' WHEN grouping(Stock) = 1 THEN 'sector'
            ELSE 'stock' END AS level,
       sector, Stock, month, sum("Value") / count("Value") AS close_measure,
       sum(Sentiment) / nullif(sum(Record_Count), 0) AS avg_sentiment,
       max(Sentiment) AS max_sentiment, min(Sentiment) AS min_sentiment,
       CAST(sum(Record_Count) AS BIGINT) AS n_articles, count(DISTINCT "Day") AS n_days
FROM f
GROUP BY GROUPING SETS ((), (month), (sector), (sector, month), (sector, Stock), (sector, Stock, month))
HAVING count(*) > 0
"""
