"""Building warehouse fact rows from staged prices and articles.

A price row pairs with every article of the same day, symbol and name; a
price row without articles yields one placeholder; only positive, non-NaN
prices survive; articles without such a price vanish.

Plan shape. An outer join on (Day, Stock, Stock_Name) would put every
article of a hot symbol-day into one task, and adaptive execution cannot
split the non-preserved side of an outer join. Both joins here are therefore
written as an inner join (whose skewed side adaptive execution splits) plus
anti joins against the *distinct* keys of the other side. Taking distinct
keys is a map-side combinable aggregation, so a hot key shrinks to one row
per task before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.stats import valid_price
from tickerlens.schemas import FACT_COLUMNS
from tickerlens.sources import tables

FACT_KEYS = ["Day", "Stock", "Stock_Name"]
ARTICLE_PART = ["Time", "URL", "Title", "Sentiment", "Record_Count"]


def _null_articles() -> list:
    return [F.lit(None).cast("string").alias("Time"),
            F.lit(None).cast("string").alias("URL"),
            F.lit(None).cast("string").alias("Title")]


def filled_articles(articles: DataFrame, *by: str) -> DataFrame:
    """Article columns as the fact table stores them: a NULL or NaN score and a
    NULL count become 0, the values an outer join followed by a zero fill
    would leave."""
    s = F.col("Sentiment")
    return articles.select(
        *by, *FACT_KEYS, "Time", "URL", "Title",
        F.when(s.isNull() | F.isnan(s), F.lit(0.0).cast("float")).otherwise(s).alias("Sentiment"),
        F.coalesce(F.col("Record_Count"), F.lit(0)).alias("Record_Count"),
    )


def build_fact(prices: DataFrame, articles: DataFrame, *by: str) -> DataFrame:
    """Fact rows: one per article on a day with a positive price, one
    placeholder (NULL Time, URL, Title; Sentiment 0; Record_Count 0) per such
    price without articles. Repeated input rows stay repeated. With ``by``,
    columns of both inputs such as a run's id, each of their values has its own
    fact rows and the columns come first."""
    keys = [*by, *FACT_KEYS]
    priced = prices.where(valid_price("Value")).select(*keys, "Value")
    arts = filled_articles(articles, *by)
    matched = priced.join(arts, keys, "inner")
    article_keys = arts.select(*keys).distinct()
    placeholders = priced.join(article_keys, keys, "left_anti").select(
        *keys, "Value", *_null_articles(),
        F.lit(0.0).cast("float").alias("Sentiment"),
        F.lit(0).alias("Record_Count"),
    )
    columns = [*by, *FACT_COLUMNS]
    return matched.select(*columns).unionByName(placeholders.select(*columns))


def build_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return build_fact(tables.price_rows(spark, root), tables.article_rows(spark, root))


BUILD_FACT_SQL = """
WITH p AS (SELECT "Day", Stock, Stock_Name, "Value" FROM price_rows
           WHERE "Value" > 0 AND NOT isnan("Value")),
a AS (SELECT "Day", Stock, Stock_Name, "Time", URL, Title,
             CASE WHEN Sentiment IS NULL OR isnan(Sentiment) THEN CAST(0 AS FLOAT)
                  ELSE Sentiment END AS Sentiment,
             coalesce(Record_Count, 0) AS Record_Count
      FROM article_rows)
SELECT p."Day", p.Stock, p.Stock_Name, p."Value", a."Time", a.URL, a.Title,
       coalesce(a.Sentiment, CAST(0 AS FLOAT)) AS Sentiment,
       coalesce(a.Record_Count, 0) AS Record_Count
FROM p LEFT JOIN a ON p."Day" = a."Day" AND p.Stock = a.Stock AND p.Stock_Name = a.Stock_Name
"""


def join_prices_articles(prices: DataFrame, articles: DataFrame) -> DataFrame:
    """Full outer join of prices and articles on day, symbol and name, with
    nothing filled or filtered: matched pairs, unmatched prices with NULL
    article columns, and unmatched articles with a NULL price."""
    p = prices.select(*FACT_KEYS, "Value")
    a = articles.select(*FACT_KEYS, *ARTICLE_PART)
    matched = p.join(a, FACT_KEYS, "inner")
    lone_prices = p.join(a.select(*FACT_KEYS).distinct(), FACT_KEYS, "left_anti").select(
        *FACT_KEYS, "Value", *_null_articles(),
        F.lit(None).cast("float").alias("Sentiment"),
        F.lit(None).cast("int").alias("Record_Count"))
    lone_articles = a.join(p.select(*FACT_KEYS).distinct(), FACT_KEYS, "left_anti").select(
        *FACT_KEYS, F.lit(None).cast("float").alias("Value"), *ARTICLE_PART)
    return (matched.select(*FACT_COLUMNS)
            .unionByName(lone_prices.select(*FACT_COLUMNS))
            .unionByName(lone_articles.select(*FACT_COLUMNS)))


def join_prices_articles_job(spark: SparkSession, root: str) -> DataFrame:
    return join_prices_articles(tables.price_rows(spark, root), tables.article_rows(spark, root))


JOIN_PRICES_ARTICLES_SQL = """
SELECT coalesce(p."Day", a."Day") AS "Day", coalesce(p.Stock, a.Stock) AS Stock,
       coalesce(p.Stock_Name, a.Stock_Name) AS Stock_Name, p."Value",
       a."Time", a.URL, a.Title, a.Sentiment, a.Record_Count
FROM price_rows p FULL OUTER JOIN article_rows a
  ON p."Day" = a."Day" AND p.Stock = a.Stock AND p.Stock_Name = a.Stock_Name
"""
