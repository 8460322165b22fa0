"""Checks and clean-ups of the append-only warehouse fact table.

Appending a period twice doubles its rows, and reloading a period with
revised prices leaves two closes for one stock-day. These jobs find and undo
both without rescanning more than once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.stats import valid_price
from tickerlens.operators.ingest import price_table
from tickerlens.schemas import FACT_COLUMNS
from tickerlens.session import new_work_dir
from tickerlens.sources import tables
from tickerlens.sources.payloads import with_price_series
from tickerlens.sources.warehouse import append_fact, read_fact


def dedupe_fact(fact: DataFrame) -> DataFrame:
    """One row per distinct fact row, with how often it occurred. Grouping
    treats NULL as equal to NULL and NaN as equal to NaN."""
    return fact.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def dedupe_fact_job(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_fact(tables.fact_history(spark, root))


DEDUPE_FACT_SQL = """
SELECT "Day", Stock, Stock_Name, "Value", "Time", URL, Title, Sentiment, Record_Count,
       count(*) AS n_copies
FROM fact_history
GROUP BY ALL
"""


def fact_reload_conflicts(fact: DataFrame) -> DataFrame:
    """Stock-days whose rows carry more than one close. Counting distinct
    closes in two steps keeps the first step a map-side combinable group."""
    per_value = fact.groupBy("Stock", "Day", "Value").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy("Stock", "Day")
            .agg(F.count("Value").alias("n_values"),
                 F.min("Value").alias("min_value"),
                 F.max("Value").alias("max_value"),
                 F.sum("n").alias("n_rows"))
            .where(F.col("n_values") >= 2))


def fact_reload_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    return fact_reload_conflicts(tables.fact_history(spark, root))


FACT_RELOAD_CONFLICTS_SQL = """
SELECT Stock, "Day", count(DISTINCT "Value") AS n_values, min("Value") AS min_value,
       max("Value") AS max_value, count(*) AS n_rows
FROM fact_history
GROUP BY Stock, "Day"
HAVING count(DISTINCT "Value") >= 2
"""


def placeholder_days(fact: DataFrame) -> DataFrame:
    """Per stock, the priced days that have a placeholder row, and whether the
    same day also has real articles (which happens after reloads)."""
    return (fact.groupBy("Stock", "Day")
            .agg(F.bool_or(F.col("Record_Count") == 0).alias("has_placeholder"),
                 F.bool_or(F.col("Record_Count") > 0).alias("has_news"))
            .where("has_placeholder")
            .select("Stock", "Day", F.coalesce("has_news", F.lit(False)).alias("has_news")))


def placeholder_days_job(spark: SparkSession, root: str) -> DataFrame:
    return placeholder_days(tables.fact_history(spark, root))


PLACEHOLDER_DAYS_SQL = """
SELECT Stock, "Day", coalesce(bool_or(Record_Count > 0), false) AS has_news
FROM fact_history
GROUP BY Stock, "Day"
HAVING bool_or(Record_Count = 0)
"""


def mended_fact(fact: DataFrame, price_payloads: DataFrame, symbols: DataFrame) -> DataFrame:
    """The warehouse without the marks of doubled appends and revised reloads: one price
    and name per stock and day, each article once, and a placeholder only on days
    without articles.

    The price is that of the symbol's latest response, else the greatest valid one among
    the day's rows; a day without any vanishes. The name is the symbol table's, else the
    smallest that the stock's rows have. Articles of a day that agree in time, url, title
    and score are one. Mending again changes nothing.
    """
    latest = (price_table(with_price_series(price_payloads), symbols).where(valid_price("Value"))
              .select("Stock", "Day", F.col("Value").alias("latest")))
    days = (fact.groupBy("Stock", "Day").agg(
        F.max(F.when(valid_price("Value"), F.col("Value"))).alias("own"),
        F.max("Record_Count").alias("articles"))
        .join(latest, ["Stock", "Day"], "left")
        .withColumn("Value", F.coalesce("latest", "own")).where("Value IS NOT NULL"))
    names = (fact.groupBy("Stock").agg(F.min("Stock_Name").alias("own_name"))
             .join(symbols.select(F.col("symbol").alias("Stock"), "company"), "Stock", "left")
             .select("Stock", F.coalesce("company", "own_name").alias("Stock_Name")))
    priced = days.join(names, "Stock").select("Stock", "Day", "Stock_Name", "Value", "articles")
    articles = (fact.where("Record_Count > 0")
                .select("Stock", "Day", "Time", "URL", "Title",
                        F.nanvl("Sentiment", F.lit(0.0).cast("float")).alias("Sentiment"))
                .distinct().withColumn("Record_Count", F.lit(1)))
    empty = priced.where(~F.coalesce(F.col("articles") > 0, F.lit(False))).select(
        "*", *(F.lit(None).cast("string").alias(name) for name in ("Time", "URL", "Title")),
        F.lit(0.0).cast("float").alias("Sentiment"), F.lit(0).alias("Record_Count"))
    return (priced.join(articles, ["Stock", "Day"]).select(*FACT_COLUMNS)
            .unionByName(empty.select(*FACT_COLUMNS)))


def mend_warehouse_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Writes the mended warehouse to the new folder ``target``, by default one under the
    shared folder, to take the old one's place, and returns it."""
    target = target or os.path.join(new_work_dir(spark, "mended"), "fact_history")
    append_fact(mended_fact(tables.fact_history(spark, root), tables.price_payloads(spark, root),
                            tables.tickers(spark, root)), target)
    return read_fact(spark, target)
