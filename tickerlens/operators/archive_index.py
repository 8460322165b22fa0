"""An index of the article archive by stock, topic and day.

It holds, for every stock and every topic, the ids of a day's articles. Counts for any
combination come from these lists alone. New articles are added as further lists; an
article that is added again is found twice and counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import compact_day, month_start
from tickerlens.operators.corpus import mentioned_symbols
from tickerlens.session import new_work_dir
from tickerlens.sources import tables

STOCK, TOPIC = "stock", "topic"
# Ids of one list differ by less than this, which bounds a list's length.
ID_RANGE = 100_000


def topic_names(topics: str = "topics") -> Column:
    """A list of tags, trimmed and lower-cased, without null ones."""
    return F.array_distinct(F.transform(F.array_compact(topics), lambda tag: F.lower(F.trim(tag))))


def add_articles(corpus: DataFrame, symbols: DataFrame, index: str) -> None:
    """Add articles to the index at ``index``, a folder by month. Articles without a
    publish day stay out."""
    dated = corpus.withColumn("Day", compact_day("time_published")).where("Day IS NOT NULL")
    stocks = mentioned_symbols(dated, symbols, "Day").select(
        "article_id", "Day", F.lit(STOCK).alias("kind"), F.col("Stock").alias("term"))
    topics = dated.select("article_id", "Day", F.lit(TOPIC).alias("kind"),
                          F.explode(topic_names()).alias("term"))
    lists = stocks.unionByName(topics).groupBy(
        "kind", "term", "Day", F.floor(F.col("article_id") / ID_RANGE).alias("id_range")).agg(
        F.collect_set("article_id").alias("article_ids"))
    (lists.withColumn("month", month_start("Day")).hint("rebalance", "month")
     .write.mode("append").partitionBy("month").parquet(index))


def indexed_articles(spark: SparkSession, index: str, kind: str) -> DataFrame:
    """``month``, ``term`` and ``article_id`` of the index's stocks or topics, once each."""
    lists = spark.read.parquet(index).where(F.col("kind") == kind)
    return lists.select("month", "term", F.explode("article_ids").alias("article_id")).distinct()


def monthly_counts(spark: SparkSession, index: str) -> DataFrame:
    """Per stock, topic and month with an article that has both: how many articles have
    both, and how many have at least one."""
    stocks = indexed_articles(spark, index, STOCK).withColumnRenamed("term", "Stock")
    topics = indexed_articles(spark, index, TOPIC).withColumnRenamed("term", "topic")
    both = stocks.join(topics, ["month", "article_id"]).groupBy("Stock", "topic", "month").agg(
        F.count(F.lit(1)).alias("n_both"))
    of_stock = stocks.groupBy("month", "Stock").agg(F.count(F.lit(1)).alias("of_stock"))
    of_topic = topics.groupBy("month", "topic").agg(F.count(F.lit(1)).alias("of_topic"))
    return (both.join(of_stock, ["month", "Stock"]).join(of_topic, ["month", "topic"])
            .select("Stock", "topic", "month", "n_both",
                    (F.col("of_stock") + F.col("of_topic") - F.col("n_both")).alias("n_either")))


def archive_index_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Indexes the archive in the folder ``target``, by default a new one under the shared
    folder, and counts from the index."""
    target = target or new_work_dir(spark, "archive-index")
    add_articles(tables.news_corpus(spark, root), tables.tickers(spark, root), target)
    return monthly_counts(spark, target)


MONTHLY_COUNTS_SQL = """
WITH d AS (
  SELECT article_id, tickers, topics, CAST(date_trunc('month', CASE
           WHEN regexp_matches(time_published, '^[0-9]{8}')
           THEN try_strptime(left(time_published, 8), '%Y%m%d') END) AS DATE) AS month
  FROM news_corpus),
s AS (SELECT DISTINCT month, article_id, Stock
      FROM (SELECT month, article_id, unnest(tickers) AS Stock FROM d WHERE month IS NOT NULL)
      WHERE Stock IN (SELECT symbol FROM tickers)),
t AS (SELECT DISTINCT month, article_id, lower(trim(tag)) AS topic
      FROM (SELECT month, article_id, unnest(topics) AS tag FROM d WHERE month IS NOT NULL)
      WHERE tag IS NOT NULL),
b AS (SELECT Stock, topic, month, count(*) AS n_both FROM s JOIN t USING (month, article_id)
      GROUP BY ALL)
SELECT Stock, topic, month, n_both,
       (SELECT count(*) FROM s WHERE s.month = b.month AND s.Stock = b.Stock)
       + (SELECT count(*) FROM t WHERE t.month = b.month AND t.topic = b.topic)
       - n_both AS n_either
FROM b
"""
