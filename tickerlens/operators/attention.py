"""Where the archive's attention goes: stocks named together, and bursts of news."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlens.functions.dates import SECONDS_PER_DAY, publish_instant
from tickerlens.operators.corpus import mentioned_symbols
from tickerlens.session import shared_dir
from tickerlens.sources import tables

FOLLOWED = 0.85
STEPS = 4
BURST_GAP_SECONDS = 3600


def comentions(corpus: DataFrame, symbols: DataFrame) -> DataFrame:
    """Both directions of each link between two symbols that articles name together:
    ``Stock``, ``other`` and as ``weight`` the number of distinct urls among those."""
    named = mentioned_symbols(corpus, symbols, "url").groupBy("article_id", "url").agg(
        F.collect_set("Stock").alias("stocks"))
    pairs = named.where(F.size("stocks") > 1).select(
        "url", "stocks", F.explode("stocks").alias("Stock")).select(
        "url", "Stock", F.explode("stocks").alias("other")).where("Stock <> other")
    return pairs.distinct().groupBy("Stock", "other").agg(F.count("url").alias("weight"))


def comention_rank(corpus: DataFrame, symbols: DataFrame, followed: float = FOLLOWED,
                   accuracy: float = 1e-7) -> DataFrame:
    """Rank each symbol by the rank of those it is named together with, weighted by their
    links, as a reader would who follows a link with chance ``followed`` and otherwise
    turns to any symbol. Ranks sum to 1. Symbols without links share one rank.

    That shared rank is also what every other symbol has before its links count, so the
    rest is a linear system over linked symbols. Links weigh the same in both directions,
    so Chebyshev steps solve it in about half the rounds that plain repetition takes.
    Each round joins the links with one row per symbol; a few rounds run as one job. When
    no symbol is off by more than ``accuracy`` of the shared rank, none is off by more
    than that part of its own.
    """
    shared_dir(corpus.sparkSession)
    links = comentions(corpus, symbols)
    totals = links.groupBy("Stock").agg(F.sum("weight").alias("total"), F.count("other").alias("n_links"))
    links = links.join(totals.select(F.col("Stock").alias("other"), "total"), "other").select(
        "Stock", "other", (followed * F.col("weight") / F.col("total")).alias("part")).checkpoint()
    linked = links.groupBy("Stock").agg(F.count("other").alias("n_links")).checkpoint()
    n = symbols.select("symbol").distinct().count()
    alone = n - linked.count()
    base = (1 - followed) / n / (1 - followed * alone / n) if n else 0.0

    ranks = linked.select("Stock", F.lit(base).alias("rank"), F.lit(0.0).alias("before"))
    pace, off = 1.0, base
    while off > accuracy * base:
        for _ in range(STEPS):
            given = links.join(ranks.select(F.col("Stock").alias("other"), "rank"), "other").groupBy(
                "Stock").agg(F.sum(F.col("part") * F.col("rank")).alias("given"))
            step = F.col("given") + base - F.col("before")
            ranks = ranks.join(given, "Stock").select(
                "Stock", (F.lit(pace) * step + F.col("before")).alias("next"),
                F.col("rank").alias("before"),
                F.abs(F.col("given") + base - F.col("rank")).alias("off")).withColumnRenamed("next", "rank")
            pace = 1 / (1 - followed ** 2 / (2 if pace == 1 else 4 / pace))
        ranks = ranks.checkpoint()
        off = ranks.agg(F.max("off")).first()[0] or 0.0
    return (symbols.select(F.col("symbol").alias("Stock")).distinct()
            .join(linked, "Stock", "left").join(ranks.select("Stock", "rank"), "Stock", "left")
            .select("Stock", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                    F.coalesce("rank", F.lit(base)).alias("rank")))


def comention_rank_job(spark: SparkSession, root: str) -> DataFrame:
    return comention_rank(tables.news_corpus(spark, root), tables.tickers(spark, root))


def news_bursts(corpus: DataFrame, symbols: DataFrame,
                gap_seconds: int = BURST_GAP_SECONDS) -> DataFrame:
    """Runs of two or more articles about a stock of which each follows the one before
    within ``gap_seconds``: their times, number, distinct urls and mean score.

    Bursts are found per stock and day first and then joined over midnight, so a busy
    stock is many groups and only its few bursts a day meet in one.
    """
    score = F.col("overall_sentiment_score").cast("double")
    scored = F.when(~F.isnan(score), score)
    articles = (mentioned_symbols(corpus, symbols, "url", "time_published", "overall_sentiment_score")
                .withColumn("at", F.unix_seconds(publish_instant("time_published")))
                .where(F.col("at").isNotNull()).groupBy("Stock", "at", "url").agg(
                    F.count(F.lit(1)).alias("n"), F.sum(scored).alias("sum"),
                    F.count(scored).alias("n_scored")))

    def runs(rows: DataFrame, order: WindowSpec, start: str, end: str, name: str) -> DataFrame:
        """Add the start of the run that each row belongs to."""
        before = F.lag(end).over(order)
        new = before.isNull() | (F.col(start) - before > gap_seconds)
        return rows.withColumn("new", F.when(new, F.col(start))).withColumn(
            name, F.max("new").over(order)).drop("new")

    daily = Window.partitionBy("Stock", F.floor(F.col("at") / SECONDS_PER_DAY)).orderBy("at")
    dated = runs(articles, daily, "at", "at", "part")
    parts = dated.groupBy("Stock", "part").agg(F.max("at").alias("part_end"))
    order = Window.partitionBy("Stock").orderBy("part")
    bursts = runs(parts, order, "part", "part_end", "burst").drop("part_end")
    return (dated.join(bursts, ["Stock", "part"]).groupBy("Stock", "burst").agg(
        F.timestamp_seconds(F.min("at")).alias("started_at"),
        F.timestamp_seconds(F.max("at")).alias("ended_at"), F.sum("n").alias("n_articles"),
        F.count_distinct("url").alias("n_urls"),
        F.try_divide(F.sum("sum"), F.sum("n_scored")).alias("avg_score"))
        .where("n_articles > 1").drop("burst"))


def news_bursts_job(spark: SparkSession, root: str) -> DataFrame:
    return news_bursts(tables.news_corpus(spark, root), tables.tickers(spark, root))
