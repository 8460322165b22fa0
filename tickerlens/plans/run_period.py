"""Raw responses to fact rows in the warehouse, for one period or for every
recorded run.

Prices come from each symbol's latest full-history response; news from the
latest response with a feed of each symbol and week of the period. Both are
named from the symbol table, joined into fact rows and appended to the
warehouse. Unusable responses and feed items go to reject tables, and the
flattened prices and articles can be staged as CSV for the record. Responses are
decoded once and stored without their bodies; rejects and rows both come from that.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.dates import week_starts
from tickerlens.operators.batches import parsed_runs
from tickerlens.operators.fact import build_fact
from tickerlens.operators.ingest import (
    days_within,
    explode_series,
    feed_articles,
    judged_news,
    judged_prices,
    latest_by,
    latest_prices,
    named,
    price_table,
    unusable_news,
    unusable_prices,
)
from tickerlens.operators.staged import DEFAULT_FROM, DEFAULT_TO
from tickerlens.session import new_work_dir, stored
from tickerlens.sources import ledger, staging, tables, warehouse


def period_weeks(from_date: str, to_date: str) -> list[dt.date]:
    """The period's request weeks: the start, then every seventh day strictly
    before the end (the start always). Bounded by the period's length."""
    lo, hi = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    weeks = [lo]
    while weeks[-1] + dt.timedelta(days=7) < hi:
        weeks.append(weeks[-1] + dt.timedelta(days=7))
    return weeks


def period_news(news_payloads: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """News responses filed under the period's weeks; the week filter reaches
    the Parquet scan."""
    return news_payloads.where(F.col("week_start").isin(period_weeks(from_date, to_date)))


def period_articles(judged: DataFrame, symbols: DataFrame) -> DataFrame:
    """Per symbol and week, the items of the latest response with a feed whose
    publish time starts with a valid date, named from the symbol table."""
    return feed_articles(latest_by(judged, "feed", "symbol", "week_start"), symbols)


def chosen_symbols(symbols: DataFrame, names: str | None) -> DataFrame:
    """The symbol table, or its rows for a comma-separated list of symbols."""
    return symbols if names is None else symbols.where(F.col("symbol").isin(names.split(",")))


def write_rejects(prices: DataFrame, news: DataFrame, symbols: DataFrame, rejects: str) -> None:
    """Append the unusable responses and feed items, with reasons, to the tables
    ``price_rejects`` and ``news_rejects`` under ``rejects``."""
    unusable_prices(prices, symbols).write.mode("append").parquet(
        os.path.join(rejects, "price_rejects"))
    unusable_news(news).write.mode("append").parquet(os.path.join(rejects, "news_rejects"))


def run_period(spark: SparkSession, price_payloads: DataFrame, news_payloads: DataFrame,
               symbols: DataFrame, target: str, rejects: str,
               from_date: str = DEFAULT_FROM, to_date: str = DEFAULT_TO,
               lake: str | None = None, partitions: tuple[str, ...] | None = None) -> DataFrame:
    """Run one period: write the price and news reject tables under
    ``rejects``, optionally stage prices and articles as CSV under ``lake``,
    append the fact rows to the warehouse at ``target`` and return them."""
    judged = stored(days_within(judged_prices(price_payloads), from_date, to_date), "prices")
    news = stored(judged_news(period_news(news_payloads, from_date, to_date)), "news")
    write_rejects(judged, news, symbols, rejects)
    prices, articles = price_table(judged, symbols), period_articles(news, symbols)
    if lake:
        prices = staging.read_staged_prices(
            spark, staging.stage_prices(prices, lake, from_date, to_date))
        articles = staging.read_staged_articles(
            spark, staging.stage_articles(articles, lake, from_date, to_date))
    fact = stored(build_fact(prices, articles), "fact-rows")
    warehouse.append_fact(fact, target, partitions=partitions)
    return fact


def run_period_job(spark: SparkSession, root: str, from_date: str = DEFAULT_FROM,
                   to_date: str = DEFAULT_TO, symbols: str | None = None,
                   target: str | None = None) -> DataFrame:
    """Runs a period for all known symbols, or those of a comma-separated list,
    into the warehouse folder ``target``, by default a new one under the
    shared folder. Rejects go to a new folder there."""
    work = new_work_dir(spark, "run-period")
    prices, news = tables.price_payloads(spark, root), tables.news_payloads(spark, root)
    if symbols is not None:
        prices, news = chosen_symbols(prices, symbols), chosen_symbols(news, symbols)
    return run_period(spark, prices, news, chosen_symbols(tables.tickers(spark, root), symbols),
                      target or os.path.join(work, "fact_history"),
                      os.path.join(work, "rejects"), from_date, to_date)


def run_rows(runs: DataFrame, symbols: DataFrame, prices: DataFrame,
             news: DataFrame) -> DataFrame:
    """Each run's fact rows with its ``run_id``, from responses decoded before.

    Runs whose dates do not parse and symbols that the symbol table lacks are
    left out. Prices come from a symbol's latest series, cut to the run's period;
    articles from the latest feed of each of the run's own batches. Overlapping
    runs each have their rows.
    """
    asked = (parsed_runs(runs)
             .select("run_id", "from_day", "to_day",
                     F.explode(F.array_distinct("symbols")).alias("Stock"))
             .join(symbols.select(F.col("symbol").alias("Stock")), "Stock", "left_semi"))
    series = explode_series(latest_by(prices, "series", "symbol")
                            .withColumnRenamed("symbol", "Stock"), "Stock")
    priced = series.join(asked, "Stock").where(
        (F.col("Day") >= F.col("from_day")) & (F.col("Day") < F.col("to_day")))

    batches = asked.select("run_id", F.col("Stock").alias("symbol"),
                           F.explode(week_starts("from_day", "to_day")).alias("week_start"))
    batch = ["run_id", "symbol", "week_start"]
    feeds = latest_by(news, "feed", *batch).join(batches, batch, "left_semi")
    return build_fact(named(priced, symbols), feed_articles(feeds, symbols, "run_id"), "run_id")


def judged_responses(price_payloads: DataFrame, news_payloads: DataFrame, symbols: DataFrame,
                     rejects: str) -> tuple[DataFrame, DataFrame]:
    """Decode price and news responses once and store them without their bodies;
    report unusable ones and unusable items under ``rejects``."""
    prices = stored(judged_prices(price_payloads), "prices")
    news = stored(judged_news(news_payloads), "news")
    write_rejects(prices, news, symbols, rejects)
    return prices, news


def load_runs(runs: DataFrame, symbols: DataFrame, price_payloads: DataFrame,
              news_payloads: DataFrame, target: str, rejects: str,
              partitions: tuple[str, ...] | None = None) -> DataFrame:
    """Load every recorded run with its own period and symbols: append its fact
    rows to the warehouse at ``target`` and return them with their ``run_id``.
    Unusable responses and items are reported under ``rejects``."""
    prices, news = judged_responses(price_payloads, news_payloads, symbols, rejects)
    fact = stored(run_rows(runs, symbols, prices, news), "fact-rows")
    warehouse.append_fact(fact, target, partitions=partitions)
    return fact


def load_runs_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads all recorded runs into the warehouse folder ``target``, by default a new
    one under the shared folder. Rejects go to a new folder there."""
    work = new_work_dir(spark, "load-runs")
    return load_runs(tables.flow_runs(spark, root), tables.tickers(spark, root),
                     tables.price_payloads(spark, root), tables.news_payloads(spark, root),
                     target or os.path.join(work, "fact_history"), os.path.join(work, "rejects"))


def load_ledger(runs: DataFrame, symbols: DataFrame, price_payloads: DataFrame,
                news_payloads: DataFrame, root: str) -> DataFrame:
    """Load every recorded run through the ledger under ``root``, those that did not
    complete twice, as a repeated start would. Returns the ledger's summary, in which
    each run's rows stand once. Rejects go to ``root`` as well."""
    prices, news = judged_responses(price_payloads, news_payloads, symbols,
                                    os.path.join(root, "rejects"))
    for chosen in (runs, runs.where("state <> 'COMPLETED'")):
        ledger.load(run_rows(chosen, symbols, prices, news), parsed_runs(chosen), root)
    return ledger.summary(runs.sparkSession, root)


def load_ledger_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads all recorded runs into the ledger folder ``target``, by default a new one
    under the shared folder. ``ledger.warehouse_rows`` reads it together with the
    warehouse that it adds to."""
    return load_ledger(tables.flow_runs(spark, root), tables.tickers(spark, root),
                       tables.price_payloads(spark, root), tables.news_payloads(spark, root),
                       target or new_work_dir(spark, "load-ledger"))


def stage_price_csv(spark: SparkSession, root: str, lake: str,
                    from_date: str = DEFAULT_FROM, to_date: str = DEFAULT_TO) -> DataFrame:
    """Stage the period's flattened prices as ``stocks_df_<from>_<to>.csv``
    under ``lake`` (replacing an earlier staging) and read them back."""
    prices = latest_prices(tables.price_payloads(spark, root), tables.tickers(spark, root),
                           from_date, to_date)
    return staging.read_staged_prices(
        spark, staging.stage_prices(prices, lake, from_date, to_date))


def stage_price_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_price_csv(spark, root, new_work_dir(spark, "lake"))


def stage_article_csv(spark: SparkSession, root: str, lake: str,
                      from_date: str = DEFAULT_FROM, to_date: str = DEFAULT_TO) -> DataFrame:
    """Stage the period's flattened articles as
    ``stocks_sentiment_df_<from>_<to>.csv`` under ``lake`` and read them
    back."""
    news = period_news(tables.news_payloads(spark, root), from_date, to_date)
    articles = period_articles(judged_news(news), tables.tickers(spark, root))
    return staging.read_staged_articles(
        spark, staging.stage_articles(articles, lake, from_date, to_date))


def stage_article_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return stage_article_csv(spark, root, new_work_dir(spark, "lake"))
