"""The transform: staged files of one period to warehouse fact rows.

``load_staged_period`` appends (running a period twice appends it twice, as
the warehouse is append-only); ``reload_period`` replaces the period's rows
instead, so it can be rerun safely. Both read the staged inputs with the
fixed typed schema and select the period's staged file by name, a filter the
Parquet scan applies at the source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators.fact import build_fact
from tickerlens.operators.staged import DEFAULT_FROM, DEFAULT_TO, in_period, \
    quarantine_price_rows
from tickerlens.session import new_work_dir, stored
from tickerlens.sources import tables, warehouse
from tickerlens.sources.staging import article_file_name, price_file_name


def staged_period(spark: SparkSession, root: str, from_date: str,
                  to_date: str) -> tuple[DataFrame, DataFrame]:
    """The staged price and article rows of exactly one period's files."""
    prices = tables.price_rows(spark, root).where(
        F.col("source_file") == F.lit(price_file_name(from_date, to_date)))
    articles = tables.article_rows(spark, root).where(
        F.col("source_file") == F.lit(article_file_name(from_date, to_date)))
    return prices, articles


def load_staged_period(spark: SparkSession, root: str, target: str,
                       from_date: str = DEFAULT_FROM, to_date: str = DEFAULT_TO,
                       partitions: tuple[str, ...] | None = None) -> DataFrame:
    """Build the period's fact rows from its staged files and append them to
    the warehouse at ``target``. Returns the rows appended; a failed write
    raises."""
    prices, articles = staged_period(spark, root, from_date, to_date)
    fact = stored(build_fact(prices, articles), "fact-rows")
    warehouse.append_fact(fact, target, partitions=partitions)
    return fact


def load_staged_period_job(spark: SparkSession, root: str, from_date: str = DEFAULT_FROM,
                           to_date: str = DEFAULT_TO, target: str | None = None) -> DataFrame:
    """Loads a period into the warehouse folder ``target``, by default a new one
    under the shared folder."""
    target = target or os.path.join(new_work_dir(spark, "warehouse"), "fact_history")
    return load_staged_period(spark, root, target, from_date, to_date)


def reload_period(spark: SparkSession, root: str, target: str,
                  from_date: str = DEFAULT_FROM, to_date: str = DEFAULT_TO) -> DataFrame:
    """Rebuild the period from all staged rows whose price day and article
    day lie in it, replace the warehouse's rows of the period with them, and
    return the whole warehouse table afterwards."""
    prices = in_period(tables.price_rows(spark, root), from_date, to_date)
    articles = in_period(tables.article_rows(spark, root), from_date, to_date)
    fact = build_fact(prices, articles)
    warehouse.replace_period(spark, fact, target, from_date, to_date)
    return warehouse.read_fact(spark, target)


def quarantine_price_rows_job(spark: SparkSession, root: str,
                              target: str | None = None) -> DataFrame:
    """Write the staged price rows the transform would drop, with reasons, to
    a quarantine table and return that table."""
    target = target or os.path.join(new_work_dir(spark, "quarantine"), "price_rows")
    quarantine_price_rows(tables.price_rows(spark, root)).write.mode("append").parquet(target)
    return spark.read.parquet(target)
