"""Readers for the project's tables, stored as ``<root>/<name>.parquet``.

Each reader returns the whole table; Catalyst prunes the columns and pushes
the filters of the calling job into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlens import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def tickers(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tickers")


def flow_runs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flow_runs")


def price_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_payloads")


def news_payloads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_payloads")


def news_corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "news_corpus")


def price_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged prices, read with the fixed typed schema."""
    return spark.read.schema(schemas.PRICE_ROWS).parquet(table_path(root, "price_rows"))


def article_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged articles, read with the fixed typed schema."""
    return spark.read.schema(schemas.ARTICLE_ROWS).parquet(table_path(root, "article_rows"))


def fact_history(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse fact table as shipped with the data set."""
    return spark.read.schema(schemas.FACT).parquet(table_path(root, "fact_history"))
