"""Staging prices and articles in the lake as headed CSV folders.

The transform reads the staged files back with a fixed typed schema. Every
field is quoted and quotes are doubled, so commas, quotes, backslashes,
newlines, outer spaces and non-ASCII text in titles survive the round trip;
rows never split or shift. An empty string and NULL are both written as an
empty field and read back as NULL.

Spark writes a staged "file" as a folder of part files, one per task, so the
multi-line reader (which cannot split a file) still reads in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickerlens import schemas

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
}


def price_file_name(from_date: str, to_date: str) -> str:
    return f"stocks_df_{from_date}_{to_date}.csv"


def article_file_name(from_date: str, to_date: str) -> str:
    return f"stocks_sentiment_df_{from_date}_{to_date}.csv"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headed CSV folder, replacing an earlier staging at that path."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a staged CSV folder with a fixed schema; columns are matched by
    position, never inferred."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def stage_prices(prices: DataFrame, lake: str, from_date: str, to_date: str) -> str:
    path = os.path.join(lake, price_file_name(from_date, to_date))
    write_csv(prices.select(*schemas.PRICE_COLUMNS), path)
    return path


def stage_articles(articles: DataFrame, lake: str, from_date: str, to_date: str) -> str:
    path = os.path.join(lake, article_file_name(from_date, to_date))
    write_csv(articles.select(*schemas.ARTICLE_COLUMNS), path)
    return path


def read_staged_prices(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.PRICES)


def read_staged_articles(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, schemas.ARTICLES)
