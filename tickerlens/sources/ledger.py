"""Loads that stand in the warehouse exactly once, however often they are repeated.

Every attempt to load writes its rows to a folder of its own. Only then does it enter
its loads in the ledger, in a single file, and readers follow the newest entry of each
load. So an attempt that stops halfway is never seen, and a repeated one replaces what
the load brought before. The warehouse's older rows are read beside it, unchanged.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tickerlens import schemas
from tickerlens.sources import warehouse

ENTRY = "run_id bigint, attempt string, number bigint"
ROWS = StructType([StructField("run_id", LongType()), *schemas.FACT.fields,
                   StructField("attempt", StringType())])


def _rows(root: str) -> str:
    return os.path.join(root, "rows")


def entries(spark: SparkSession, root: str) -> DataFrame:
    """Each load's newest entry: ``run_id`` and the ``attempt`` that holds its rows."""
    try:
        found = spark.read.schema(ENTRY).parquet(os.path.join(root, "ledger"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        found = spark.createDataFrame([], ENTRY)
    newest = F.max(F.struct("number", "attempt")).alias("newest")
    return found.groupBy("run_id").agg(newest).select("run_id", "newest.attempt", "newest.number")


def write_attempt(fact: DataFrame, root: str) -> str:
    """Write rows, with their ``run_id``, where no reader looks yet."""
    attempt = uuid.uuid4().hex
    (fact.select("run_id", *schemas.FACT_COLUMNS).hint("rebalance", "run_id")
     .write.parquet(os.path.join(_rows(root), f"attempt={attempt}")))
    return attempt


def load(fact: DataFrame, loads: DataFrame, root: str) -> None:
    """Make the rows of each load in ``loads`` (column ``run_id``) exactly those that
    ``fact`` has for it, none included."""
    attempt = write_attempt(fact, root)
    number = (entries(fact.sparkSession, root).agg(F.max("number")).first()[0] or 0) + 1
    (loads.select("run_id").distinct()
     .select("run_id", F.lit(attempt).alias("attempt"), F.lit(number).cast("bigint").alias("number"))
     .coalesce(1).write.mode("append").parquet(os.path.join(root, "ledger")))


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """The rows of all finished loads, each with its ``run_id``."""
    rows = spark.read.schema(ROWS).option("basePath", _rows(root)).parquet(_rows(root))
    return rows.join(entries(spark, root).drop("number"), ["run_id", "attempt"], "left_semi").select(
        "run_id", *schemas.FACT_COLUMNS)


def warehouse_rows(spark: SparkSession, target: str, root: str) -> DataFrame:
    """The warehouse at ``target`` with all that the ledger under ``root`` loaded."""
    return warehouse.read_fact(spark, target).unionByName(loaded_rows(spark, root).drop("run_id"))


def summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per load: how many rows and articles it has in the warehouse, and their
    first and last day."""
    counts = loaded_rows(spark, root).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("Record_Count") > 0).alias("n_articles"),
        F.min("Day").alias("first_day"), F.max("Day").alias("last_day"))
    return entries(spark, root).select("run_id").join(counts, "run_id", "left").fillna(
        0, ["n_rows", "n_articles"])
