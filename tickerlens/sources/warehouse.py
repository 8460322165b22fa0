"""The warehouse fact table: Parquet, partitioned by ``Day`` unless the table already
has another layout.

Runs append to it and keep its layout: a folder with both kinds of files would show
readers only one of them. A reload of a period replaces exactly the ``Day``
partitions of that period: dynamic partition overwrite rewrites the days the
reload produced rows for, and a day of the period that the reload left
empty is overwritten with an empty file set. Partitions outside the period
are never touched, and rerunning a reload yields the same table.

Readers filtering on ``Day`` prune whole partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schemas


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """The warehouse table with its fixed schema and column order."""
    return (spark.read.schema(schemas.FACT).option("basePath", path).parquet(path)
            .select(*schemas.FACT_COLUMNS))


def by_day(fact: DataFrame) -> DataFrame:
    """Rows grouped for a Day-partitioned write. The rebalance hint lets
    adaptive execution write about one file per day, splitting a day that
    holds a large share of the rows and merging small ones, instead of one
    file per task and day."""
    return fact.select(*schemas.FACT_COLUMNS).hint("rebalance", "Day")


def layout(spark: SparkSession, target: str, as_table: bool = False) -> tuple[str, ...] | None:
    """The columns by which an existing folder or catalog table is partitioned, or
    None where there are no rows yet. At most one folder of each level is listed."""
    if as_table:
        return tuple(column.name for column in spark.catalog.listColumns(target)
                     if column.isPartition) if spark.catalog.tableExists(target) else None
    path, columns = spark._jvm.org.apache.hadoop.fs.Path(target), []
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    while files.exists(path):
        inside = {entry.getPath().getName(): entry.getPath() for entry in files.listStatus(path)
                  if not entry.getPath().getName().startswith(("_", "."))}
        names = {name.split("=")[0] if "=" in name else None for name in inside}
        if len(names) > 1:
            raise ValueError(f"{target} mixes partition folders and files; readers miss some rows")
        if not names:
            return tuple(columns) or None
        if None in names:
            return tuple(columns)
        columns += names
        path = next(iter(inside.values()))
    return None


def append_fact(fact: DataFrame, target: str, format: str = "parquet",
                as_table: bool = False, partitions: tuple[str, ...] | None = None,
                **options: str) -> None:
    """Append fact rows to the folder ``target`` or, with ``as_table``, to the
    catalog table of that name, in any format Spark writes, with the writer
    ``options`` given. An existing target keeps its layout. A new one is partitioned
    by ``partitions``, by default ``Day``; it is an error to give others than an
    existing one has. A write failure raises and fails the job."""
    present = layout(fact.sparkSession, target, as_table)
    if None not in (present, partitions) and tuple(partitions) != present:
        raise ValueError(f"{target} is partitioned by {present}, not by {tuple(partitions)}")
    chosen = present if present is not None else ("Day",) if partitions is None else partitions
    writer = (by_day(fact).write.format(format).options(**options).mode("append")
              .partitionBy(*chosen))
    if as_table:
        writer.saveAsTable(target)
    else:
        writer.save(target)


def _day_partition(path: str, day: dt.date) -> str:
    return f"{path.rstrip('/')}/Day={day.isoformat()}"


def days_present(spark: SparkSession, path: str, lo: dt.date, hi: dt.date) -> set[dt.date]:
    """Days in ``[lo, hi)`` that have rows in the table. Only those days'
    partition folders are listed, through one glob, not the whole table."""
    days = [lo + dt.timedelta(days=i) for i in range((hi - lo).days)]
    if not days:
        return set()
    pattern = "{" + ",".join(f"Day={d.isoformat()}" for d in days) + "}"
    try:
        found = (spark.read.schema(schemas.FACT).option("basePath", path)
                 .parquet(f"{path.rstrip('/')}/{pattern}").select("Day").distinct())
        return {r.Day for r in found.collect()}
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return set()


def replace_period(spark: SparkSession, fact: DataFrame, path: str, from_date: str,
                   to_date: str) -> None:
    """Make the period's rows of the warehouse exactly ``fact``'s rows inside
    ``[from_date, to_date)``; rows of ``fact`` outside the period are ignored.
    The table must be partitioned by ``Day``, or new.

    The days the table already has in the period, and the days the reload
    produces, are collected as one small row per day (bounded by the
    period's length) before anything is written. The reload rows are
    persisted so they are built once for both uses.
    """
    if layout(spark, path) not in (None, ("Day",)):
        raise ValueError(f"{path} is not partitioned by Day, so no period of it can be replaced")
    lo, hi = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    in_period = (F.col("Day") >= F.lit(lo)) & (F.col("Day") < F.lit(hi))
    rows = fact.select(*schemas.FACT_COLUMNS).where(in_period).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        old_days = days_present(spark, path, lo, hi)
        new_days = {r.Day for r in rows.select("Day").distinct().collect()}
        (by_day(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("Day").parquet(path))
    finally:
        rows.unpersist()
    empty = spark.createDataFrame([], schemas.FACT).drop("Day")
    for day in sorted(old_days - new_days):
        empty.write.mode("overwrite").parquet(_day_partition(path, day))
