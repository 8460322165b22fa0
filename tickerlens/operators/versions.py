"""Daily prices as they were known at each moment.

A later response may revise closes of older days. Each stock and day has one row per
unbroken time in which the responses in force agreed on its close, so a backtest can
read the prices of its own moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.operators.ingest import explode_series
from tickerlens.session import stored
from tickerlens.sources import tables
from tickerlens.sources.payloads import with_price_series


def price_versions(payloads: DataFrame) -> DataFrame:
    """Per stock, day and close the time ``valid_from`` to ``valid_to`` in which it held.

    A response with a series is in force until the symbol's next one; the last stays so
    (``valid_to`` null). Of several requested at once the greatest id counts. A version
    ends when the close changes or the day is missing; unknown closes are versions too.
    Series are stored once; only ids and times pass through the window per symbol.
    """
    decoded = stored(with_price_series(payloads).where(F.col("series").isNotNull())
                     .select(F.col("symbol").alias("Stock"), "payload_id", "requested_at", "series"),
                     "price-series")
    in_force = (decoded.groupBy("Stock", "requested_at").agg(F.max("payload_id").alias("payload_id"))
                .withColumn("until", F.lead("requested_at").over(
                    Window.partitionBy("Stock").orderBy("requested_at")))
                .drop("Stock"))
    closes = explode_series(decoded.drop("requested_at"), "Stock", "payload_id").join(
        in_force, "payload_id")
    order = Window.partitionBy("Stock", "Day").orderBy("requested_at")
    goes_on = ((F.lag("until").over(order) == F.col("requested_at"))
               & F.lag("Value").over(order).eqNullSafe(F.col("Value")))
    return (closes.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
            .withColumn("version", F.sum("starts").over(order))
            .groupBy("Stock", "Day", "version").agg(
                F.first("Value").alias("Value"), F.min("requested_at").alias("valid_from"),
                F.max_by("until", "requested_at").alias("valid_to")).drop("version"))


def prices_known_at(versions: DataFrame, moment: dt.datetime) -> DataFrame:
    """The price table as it stood at a moment."""
    at = F.lit(moment)
    return versions.where((F.col("valid_from") <= at) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > at))).select("Stock", "Day", "Value")


def price_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return price_versions(tables.price_payloads(spark, root))
