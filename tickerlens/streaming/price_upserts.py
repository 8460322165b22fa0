"""Keep a per-symbol, per-day adjusted close table current as price
responses land, the most recently requested response winning.

The stream flattens every landed response with a series and keeps, in
Spark's state store, the winning (request time, response id, close) per
symbol and day. Each micro-batch emits only the keys it changed (update
mode) into its own output folder; the table is the newest emitted row per
key. The state is one small row per symbol and day, independent of how many
times a symbol is fetched; for large tables configure the RocksDB state
store provider.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, FloatType, LongType, StringType, StructField, StructType

from tickerlens.operators.ingest import explode_series
from tickerlens.sources.payloads import with_price_series
from tickerlens.streaming.common import latest_per_key, read_batches, run_stream, write_batch

UPSERTED_PRICES = StructType([
    StructField("Stock", StringType()),
    StructField("Day", DateType()),
    StructField("Value", FloatType()),
    StructField("payload_id", LongType()),
    StructField("batch_id", LongType()),
])


def start_price_upserts(spark: SparkSession, landing: str, schema: StructType, output: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        processing_time: str = "1 minute") -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    decoded = with_price_series(reader.parquet(landing)).where(F.col("series").isNotNull())
    rows = explode_series(decoded.withColumnRenamed("symbol", "Stock"),
                          "payload_id", "Stock", "requested_at")
    winners = rows.groupBy("Stock", "Day").agg(
        F.max(F.struct("requested_at", "payload_id", "Value")).alias("win"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("Stock", "Day", F.col("win.Value").alias("Value"),
                                 F.col("win.payload_id").alias("payload_id")),
                    output, batch_id)

    return run_stream(winners, process, checkpoint, output_mode="update",
                      available_now=available_now, processing_time=processing_time)


def read_prices(spark: SparkSession, output: str) -> DataFrame:
    """The current price table: per symbol and day, the newest emitted row."""
    return latest_per_key(read_batches(spark, output, UPSERTED_PRICES), ["Stock", "Day"])
