"""Continuously turn landed news responses into article rows.

Responses land as Parquet files (the columns of the news response table) in
a landing folder. Each micro-batch decodes its responses, appends one article
row per usable feed item (identified by response id and item position) and
sets unusable responses aside in a quarantine table. Progress is
checkpointed; a restart resumes after the last committed batch and a
replayed batch overwrites its own output, so no item is lost or written
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tickerlens.operators.ingest import article_columns, feed_items
from tickerlens.sources.payloads import body_missing, payload_reason, with_news_feed
from tickerlens.streaming.common import read_batches, run_stream, write_batch

ARTICLE_COLUMNS = ["payload_id", "item_pos", "Stock_Name", "Stock", "Time", "Day", "URL",
                   "Title", "Sentiment", "Record_Count"]

STREAM_ARTICLES = StructType([
    StructField("payload_id", LongType()),
    StructField("item_pos", IntegerType()),
    StructField("Stock_Name", StringType()),
    StructField("Stock", StringType()),
    StructField("Time", StringType()),
    StructField("Day", DateType()),
    StructField("URL", StringType()),
    StructField("Title", StringType()),
    StructField("Sentiment", FloatType()),
    StructField("Record_Count", IntegerType()),
    StructField("batch_id", LongType()),
])


def batch_articles(decoded: DataFrame, symbols: DataFrame) -> DataFrame:
    """Article rows of one batch of decoded responses; the name is NULL for a
    symbol the symbol table does not know."""
    items = feed_items(decoded.withColumnRenamed("symbol", "Stock"), "payload_id", "Stock")
    rows = items.where(F.col("Day").isNotNull()).select(
        "payload_id", "item_pos", "Stock", *article_columns(items))
    names = symbols.select(F.col("symbol").alias("Stock"), F.col("company").alias("Stock_Name"))
    return rows.join(names, "Stock", "left").select(*ARTICLE_COLUMNS)


def batch_quarantine(decoded: DataFrame) -> DataFrame:
    """Decoded responses of one batch without a usable feed, with the reason."""
    reason = payload_reason(body_missing("body"), F.col("parses"),
                            F.col("feed").isNotNull(), "missing_feed")
    return decoded.withColumn("reason", reason).where(F.col("reason").isNotNull()).drop(
        "parses", "feed")


def start_news_ingest(spark: SparkSession, landing: str, schema: StructType, symbols: DataFrame,
                      articles: str, quarantine: str, checkpoint: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None,
                      processing_time: str = "1 minute") -> StreamingQuery:
    """Start the ingest stream over the landing folder."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = with_news_feed(batch).persist()
        try:
            write_batch(batch_articles(decoded, symbols), articles, batch_id)
            write_batch(batch_quarantine(decoded), quarantine, batch_id)
        finally:
            decoded.unpersist()

    return run_stream(stream, process, checkpoint, available_now=available_now,
                      processing_time=processing_time)


def read_articles(spark: SparkSession, articles: str) -> DataFrame:
    """The article table the stream has built so far."""
    return read_batches(spark, articles, STREAM_ARTICLES).select(*ARTICLE_COLUMNS)
