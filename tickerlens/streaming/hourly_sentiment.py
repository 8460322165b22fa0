"""Near-real-time sentiment: per mentioned symbol and publish hour, the
article count and mean score, from the archive read as a stream.

Archive entries land in arrival order. An entry that arrives more than 24
hours after its publish time is late and dropped. The watermark of 24 hours
follows the earlier of publish and arrival time, so an article dated in the
future cannot make later ones count as late. Each micro-batch emits the sums it
updated, per publish hour and hour of that time; the report adds up the newest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, \
    TimestampType

from tickerlens.functions.dates import MICROS_PER_HOUR, publish_instant
from tickerlens.streaming.common import latest_per_key, read_batches, run_stream, write_batch

LATENESS = "24 hours"

HOURLY = StructType([
    StructField("Stock", StringType()),
    StructField("hour", TimestampType()),
    StructField("seen_hour", TimestampType()),
    StructField("n_articles", LongType()),
    StructField("n_scored", LongType()),
    StructField("score_sum", DoubleType()),
    StructField("batch_id", LongType()),
])


def on_time_mentions(archive: DataFrame, symbols: DataFrame,
                     max_delay_hours: int = 24) -> DataFrame:
    """Archive entries with a parseable publish time that arrived at most
    ``max_delay_hours`` after it, one row per known mentioned symbol."""
    published = archive.withColumn("published", publish_instant("time_published")).where(
        F.col("published").isNotNull())
    delay = F.unix_micros("ingested_at") - F.unix_micros("published")
    on_time = published.where(delay <= max_delay_hours * MICROS_PER_HOUR)
    mentions = on_time.select("published", F.least("published", "ingested_at").alias("seen"),
                              "overall_sentiment_score",
                              F.explode(F.array_distinct("tickers")).alias("Stock"))
    known = symbols.select(F.col("symbol").alias("Stock"))
    return mentions.join(known, "Stock", "left_semi")


def hourly_counts(mentions: DataFrame) -> DataFrame:
    return mentions.groupBy("Stock", F.window("published", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.avg("overall_sentiment_score").alias("avg_score"))


def hourly_sentiment(archive: DataFrame, symbols: DataFrame) -> DataFrame:
    """The same report computed in one batch over the whole archive."""
    return hourly_counts(on_time_mentions(archive, symbols)).select(
        "Stock", F.col("w.start").alias("hour"), "n_articles", "avg_score")


def start_hourly_sentiment(spark: SparkSession, landing: str, schema: StructType,
                           symbols: DataFrame, output: str, checkpoint: str,
                           available_now: bool = True, max_files_per_trigger: int | None = None,
                           processing_time: str = "1 minute") -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    mentions = on_time_mentions(reader.parquet(landing), symbols).withWatermark("seen", LATENESS)
    micros = F.unix_micros("published")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
    sums = mentions.groupBy("Stock", hour.alias("hour"), F.window("seen", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_articles"),
        F.count("overall_sentiment_score").alias("n_scored"),
        F.sum(F.col("overall_sentiment_score").cast("double")).alias("score_sum"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("Stock", "hour", F.col("w.start").alias("seen_hour"),
                                 "n_articles", "n_scored", "score_sum"), output, batch_id)

    return run_stream(sums, process, checkpoint, output_mode="update",
                      available_now=available_now, processing_time=processing_time)


def read_hourly(spark: SparkSession, output: str) -> DataFrame:
    """The report so far: per symbol and hour, the newest emitted sums added up."""
    newest = latest_per_key(read_batches(spark, output, HOURLY), ["Stock", "hour", "seen_hour"])
    return newest.groupBy("Stock", "hour").agg(
        F.sum("n_articles").alias("n_articles"),
        F.try_divide(F.sum("score_sum"), F.sum("n_scored")).alias("avg_score"))
