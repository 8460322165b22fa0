"""Raw responses landed as files, one response per file.

Price responses land under ``<root>/Stock=<symbol>/*.json`` and news
responses under ``<root>/Stock=<symbol>/week_start=<YYYY-MM-DD>/*.json``.
Each file is read whole (a response may span lines), and the partition
folders give the symbol and week with an explicit schema, so a symbol such
as ``0788`` stays text. The rows have the columns of the response tables
(``payload_id``, ``symbol``, ``week_start``, ``requested_at``, ``body``), so
every decoder, reject report and plan works on them unchanged:

* ``payload_id`` is a stable 64-bit hash of the file path;
* ``requested_at`` is the file's modification time, when it landed.

A zero-byte file yields no row, which the reject reports count as a missing
response, exactly like a request that never landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

_PRICE_LAYOUT = StructType([
    StructField("value", StringType()),
    StructField("Stock", StringType()),
])
_NEWS_LAYOUT = StructType([
    StructField("value", StringType()),
    StructField("Stock", StringType()),
    StructField("week_start", DateType()),
])


def _read(spark: SparkSession, path: str, layout: StructType) -> DataFrame:
    return (spark.read.schema(layout).option("pathGlobFilter", "*.json")
            .option("basePath", path).text(path, wholetext=True)
            .select("*", "_metadata.file_path", "_metadata.file_modification_time"))


def _as_responses(files: DataFrame, *extra: str) -> DataFrame:
    return files.select(
        F.xxhash64("file_path").alias("payload_id"),
        F.col("Stock").alias("symbol"), *extra,
        F.col("file_modification_time").alias("requested_at"),
        F.col("value").alias("body"))


def read_price_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed price responses as rows of the price response table."""
    return _as_responses(_read(spark, path, _PRICE_LAYOUT))


def read_news_responses(spark: SparkSession, path: str) -> DataFrame:
    """Landed news responses as rows of the news response table."""
    return _as_responses(_read(spark, path, _NEWS_LAYOUT), "week_start")
