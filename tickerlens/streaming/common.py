"""Shared pieces of the streaming jobs.

Every stream writes its output through ``foreachBatch`` into one folder per
micro-batch, ``<output>/batch_id=<n>``, with overwrite. The file source logs
a batch's input before the batch runs, so after a failure the same batch
(same id, same files) is replayed and simply overwrites its own folder: the
output holds every batch exactly once. Readers drop the ``batch_id``
column, or use it to keep the latest version of a key.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def batch_folder(output: str, batch_id: int) -> str:
    return os.path.join(output, f"batch_id={batch_id}")


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(output, batch_id))


def read_batches(spark: SparkSession, output: str, schema) -> DataFrame:
    """All micro-batch folders of an output, with their ``batch_id``."""
    return spark.read.schema(schema).option("basePath", output).parquet(output)


def latest_per_key(batches: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the newest micro-batch (an upsert table read as
    merge-on-read). The rank-1 filter runs as a group limit before the
    shuffle."""
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (batches.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn", "batch_id"))


def run_stream(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", available_now: bool = True,
               processing_time: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a ``foreachBatch`` stream with its progress checkpointed at
    ``checkpoint``. With ``available_now`` it processes what has landed and
    stops; otherwise it keeps polling at ``processing_time``."""
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint)
              .foreachBatch(process))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
