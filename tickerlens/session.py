"""Session helpers: building a session for command-line use and locating the
shared folder that jobs write their tables and checkpoints into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "tickerlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with adaptive execution, skew-join
    handling, 256 MB target partitions and the RocksDB state store for
    streams. Cluster sizing is left to ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
               .config("spark.sql.files.maxPartitionBytes", "256m")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state."
                       "RocksDBStateStoreProvider"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor can reach,
    so it is an error to leave it unset there. In local mode, where driver and
    executors share one machine, a fresh folder is created and registered when
    the setting is missing.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception as exc:
        if configured:
            return configured.rstrip("/")
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs that write tables need a "
                           "shared folder") from exc
    configured = configured or sc.getCheckpointDir()
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; jobs that write tables need a shared folder")
    local = tempfile.mkdtemp(prefix="tickerlens-")
    sc.setCheckpointDir(local)
    return local


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows once to a new folder under the shared folder and read them
    back, so that several later steps share one evaluation and a lost executor
    costs no recomputation. The folder stays; expire it with the storage's own
    lifecycle rules."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
