"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "delaycast",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with adaptive execution on and the web UI off.

    On a cluster the master and resources come from spark-submit; ``master``
    is only set for local runs and tests. At large scale pass
    ``shuffle_partitions`` as roughly the shuffled bytes / 256 MB (for example
    several tens of thousands); adaptive execution merges what is too small.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # Shuffles start wide and adaptive execution coalesces them to about
        # this size per task, so partitions fit in executor memory at any scale.
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
    )
    if master:
        # Local runs: the driver is the only JVM, so it gets the memory.
        builder = builder.master(master).config("spark.driver.memory", "8g")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local session without the setting gets a folder under the system's
    temporary directory; on a cluster its executors could not share one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), f"delaycast-{uuid.uuid4().hex}")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run."""
    return f"{checkpoint_root(spark)}/delaycast/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new scratch folder and read back, so that its readers share one run of its plan."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
