"""Session settings and shared scratch locations.

Jobs that write (sinks, model stores, stream checkpoints) place their output under the
cluster's shared checkpoint folder, read from ``spark.checkpoint.dir``. Only a local
session without that setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """Calendar flags and day partitions are defined in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output, from the session's settings."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="txrisk-"))
        root = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root; nothing else writes there."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_parts(spark: SparkSession, parts: int = 0):
    """Within it, Spark reads and shuffles large tables in parts that a task can sort in memory.

    There are ``parts`` of them, or as many as the session's settings say if that is more. Spark
    puts small ones together, by its default until a task gets millions of narrow rows.
    """
    now = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {"spark.sql.shuffle.partitions": str(max(parts, now)), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}
    settings["spark.sql.files.maxPartitionBytes"] = "16m"
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def written(df: DataFrame, name: str, rows_a_file: int = 1_000_000) -> DataFrame:
    """``df`` written to a fresh folder and read back: computed once, whatever reads it later.

    Files are small, as a task that reads one may have to sort several copies of its rows.
    """
    path = new_location(df.sparkSession, name)
    df.write.option("compression", "zstd").option("maxRecordsPerFile", rows_a_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
