"""Message topics: a broker (format ``kafka``) or a folder of files with the broker's columns.

Connection options (servers, security protocol, SASL settings, paths) always come from
the caller. The file transport stores key/value/topic/partition/offset/timestamp rows
as Parquet and suits tests and replays; it reads in batch or as a stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.schemas import TOPIC_SCHEMA

KAFKA = "kafka"
FILES = "files"


HEADERS = T.StructField("headers", T.ArrayType(T.StructType([
    T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())
])))


def _file_reader(reader, options: dict, headers: bool):
    opts = dict(options)
    path = opts.pop("path")
    for k, v in opts.items():
        reader = reader.option(k, v)
    return reader.schema(T.StructType(TOPIC_SCHEMA.fields + [HEADERS] * headers)).parquet(path)


def read_topic(
    spark: SparkSession, topic: str | None, transport: str, options: dict, stream: bool = False, headers: bool = False
) -> DataFrame:
    """A topic's messages with the broker's columns, from the earliest offset.

    A broker always gives the message headers; files give them with ``headers``.
    """
    reader = spark.readStream if stream else spark.read
    if transport == KAFKA:
        reader = reader.format("kafka").option("startingOffsets", "earliest").option("failOnDataLoss", "false")
        reader = reader.option("includeHeaders", "true")
        if topic:
            reader = reader.option("subscribe", topic)
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    df = _file_reader(reader, options, headers)
    return df.where(F.col("topic") == topic) if topic else df


def as_topic_rows(messages: DataFrame, topic: str, partitions: int = 1) -> DataFrame:
    """(key, value[, headers]) rows as file-transport rows: binary key and value, a partition
    chosen from the key, and an increasing offset within a batch write (none on a stream,
    where the headers carry positions)."""
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.pmod(F.hash("key"), F.lit(partitions)))
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    cols = [
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        part.cast("int").alias("partition"),
        (F.lit(None).cast("long") if messages.isStreaming else F.monotonically_increasing_id()).alias("offset"),
        F.lit(now).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    ]
    if "headers" in messages.columns:
        cols.append(F.col("headers"))
    return messages.select(*cols)


def publish_batch(messages: DataFrame, topic: str, transport: str, options: dict) -> None:
    """Write a bounded (key, value[, headers]) table to a topic."""
    if transport == KAFKA:
        cols = ["key", "value"] + (["headers"] if "headers" in messages.columns else [])
        writer = messages.select(*cols).write.format("kafka").option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    as_topic_rows(messages, topic).write.mode("append").parquet(options["path"])
