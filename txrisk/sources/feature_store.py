"""The day-partitioned feature table on storage: write, scan, read one day, export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schemas import FEATURE_TABLE_COLUMNS, FEATURE_TABLE_SCHEMA, PARTITION_COLUMNS


def prepare_write(spark: SparkSession) -> None:
    # INT96 timestamps carry no usable statistics; micros let range filters skip row groups.
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def write_partitioned(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    options: dict | None = None,
    max_records_per_file: int = 5_000_000,
    dynamic: bool = False,
    partitions: list[str] = PARTITION_COLUMNS,
    by_day: bool = False,
) -> None:
    """Write one directory per day, or per value of ``partitions``.

    Rows are dealt out by day and sorted by time within files; a busy day is split across
    tasks instead of landing in one. ``dynamic`` replaces only the days present
    in ``df``; otherwise the whole target is replaced. ``by_day`` says that ``df`` lies by day
    already, so that its rows stay where they are.
    """
    prepare_write(df.sparkSession)
    writer = (
        (df if by_day else df.hint("rebalance", *partitions))
        .sortWithinPartitions(*partitions, "ts")
        .write.mode(mode)
        .option("maxRecordsPerFile", max_records_per_file)
        .option("compression", "zstd")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*partitions)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.parquet(path)


def scan_features(spark: SparkSession, path: str, options: dict | None = None) -> DataFrame:
    """The stored table with partitions discovered, in the feature table's column order."""
    reader = spark.read
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.schema(FEATURE_TABLE_SCHEMA).parquet(path)
    return df.select(*FEATURE_TABLE_COLUMNS)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_predicate(date) -> F.Column:
    d = _as_date(date)
    return (F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day)


def scan_day(features: DataFrame, date) -> DataFrame:
    """One stored day, by its partition values, without the partition columns."""
    return features.where(day_predicate(date)).drop(*PARTITION_COLUMNS)


def export_table(df: DataFrame, uri: str, options: dict | None = None) -> None:
    """Copy the table to any Hadoop URI (for example ``s3a://``), same day layout, replacing it.

    Connection settings such as ``fs.s3a.endpoint`` or credentials come in ``options``;
    Spark hands write options to the file system of that one write.
    """
    write_partitioned(df, uri, mode="overwrite", options=options)
