"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.session import new_location
from txrisk.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back: computed once, and
    still there when an executor is lost."""
    path = new_location(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_matching(docs: DataFrame, id_col: str, key: Column, winners: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id and key are in ``winners`` (columns ``id``, ``key``).

    Columns are those of ``docs``, whatever their names. Rows that share id and key count
    as one: exactly one of them stays.
    """
    rows = docs.select(F.col(id_col).alias("id"), key.alias("key"), F.struct("*").alias("row"))
    won = winners.select(F.col("id").alias("won_id"), F.col("key").alias("won_key")).distinct()
    same = F.col("id").eqNullSafe(F.col("won_id")) & F.col("key").eqNullSafe(F.col("won_key"))
    one = Window.partitionBy("id", "key").orderBy("id")
    return (
        rows.join(won, same, "left_semi")
        .withColumn("nth", F.row_number().over(one))
        .where("nth = 1")
        .select("row.*")
    )


def slices(batch: pa.RecordBatch, values: pa.Array, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose ``values`` (strings or binaries) take about ``max_bytes``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False)) // max_bytes
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), batch.num_rows]
    for start, stop in zip(cuts, cuts[1:]):
        if stop > start:
            yield batch.slice(start, stop - start)


def join_lookup(df: DataFrame, lookup: DataFrame, on: list[str], how: str, few_rows: int) -> DataFrame:
    """Join a stored table, sent to every task if it has at most ``few_rows`` rows and
    shuffled otherwise."""
    return df.join(F.broadcast(lookup) if lookup.count() <= few_rows else lookup, on, how)


def split_words(data: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of space-separated ``data``, in lists that cover about ``size`` bytes each."""
    start = 0
    while start < len(data):
        stop = data.find(b" ", start + size)
        stop = len(data) if stop < 0 else stop
        yield data[start:stop].split()
        start = stop


def in_block_pairs(df: DataFrame, block: Column, n_blocks: Column) -> DataFrame:
    """Each row once for every pair of blocks that its own ``block`` (from 0) is part of.

    Adds ``block`` and the pair as ``lo`` and ``hi``. Rows of two blocks meet in one pair only,
    rows of the same block where ``lo`` equals ``hi``.
    """
    other = F.explode(F.sequence(F.lit(0), n_blocks - 1)).alias("other")
    rows = df.withColumn("block", block).select("*", other)
    return rows.withColumns({"lo": F.least("block", "other"), "hi": F.greatest("block", "other")}).drop("other")
