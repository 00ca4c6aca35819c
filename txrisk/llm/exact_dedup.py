"""Exact duplicates through an extendible-hash index kept on shared files.

Every text gets a 64-bit hash. The index is a directory over the hash's leading bits: it
starts as one bucket, and a bucket with more entries than its capacity splits by one more
bit until it fits, so the directory doubles only where the data need it. Each bucket is
owned by one task and written as its own folder. Entries whose hashes collide form a chain,
told apart by comparing the text's bytes.

A text occurs once in the index, however many copies there are: copies are counted before
the shuffle, so a text that a third of all rows share costs one entry per input split.

Defined cases: a null text counts as empty; a null id is larger than any other id, and a
group with only null ids has a null ``keep_id``; of rows that share both text and id one
is kept; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.common import keep_matching, stored

#: White space to rewrite; a single plain space is already what it should become.
SPACE_RUNS = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
#: The directory has at most 2 ** MAX_DEPTH slots, which bounds what the Spark driver sees.
MAX_DEPTH = 12


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_RUNS, " ")


def slot(digest: Column) -> Column:
    """Directory slot of a hash: its leading bits."""
    return F.shiftrightunsigned(digest, 64 - MAX_DEPTH).cast("int")


def split_buckets(entries: dict[int, int], capacity: int) -> list[int]:
    """The bucket of every slot, from the number of entries by slot.

    A bucket is a range of slots that share their leading bits; it is halved while it
    holds more than ``capacity`` entries and more than one slot.
    """
    buckets, todo, n = [0] * 2**MAX_DEPTH, [(0, 2**MAX_DEPTH)], 0
    while todo:
        low, high = todo.pop()
        if high - low > 1 and sum(entries.get(s, 0) for s in range(low, high)) > capacity:
            middle = (low + high) // 2
            todo += [(middle, high), (low, middle)]
        else:
            buckets[low:high] = [n] * (high - low)
            n += 1
    return buckets


def build_index(docs: DataFrame, id_col: str, text_col: str, capacity: int = 250_000) -> DataFrame:
    """One entry per different text: ``bucket, digest, chain, text_sha256, keep_id, group_size``."""
    texts = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    entries = stored(
        texts.withColumn("digest", F.xxhash64("text"))
        .groupBy("digest", "text")
        .agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("digest", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-entries",
    )
    counts = entries.groupBy(slot(F.col("digest")).alias("slot")).count().collect()
    buckets = split_buckets({r["slot"]: r["count"] for r in counts}, capacity)
    directory = F.split(F.lit(",".join(map(str, buckets))), ",").cast("array<int>")
    chain = Window.partitionBy("bucket", "digest").orderBy("text_sha256")
    return stored(
        entries.withColumn("bucket", F.element_at(directory, slot(F.col("digest")) + 1))
        .repartition("bucket")
        .withColumn("chain", F.row_number().over(chain)),
        "text-index",
    )


def exact_duplicates(docs: DataFrame, id_col: str, text_col: str, capacity: int = 250_000) -> DataFrame:
    """One row per document: ``id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after white space is normalised; the row with
    the smallest id of each group is kept.
    """
    index = build_index(docs, id_col, text_col, capacity)
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    rows = text.select("id", F.xxhash64("text").alias("digest"), F.sha2("text", 256).alias("text_sha256"))
    first = Window.partitionBy("id", "text_sha256").orderBy("id")
    return (
        rows.join(index.select("digest", "text_sha256", "keep_id", "group_size"), ["digest", "text_sha256"])
        .withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")) & (F.row_number().over(first) == 1))
        .select("id", "keep_id", "group_size", "kept", "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str, text_col: str, capacity: int = 250_000) -> DataFrame:
    """The rows of ``docs`` without repeated texts, all columns unchanged."""
    index = build_index(docs, id_col, text_col, capacity)
    winners = index.select(F.col("keep_id").alias("id"), F.col("digest").alias("key"))
    return keep_matching(docs, id_col, F.xxhash64(normalised(F.col(text_col))), winners)
