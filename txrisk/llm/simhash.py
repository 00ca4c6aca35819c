"""Near duplicates by SimHash fingerprints, joined with themselves through a binary trie.

A fingerprint has 64 bits; fingerprints are linked when they differ in few of them. The
different fingerprints form a binary trie. Starting from the pair (root, root), pairs of
nodes descend together bit by bit; a pair that takes different branches has spent one bit of
the error budget, and is dropped when the budget is exceeded. What remains at the leaves are
exactly the links.

The upper levels of the trie are dealt out: one group per pair of subtrees that is still
within the budget. Their depth follows from the number of fingerprints, so a group stays
small at any size. Each group returns a spanning forest of its links rather than the links
themselves, and components are found from these edges.

Defined cases: a null text has no words; texts without words have fingerprint zero and are
linked like any other; repeated rows share a component; a null id never names a component
unless all of its ids are null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import stored
from txrisk.llm.components import components

SEED = 42
#: Shingles hashed at once, which bounds memory for very long texts.
SLICE = 255 * 256
#: The dealt levels of the trie are at most this deep, so that its histogram stays small.
MAX_PREFIX = 16
#: Node pairs expanded at once within a group.
FRONTIER = 1 << 19


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles: each bit is the majority over the shingles' hashes."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    n, ones = len(words) - shingle_words + 1, np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        end = min(n, at + SLICE)
        shingles = map(b" ".join, zip(*(words[at + i : end + i] for i in range(shingle_words))))
        hashes = np.zeros(-(-(end - at) // 255) * 255, np.uint64)
        hashes[: end - at] = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, end - at)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        ones += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``id, fingerprint`` for every row; the fingerprint's 64 bits as a long."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.view(np.int64))], ["id", "fingerprint"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {id_type}, fingerprint long")


def linked_pairs(values: np.ndarray, left: range, right: range, spent: int, depth: int, budget: int) -> Iterator[tuple]:
    """Index pairs of sorted ``values`` that differ in at most ``budget`` bits.

    ``left`` and ``right`` are the leaves of two subtrees of the trie, equal or disjoint,
    whose prefixes of ``depth`` bits differ in ``spent`` bits.
    """
    todo = [(depth, np.array([[left.start], [left.stop], [right.start], [right.stop], [spent]], np.int64))]
    while todo:
        depth, pairs = todo.pop()
        a, a_end, b, b_end, spent = pairs
        few = ((a_end - a) * (b_end - b) <= 8) | (depth == 64)
        if few.any():  # compare the leaves of small subtrees directly
            small = pairs[:, few]
            width = small[3] - small[2]
            size = (small[1] - small[0]) * width
            of = np.repeat(np.arange(size.size), size)
            k = np.arange(of.size) - np.repeat(np.cumsum(size) - size, size)
            i, j = small[0][of] + k // width[of], small[2][of] + k % width[of]
            near = (i < j) & (np.bitwise_count(values[i] ^ values[j]) <= budget)
            yield i[near], j[near]
            pairs = pairs[:, ~few]
            a, a_end, b, b_end, spent = pairs
        if not pairs.size:
            continue
        zeros = np.concatenate([[0], np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1) == 0)])
        a_mid, b_mid = a + zeros[a_end] - zeros[a], b + zeros[b_end] - zeros[b]
        children = np.concatenate(
            [
                [a, a_mid, b, b_mid, spent],
                [a_mid, a_end, b_mid, b_end, spent],
                [a, a_mid, b_mid, b_end, spent + 1],
                np.where(a == b, 0, [a_mid, a_end, b, b_mid, spent + 1]),  # its mirror image is above
            ],
            axis=1,
        )
        children = children[:, (children[1] > children[0]) & (children[3] > children[2]) & (children[4] <= budget)]
        todo += [(depth + 1, children[:, k : k + FRONTIER]) for k in range(0, children.shape[1], FRONTIER)]


def spanning_forest(n: int, pairs: Iterator[tuple]) -> np.ndarray:
    """The smallest member of every node's component, from batches of linked pairs."""
    root = np.arange(n)
    for i, j in pairs:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def fingerprint_links(distinct: DataFrame, max_bits: int, leaves_per_subtree: int) -> DataFrame:
    """Edges ``a, b`` that connect the different ``fingerprint`` values within ``max_bits``."""
    prefix = lambda bits: F.shiftrightunsigned("fingerprint", 64 - bits).cast("int") if bits else F.lit(0)
    counts = np.zeros(2**MAX_PREFIX, np.int64)
    for row in distinct.groupBy(prefix(MAX_PREFIX).alias("top")).count().collect():
        counts[row["top"]] = row["count"]
    depth = 0
    while depth < MAX_PREFIX and counts.reshape(2**depth, -1).sum(axis=1).max() > leaves_per_subtree:
        depth += 1
    masks = [sum(1 << k for k in ks) for n in range(min(max_bits, depth) + 1) for ks in combinations(range(depth), n)]

    def forest(group: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        low, high = int(group["low"].iloc[0]), int(group["high"].iloc[0])
        middle = values.size if low == high else int(np.searchsorted(values, np.uint64(high << (64 - depth))))
        left = range(0, middle)
        right = left if low == high else range(middle, values.size)
        root = spanning_forest(values.size, linked_pairs(values, left, right, (low ^ high).bit_count(), depth, max_bits))
        joined = np.flatnonzero(root != np.arange(values.size))
        return pd.DataFrame({"a": values[joined].view(np.int64), "b": values[root[joined]].view(np.int64)})

    return (
        distinct.select("fingerprint", prefix(depth).alias("own"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
        .withColumn("other", F.col("own").bitwiseXOR(F.col("mask")))
        .select("fingerprint", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
        .groupBy("low", "high")
        .applyInPandas(forest, "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int, leaves_per_subtree: int = 8192
) -> DataFrame:
    """One row per document: ``id, fingerprint, component_id``.

    ``component_id`` is the smallest id that can be reached over links between fingerprints
    that differ in at most ``max_bits`` bits.
    """
    marked = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    links = stored(fingerprint_links(distinct, max_bits, leaves_per_subtree).distinct(), "fingerprint-links")
    roots = components(links)
    rooted = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(least, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` with one row left of each group of near duplicates.

    The row with the smallest id stays, null ids last; of rows that share an id, the one whose
    text has the smallest hash. Rows are told apart by their place, so ids need not be unique.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("row")), "documents")
    given, text = F.col("row")[id_col], F.col("row")[text_col]
    rank = F.struct(given.isNull().alias("no_id"), given.alias("given"), F.xxhash64(text).alias("digest"), "place")
    groups = near_duplicates(rows.select(rank.alias("rank"), text.alias("text")), "rank", "text", shingle_words, max_bits)
    winners = groups.where("id.place = component_id.place").select("id.place")
    return rows.join(winners, "place", "left_semi").select("row.*")
