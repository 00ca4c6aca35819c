"""Assignment of rows to shards by a hierarchical weighted hash tree.

Shards are the leaves of a tree of regions and racks. For each row every shard draws an
exponential number from a hash of the row's key and the shard's name, divided by the
shard's weight. A rack's draw is the least of its shards' draws and a region's draw the
least of its racks'; the smallest of several exponential draws is itself such a draw, with
the sum of their weights. A row descends from the root to the child with the least draw.

So a shard gets rows in proportion to its weight, and a changed weight moves rows only into
or out of that shard: draws in every other subtree stay as they were. A new shard takes rows
only into itself.

Defined cases: a null key is a key like any other; a null text has size 1 and the checksum
of an empty text; rows with equal keys share a shard and get different slots; an empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """Shards of equal weight, filling racks and regions in order."""
    return [
        Shard(n, n // (racks_per_region * shards_per_rack), n // shards_per_rack % racks_per_region)
        for n in range(n_shards)
    ]


def draw(key: Column, shard: Shard) -> Column:
    """An exponential draw with the shard's weight as its rate, the same on every machine."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(f"shard {shard.number}")), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(2**53))) / F.lit(shard.weight)


def descend(draws: list[Column], tree: list[Shard]) -> Column:
    """The shard reached from the root; ``draws`` has one draw for each shard of ``tree``."""

    def best(groups: list[list[int]], choose) -> Column:
        """The result of ``choose`` for the group with the least draw."""
        if len(groups) == 1:
            return choose(groups[0])
        lows = [F.array_min(F.array(*[draws[i] for i in g])) for g in groups]
        least = F.least(*lows)
        out = choose(groups[-1])
        for low, g in reversed(list(zip(lows[:-1], groups[:-1]))):
            out = F.when(low == least, choose(g)).otherwise(out)
        return out

    def split(members: list[int], level) -> list[list[int]]:
        return [[i for i in members if level(tree[i]) == v] for v in sorted({level(tree[i]) for i in members})]

    leaf = lambda g: F.lit(tree[g[0]].number)
    rack = lambda g: best([[i] for i in g], leaf)
    region = lambda g: best(split(g, lambda s: s.rack), rack)
    return best(split(list(range(len(tree))), lambda s: s.region), region)


def assign_shards(
    docs: DataFrame, id_col: str, text_col: str, tree: list[Shard], grown: list[Shard], rows_per_block: int = 50_000
) -> DataFrame:
    """One row per document: ``id, size, text_crc32, shard, slot, grown_shard``.

    ``grown_shard`` is the shard under the tree ``grown``. ``slot`` numbers the rows of a
    shard from 0 without gaps: rows fall into blocks by a hash, a small table of block sizes
    gives each block its first slot, and rows are numbered within their block, so no task
    sees more than a block of a shard.
    """
    shards = {s.number: s for s in [*tree, *grown]}
    numbers = sorted(shards)
    n_blocks = max(1, docs.count() // (rows_per_block * len(tree)))

    def placed(*columns: Column) -> DataFrame:
        key = F.col(id_col)
        drawn = docs.select(
            key.alias("id"), *columns, F.array(*[draw(key, shards[n]) for n in numbers]).alias("draws"),
            F.pmod(F.xxhash64(key, F.lit("block")), F.lit(n_blocks)).alias("block"),
        )
        pick = lambda t: descend([F.col("draws")[numbers.index(s.number)] for s in t], t)
        return drawn.withColumns({"shard": pick(tree), "grown_shard": pick(grown)}).drop("draws")

    sizes = placed().groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = placed((F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    return (
        rows.withColumn("nth", F.row_number().over(within))
        .join(starts, ["shard", "block"])
        .select("id", "size", "text_crc32", "shard", (F.col("start") + F.col("nth") - 1).alias("slot"), "grown_shard")
    )
