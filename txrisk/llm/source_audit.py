"""Audit of how the sources of a language differ in their use of words.

Strings are read late. The first pass over the texts passes on only a 64-bit digest of each
term and the number of documents that hold it, which is enough to choose the terms to keep.
The second pass counts the kept terms by source and stores their text beside the digests; from
there on digests are shuffled, and of the text only the smallest and the largest term of each
digest. Where these differ, several terms share the digest and are told apart by their text.
Only rows of the result get their text back.

The share ``p`` of a term in a group is ``1 + floor(10^9 * (count + smoothing) / (N + smoothing * V))``,
with ``N`` occurrences of the ``V`` kept terms in the group. All arithmetic is on whole numbers.

Defined cases: a null text, language or source counts as an empty one; repeated rows count each
time; groups without terms take part with the share of a count of zero; equal values are ranked
by their text in UTF-8 order; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.common import in_block_pairs, split_words, stored

#: a-z and everything beyond ASCII, A-Z in lower case; all else separates terms.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
#: Different terms that a task counts before it passes them on.
HELD_TERMS = 400_000
#: Bits of the map that tells tasks which digests to keep, and so a bound on its size.
MAP_BITS = 1 << 26
#: Shares of one block of terms, and sources of one block of sources.
CELLS, SOURCES = 500_000, 500
SCALE = 1_000_000_000

Digest = Callable[[bytes], int]


def digest_of(term: bytes) -> int:
    return xxhash.xxh64_intdigest(term, 42)


def count_terms(
    docs: DataFrame, by: list[str], digest: Digest, in_docs: bool = False, kept: DataFrame | None = None
) -> DataFrame:
    """``digest, n`` and the columns ``by``: how often each term occurs, or in how many documents.

    With ``kept``, a table of digests, most other terms are left out, and ``term`` is added.
    Each task counts for itself, a term and group in one or more rows.
    """
    kept_bits = docs.sparkSession.sparkContext.broadcast(bit_map(kept)) if kept is not None else None
    columns = [*by, "digest", "n"] + (["term"] if kept_bits else [])

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[tuple, Counter] = defaultdict(Counter)
        held = 0
        for batch in batches:
            for group, text in zip(zip(*(batch[c].to_pylist() for c in by)), batch["text"]):
                counts, seen = total[group], set()
                before = len(counts)
                for words in split_words(text.as_py().translate(LETTERS)):
                    (seen if in_docs else counts).update(words)
                counts.update(seen)
                held += len(counts) - before
                if held > HELD_TERMS:
                    yield from tables(total)
                    held = 0
        yield from tables(total)

    def tables(total: dict) -> Iterator[pa.RecordBatch]:
        for group, counts in total.items():
            digests = np.fromiter(map(digest, counts), np.uint64, len(counts))
            n = np.fromiter(counts.values(), np.int64, len(counts))
            terms = []
            if kept_bits:
                place = digests % np.uint64(MAP_BITS)
                at = np.flatnonzero(kept_bits.value[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                listed = list(counts)
                digests, n, terms = digests[at], n[at], [pa.array([listed[i] for i in at], pa.binary()).cast(pa.string())]
            names = [pa.array([name] * len(n), pa.string()) for name in group]
            yield pa.RecordBatch.from_arrays([*names, pa.array(digests.view(np.int64)), pa.array(n), *terms], columns)
        total.clear()

    types = {"digest": "long", "n": "long"}
    texts = docs.select(*by, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(of_batches, ", ".join(f"{c} {types.get(c, 'string')}" for c in columns))


def bit_map(digests: DataFrame) -> np.ndarray:
    """A map of ``MAP_BITS`` bits in which the bit of every digest is set, whatever their number."""
    # Spark numbers the bits of a map from 1.
    places = digests.select((F.col("digest").bitwiseAND(MAP_BITS - 1) + 1).alias("place"))
    pieces = places.groupBy(F.bitmap_bucket_number("place").alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    whole = np.zeros(MAP_BITS // 8, np.uint8)
    for piece, bits in pieces.toLocalIterator():
        start = (piece - 1) * len(bits)
        whole[start : start + len(bits)] = np.frombuffer(bits, np.uint8)
    return whole


def kept_terms(docs: DataFrame, min_docs: int, digest: Digest) -> tuple[DataFrame, DataFrame]:
    """(counts, names): ``lang, source, digest, split, n`` of the terms that occur in ``min_docs``
    documents of their language, and ``digest, term`` of the digests that one term has.

    ``split`` is null, or the term itself where several terms share the digest.
    """

    def frequent(counts: DataFrame, *key: str) -> DataFrame:
        return counts.groupBy("lang", *key).agg(F.sum("n").alias("n")).where(F.col("n") >= min_docs).select("lang", *key)

    kept = stored(frequent(count_terms(docs, ["lang"], digest, in_docs=True), "digest"), "kept-digests")
    parts = stored(count_terms(docs, ["lang", "source"], digest, kept=kept), "term-counts")
    names = stored(parts.groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "digest-terms")
    shared = names.where("term <> last").select("digest")
    alone = parts.groupBy("lang", "source", "digest").agg(F.sum("n").alias("n")).join(kept, ["lang", "digest"], "left_semi")
    counts = alone.select("lang", "source", "digest", F.lit(None).cast("string").alias("split"), "n")
    if not shared.isEmpty():
        in_docs = count_terms(docs, ["lang"], digest, in_docs=True, kept=shared)
        terms = frequent(in_docs, "digest", "term").join(shared, "digest", "left_semi")
        split = parts.join(terms, ["lang", "digest", "term"], "left_semi").groupBy("lang", "source", "digest", "term")
        counts = counts.join(shared, "digest", "left_anti").unionByName(
            split.agg(F.sum("n").alias("n")).select("lang", "source", "digest", F.col("term").alias("split"), "n")
        )
    return stored(counts, "kept-counts"), names.where("term = last").select("digest", "term")


def share(count: Column, total: Column, n_terms: Column, smoothing: int) -> Column:
    """The share of a term in whole billionths, without overflow at any count."""
    wide = (count + smoothing).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    whole = F.greatest(total + smoothing * n_terms, F.lit(1)).cast("decimal(20,0)")
    return (F.call_function("div", wide, whole) + 1).cast("long")


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value``: the summed differences of all shares for every two sources.

    ``counts`` has ``lang, source, digest, split, p``; ``groups`` has ``lang, source, n_terms, p0``,
    ``p0`` being the share of a term that a source lacks. Terms are dealt over blocks, and so
    are sources if a language has many; a task compares the shares of one block of each.
    """
    sizes = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / SOURCES).cast("int").alias("n_blocks"),
        F.greatest(F.ceil(F.max("n_terms") * F.least(F.count("*"), F.lit(2 * SOURCES)) / CELLS), F.lit(1)).cast("int").alias("n_parts"),
    )
    terms = counts.join(sizes, "lang").select(
        "lang", "source", F.pmod(F.xxhash64("digest", "split"), "n_parts").cast("int").alias("part"), "n_blocks",
        "digest", "split", "p",
    )
    empty = groups.join(sizes, "lang").select(
        "lang", "source", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)).alias("part"), "n_blocks",
        F.lit(None).cast("long").alias("digest"), F.lit(None).cast("string").alias("split"), F.col("p0").alias("p"),
    )
    rows = terms.unionByName(empty)
    rows = in_block_pairs(rows, F.pmod(F.xxhash64("source"), "n_blocks").cast("int"), F.col("n_blocks"))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        lacking = rows[rows["digest"].isna()].sort_values("source")
        sources, blocks = lacking["source"].to_numpy(), lacking["block"].to_numpy()
        used = rows[rows["digest"].notna()]
        term = used.groupby(["digest", "split"], dropna=False, sort=False).ngroup().to_numpy()
        shares = np.tile(lacking["p"].to_numpy(np.int64), (term.max(initial=-1) + 1, 1))
        shares[term, np.searchsorted(sources, used["source"].to_numpy())] = used["p"]
        within = rows["lo"].iloc[0] == rows["hi"].iloc[0]
        found = []
        for i, name in enumerate(sources):
            others = np.arange(len(sources)) > i
            if not within:
                others &= blocks != blocks[i]
            value = np.abs(shares[:, others] - shares[:, i : i + 1]).sum(axis=0)
            found.append(pd.DataFrame({"source": name, "item": sources[others], "value": value}))
        return pd.concat(found).assign(lang=rows["lang"].iloc[0])[["lang", "source", "item", "value"]]

    schema = "lang string, source string, item string, value long"
    once = rows.groupBy("lang", "part", "lo", "hi").applyInPandas(compare, schema)
    once = once.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return once.select("lang", both.alias("two"), "value").select("lang", "two.*", "value")


def divergent_terms(counts: DataFrame, names: DataFrame, top: int) -> DataFrame:
    """``lang, source, item, value``: the ``top`` terms that each source uses most beyond its language.

    ``counts`` has ``lang, source, digest, split, value``. Ties at the last rank keep their rows
    until the terms are there to order them.
    """
    most = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    highest = counts.withColumn("place", F.rank().over(most)).where(F.col("place") <= top)
    named = highest.join(names, "digest", "left").withColumn("item", F.coalesce("split", "term"))
    in_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return named.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= top).select(
        "lang", "source", "item", "value", "rank"
    )


def audit_sources(
    docs: DataFrame, lang_col: str, source_col: str, text_col: str, min_docs: int = 30, smoothing: int = 5, top: int = 50,
    digest: Digest = digest_of,
) -> DataFrame:
    """``lang, source, part, item, value, rank``, ranks from 1 in each group and part.

    Part ``pair`` gives every other source of the language as ``item``, and how far the shares
    of all kept terms are apart in sum. Part ``term`` gives the ``top`` terms whose share in the
    source is furthest above that in the whole language. A term is kept if ``min_docs``
    documents of its language hold it.
    """
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    docs = docs.select(text(lang_col).alias("lang"), text(source_col).alias("source"), text(text_col).alias("text"))
    counts, names = kept_terms(docs, min_docs, digest)
    in_lang = stored(counts.groupBy("lang", "digest", "split").agg(F.sum("n").alias("n_lang")), "language-counts")
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "n_terms", "lang_total"])
    groups = stored(groups.withColumn("p0", share(F.lit(0), F.col("total"), F.col("n_terms"), smoothing)), "source-totals")
    of_group = share(F.col("n"), F.col("total"), F.col("n_terms"), smoothing)
    shares = counts.join(groups, ["lang", "source"]).withColumn("p", of_group)
    pairs = source_distances(shares.select("lang", "source", "digest", "split", "p"), groups)
    in_order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.withColumn("rank", F.row_number().over(in_order))
    same = (F.col("a.lang") == F.col("b.lang")) & (F.col("a.digest") == F.col("b.digest")) & F.col("a.split").eqNullSafe(F.col("b.split"))
    of_lang = share(F.col("n_lang"), F.col("lang_total"), F.col("n_terms"), smoothing)
    above = shares.alias("a").join(in_lang.alias("b"), same).select("a.*", (F.col("p") - of_lang).alias("value")).where("value > 0")
    terms = divergent_terms(above.select("lang", "source", "digest", "split", "value"), names, top)
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank"
    )
