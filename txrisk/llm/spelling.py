"""Grouping of spelling variants: words one edit apart, each led to its most frequent form.

Two words are near if one inserted, deleted or replaced code point turns one into the other.
That is so exactly if their common prefix and common suffix together reach the longer one's
length less one, which is tested for whole tiles of words at once: the words' code points lie
in two padded matrices, one forward and one backward, and the tile's rows are compared with
each other column by column.

An edit leaves the first or the second half of a word whole. Words therefore go to tiles by
the hash of either half, which loses no pair and keeps the work in proportion to the number of
words. Halves that many words share are dealt over several blocks, and every pair of blocks is
a tile of its own, so a tile holds a bounded number of words.

Defined cases: null and empty texts have no words; repeated rows count each time; of near words
with the same count the smallest in code-point order is the form; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import in_block_pairs, split_words, stored

#: Latin-1 letters and the two signs among them, A-Z in lower case; all else separates words.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0xC0 else 0x20 for b in range(256))
#: Different words that a task counts before it passes them on.
HELD_WORDS = 400_000
#: Matrix cells of one comparison.
CELLS = 1_000_000


def letters_only(text: str | None) -> bytes:
    """The text in Latin-1 with a space for every character that is in no word."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS)


def count_words(docs: DataFrame, text_col: str, min_length: int = 1) -> DataFrame:
    """``word, n``: how often each word of at least ``min_length`` code points occurs."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for words in split_words(letters_only(text.as_py())):
                    counts.update([w for w in words if len(w) >= min_length])
                    if len(counts) > HELD_WORDS:
                        yield table_of(counts)
                        counts.clear()
        yield table_of(counts)

    def table_of(counts: Counter) -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in counts], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

    partial = docs.select(F.col(text_col).alias("text")).mapInArrow(of_batches, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def code_points(words: list[str]) -> np.ndarray:
    """One row of code points a word, padded with zeros."""
    width = max(map(len, words))
    return np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)


def common_prefixes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the common prefix of each row of ``a`` with each row of ``b``."""
    same, length = np.ones((len(a), len(b)), bool), np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, np.where(b == 0, 1, b).T):
        same &= x[:, None] == y
        if not same.any():
            break
        length += same
    return length


def near_in_tile(words: np.ndarray, size: int, half: np.ndarray, last: np.ndarray, block: np.ndarray, pair: bool):
    """Index pairs of near words among words of ``size`` and ``size + 1`` code points.

    ``half`` is the hash of the half that a word came by, ``last`` whether it is the second.
    A pair that shares both halves is taken by the first one only. If ``pair`` is set, only
    words of different blocks are compared.
    """
    lengths = np.char.str_len(words)
    step = max(1, min(int(CELLS**0.5), CELLS // (size + 1)))
    starts = range(0, len(words), step)
    forward = lambda k: code_points(words[k : k + step].tolist())
    backward = lambda k: code_points([w[::-1] for w in words[k : k + step].tolist()])
    for i in starts:
        ahead, back = forward(i), backward(i)
        for j in (k for k in starts if k >= i):
            a, b = slice(i, i + step), slice(j, j + step)
            prefix = common_prefixes(ahead, forward(j))
            reach = prefix + common_prefixes(back, backward(j))
            longer = np.maximum.outer(lengths[a], lengths[b])
            shorter = np.minimum.outer(lengths[a], lengths[b])
            near = (reach >= longer - 1) & (shorter == size) & (prefix < longer)
            near &= (half[a][:, None] == half[b]) & (last[a][:, None] == last[b])
            near &= ~last[a][:, None] | (prefix < size // 2)
            if pair:
                near &= block[a][:, None] != block[b]
            rows, columns = np.nonzero(np.triu(near, 1) if i == j else near)
            yield rows + i, columns + j


def near_words(words: DataFrame, min_length: int, tile_rows: int = 1000) -> DataFrame:
    """``word, n_near, best`` for every word that has near words, from ``word, n``.

    ``best`` holds the near word of the largest count as ``(less, form)``, ``less`` being the
    negative count.
    """
    size = F.length("word")
    members = words.select("word", "n", F.explode(F.array(size - 1, size)).alias("size")).where(F.col("size") >= min_length)
    half = F.floor(F.col("size") / 2).cast("int")
    members = members.select(
        "*", F.explode(F.array(
            F.struct(F.lit(False).alias("last"), F.expr("left(word, size div 2)").alias("part")),
            F.struct(F.lit(True).alias("last"), F.right("word", F.col("size") - half).alias("part")),
        )).alias("h"),
    ).select("word", "n", "size", "h.last", F.xxhash64("size", "h.last", "h.part").alias("half"))
    n_tiles = max(1, -(-4 * words.count() // tile_rows))
    members = members.withColumn("tile", F.pmod("half", F.lit(n_tiles)))
    blocks = members.groupBy("tile").agg(F.ceil(F.count("*") / (2 * tile_rows)).cast("int").alias("blocks"))
    members = members.join(blocks, "tile")
    members = in_block_pairs(members, F.pmod(F.xxhash64("word"), "blocks").cast("int"), F.col("blocks"))

    def of_tile(tile: pa.Table) -> pa.Table:
        word = np.array(tile["word"].to_pylist())
        n, sizes, last, half, block = (tile[c].to_numpy() for c in ("n", "size", "last", "half", "block"))
        order = np.lexsort((word, -n))
        place = np.empty(len(word), np.int64)
        place[order] = np.arange(len(word))
        n_near, best = np.zeros(len(word), np.int64), np.full(len(word), len(word))
        pair = tile["lo"][0].as_py() != tile["hi"][0].as_py()
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for rows, columns in near_in_tile(word[at], int(size), half[at], last[at], block[at], pair):
                for a, b in ((at[rows], at[columns]), (at[columns], at[rows])):
                    np.add.at(n_near, a, 1)
                    np.minimum.at(best, a, place[b])
        found = np.flatnonzero(n_near)
        form = order[best[found]]
        return pa.table({
            "word": pa.array(word[found].tolist(), pa.string()), "n_near": n_near[found],
            "form": pa.array(word[form].tolist(), pa.string()), "less": -n[form],
        })

    found = members.groupBy("tile", "lo", "hi").applyInArrow(of_tile, "word string, n_near long, form string, less long")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the end of the chain of forms that starts at each word.

    ``forms`` has ``word, form``. Each pass doubles the distance covered. A form is several
    times as frequent as its word, so chains are short and have no circle.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        further = roots.join(ahead, "root", "left")
        roots = stored(further.select("word", F.coalesce("ahead", "root").alias("root")), "word-roots")


def variant_groups(
    docs: DataFrame, text_col: str, min_length: int = 6, min_count: int = 5, min_ratio: int = 5, tile_rows: int = 1000
) -> DataFrame:
    """``word, n, n_near, form, form_n, root`` for every word of the texts.

    Words are maximal runs of Latin-1 letters, A-Z lower-cased, of at least ``min_length`` code
    points that occur ``min_count`` times. ``form`` is the most frequent near word, if it occurs
    at least ``min_ratio`` times as often; ``root`` is where the forms lead to in the end.
    """
    words = stored(count_words(docs, text_col, min_length).where(F.col("n") >= min_count), "word-counts")
    near = near_words(words, min_length, tile_rows)
    form_n = -F.col("best.less")
    leads = F.coalesce(form_n >= min_ratio * F.col("n"), F.lit(False))
    forms = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(leads, F.col("best.form")).alias("form"), F.when(leads, form_n).alias("form_n"),
    ), "word-forms")
    roots = follow(forms.where("form is not null"))
    return forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
