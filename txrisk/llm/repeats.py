"""Passages that occur more than once in a corpus, found by a depth-limited radix sort.

Every byte position starts a suffix, and only its first ``width`` bytes matter. Suffixes are
put in order by passes over digits, from the most significant on; one that is alone in its
group has no equal and leaves. After the last pass the groups of more than one suffix are
exactly the repeated strings.

Digits are chosen so that neighbouring suffixes share them and travel as one row, a run:

1. the least hash among the short grams of the suffix's first ``width`` bytes;
2. the text of the whole run: where it occurs again, so does each of its suffixes;
3. for runs that share digit 1 but differ in digit 2, the first ``width`` bytes themselves.

Texts are known by their digest, so copies share all later work. Runs are pre-aggregated
before each shuffle. A group of more runs than one task should hold takes its last pass as a
distributed aggregate.

Defined cases: null texts are empty; texts shorter than ``width`` are kept whole; repeated
rows are repeats of each other; documents are never joined by id; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.common import join_lookup, slices, stored

#: Bytes of a gram; a power of two, at most ``width``.
GRAM = 64
BASE = 0x100000001B3
#: Longer runs are cut, so that one row stays small in a text that repeats a few bytes.
MAX_RUN = 4096
SLICE_BYTES = 1 << 20
RUNS = "key binary, start int, windows int, digit long, run long, minima int"
#: The most texts with repeats whose spans are sent to every task, rather than texts to their spans.
FEW_TEXTS = 200_000


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each position on."""
    h, n = data.astype(np.uint64) + np.uint64(1), 1
    while n < GRAM:
        h = h[:-n] * np.uint64(pow(BASE, n, 1 << 64)) + h[n:]
        n *= 2
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(31))


def runs(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same least gram: text number, start, windows, digit, minima.

    Of equal hashes the first counts. ``minima`` is the number of places that the least gram
    of the run's suffixes has; equal suffixes always have it at different places.
    """
    size = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if data.size < width:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    text = np.repeat(np.arange(len(texts)), size)
    grams = gram_hashes(data)
    place_bits = np.uint64((1 << int(data.size).bit_length()) - 1)
    least, n, span = grams & ~place_bits | np.arange(grams.size, dtype=np.uint64), 1, width - GRAM + 1
    while 2 * n <= span:
        least = np.minimum(least[:-n], least[n:])
        n *= 2
    rest = span - n
    least = np.minimum(least[: least.size - rest], least[rest:])
    at = np.flatnonzero(text[: least.size] == text[width - 1 :])
    place = (least[at] & place_bits).astype(np.int64)
    digit, own = grams[place], text[at]
    if not at.size:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.ones(at.size, bool)
    new[1:] = (digit[1:] != digit[:-1]) | (own[1:] != own[:-1])
    first = np.flatnonzero(new)
    length = np.diff(first, append=at.size)
    if length.max() > MAX_RUN:
        parts = -(-length // MAX_RUN)
        nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        first = np.repeat(first, parts) + nth * MAX_RUN
        length = np.diff(first, append=at.size)
    moved = np.ones(at.size, np.int64)
    moved[1:] = place[1:] != place[:-1]
    moved[first] = 1
    offset = np.cumsum(size) - size
    return own[first], at[first] - offset[own[first]], length, digit[first], np.add.reduceat(moved, first)


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def all_runs(docs: DataFrame, text_col: str, width: int) -> DataFrame:
    """The runs of every text, with the hash of each run's text as its second digit."""
    text = F.col(text_col).cast("binary")
    rows = docs.select(text_key(text).alias("key"), text.alias("text")).where(F.octet_length("text") >= width)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["key", "start", "windows", "digit", "run", "minima"]
        for batch in batches:
            for part in slices(batch, batch["text"], SLICE_BYTES):
                texts = part["text"].to_pylist()
                own, start, windows, digit, minima = runs(texts, width)
                places = zip(own.tolist(), start.tolist(), (start + windows + width - 1).tolist())
                run = np.fromiter((xxhash.xxh64_intdigest(texts[t][a:b]) for t, a, b in places), np.uint64, own.size)
                columns = [
                    part["key"].take(pa.array(own)), pa.array(start, pa.int32()), pa.array(windows, pa.int32()),
                    pa.array(digit.view(np.int64)), pa.array(run.view(np.int64)), pa.array(minima, pa.int32()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(of_batches, RUNS)


def repeated_in_group(width: int):
    """The last pass within one task: spans of a run's text that are covered by strings which
    start at more than one place in the group."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group["windows"].to_numpy()
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(t[i : i + width]) for t, n in zip(group["text"], sizes) for i in range(n)),
            np.uint64, sizes.sum(),
        )
        row = np.repeat(np.arange(sizes.size), sizes)
        place = np.arange(row.size) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        _, of, count = np.unique(hashes ^ group["digit"].to_numpy().view(np.uint64)[row], return_inverse=True, return_counts=True)
        hit = (count[of] > 1) & (group["copies"].to_numpy()[row] == 1)
        row, place = row[hit], place[hit]
        new = np.ones(row.size, bool)
        new[1:] = (row[1:] != row[:-1]) | (place[1:] > place[:-1] + width)
        last = np.roll(new, -1)
        start = group["start"].to_numpy()
        return pd.DataFrame({
            "key": group["key"].to_numpy()[row[new]],
            "start": start[row[new]] + place[new],
            "stop": start[row[last]] + place[last] + width,
        })

    return compare


def repeated_spans(
    docs: DataFrame, text_col: str, width: int, runs_per_task: int = 4000, max_group: int = 50_000
) -> DataFrame:
    """``key, spans`` for each different text with repeated passages.

    ``key`` is ``text_key`` of the text; ``spans`` are the maximal byte ranges that strings
    of ``width`` bytes cover which also start elsewhere, as half-open ranges in order.
    """
    every = stored(all_runs(docs, text_col, width), "runs")
    shared = every.groupBy("digit").agg(F.sum("minima").alias("n")).where("n > 1")
    found = stored(every.join(shared, "digit", "left_semi"), "shared-runs")
    where = F.struct("key", "start", "windows")
    classes = stored(
        found.groupBy("digit", "run").agg(F.count("*").alias("copies"), F.sum("minima").alias("minima"), F.min(where).alias("at")),
        "run-classes",
    )
    whole = classes.where("copies > 1").select("digit", "run")
    covered = found.join(whole, ["digit", "run"], "left_semi")
    spans = covered.select("key", "start", (F.col("start") + F.col("windows") + width - 1).alias("stop"))

    groups = classes.groupBy("digit").agg(F.count("*").alias("members"), F.max(F.expr("copies = 1 and minima > 1")).alias("inner"))
    open_groups = groups.where("members > 1 or inner").select("digit", "members")
    todo = classes.join(open_groups, "digit").select("at.*", "digit", "run", "copies", "members")
    by_text = stored(todo.groupBy("key").agg(F.collect_list(F.struct("start", "windows", "digit", "run", "copies", "members")).alias("runs")), "open-runs")
    text = F.col(text_col).cast("binary")
    texts = docs.select(text_key(text).alias("key"), text.alias("text"))
    opened = join_lookup(texts, by_text, ["key"], "inner", FEW_TEXTS).select("key", "text", F.inline("runs"))
    one_each = opened.groupBy("digit", "run").agg(
        F.first(F.struct("key", "start", "windows", "copies", "members", F.expr(f"substring(text, start + 1, windows + {width - 1})").alias("text"))).alias("at")
    )
    compared = stored(one_each.select("digit", "at.*"), "open-texts")
    n_tasks = max(1, compared.count() // runs_per_task)
    small = compared.where(F.col("members") <= max_group).withColumn("task", F.pmod("digit", F.lit(n_tasks)))
    spans = spans.union(small.groupBy("task").applyInPandas(repeated_in_group(width), "key binary, start int, stop int"))

    large = compared.where(F.col("members") > max_group).select("*", F.explode(F.expr("sequence(0, windows - 1)")).alias("place"))
    strings = large.select("key", "digit", "copies", (F.col("start") + F.col("place")).alias("start"), F.xxhash64(F.expr(f"substring(text, place + 1, {width})")).alias("string"))
    again = strings.groupBy("digit", "string").count().where("count > 1").select("digit", "string")
    spans = spans.union(strings.where("copies = 1").join(again, ["digit", "string"], "left_semi").select("key", "start", F.col("start") + width))

    in_text = Window.partitionBy("key").orderBy("start", "stop")
    reach = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.distinct()
        .withColumn("new", F.coalesce((F.col("start") > reach).cast("int"), F.lit(1)))
        .withColumn("island", F.sum("new").over(in_text))
        .groupBy("key", "island").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    )


def remove_repeats(docs: DataFrame, text_col: str, width: int = 200, carry: list[str] | None = None, **sizes: int) -> DataFrame:
    """``row, spans, kept`` for every row of ``docs``.

    ``row`` holds the columns named in ``carry`` (default: all), ``spans`` the repeated byte
    ranges (see ``repeated_spans``, which takes ``sizes``) and ``kept`` the other bytes.
    """
    lookup = stored(repeated_spans(docs, text_col, width, **sizes), "repeated-spans")
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.struct(*(carry or ["*"])).alias("row"), text.alias("text"), text_key(text).alias("key"))
    marked = join_lookup(rows, lookup, ["key"], "left", FEW_TEXTS)
    spans = F.coalesce("spans", F.array().cast(lookup.schema["spans"].dataType))
    starts = F.concat(F.array(F.lit(0)), F.transform("spans", lambda s: s["stop"]))
    stops = F.concat(F.transform("spans", lambda s: s["start"]), F.array(F.octet_length("text")))
    pieces = F.transform(F.arrays_zip(starts.alias("a"), stops.alias("b")), lambda g: F.substring(F.col("text"), g["a"] + 1, g["b"] - g["a"]))
    kept = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece))
    return marked.select("row", spans.alias("spans"), F.when(F.col("spans").isNull(), F.col("text")).otherwise(kept).alias("kept"))
