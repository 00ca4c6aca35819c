"""Removal of benchmark items from training text with a generalised suffix automaton.

The items' normalised words go into one automaton, whose states are the sets of equal-ending
word sequences. A document's words are streamed through it while the length of the longest
match that ends at the current word is tracked. Words are hit where that match reaches the
length limit, or where it covers a whole item that is shorter than the limit.

Items are taken in blocks of bounded size, each with its own automaton and its own pass over
the documents, so neither the Spark driver nor an executor holds more than one block.

Defined cases: null texts have no words; items without words match nothing; repeated items
count by their ids, once each; a null item id is left out of ids and counts but still marks
words; documents are never joined, so repeated rows and null ids pass unchanged; an empty
table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import stored

#: Words after lower-casing A-Z: digits, a-z and everything beyond ASCII.
SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
CLEAN = bytes(b" "[0] if b in SEPARATORS else b for b in range(256))
WORD = re.compile(rb"[^ ]+")


def normalise(text: bytes | None) -> bytes:
    """Lower-cased text of the same length with a space for each byte that is not in a word."""
    return (text or b"").lower().translate(CLEAN)


class SuffixAutomaton:
    """All word sequences of some items; ``limit`` is the length from which a match counts."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], limit: int):
        self.limit = limit
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: By state: the items whose whole text, shorter than the limit, the state's longest sequence is.
        self.whole: dict[int, set[str]] = {}
        #: By state: the items that hold its sequence of exactly ``limit`` words.
        self.windows: dict[int, set[str]] = {}
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                while self.length[self.link[state]] >= limit:
                    state = self.link[state]
                if n >= limit:
                    self.windows.setdefault(state, set()).update([item] if item is not None else [])
            if 0 < len(words) < limit:
                self.whole.setdefault(state, set()).update([item] if item is not None else [])
        #: By state: the nearest state on its way to the root, itself included, that is a whole item.
        self.nearest = [-1] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.whole else self.nearest[self.link[state]]

    def _add(self, length: int, link: int, following: dict[bytes, int]) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the sequences that reach it from ``state`` and its suffixes."""
        copy = self._add(self.length[state] + 1, self.link[target], dict(self.next[target]))
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the sequence at ``last`` followed by ``word``, which may exist already."""
        target = self.next[last].get(word)
        if target is not None:
            return target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            fits = self.length[target] == self.length[state] + 1
            self.link[new] = target if fits else self._split(state, word, target)
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """The maximal runs of hit words (start, stop) and the items found."""
        following, link, lengths, limit, nearest = self.next, self.link, self.length, self.limit, self.nearest
        root = following[0]
        state = length = 0
        runs: list[tuple[int, int]] = []
        items: set[str] = set()
        for at, word in enumerate(words, 1):
            if state:
                step = following[state].get(word)
                while step is None and state:
                    state = link[state]
                    length = lengths[state]
                    step = following[state].get(word)
            else:
                step = root.get(word)
            if step is None:
                length = 0
                continue
            state, length = step, length + 1
            reach = 0
            if length >= limit:
                window = state
                while lengths[link[window]] >= limit:
                    window = link[window]
                items |= self.windows[window]
                reach = length
            short = nearest[state]
            if short == state and length < lengths[state]:
                short = nearest[link[state]]
            while short > 0:
                items |= self.whole[short]
                reach = max(reach, lengths[short])
                short = nearest[link[short]]
            if reach:
                start = at - reach
                while runs and runs[-1][1] >= start:
                    start = min(start, runs.pop()[0])
                runs.append((start, at))
        return runs, items


def merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of half-open runs as maximal runs in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(runs):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def blocks(items: DataFrame, id_col: str, text_col: str, words_per_block: int) -> Iterator[list]:
    """The items' ids and words, in lists of at most ``words_per_block`` words or one item."""
    block, size = [], 0
    for row in items.select(F.col(id_col).cast("string"), F.col(text_col).cast("binary")).toLocalIterator():
        words = normalise(row[1]).split()
        if block and size + len(words) > words_per_block:
            yield block
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield block


def find_items(
    docs: DataFrame, text_col: str, items: DataFrame, item_id_col: str, item_text_col: str,
    min_words: int = 10, carry: list[str] | None = None, words_per_block: int = 2_000_000,
) -> DataFrame:
    """``row, n_words, hit_spans, item_ids`` for every row of ``docs``.

    ``row`` holds the columns named in ``carry``, by default all. ``hit_spans`` are the maximal runs of words that lie in
    an occurrence of ``min_words`` consecutive item words, or of a whole shorter item, as
    half-open ranges of word numbers. ``item_ids`` are the items found, sorted as strings.
    """
    found = docs.select(F.struct(*(carry or ["*"])).alias("row"), F.col(text_col).cast("binary").alias("text")).withColumns(
        {"n_words": F.lit(0).cast("long"), "hit_spans": F.array().cast("array<struct<start:long,stop:long>>"),
         "item_ids": F.array().cast("array<string>")}
    )
    schema = found.schema

    def matcher(shared):
        def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = SuffixAutomaton(shared.value, min_words)
            for batch in batches:
                counts, spans, ids = [], [], []
                before = zip(batch["hit_spans"].to_pylist(), batch["item_ids"].to_pylist())
                for text, (old_spans, old_ids) in zip(batch["text"], before):
                    words = normalise(text.as_py()).split()
                    runs, items = automaton.match(words)
                    counts.append(len(words))
                    runs = merged(runs + [(s["start"], s["stop"]) for s in old_spans])
                    spans.append([{"start": a, "stop": b} for a, b in runs])
                    ids.append(sorted(items.union(old_ids)))
                new = [pa.array(v, batch[n].type) for n, v in (("n_words", counts), ("hit_spans", spans), ("item_ids", ids))]
                yield pa.RecordBatch.from_arrays([batch["row"], batch["text"], *new], batch.schema.names)

        return of_batches

    passes = 0
    for block in blocks(items, item_id_col, item_text_col, words_per_block):
        if passes:
            found = stored(found, "item-matches")
        found = found.mapInArrow(matcher(docs.sparkSession.sparkContext.broadcast(block)), schema)
        passes += 1
    return found.drop("text")


def without_spans(text: str | None, spans: list[dict]) -> str | None:
    """The text without the bytes from the first to the last word of each span."""
    if not spans:
        return text
    data = text.encode()
    words = [m.span() for m in WORD.finditer(normalise(data))]
    kept, at = [], 0
    for span in spans:
        kept.append(data[at : words[span["start"]][0]])
        at = words[span["stop"] - 1][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_items(
    docs: DataFrame, text_col: str, items: DataFrame, item_id_col: str, item_text_col: str, min_words: int = 10
) -> DataFrame:
    """The rows of ``docs`` with every passage of an item cut out of the text.

    Documents of which no word is left go; texts without a hit, and all other columns, stay
    as they are.
    """
    cut = F.udf(without_spans, "string", useArrow=True)
    found = find_items(docs, text_col, items, item_id_col, item_text_col, min_words)
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    text, hit = F.col("row")[text_col], F.size("hit_spans") > 0
    return (
        found.where((F.col("n_words") == 0) | (n_hit < F.col("n_words")))
        .withColumn("text", F.when(hit, cut(F.when(hit, text), "hit_spans")).otherwise(text))
        .select(*[F.col("text").alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns])
    )
