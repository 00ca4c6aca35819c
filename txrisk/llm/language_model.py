"""Log-probabilities of texts by online logistic context mixing.

A text is a sequence of lower-cased words and an end mark. Every word has a bit code, short
for frequent words, and several predictors guess each bit:

* how often either bit follows the bits before, whatever the context;
* the word that most often followed the two words before in training, found by their hash;
* the word that last followed the word before in the same text.

Their guesses are added in the logistic domain with weights. A gate selects the weights: how
often the remembered word was seen, whether the one before it came true, and how many bits of
the code the remembered words have got right so far. Weights start from a fit on all training
texts and are refined while a text is read, each step after the bits it learned from have been
scored.

Words outside the code have a common mark in it. Behind the mark, half the probability goes to
the training words without a code, by their counts, and half to any spelling, by a letter
model. Counts of all words stay in a Spark table that grows with the corpus and is joined. What
is sent to tasks is bounded: ``CODED_WORDS`` words, and a memory of word contexts that has
more slots for more text, up to ``MAX_SLOT_BITS``; contexts that share a slot leave it to the
most frequent one.

A unigram score with add-half smoothing goes with it as a baseline.

Defined cases: null texts are empty and consist of the end mark; equal texts get equal scores;
without training texts every word is spelled; other columns are ignored; an empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import slices, stored

END = b"\n"
#: Words with a code of their own: at most 2 ** WORD_BITS with the mark of all others.
WORD_BITS, CODED_WORDS = 18, 200_000
#: Log2 of the slots for word contexts.
MIN_SLOT_BITS, MAX_SLOT_BITS = 11, 22
CHECK_BITS = 12
#: A text's weights are refined after this many words, then whenever it has doubled, up to every LAST_STEP words.
FIRST_STEP, LAST_STEP = 64, 4096
#: Bytes of text worked on together, and those whose contexts name one word each.
SLICE_BYTES, COUNT_BYTES = 1 << 19, 1 << 23
#: For the fit of the first weights, bits are counted by their guess from how often they occur, in steps of 1 / GUESS_STEPS.
GUESS_STEPS, GUESS_LEVELS, FIT_STEPS = 8, 256, 50
MIX = np.uint64(0x9E3779B97F4A7C15)
N_INPUTS, N_GATES = 3, 40


class WordCode:
    """A prefix code for words with descending ``counts``, and how likely each of its bits is."""

    def __init__(self, counts: np.ndarray):
        self.length = np.maximum(1, np.ceil(np.log2(counts.sum() / counts))).astype(np.int64)
        self.depth = int(self.length.max())
        width = 1 << (self.depth - self.length)
        self.path = np.cumsum(width) - width
        self.first = np.cumsum(self.length) - self.length
        step = np.arange(self.length.sum()) - np.repeat(self.first, self.length)
        #: The place of every bit in the code of its word.
        self.bit = step.astype(np.int8)
        path = np.repeat(self.path, self.length)
        node = np.unique(1 << step | path >> (self.depth - step), return_inverse=True)[1]
        bit = path >> (self.depth - 1 - step) & 1
        weight = np.repeat(counts, self.length)
        ones, total = np.bincount(node, weight * bit), np.bincount(node, weight)
        favour = np.log((ones + 0.01) / (total - ones + 0.01))[node]
        #: For every bit of every word, the guess in the logistic domain that it has its value.
        self.guess = np.where(bit == 1, favour, -favour).astype(np.float16)

    def shared_bits(self, words: np.ndarray, expected: np.ndarray) -> np.ndarray:
        """How many bits the codes of two words share from the start; -1 where none is expected."""
        differ = self.path[words] ^ self.path[expected]
        return np.where(expected < 0, -1, self.depth - np.frexp(differ.astype(np.float64))[1])


class LetterModel:
    """Log10 probabilities of spellings: each byte after the three before, learned from different words."""

    def __init__(self, words: list[bytes]):
        data, context = self.contexts(words)
        pair = np.bincount((context & 255) * 256 + data, minlength=1 << 16).reshape(256, 256) + 1 / 64
        pair /= pair.sum(axis=1, keepdims=True)
        triple = np.bincount(self.row(context) * 256 + data, minlength=1 << 20).reshape(-1, 256).astype(np.float32)
        self.pair = pair.astype(np.float32)
        self.known, self.total = triple.astype(np.float32), triple.sum(axis=1)

    @staticmethod
    def contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All bytes of the words, each word closed by a space, and the three bytes before each."""
        data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.int64)
        size = np.array([len(w) + 1 for w in words], np.int64)
        place = np.arange(data.size) - np.repeat(np.cumsum(size) - size, size)
        return data, sum(np.where(place >= k, np.roll(data, k), 0) << 8 * (k - 1) for k in (1, 2, 3))

    @staticmethod
    def row(context: np.ndarray) -> np.ndarray:
        return (context * 0x9E3779B1 >> 16) & 4095

    def score(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        data, context = self.contexts(words)
        row, size = self.row(context), np.array([len(w) + 1 for w in words])
        chance = (self.known[row, data] + 4 * self.pair[context & 255, data]) / (self.total[row] + 4)
        return np.add.reduceat(np.log10(chance), np.cumsum(size) - size)


@dataclass
class MixingModel:
    """The coded words, what followed which words, and the weights to start from."""

    ids: dict[bytes, int]
    counts: np.ndarray
    code: WordCode
    letters: LetterModel
    memory: np.ndarray
    weights: np.ndarray

    @property
    def other(self) -> int:
        """The mark of words without a code."""
        return self.ids[b""]

    def encode(self, kinds: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.ids.get, kinds, repeat(self.other)), np.int64, len(kinds))

    def expected(self, words: np.ndarray, size: np.ndarray, own: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What the corpus and the text itself remember after the words before: two expected words
        (-1: none) and how sure the corpus is: 1 seen once, 2 more often, 3 if it was right about the word
        before. ``own`` says that the corpus includes these texts, whose own words then don't count."""
        entry = self.memory.take((hashed := context_hash(words, size, self.ids[END])) >> np.uint64(65 - self.memory.size.bit_length()))
        level = (entry >> WORD_BITS & 3).astype(np.int64)
        level[entry >> (WORD_BITS + 2) != check_of(hashed)] = 0
        corpus = (entry & ((1 << WORD_BITS) - 1)).astype(np.int64)
        if own:
            level -= corpus == words
        corpus[level <= 0] = -1
        came_true = np.roll(corpus == words, 1)
        came_true[np.cumsum(size) - size] = False
        level[came_true] = 3
        key = np.repeat(np.arange(size.size), size) << WORD_BITS | before(words, size, self.ids[END])[0]
        order = np.argsort(key, kind="stable")
        again = np.flatnonzero(key[order[1:]] == key[order[:-1]])
        text = np.full(words.size, -1)
        text[order[again + 1]] = words[order[again]]
        return corpus, text, level

    def guesses(self, words: np.ndarray, right: list[np.ndarray], level: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """The number of bits of each word, and for every bit what each predictor says of its value and
        the gate. ``right`` tells how many bits each remembered word gets right."""
        length = self.code.length[words]
        at = runs(self.code.first[words], length)
        # Codes are short, so bits are numbered in single bytes.
        bit = self.code.bit.take(at)
        inputs = [self.code.guess.take(at).astype(np.float32)]
        depth, gates = np.minimum((bit + 3) >> 2, 2) + 1, []
        for shared in right:
            shared = np.repeat(shared.astype(np.int8), length)
            told = bit <= shared
            # 1 if right, -1 at the first wrong bit, then 0.
            inputs.append((2 * (bit < shared).view(np.int8) - told).astype(np.float32))
            gates.append(depth * told)
        sure = np.repeat((3 * (level - 1)).astype(np.int8), length)
        return length, inputs, ((gates[0] + sure * (gates[0] > 0)) * 4 + gates[1]).astype(np.int64)

    def followed(self, texts: pa.Array) -> np.ndarray:
        """Each coded word of ``texts``, below the upper bits of the hash of its context."""
        kinds, word, size = index_words(texts)
        words = self.encode(kinds)[word]
        context = context_hash(words, size, self.ids[END]) >> np.uint64(WORD_BITS)
        return (context << np.uint64(WORD_BITS) | words.astype(np.uint64))[words != self.other]

    def count_bits(self, words: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How many bits of training texts have each gate and guesses, as :func:`fitted_weights` takes them."""
        corpus, text, level = self.expected(words, size, own=True)
        right = [self.code.shared_bits(words, corpus), self.code.shared_bits(words, text)]
        # Words in the same situation are worked out once.
        key = ((right[0] + 1) << 8 | (right[1] + 1) << 2 | np.where(corpus < 0, 1, level)) << WORD_BITS | words
        key, times = np.unique(key, return_counts=True)
        state = key >> WORD_BITS
        length, inputs, gate = self.guesses(key & ((1 << WORD_BITS) - 1), [(state >> 8) - 1, (state >> 2 & 63) - 1], state & 3)
        guess = np.clip(np.rint(inputs[0] * GUESS_STEPS) + GUESS_LEVELS // 2, 0, GUESS_LEVELS - 1).astype(np.int64)
        cell = ((gate * 2 + (inputs[1] > 0)) * 2 + (inputs[2] > 0)) * GUESS_LEVELS + guess
        return np.bincount(cell, np.repeat(times, length), N_GATES * 4 * GUESS_LEVELS)

    @staticmethod
    def refinement(cell: np.ndarray, error: np.ndarray, inputs: list[np.ndarray], n_texts: int) -> np.ndarray:
        """What to add to the weights of each text and gate, given the errors at its bits."""
        total = lambda values: np.bincount(cell, values, n_texts * N_GATES).reshape(n_texts, N_GATES)
        spread = error * (1 - error)
        slope = np.stack([total(error * x) for x in inputs], axis=2)
        # A remembered word says 1 or -1 wherever the gate tells of it, and else 0.
        told, gates = total(spread), np.arange(N_GATES)
        curve = np.stack([total(spread * inputs[0] * inputs[0]), told * (gates // 4 > 0), told * (gates % 4 > 0)], axis=2)
        return slope / (N_INPUTS * curve + 20)

    def score(self, words: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log10 probability of each text's coded words, and the weights that its last ones were scored with."""
        corpus, text, level = self.expected(words, size, own=False)
        right = self.code.shared_bits(words, corpus), self.code.shared_bits(words, text)
        begin, cost = np.cumsum(size) - size, np.zeros(size.size)
        weights = np.repeat(self.weights[None].astype(np.float64), size.size, axis=0)
        at = 0
        while (active := np.flatnonzero(size > at)).size:
            step = min(max(at, FIRST_STEP), LAST_STEP)
            goes_on = size[active] > at + step
            # Texts that end in this step learn nothing more from it.
            for texts, learn in ((active[goes_on], True), (active[~goes_on], False)):
                if not texts.size:
                    continue
                n = np.minimum(size[texts] - at, step)
                word = runs(begin[texts] + at, n)
                length, inputs, gate = self.guesses(words[word], [shared[word] for shared in right], level[word])
                cell = np.repeat(np.repeat(np.arange(texts.size) * N_GATES, n), length) + gate
                of_cell = weights[texts].reshape(-1, N_INPUTS).astype(np.float32).T.copy()
                margin = inputs[0] * of_cell[0].take(cell)
                for x, weight in zip(inputs[1:], of_cell[1:]):
                    margin += x * weight.take(cell)
                against = np.exp(-np.clip(margin, -15, 15))
                bits = np.add.reduceat(length, np.cumsum(n) - n)
                cost[texts] += np.add.reduceat(np.log1p(against), np.cumsum(bits) - bits, dtype=np.float64)
                if learn:
                    weights[texts] += self.refinement(cell, against / (1 + against), inputs, texts.size)
            at += step
        return -cost / np.log(10), weights


@dataclass
class SharedModel:
    """A mixing model whose large parts are sent to tasks once each."""

    words: Broadcast
    memory: Broadcast
    weights: np.ndarray

    def load(self) -> MixingModel:
        return replace(self.words.value, memory=self.memory.value, weights=self.weights)


def runs(start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for ``n`` numbers, for each pair of the two."""
    return np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)


def before(words: np.ndarray, size: np.ndarray, end: int) -> list[np.ndarray]:
    """The word before each word and the one before that; a text follows on end marks."""
    place = runs(np.zeros_like(size), size)
    return [np.where(place >= k, np.roll(words, k), end) for k in (1, 2)]


def context_hash(words: np.ndarray, size: np.ndarray, end: int) -> np.ndarray:
    one, two = before(words, size, end)
    mixed = (one << WORD_BITS | two).astype(np.uint64) * MIX
    return (mixed ^ mixed >> np.uint64(29)) * MIX


def check_of(hashed: np.ndarray) -> np.ndarray:
    """Bits of a context's hash that tell it from others in its slot."""
    return (hashed >> np.uint64(WORD_BITS) & np.uint64((1 << CHECK_BITS) - 1)).astype(np.uint32)


def index_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The different words of ``texts`` (binary, no nulls), the place of each word of each text
    among them, and the number of words of each text. A text ends with the end mark."""
    lower = pc.ascii_lower(texts.cast(pa.string(), safe=False))
    parts = pc.ascii_split_whitespace(lower)
    filled = pc.not_equal(pc.binary_length(parts.flatten()), 0)
    found = parts.flatten().filter(filled).dictionary_encode()
    size = np.bincount(pc.list_parent_indices(parts).filter(filled), minlength=len(texts))
    kinds = [*found.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False), END]
    return kinds, np.insert(found.indices.to_numpy().astype(np.int64), np.cumsum(size), len(kinds) - 1), size + 1


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n``: how often each word occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, batch["text"], 4 * SLICE_BYTES):
                kinds, word, _ = index_words(part["text"])
                counts = np.bincount(word, minlength=len(kinds))
                yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.binary()), pa.array(counts)], ["word", "n"])

    return texts.mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_memory(texts: DataFrame, shared: Broadcast, slot_bits: int) -> np.ndarray:
    """For each slot of context hashes, the most frequent word after one context.

    An entry holds check bits of the context, a level (1: seen once, 2: more often) and the word.
    Each slice of text names one word a context, so that a frequent context has few rows.
    """
    rest_bits = np.uint64(64 - slot_bits)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, batch["text"], COUNT_BYTES):
                # Texts are hashed a few at a time, so that only the keys of the whole slice are held at once.
                followed = [model.followed(piece["text"]) for piece in slices(part, part["text"], SLICE_BYTES)]
                keys, n = np.unique(np.concatenate(followed), return_counts=True)
                if keys.size:
                    first = np.flatnonzero(np.diff(keys >> np.uint64(WORD_BITS), prepend=np.uint64(1 << 63)))
                    most = np.repeat(np.maximum.reduceat(n, first), np.diff(first, append=keys.size))
                    top = np.minimum.reduceat(np.where(n == most, np.arange(keys.size), keys.size), first)
                    keys, n = keys[top], n[top]
                slot, rest = (keys >> rest_bits).astype(np.int32), (keys & ((np.uint64(1) << rest_bits) - np.uint64(1))).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(rest), pa.array(n.astype(np.int32))], ["slot", "rest", "n"])

    # Both counts group by slot first, so one shuffle serves them.
    pairs = texts.mapInArrow(follow, "slot int, rest long, n int").repartition("slot").groupBy("slot", "rest").agg(F.sum("n").alias("n"))
    ranked = F.shiftleft(F.least("n", F.lit(255)), 54).bitwiseOR(F.col("rest"))
    best = pairs.groupBy("slot").agg(F.max(ranked).alias("best")).toArrow()
    slot, rank = best["slot"].to_numpy().astype(np.uint64), best["best"].to_numpy().astype(np.uint64)
    key = slot << rest_bits | rank & ((np.uint64(1) << rest_bits) - np.uint64(1))
    level = np.minimum(rank >> np.uint64(54), 2).astype(np.uint32)
    memory = np.zeros(1 << slot_bits, np.uint32)
    memory[slot] = check_of(key) << np.uint32(WORD_BITS + 2) | level << np.uint32(WORD_BITS) | (key & np.uint64((1 << WORD_BITS) - 1)).astype(np.uint32)
    return memory


def fitted_weights(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``weights`` fitted to the bits that :meth:`MixingModel.count_bits` counted."""
    cell = np.flatnonzero(counts)
    n, gate, state = counts[cell], cell // (4 * GUESS_LEVELS), cell // GUESS_LEVELS
    guess = (cell % GUESS_LEVELS - GUESS_LEVELS // 2) / GUESS_STEPS
    says = lambda told, right: np.where(told > 0, 2 * right - 1, 0)
    inputs = np.stack([guess, says(gate // 4, state >> 1 & 1), says(gate % 4, state & 1)], axis=1)
    sums = lambda values: np.stack([np.bincount(gate, v, N_GATES) for v in values.T], axis=1)
    for _ in range(FIT_STEPS):
        error = 1 / (1 + np.exp(np.clip((weights[gate] * inputs).sum(axis=1), -15, 15)))
        slope, curve = sums((n * error)[:, None] * inputs), sums((n * error * (1 - error))[:, None] * inputs**2)
        weights = weights + slope / (1.5 * curve + 2)
    return weights


def first_weights(texts: DataFrame, shared: SharedModel) -> np.ndarray:
    """Weights that suit the training texts: tasks count all their bits by situation, of which there
    are few, and the weights are fitted to the counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, counts = shared.load(), np.zeros(N_GATES * 4 * GUESS_LEVELS)
        for batch in batches:
            for part in slices(batch, batch["text"], SLICE_BYTES):
                kinds, word, size = index_words(part["text"])
                counts += model.count_bits(model.encode(kinds)[word], size)
        cell = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(counts[cell].astype(np.int64))], ["cell", "n"])

    counts = np.zeros(N_GATES * 4 * GUESS_LEVELS)
    for cell, n in texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    return fitted_weights(counts, shared.weights)


def fit(texts: DataFrame, words: DataFrame, n_train: int) -> SharedModel:
    """The mixing model of training ``texts`` and their stored counts of ``words``."""
    top = words.where("n > 1").orderBy(F.desc("n"), "word").limit(CODED_WORDS).select("word", "n").toArrow()
    counts = dict(zip(top["word"].to_pylist(), top["n"].to_pylist()))
    counts.setdefault(END, min(1, n_train))
    counts[b""] = max(1, n_train - sum(counts.values()))
    order = sorted(counts, key=lambda w: (-counts[w], w))
    numbers = np.array([counts[w] for w in order], np.float64)
    weights = np.zeros((N_GATES, N_INPUTS)) + [1, 1, 0.5]
    ids, code = {w: i for i, w in enumerate(order)}, WordCode(np.maximum(numbers, 1))
    context = texts.sparkSession.sparkContext
    coded = context.broadcast(MixingModel(ids, numbers, code, LetterModel(order), np.zeros(0, np.uint32), weights))
    slot_bits = min(max(int(n_train).bit_length() - 1, MIN_SLOT_BITS), MAX_SLOT_BITS)
    shared = SharedModel(coded, context.broadcast(word_memory(texts, coded, slot_bits)), weights)
    return replace(shared, weights=first_weights(texts, shared))


def score_texts(docs: DataFrame, text_col: str, training: Column, carry: list[str]) -> DataFrame:
    """``row, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``row`` holds the columns in ``carry``. The model learns from rows where ``training`` is
    true. Scores are log10 probabilities of the whole text, by the unigram baseline and by
    the mixing model.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.where(training).select(text.alias("text"))
    words = stored(count_words(texts), "word-counts")
    n_train, n_words = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    shared = fit(texts, words, n_train)
    n_other = float(shared.words.value.counts[shared.words.value.other])
    rows = docs.select(F.struct(*carry).alias("row"), text.alias("text"), F.unhex(F.md5(text)).alias("key"))
    rare_type = "array<struct<word:binary,times:long,spelled:double>>"
    results = f"n_tokens long, n_coded long, log_sum double, coded_score double, rare {rare_type}"
    schema = rows.select("row", "key").schema
    for field in spark.createDataFrame([], results).schema:
        schema = schema.add(field)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.load()
        log_counts = np.log10(model.counts + 0.5)
        for batch in batches:
            for part in slices(batch, batch["text"], SLICE_BYTES):
                kinds, word, size = index_words(part["text"])
                ids = model.encode(kinds)
                words, begin = ids[word], np.cumsum(size) - size
                is_rare = words == model.other
                pairs, times = np.unique(np.repeat(np.arange(size.size), size)[is_rare] * len(kinds) + word[is_rare], return_counts=True)
                kind = pairs % len(kinds)
                spelled = np.zeros(len(kinds))
                spelled[ids == model.other] = model.letters.score([kinds[k] for k in np.flatnonzero(ids == model.other)])
                columns = [pa.array(kinds, pa.binary()).take(pa.array(kind)), pa.array(times), pa.array(spelled[kind])]
                ends = np.searchsorted(pairs, np.arange(size.size + 1) * len(kinds)).astype(np.int32)
                rare = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(columns, ["word", "times", "spelled"]))
                n_coded = np.add.reduceat((~is_rare & (model.counts[words] > 0)).astype(np.int64), begin)
                log_sum = np.add.reduceat(np.where(is_rare, 0, log_counts[words]), begin)
                arrays = [*map(pa.array, (size, n_coded, log_sum, model.score(words, size)[0])), rare]
                yield pa.RecordBatch.from_arrays([part["row"], part["key"], *arrays], schema.names)

    scored = stored(rows.mapInArrow(of_batches, schema), "scored-texts")
    # Copies of a text repeat its rare words; their number divides the sums again.
    rare = scored.select("key", F.posexplode("rare").alias("nth", "rare")).select("key", "nth", "rare.*")
    counted = rare.join(words.select("word", "n"), "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    copies = F.count(F.when(F.col("nth") == 0, 1))
    chance = F.when(F.col("n") > 0, F.log10(F.col("n") / n_other + F.pow(F.lit(10.0), "spelled"))).otherwise(F.col("spelled"))
    sums = counted.groupBy("key").agg(
        (F.sum(F.col("times") * F.log10(F.col("n") + 0.5)) / copies).alias("rare_sum"),
        (F.sum(F.col("times") * (chance + F.log10(F.lit(0.5)))) / copies).alias("rare_score"),
        (F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)) / copies).cast("long").alias("n_rare"),
    )
    total = float(np.log10(n_train + 0.5 * (n_words + 1)))
    return scored.join(sums, "key", "left").select(
        "row", "n_tokens", (F.col("n_coded") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("log_sum") + F.coalesce("rare_sum", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        (F.col("coded_score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"),
    )
