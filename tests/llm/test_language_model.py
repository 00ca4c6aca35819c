"""Language scores against a mixer that reads bit by bit, and what word order does to them. All texts are made up."""

import math
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from txrisk.llm import language_model as lm

VOCABULARY = [a + b for a in "ka lo mi ru ten sol".split() for b in "a en ix or um yst".split()]


def made_up_texts(n=60, seed=2):
    rng = random.Random(seed)
    passage = " ".join(rng.choices(VOCABULARY, k=100))
    texts = [" ".join(rng.choices(VOCABULARY, k=rng.randint(0, 150))) for _ in range(n)]
    return [t + " " + passage if i % 3 == 0 else t for i, t in enumerate(texts)], passage


def plain_score(model: lm.MixingModel, words: list[int]) -> float:
    """Log10 probability of coded words, one bit at a time."""
    code, end = model.code, model.ids[lm.END]
    bits = lambda w: [int(code.path[w]) >> (code.depth - 1 - j) & 1 for j in range(code.length[w])]
    weights, slope, curve = model.weights.copy(), np.zeros_like(model.weights), np.zeros_like(model.weights)
    cost, followed, refined, came_true = 0.0, {}, lm.FIRST_STEP, False
    for k, word in enumerate(words):
        if k == refined:
            weights += slope / (3 * curve + 20)
            slope[:], curve[:], refined = 0, 0, k + min(k, lm.LAST_STEP)
        one, two = words[k - 1] if k else end, words[k - 2] if k > 1 else end
        hashed = lm.context_hash(np.array([two, one, word]), np.array([3]), end)[2:]
        entry = int(model.memory[int(hashed[0]) >> (64 - int(math.log2(model.memory.size)))])
        level = entry >> 18 & 3 if entry >> 20 == int(lm.check_of(hashed)[0]) else 0
        level = 3 if level and came_true else level
        guesses = [bits(entry & 0x3FFFF) if level else None, bits(followed[one]) if one in followed else None]
        own = bits(word)
        for j, bit in enumerate(own):
            alive = [g is not None and g[:j] == own[:j] for g in guesses]
            inputs = [code.guess[code.first[word] + j], *((1 if g[j] == bit else -1) if a else 0 for g, a in zip(guesses, alive))]
            depth = 1 if j == 0 else 2 if j < 5 else 3
            gate = (depth + 3 * (level - 1) if alive[0] else 0) * 4 + (depth if alive[1] else 0)
            p = 1 / (1 + math.exp(-max(-15, min(15, float(weights[gate] @ inputs)))))
            cost -= math.log10(p)
            slope[gate] += (1 - p) * np.array(inputs)
            curve[gate] += p * (1 - p) * np.square(inputs)
        followed[one], came_true = word, bool(level) and entry & 0x3FFFF == word
    return -cost


def test_scores_match_a_bit_by_bit_mixer(spark):
    texts, _ = made_up_texts()
    docs = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(3)
    words = lm.count_words(docs).cache()
    model = lm.fit(docs, words, words.agg(F.sum("n")).first()[0]).load()
    assert (model.memory > 0).any()
    kinds, word, size = lm.index_words(pa.array([t.encode() for t in [*texts[:12], " ".join(texts), "", "unknown words"]], pa.binary()))
    coded = model.encode(kinds)[word]
    got = model.score(coded, size)[0]
    ends = np.cumsum(size)
    for score, stop, n in zip(got, ends, size):
        assert abs(score - plain_score(model, coded[stop - n : stop].tolist())) < 1e-3 * n


def test_spellings_and_codes_share_out_no_more_than_all_probability():
    counts = np.array([900, 300, 300, 5, 1, 1, 1], np.float64)
    assert np.sum(0.5 ** lm.WordCode(counts).length) <= 1
    letters = lm.LetterModel([w.encode() for w in VOCABULARY])
    assert np.allclose(letters.known.sum(axis=1), letters.total) and np.allclose(letters.pair.sum(axis=1), 1)
    assert letters.score([b"kaen"]) > letters.score([b"qzwv"])


def test_word_order_counts(spark):
    texts, passage = made_up_texts()
    shuffled = passage.split()
    random.Random(1).shuffle(shuffled)
    rows = [*enumerate(texts), (1000, passage), (1001, " ".join(shuffled)), (1002, passage), (1003, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = {r.row.doc_id: r for r in lm.score_texts(docs, "text", F.col("doc_id") < 1000, ["doc_id"]).collect()}
    assert found[1000].score > found[1001].score + 50 and abs(found[1000].base_score - found[1001].base_score) < 1e-6
    assert found[1000].score == found[1002].score and found[1003].n_tokens == 1
    unlearned = lm.score_texts(docs, "text", F.lit(False), ["doc_id"]).collect()
    assert len(unlearned) == len(rows) and all(r.score < 0 and r.n_known == 0 for r in unlearned)
    assert lm.score_texts(docs.limit(0), "text", F.lit(True), ["doc_id"]).count() == 0


def test_first_weights_rest_on_every_training_text(spark):
    texts, _ = made_up_texts()
    docs = spark.createDataFrame([(t.encode(),) for t in texts], "text binary").repartition(3)
    # No text has a hash that a draw of one in fifty would take.
    docs = docs.where(F.pmod(F.xxhash64("text"), F.lit(50)) != 0)
    words = lm.count_words(docs).cache()
    model = lm.fit(docs, words, words.agg(F.sum("n")).first()[0]).load()
    kinds, word, size = lm.index_words(pa.array([r.text for r in docs.collect()], pa.binary()))
    coded = model.encode(kinds)[word]
    assert model.count_bits(coded, size).sum() == model.code.length[coded].sum()
    assert (np.abs(model.weights - [1, 1, 0.5]) > 0.01).any()


def test_contexts_are_hashed_alike_however_texts_are_cut(spark):
    texts = pa.array([t.encode() for t in made_up_texts()[0]], pa.binary())
    docs = spark.createDataFrame([(t,) for t in texts.to_pylist()], "text binary")
    words = lm.count_words(docs).cache()
    model = lm.fit(docs, words, words.agg(F.sum("n")).first()[0]).load()
    whole = model.followed(texts)
    assert whole.size > 1000 and whole.tolist() == np.concatenate([model.followed(texts[:7]), model.followed(texts[7:])]).tolist()


def test_weights_are_refined_only_for_words_still_to_come(monkeypatch):
    texts = [" ".join(VOCABULARY[:20]).encode(), " ".join(VOCABULARY * 3).encode()]
    kinds, word, size = lm.index_words(pa.array(texts, pa.binary()))
    counts = np.array([1, *np.bincount(word)], np.float64)
    ids = {w: i for i, w in enumerate([b"", *kinds])}
    memory, weights = np.zeros(1 << lm.MIN_SLOT_BITS, np.uint32), np.ones((lm.N_GATES, lm.N_INPUTS))
    model = lm.MixingModel(ids, counts, lm.WordCode(counts), lm.LetterModel([b"", *kinds]), memory, weights)
    refined, refinement = [], model.refinement
    monkeypatch.setattr(lm.MixingModel, "refinement", staticmethod(lambda *a: refined.append(a[-1]) or refinement(*a)))
    scores, last = model.score(word + 1, size)
    assert refined == [1] and (last[0] == 1).all() and (last[1] != 1).any()
    assert all(abs(s - plain_score(model, w.tolist())) < 1e-2 for s, w in zip(scores, np.split(word + 1, [size[0]])))
