"""Spelling variants against all pairs of words compared one by one. All texts are made up."""

import functools
import operator
import random
import re
from collections import Counter

import pytest

from txrisk.llm import spelling


@functools.cache
def shortened(word):
    return {word[:i] + word[i + 1 :] for i in range(len(word))}


def one_edit(a, b):
    if len(a) == len(b):
        return sum(map(operator.ne, a, b)) == 1
    return abs(len(a) - len(b)) == 1 and (a in shortened(b) if len(a) < len(b) else b in shortened(a))


def plain_groups(texts, min_length, min_count, ratio):
    lower = lambda w: "".join(c.lower() if c.isascii() else c for c in w)
    counts = Counter(lower(w) for t in texts if t for w in re.findall(r"[A-Za-z\u00C0-\u00FF]+", t))
    words = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    found = {}
    for w, n in words.items():
        near = sorted((-m, v) for v, m in words.items() if one_edit(w, v))
        leads = near and -near[0][0] >= ratio * n
        found[w] = [n, len(near), near[0][1] if leads else None, -near[0][0] if leads else None]
    for w in words:
        root = w
        while found[root][2]:
            root = found[root][2]
        found[w].append(root)
    return {w: tuple(v) for w, v in found.items()}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abÀ÷") for _ in range(rng.randint(4, 9)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 400))) for _ in range(40)]
    texts += ["Straßen, STRAßEN! straben" * 9, "straben straben " * 90, None, "", "Ωabab abcdef\u0100abcdef", "ab" * 3000 + " " + "ab" * 3000 + "a"]
    texts += ["correct " * 500 + "corect " * 60 + "corct " * 7 + "corrects " * 9]
    rows = [(t, "w", 1) for t in texts * 2]
    return spark.createDataFrame(rows, "text string, word string, n int").repartition(4)


@pytest.fixture(scope="module")
def want(docs):
    return plain_groups([r.text for r in docs.collect()], 5, 2, 5)


@pytest.mark.parametrize("tile_rows", [1000, 20])
def test_equals_all_pairs(docs, want, tile_rows):
    found = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.variant_groups(docs, "text", 5, 2, 5, tile_rows).collect()}
    assert found == want
    assert found["corct"][4] == "correct" and max(v[1] for v in want.values()) > 3


def test_small_comparisons_give_the_same(docs, monkeypatch):
    words = spelling.count_words(docs, "text", 5).where("n > 1").cache()
    whole = {tuple(r) for r in spelling.near_words(words, 5).collect()}
    monkeypatch.setattr(spelling, "CELLS", 300)
    assert {tuple(r) for r in spelling.near_words(words, 5).collect()} == whole


def test_empty_tables(docs):
    assert spelling.variant_groups(docs.where("false"), "text").collect() == []
    assert spelling.variant_groups(docs.where("text is null or text = ''"), "text").collect() == []
