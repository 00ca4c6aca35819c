"""The source audit against plain sums over all terms. All texts are made up."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txrisk.llm import source_audit


def plain_audit(rows, min_docs, top, smoothing=5):
    rows = [tuple(v or "" for v in r) for r in rows]
    words = lambda t: ["".join(c.lower() if c.isascii() else c for c in w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
    out = set()
    for lang in {r[0] for r in rows}:
        texts = [(s, words(t)) for (l, s, t) in rows if l == lang]
        in_docs = Counter(w for _, ws in texts for w in set(ws))
        kept = [w for w, n in in_docs.items() if n >= min_docs]
        counts = {s: Counter() for s, _ in texts}
        for s, ws in texts:
            counts[s].update(ws)
        whole = sum(counts.values(), Counter())

        def shares(c):
            total = sum(c[w] for w in kept) + smoothing * len(kept)
            return {w: 1 + 10**9 * (c[w] + smoothing) // total for w in kept}

        q, p = shares(whole), {s: shares(c) for s, c in counts.items()}
        for s in p:
            pairs = sorted((-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in p if o != s)
            terms = sorted((q[w] - p[s][w], w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(ranked, 1)}
    return out


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    words = [a + b for a in "Aa bé zÿ 字 q".split() for b in "xy XY é k1 l- ü".split()]
    text = lambda: " ".join(rng.choice(words[: rng.randint(3, len(words))]) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "de", "", None]), rng.choice(["s1", "s2", "é", "S", None, ""]), text(), 1) for _ in range(200)]
    rows += [("en", "silent", None, 1), ("en", "silent", "123", 1), ("xx", "rare", "alone", 1), ("xx", "other", "", 1)] + rows[:20]
    return spark.createDataFrame(rows, "lang string, source string, text string, digest int").repartition(3)


@pytest.mark.parametrize("digest", [source_audit.digest_of, lambda term: 2**64 - 9 + source_audit.digest_of(term) % 9, lambda term: 1])
def test_equals_plain_sums_also_where_digests_collide(docs, digest):
    found = source_audit.audit_sources(docs, "lang", "source", "text", min_docs=8, top=4, digest=digest).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_audit([(r.lang, r.source, r.text) for r in docs.collect()], 8, 4)


def test_blocks_of_terms_and_sources_give_the_same(docs, monkeypatch):
    whole = set(source_audit.audit_sources(docs, "lang", "source", "text", 8).collect())
    monkeypatch.setattr(source_audit, "CELLS", 20)
    monkeypatch.setattr(source_audit, "SOURCES", 2)
    monkeypatch.setattr(source_audit, "HELD_TERMS", 3)
    assert set(source_audit.audit_sources(docs, "lang", "source", "text", 8).collect()) == whole


def test_empty_table(docs):
    assert source_audit.audit_sources(docs.where("false"), "lang", "source", "text").collect() == []


def test_share_does_not_overflow(spark):
    big = F.lit(4 * 10**18)
    assert spark.range(1).select(source_audit.share(big, big, F.lit(1), 5)).first()[0] == 1 + 10**9
