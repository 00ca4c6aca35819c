"""The text operators against brute force, round trips and odd rows. All texts are made up."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.llm import bpe, decontamination, exact_dedup, language_model, personal_data, quality, repeats, sharding, simhash, warc

SCHEMA = "doc_id long, text string, row string, id string, key int"
WORDS = "alpha beta gamma delta straße übung ciónrr the of and in to 7 42".split()


def documents(spark, n=120, seed=3):
    """Texts with copies, near copies, nulls, empty and repetitive ones, and columns whose names clash."""
    rng = random.Random(seed)
    text = lambda k: " ".join(rng.choice(WORDS) + rng.choice(["", "", "ing", ".", "\n"]) for _ in range(k))
    texts = [text(rng.randint(1, 120)) for _ in range(n)]
    texts += [texts[0], texts[0].replace(" ", "  "), texts[1], texts[1] + " end", None, "", "", "a" * 700, "ab " * 300]
    texts += [texts[2][:250] + text(30) + texts[3][-260:]]
    return spark.createDataFrame([(i, t, "r", "i", 1) for i, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_duplicates(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t) for i, t in texts.items()}
    groups = {}
    for i in sorted(plain):
        groups.setdefault(plain[i], []).append(i)
    for r in exact_dedup.exact_duplicates(docs, "doc_id", "text", capacity=10).collect():
        same = groups[plain[r.id]]
        assert (r.keep_id, r.group_size, r.kept) == (same[0], len(same), r.id == same[0])
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs), "doc_id", "text")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(g[0] for g in groups.values())


def test_buckets_split_only_where_full():
    buckets = exact_dedup.split_buckets({0: 5, 1: 5, 4000: 3}, capacity=6)
    assert buckets[0] != buckets[1] and buckets[4000] == buckets[4095] and buckets == sorted(buckets)


@pytest.mark.parametrize("max_group", [50_000, 1])
def test_repeated_passages(docs, texts, max_group):
    width, data = 200, {i: t.encode() for i, t in texts.items()}
    count = Counter(t[i : i + width] for t in data.values() for i in range(len(t) - width + 1))
    found = repeats.remove_repeats(docs, "text", width, ["doc_id"], max_group=max_group, runs_per_task=20).collect()
    assert len(found) == len(data)
    for r in found:
        t = data[r.row.doc_id]
        hit = np.zeros(len(t), bool)
        for i in range(len(t) - width + 1):
            if count[t[i : i + width]] > 1:
                hit[i : i + width] = True
        assert bytes(r.kept) == bytes(b for b, h in zip(t, hit) if not h)


def test_trie_join_finds_all_links():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    near = base[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64)) ^ (np.uint64(1) << rng.integers(0, 64, 200, dtype=np.uint64))
    values = np.unique(np.concatenate([base, near]))
    got = {(int(a), int(b)) for i, j in simhash.linked_pairs(values, range(len(values)), range(len(values)), 0, 0, 2) for a, b in zip(i, j)}
    assert got == {(i, j) for i in range(len(values)) for j in range(i + 1, len(values)) if int(values[i] ^ values[j]).bit_count() <= 2}


def test_near_duplicate_components(spark):
    chain = [0, 0b11, 0b1111, 1 << 40 | 0b1111, (1 << 63) - 1, (1 << 63) - 8]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in chain], "fingerprint long"), 2, leaves_per_subtree=1)
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    assert roots == {0b11: 0, 0b1111: 0, 1 << 40 | 0b1111: 0}


def test_near_duplicates_of_copies_and_odd_rows(docs, texts):
    rows = {r.id: r for r in simhash.near_duplicates(docs, "doc_id", "text", 3, 2).collect()}
    assert rows.keys() == texts.keys()
    first = {}
    for i in sorted(texts):
        first.setdefault(rows[i].fingerprint, i)
        assert rows[i].component_id <= first[rows[i].fingerprint]
    assert simhash.drop_near_duplicates(docs.limit(0), "doc_id", "text", 3, 2).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rng = random.Random(11)
    texts = [" ".join(rng.choices("abcdefghijklmnop", k=60)) for _ in range(9)]
    ids = [None, None, None, 7, 7, 7, 1, 2, None]
    rows = [*zip(ids, texts), (9, texts[0]), (None, texts[3]), (7, texts[4]), (None, texts[8])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text", 3, 2)
    want = [(9, texts[0]), *list(zip(ids, texts))[1:]]
    assert kept.columns == docs.columns and sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("words_per_block", [1_000_000, 15])
def test_benchmark_items(spark, docs, texts, words_per_block):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in t))
    long = " ".join(words(texts[5])[3:20])
    items = {"1": long, "2": "gamma, DELTA 42", "3": None, "4": "", "5": "gamma, DELTA 42"}
    table = spark.createDataFrame([*items.items(), (None, "7 7 7")], "item_id string, text string")
    windows = [(i, tuple(w[k : k + 10])) for i, w in [*((i, words(t or "")) for i, t in items.items()), (None, ["7", "7", "7"])] if w for k in range(max(1, len(w) - 9))]
    for r in decontamination.find_items(docs, "text", table, "item_id", "text", words_per_block=words_per_block).collect():
        w, hit, found = words(r.row.text or ""), set(), set()
        for item, window in windows:
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= {item} - {None}
        assert (r.n_words, {k for s in r.hit_spans for k in range(s.start, s.stop)}, r.item_ids) == (len(w), hit, sorted(found))
    cleaned = decontamination.remove_items(docs, "text", table, "item_id", "text")
    assert cleaned.columns == docs.columns
    assert all(long not in " ".join(words(r.text or "")) for r in cleaned.collect())


def test_tokens_match_the_tokenizers_library(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    for r in bpe.encode_texts(docs, "doc_id", "text", definition).collect():
        want = own.encode(texts[r.id], add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == want and r.decoded == texts[r.id]
    codec = bpe.codec(definition)
    odd = ["<|endoftext|>a<|endoftext|>", "x" * 5000, " \n\t  é 　中文 '", "aaaaaaa", "\x00\x1c"]
    for text, ids in zip(odd, codec.encode(odd)):
        assert np.frombuffer(ids, "<u4").tolist() == own.encode(text, add_special_tokens=False).ids and codec.decode(ids) == text


def test_shards_move_only_into_the_new_one(docs, texts):
    rows = sharding.assign_shards(docs, "doc_id", "text", sharding.even_tree(5), sharding.even_tree(6), rows_per_block=5).collect()
    assert len(rows) == len(texts) and all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_quality_learns_from_labels(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(WORDS) + ("$$$ %%%" if i % 3 == 0 else "") for _ in range(80)), int(i % 3 > 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, quality int")
    model = quality.fit_quality(docs, docs.where("doc_id < 300"), "doc_id", "text", "quality")
    scores = {r.row.doc_id: r.score for r in quality.score_quality(docs, "text", model).collect()}
    assert all((scores[i] >= 0.5) == bool(label) for i, _, label in rows[300:]) and 0 <= scores[999] <= 1
    unfit = quality.fit_quality(docs, docs.limit(0), "doc_id", "text", "quality")
    assert quality.keep_good(docs, "text", unfit, 0.3).count() == docs.count()


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 300
    pages = spark.createDataFrame([(1, "http://a/ü\n", big), (2, None, big), (3, "http://b", "x"), (4, "http://b", "x"), (5, "u", None)], "page_id long, url string, html string")
    folder = warc.write_archives(pages, "page_id", "url", "html", roll_bytes=200)
    rows = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {1: ("revisit", 2), **{i: ("response", None) for i in (2, 3, 4, 5)}}
    assert bytes(rows[2].payload) == big.encode() and rows[1].payload_digest == hashlib.sha1(big.encode()).hexdigest()
    assert warc.read_archives(spark, warc.write_archives(pages.limit(0), "page_id", "url", "html")).count() == 0


def test_language_model_scores(docs, texts):
    training = F.col("doc_id") % 4 > 0
    rows = language_model.score_texts(docs, "text", training, ["doc_id"]).collect()
    split = {i: [*t.encode().lower().split(), b"\n"] for i, t in texts.items()}
    count = Counter(w for i, t in split.items() if i % 4 for w in t)
    total = sum(count.values()) + 0.5 * (len(count) + 1)
    for r in rows:
        words = split[r.row.doc_id]
        assert (r.n_tokens, r.n_known) == (len(words), sum(w in count for w in words)) and r.score < 0
        assert abs(r.base_score - sum(np.log10((count[w] + 0.5) / total) for w in words)) < 1e-6
    assert len(rows) == len(texts)


def test_personal_data_spans(spark):
    text = "é a.b@c-d.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111; +1 (555) 555-0100."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "1" * 20_000), (4, "a@b.c_d@e.f")], "doc_id long, text string")
    rows = {r.row.doc_id: r for r in personal_data.find_personal_data(docs, "text", ["doc_id"]).collect()}
    strings = lambda r, t: [(personal_data.KINDS[s.kind], t[s.start : s.stop]) for s in r.base]
    assert strings(rows[1], text) == [("email", "a.b@c-d.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 555-0100")]
    assert rows[2].base == rows[3].base == [] and strings(rows[4], "a@b.c_d@e.f") == [("email", "a@b.c"), ("email", "_d@e.f")]
    masked = docs.where("doc_id = 1").select(personal_data.redact("text", personal_data.base_spans(F.col("text"), "email"))).first()[0]
    assert masked == text.replace("a.b@c-d.org", "[email]")


def test_loosely_written_personal_data_is_found(spark):
    # Names, addresses and numbers are made up for this test.
    rng = random.Random(4)
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    name = lambda: "".join(rng.choices("abcdefgh", k=6))
    strict = [f"Call +1 (415) 555-{number(4)} or write to {name()}@mail.{name()}.com today" for _ in range(300)]
    plain = [f"Order {number(8)} of 2024-0{rng.randint(1, 9)}-1{number(1)} was (at) last sent" for _ in range(300)]
    loose = [f"Call (415) 555-{number(4)} or write to {name()} [at] {name()} [dot] com. Thanks" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(strict + plain + loose)), "doc_id long, text string")
    texts = strict + plain + loose
    for r in personal_data.find_personal_data(docs, "text", ["doc_id"]).collect():
        text = texts[r.row.doc_id]
        got = [(personal_data.KINDS[s.kind], text[s.start : s.stop]) for s in r.spans]
        want = re.findall(r"(?:\+1 )?\(415\) 555-\d{4}|\w+(?:@mail\.| \[at\] )\w+(?:\.| \[dot\] )com", text)
        assert got == list(zip(("phone", "email"), want))


def test_personal_data_is_learned_from_every_text(spark):
    # Numbers are made up for this test. Few texts hold any, and all of those have an odd hash.
    rng = random.Random(6)
    number = lambda k: "".join(rng.choices("0123456789", k=k))
    texts = [t for _ in range(400) for t in (f"Call +1 (415) 555-{number(4)} today", f"Order {number(8)} of 2024-01-1{number(1)} was sent")]
    told = spark.createDataFrame([(t,) for t in texts], "text string").where(F.pmod(F.xxhash64("text"), F.lit(2)) == 1)
    asked = spark.createDataFrame([("Call (415) 555-0123 now",)], "text string").where(F.lit(True))
    docs = told.union(asked).union(spark.range(45_000).select(F.lit("no numbers here")))
    spans = personal_data.find_personal_data(docs, "text", ["text"]).where("row.text like '% now'").first().spans
    assert [(personal_data.KINDS[s.kind], s.start, s.stop) for s in spans] == [("phone", 5, 19)]

