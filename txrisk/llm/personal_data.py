"""Personal data in text: strict patterns, and boosted trees over loosely matched candidates.

Strict patterns with checks (address parts, check digits, digit counts) give the base spans,
which always count. Generators with high recall then propose candidates, which may overlap:
anything that looks like an address, a long number or a grouped number. Gradient-boosted
trees judge them by format (digits, separators, length) and context (what stands before and
after). They learn from all texts, with examples that look the same to them counted together.
Positive examples are base spans rewritten
into looser forms, as people write them, in their old surroundings; negative ones are the
candidates apart from base spans. A candidate written just like a looser form may be personal
data that no pattern knows, so it is no example at all, unless it is a bare number. For each
kind a threshold is calibrated on examples that the trees have not seen, so that the share of
positives above it reaches ``precision``; candidates above it are added to the spans.

Everything runs as column expressions on the text's own row, the trees too, so no text is
shuffled and no row leaves the JVM. Only examples, which are short, are counted by a shuffle.

Defined cases: null texts are empty; positions count code points, ends are exclusive; without
positive and negative candidates nothing is added; other columns are ignored; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import stored

#: In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone")
#: Possessive quantifiers match the same strings and need no stack on long runs.
STRICT = {
    "email": r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE = (
    r"[A-Za-z0-9._%+-]++\x20?(?:@|[(\[]at[)\]])\x20?[A-Za-z0-9-]++(?:(?:\.|\x20\.\x20|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)*+",
    r"[0-9]{7,}+",
    r"[+(]?[0-9][0-9\x20().-]{6,60}[0-9]",
)
#: A pattern need only be tried on texts that hold these.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
FEATURES = ("digits", "length", "dots", "spaces", "dashes", "brackets", "plus", "at", "word_before", "word_after", "mark_before")
#: Characters kept on each side of a rewritten span; more than a grouped number can reach.
AROUND = 100
SPAN = "array<struct<start:int,kind:int,stop:int>>"


def found(text: Column, pattern: str) -> Column:
    """``start, stop, match`` of each match: what lies between matches gives their places."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    entry = lambda start, m: F.struct(start.alias("start"), (start + F.length(m)).alias("stop"), m.alias("match"))
    none = F.array().cast("array<struct<start:int,stop:int,match:string>>")

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        return F.struct((start + F.length(pair["m"])).alias("at"), F.concat(done["out"], F.array(entry(start, pair["m"]))).alias("out"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("m"))
    return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda done: done["out"])


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has the right check digit."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    value = F.transform(F.split(F.reverse(number), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(value, F.lit(0), lambda total, v: total + F.coalesce(v, F.lit(0))) % 10 == 0


def is_valid(kind: str, match: Column) -> Column:
    number = digits(match)
    if kind == "ip":
        small = lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")
        return F.forall(F.split(match, r"\."), small)
    if kind == "card":
        return F.when(F.length(number).between(14, 19), passes_luhn(number)).otherwise(False)
    if kind == "phone":
        return F.length(number).between(10, 15)
    return F.lit(True)


def base_spans(text: Column, kind: str) -> Column:
    """The spans of one strict pattern that pass its check."""
    valid = F.filter(found(text, STRICT[kind]), lambda m: is_valid(kind, m["match"]))
    spans = F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["stop"].alias("stop")))
    return F.when(text.rlike(NEEDS[kind]), spans).otherwise(F.array().cast(SPAN))


def described(text: Column, m: Column) -> Column:
    """A candidate's span with its features."""
    match, count = m["match"], lambda chars: F.length(F.regexp_replace(m["match"], f"[^{chars}]", "")).cast("double")
    before, after = F.substring(text, m["start"], F.lit(1)), F.substring(text, m["stop"] + 1, F.lit(1))
    flag = lambda c: c.cast("double")
    values = {
        "digits": count("0-9"), "length": F.length(match).cast("double"), "dots": count("."), "spaces": count(r"\x20"),
        "dashes": count(r"\-"), "brackets": count(r"()\[\]"), "plus": count("+"), "at": flag(match.rlike(r"@|[(\[]at[)\]]")),
        "word_before": flag((m["start"] > 0) & before.rlike(r"[\p{L}0-9_]")), "word_after": flag(after.rlike(r"[\p{L}0-9_]")),
        "mark_before": flag((m["start"] > 0) & before.rlike(r"[:=#\"]")),
    }
    return F.struct(m["start"].alias("start"), m["stop"].alias("stop"), *[values[f].alias(f) for f in FEATURES])


def with_candidates(docs: DataFrame, text_col: str, carry: list[str]) -> DataFrame:
    """``row, base, candidates`` for every row of ``docs``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*carry).alias("row"), text.alias("text"))
    rows = rows.select("row", "text", *[base_spans(F.col("text"), k).alias(f"base_{k}") for k in KINDS])
    loose = F.when(F.col("text").rlike(r"[0-9]|@|[(\[]at[)\]]"), F.concat(*[found(F.col("text"), p) for p in LOOSE]))
    rows = rows.select("row", "text", F.sort_array(F.concat(*[f"base_{k}" for k in KINDS])).alias("base"), loose.alias("loose"))
    candidates = F.transform(F.coalesce("loose", F.array().cast("array<struct<start:int,stop:int,match:string>>")), lambda m: described(F.col("text"), m))
    return rows.select("row", "base", candidates.alias("candidates"))


def tree_value(node, c: Column) -> Column:
    """The prediction of a fitted tree for the candidate ``c``, as nested conditions."""
    if node.numDescendants() == 0:
        return F.lit(node.prediction())
    split = node.split()
    low = c[FEATURES[split.featureIndex()]] <= F.lit(split.threshold())
    return F.when(low, tree_value(node.leftChild(), c)).otherwise(tree_value(node.rightChild(), c))


def apart(c: Column) -> Column:
    """Whether a candidate overlaps no base span."""
    return ~F.exists("base", lambda b: (b["start"] < c["stop"]) & (c["start"] < b["stop"]))


def looser_forms(kind: Column, match: Column) -> Column:
    """Other ways to write a base span, which the strict patterns do not know."""
    number, host_dot = digits(match), r"\.(?=[^@]*$)"
    local = F.substring(number, -10, 10)
    forms = {
        "email": [
            F.replace(F.regexp_replace(match, host_dot, " [dot] "), F.lit("@"), F.lit(" [at] ")),
            F.replace(F.regexp_replace(match, host_dot, "(dot)"), F.lit("@"), F.lit("(at)")),
            F.replace(match, F.lit("@"), F.lit(" [at] ")),
            F.replace(match, F.lit("@"), F.lit(" (at) ")),
        ],
        "ip": [F.replace(match, F.lit("."), F.lit(mark)) for mark in (" . ", ". ")],
        "card": [F.regexp_replace(number, "([0-9]{4})(?=[0-9])", f"$1{mark}") for mark in (".", " - ", "  ")],
        "phone": [
            F.substring(match, 2, 1000),
            *[F.regexp_replace(local, "(...)(...)(....)", form) for form in ("($1) $2-$3", "$1-$2-$3", "$1.$2.$3", "$1 $2 $3")],
        ],
    }
    return F.element_at(F.array(*[F.array(*forms[k]) for k in KINDS]), kind + 1)


def shape(match: Column) -> Column:
    """How a candidate is written, whatever its digits, names and number of host parts."""
    address = F.regexp_replace(match, r"\x20?[(\[]dot[)\]]\x20?", "[.]")
    for names, short in (("^[A-Za-z0-9._%+-]+", "a"), ("[A-Za-z0-9-]+", "a"), (r"(\[?\.\]?a)\1+", "$1")):
        address = F.regexp_replace(address, names, short)
    return F.when(match.rlike("[A-Za-z@]"), address).otherwise(F.regexp_replace(match, "[0-9]", "9"))


def examples(docs: DataFrame, text_col: str) -> DataFrame:
    """Candidates with their features, ``label`` and ``lot``, a number that the text determines."""
    text = F.coalesce(F.col("row")[text_col].cast("string"), F.lit(""))
    part = lambda start, stop: F.substring(text, start + 1, stop - start)
    surrounded = lambda b: F.struct(
        b["kind"].alias("kind"), part(b["start"], b["stop"]).alias("match"),
        part(F.greatest(b["start"] - AROUND, F.lit(0)), b["start"]).alias("before"), part(b["stop"], b["stop"] + AROUND).alias("after"),
    )
    others = F.transform(F.filter("candidates", apart), lambda c: c.withField("shape", shape(part(c["start"], c["stop"]))))
    seen = with_candidates(docs, text_col, [text_col])
    seen = stored(seen.select(others.alias("others"), F.transform("base", surrounded).alias("known"), F.xxhash64(text).alias("lot")), "candidates")

    known = seen.select(F.explode("known").alias("k")).select("k.*", looser_forms(F.col("k.kind"), F.col("k.match")).alias("forms"))
    shapes = known.select(F.explode(F.transform("forms", shape)).alias("shape")).where(F.col("shape").rlike("[^9]")).distinct()
    negative = seen.select("lot", F.explode("others").alias("c")).select("lot", "c.*").join(shapes, "shape", "left_anti")

    lot = F.xxhash64("before", "match", "after")
    form = F.element_at("forms", F.pmod(lot, F.size("forms")).cast("int") + 1)
    rewritten = known.select(lot.alias("lot"), "before", form.alias("form"), "after").select(
        F.xxhash64("lot").alias("lot"), F.length("before").alias("start"), (F.length("before") + F.length("form")).alias("stop"),
        F.concat("before", "form", "after").alias("text"),
    )
    found_in = with_candidates(rewritten, "text", ["lot", "start", "stop"]).select("row", F.explode("candidates").alias("c"))
    positive = found_in.where("c.start <= row.start and c.stop >= row.stop").select("row.lot", "c.*")
    labelled = lambda rows, label: rows.select("lot", *FEATURES, F.lit(label).alias("label"))
    return labelled(negative, 0.0).union(labelled(positive, 1.0))


def fit_judge(docs: DataFrame, text_col: str, precision: float):
    """A function from a candidate to whether it is personal data, or None without examples."""
    for_trees = F.col("for_trees")
    found = examples(docs, text_col).withColumn("for_trees", F.pmod(F.xxhash64("lot"), F.lit(3)) > 0)
    rows = stored(found.groupBy("for_trees", *FEATURES, "label").agg(F.count("*").cast("double").alias("n")), "examples")
    if rows.where(for_trees).select("label").distinct().count() < 2:
        return None
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where(for_trees))
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=7, weightCol="n").fit(vectors.select("features", "label", "n"))
    trees = list(zip(model.treeWeights, [t._java_obj.rootNode() for t in model.trees] if hasattr(model.trees[0], "_java_obj") else []))
    margin = lambda c: sum((F.lit(w) * tree_value(root, c) for w, root in trees), F.lit(0.0))
    c = F.struct(*FEATURES)
    judged = rows.where(~for_trees).groupBy(kind_of(c).alias("kind"), F.round(margin(c), 2).alias("margin")).agg(
        F.sum(F.col("label") * F.col("n")).alias("good"), F.sum("n").alias("n")
    )
    thresholds, totals = {}, {}
    for row in sorted(judged.collect(), key=lambda r: -r["margin"]):  # margins are rounded: few rows
        good, n = totals.get(row["kind"], (0.0, 0))
        totals[row["kind"]] = good, n = good + row["good"], n + row["n"]
        if good >= precision * n:
            thresholds[row["kind"]] = row["margin"] - 0.005
    if not thresholds:
        return None
    least = F.create_map(*[F.lit(v) for pair in thresholds.items() for v in pair])
    return lambda c: F.coalesce(margin(c) >= F.element_at(least, kind_of(c)), F.lit(False))


def kind_of(c: Column) -> Column:
    """The kind that a candidate's format suggests."""
    is_ip = (c["dots"] == 3) & (c["digits"] <= 12)
    looks = F.when(c["at"] > 0, "email").when(is_ip, "ip").when((c["plus"] > 0) | (c["digits"] < 14), "phone").otherwise("card")
    return F.array_position(F.array(*map(F.lit, KINDS)), looks).cast("int") - 1


def find_personal_data(docs: DataFrame, text_col: str, carry: list[str], precision: float = 0.98) -> DataFrame:
    """``row, base, spans`` for every row: the strict spans, and those with the added ones.

    Both are arrays of ``start, kind, stop`` in order; ``kind`` is an index into ``KINDS``.
    Added spans do not overlap a strict one.
    """
    judge = fit_judge(docs, text_col, precision)
    rows = with_candidates(docs, text_col, carry)
    if judge is None:
        return rows.select("row", "base", F.col("base").alias("spans"))
    added = F.transform(
        F.filter("candidates", lambda c: apart(c) & judge(c)),
        lambda c: F.struct(c["start"].alias("start"), kind_of(c).alias("kind"), c["stop"].alias("stop")),
    )
    return rows.select("row", "base", F.sort_array(F.array_distinct(F.concat("base", added))).alias("spans"))


def redact(text_col: str, spans: Column, mask: str = "[{}]") -> Column:
    """The text with each span replaced by the name of its kind; spans that overlap merge."""
    names = F.array(*[F.lit(mask.format(k)) for k in KINDS])
    text, done = F.coalesce(F.col(text_col), F.lit("")), F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        new = F.concat(state["out"], gap, F.element_at(names, s["kind"] + 1))
        return F.struct(F.greatest(state["at"], s["stop"]).alias("at"), F.when(s["start"] >= state["at"], new).otherwise(state["out"]).alias("out"))

    return F.aggregate(spans, done, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
