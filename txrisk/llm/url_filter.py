"""URL filter: rules for hosts and paths first, then a weighted vocabulary of URL terms.

A rule allows or blocks a host with all its subdomains, from a path on. The rule with the
longest text (host and path) wins; of equally long ones the one with the longer host, and
``block`` before ``allow``. A URL without a rule is judged by its words: an Aho-Corasick
automaton finds all terms of the vocabulary in one pass, a hit counts only if no letter or
digit of ASCII touches it, and the URL is blocked once the weights of its different terms
reach the limit. A strict term reaches it alone, soft terms only together.

Rules and terms are parameters that every task holds; URLs are judged row by row, without a
shuffle.

Defined cases: a null URL, or one without ``://``, has an empty host and path and fits no rule;
null URLs are allowed; repeated rows are judged each time; an empty table gives an empty result.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that mark adult, gambling, drug-selling, pirated or spam sites by themselves.
STRICT_TERMS = (
    "camgirl camgirls casino casinos cialis escorts hentai keygen milf porn porno pornhub "
    "sexcam slotmachine spam viagra warez xanax xvideos xxx"
).split()
#: Terms that are common on such sites and on advertising servers, but also elsewhere.
SOFT_TERMS = (
    "ad adult ads affiliate banner bet bets betting bingo bonus cams cheap click clicks crack dating "
    "diet drugs erotic free gambling jackpot lottery nude payday pharmacy pills poker popup promo "
    "replica sex sexy slots torrent track tracker tracking videos win winner"
).split()
SOFT_HITS = 2
WORD_CHARACTERS = frozenset(string.ascii_lowercase + string.digits)

Rule = tuple[str, str, str]


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, empty where it has none."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return ascii_lower(part(1)), part(2)


class UrlJudge:
    """The rules by host, and the automaton of the weighted terms."""

    def __init__(self, rules: Iterable[Rule], weights: dict[str, int], limit: int):
        self.rules: dict[str, list[tuple[str, str]]] = {}
        for host, path, verdict in sorted(rules, key=lambda r: (len(r[1]), r[2] == "block"), reverse=True):
            self.rules.setdefault(host, []).append((path, verdict))
        self.longest_host = max(map(len, self.rules), default=0)
        self.limit = limit
        self.terms = ahocorasick.Automaton()
        for term, weight in weights.items():
            self.terms.add_word(term, (term, weight))
        self.terms.make_automaton()

    def rule(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule that fits, as text, and its verdict."""
        best, found, dot = (0, 0), (None, None), len(host)
        while dot >= 0:
            dot = host.rfind(".", 0, dot)
            domain = host[dot + 1 :]
            if len(domain) > self.longest_host:
                break
            fit = next(((p, v) for p, v in self.rules.get(domain, ()) if path.startswith(p)), None)
            if fit and (len(domain) + len(fit[0]), len(domain)) > best:
                best, found = (len(domain) + len(fit[0]), len(domain)), (domain + fit[0], fit[1])
        return found

    def hits(self, url: str) -> list[str]:
        """The different terms that stand by themselves in a lower-cased URL."""
        if not len(self.terms):
            return []
        found = set()
        for last, (term, _) in self.terms.iter(url):
            before, after = last - len(term), last + 1
            if (before < 0 or url[before] not in WORD_CHARACTERS) and (after == len(url) or url[after] not in WORD_CHARACTERS):
                found.add(term)
        return sorted(found)

    def verdict(self, terms: list[str]) -> str:
        return "block" if sum(self.terms.get(t)[1] for t in terms) >= self.limit else "allow"


def judge_urls(
    pages: DataFrame, url_col: str, rules: Iterable[Rule] = (), strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS, soft_hits: int = SOFT_HITS, carry: list[str] | None = None,
) -> DataFrame:
    """``row, host, path, rule, terms, verdict`` for every row of ``pages``.

    ``row`` holds the columns named in ``carry``, by default all. ``rules`` are (host, path,
    ``allow`` or ``block``); ``rule`` is the one that decided, host and path joined, or null.
    ``terms`` are the vocabulary's terms found where no rule fits. ``soft_hits`` different soft
    terms, or one strict term, block a URL.
    """
    weights = {**dict.fromkeys(soft, 1), **dict.fromkeys(strict, soft_hits)}
    rules = list(rules)
    host, path = url_parts(F.col(url_col))
    urls = pages.select(
        F.struct(*(carry or ["*"])).alias("row"), host.alias("host"), path.alias("path"), F.col(url_col).alias("url")
    )
    new = {"rule": "string", "terms": "array<string>", "verdict": "string"}
    schema = urls.drop("url").withColumns({c: F.lit(None).cast(t) for c, t in new.items()}).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judge = UrlJudge(rules, weights, soft_hits)
        for batch in batches:
            named, terms, verdicts = [], [], []
            lowered = pc.ascii_lower(pc.fill_null(batch["url"], ""))
            for host, path, url in zip(batch["host"].to_pylist(), batch["path"].to_pylist(), lowered.to_pylist()):
                rule, verdict = judge.rule(host, path)
                found = judge.hits(url) if rule is None else []
                named.append(rule)
                terms.append(found)
                verdicts.append(verdict or judge.verdict(found))
            made = [pa.array(named, pa.string()), pa.array(terms, pa.list_(pa.string())), pa.array(verdicts, pa.string())]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["host"], batch["path"], *made], ["row", "host", "path", *new])

    return urls.mapInArrow(of_batches, schema)
