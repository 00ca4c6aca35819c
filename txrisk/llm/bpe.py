"""Byte-level BPE encoding and decoding with batched merge rounds.

Texts are split into words by the tokenizer's pattern. Words not seen before by a worker
are encoded together: their bytes' symbols lie in one flat array, and each round finds, by
binary search over the sorted pair keys, the lowest-ranked pair of every word and merges all
of its occurrences. A round costs a few array operations however many words take part.

Defined cases: null and empty texts have no tokens; special tokens written out in a text are
encoded as such; texts of any length are encoded whole; other columns are ignored; an empty
table gives an empty result.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.llm.common import slices

#: How byte-level BPE cuts a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by a worker, and the longest of them.
CACHE_WORDS, CACHE_LENGTH = 120_000, 64
#: Characters of new words that are merged together, and bytes of text encoded together.
MERGE_BYTES, SLICE_BYTES = 1 << 18, 1 << 20
NO_PAIR = np.iinfo(np.int64).max


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts as the tokenizer file ``definition`` (JSON) says."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        byte_of = byte_symbols()
        vocab: dict[str, int] = spec["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.first_symbol = np.zeros(256, np.int64)
        for char, byte in byte_of.items():
            self.first_symbol[byte] = vocab[char]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pairs, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.words = regex.compile(WORDS)
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.cut = regex.compile(f"({'|'.join(names)})") if names else None
        self.known: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each non-empty word, as little-endian 32-bit integers."""
        symbols = self.first_symbol[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        done_word, done_symbols = [], []
        while symbols.size:
            pair = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.pairs, pair), self.pairs.size - 1)
            rank = np.full(symbols.size, NO_PAIR)
            rank[:-1] = np.where((self.pairs[at] == pair) & (word[1:] == word[:-1]), self.ranks[at], NO_PAIR)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=symbols.size))
            over = lowest == NO_PAIR
            done_word.append(word[over])
            done_symbols.append(symbols[over])
            chosen = np.flatnonzero((rank == lowest) & ~over)
            # In a run of overlapping pairs (aaaa) every second one merges, from the left.
            run = np.maximum.accumulate(np.where(np.diff(chosen, prepend=-2) > 1, np.arange(chosen.size), 0))
            chosen = chosen[(np.arange(chosen.size) - run) % 2 == 0]
            symbols[chosen] = self.merged[rank[chosen]]
            over[chosen + 1] = True
            symbols, word = symbols[~over], word[~over]
        word, symbols = np.concatenate(done_word), np.concatenate(done_symbols)
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        ids = symbols[order].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def pieces(self, text: str) -> list[list[str] | bytes]:
        """The words of each stretch of ordinary text, and the ids of the special tokens between them."""
        parts = self.cut.split(text) if self.cut else [text]
        return [self.special[p].to_bytes(4, "little") if p in self.special else self.words.findall(p) for p in parts if p]

    def learn(self, words: list[str]) -> dict[str, bytes]:
        """The ids of new words, merged together in batches of bounded size."""
        found: dict[str, bytes] = {}
        ends = np.cumsum([len(w) for w in words]) // MERGE_BYTES
        for batch in np.split(np.arange(len(words)), np.flatnonzero(np.diff(ends)) + 1):
            own = [words[i] for i in batch]
            found.update(zip(own, self.merge([w.encode() for w in own])))
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's token ids as little-endian 32-bit integers."""
        cut = [self.pieces(t) for t in texts]
        new = {w for pieces in cut for p in pieces if isinstance(p, list) for w in p if w not in self.known}
        if new:
            self.known.update(self.learn(list(new)))
        known = self.known
        ids = [b"".join([p if isinstance(p, bytes) else b"".join([known[w] for w in p]) for p in ps]) for ps in cut]
        if len(known) > CACHE_WORDS:
            known.clear()
        for word in new:
            if len(word) > CACHE_LENGTH:
                known.pop(word, None)
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit token ids, special tokens included."""
        tokens = np.frombuffer(ids, "<u4").tolist()
        return b"".join(map(self.bytes_of.__getitem__, tokens)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """One codec for each tokenizer in a worker process, shared by its tasks."""
    return BytePairCodec(definition)


def encode_texts(docs: DataFrame, id_col: str, text_col: str, definition: str) -> DataFrame:
    """``id, token_ids, decoded`` for every row.

    ``token_ids`` holds little-endian unsigned 32-bit integers; ``decoded`` is the text that
    they stand for. ``definition`` is the content of a byte-level BPE tokenizer file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            for part in slices(batch, batch["text"], SLICE_BYTES):
                ids = own.encode(part["text"].to_pylist())
                decoded = pa.array([own.decode(i) for i in ids], pa.string())
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(ids, pa.binary()), decoded], ["id", "token_ids", "decoded"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {id_type}, token_ids binary, decoded string")
