"""Text quality by compression: how much better good examples predict a text than bad ones.

Two zstandard dictionaries are built from labelled text, one from good and one from bad
examples. A text is compressed with each, piece by piece, so that the dictionary counts as
much at the end of a long text as at its start. The difference of the two sizes, relative to
the larger, is calibrated to a probability by a logistic fit on labelled texts that took no
part in the dictionaries. The fit also sees how far the text shrinks at all, since text that
repeats itself looks alike to both dictionaries.

The model is fitted on a bounded sample of labelled rows (``SampleSize``); every row is scored.

Defined cases: null and empty texts get a score like any other; without examples of both
kinds every score is the share of good examples (0.5 without any); rows with a null label are
not used; ids that occur twice among the labels may be sampled twice; other columns are
ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL, PIECE, DICTIONARY_BYTES = 3, 1024, 112_640


@dataclass(frozen=True)
class SampleSize:
    """How much labelled text the model is fitted on."""

    texts_per_label: int = 3000
    bytes_per_text: int = 50_000


@dataclass(frozen=True)
class QualityModel:
    """The dictionaries of bad and good text and the logistic fit over ``features``."""

    dictionaries: tuple[bytes, bytes] | None
    weights: np.ndarray
    trained: bool = True

    def scorer(self):
        """A function from a text's bytes to the probability that it is good."""
        if self.dictionaries is None:
            return lambda text: float(self.weights[0])
        compressors = [compressor(d, self.trained) for d in self.dictionaries]
        return lambda text: float(1 / (1 + np.exp(-self.weights @ features(text, compressors))))


def compressor(dictionary: bytes, trained: bool) -> zstandard.ZstdCompressor:
    kind = zstandard.DICT_TYPE_FULLDICT if trained else zstandard.DICT_TYPE_RAWCONTENT
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=kind)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False, write_checksum=False
    )


def features(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """A constant, the relative size difference, and how far the text shrinks."""
    pieces = [text[i : i + PIECE] for i in range(0, len(text), PIECE)] or [b""]
    bad, good = (sum(len(c.compress(p)) for p in pieces) for c in compressors)
    shrunk = math.log((min(bad, good) + 1) / (len(text) + 1))
    return np.array([1.0, (bad - good) / max(bad, good), shrunk, shrunk * shrunk])


def build_dictionary(texts: list[bytes], trained: bool) -> bytes:
    pieces = [t[i : i + PIECE // 2] for t in texts for i in range(0, len(t), PIECE // 2)]
    if not trained:
        return b"".join(pieces)[-DICTIONARY_BYTES:]
    return zstandard.train_dictionary(DICTIONARY_BYTES, [p for p in pieces if len(p) >= 8]).as_bytes()


def logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression; the first column of ``x`` is constant."""
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    mean[0], spread[0] = 0.0, 1.0
    z, w = (x - mean) / spread, np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-z @ w))
        slope = z.T @ (y - p) - ridge * len(y) * w
        w += np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge * len(y) * np.eye(w.size), slope)
    w = w / spread
    w[0] -= w[1:] @ mean[1:]
    return w


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, size: SampleSize
) -> list[tuple[int, bytes]]:
    """Labelled texts, the same rows on every run: those whose ids hash lowest, of each label."""
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    order = [F.xxhash64("id"), F.col("id")]
    picks = [known.where(F.col("label") == v).orderBy(*order).limit(size.texts_per_label) for v in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    chosen = texts.join(F.broadcast(picks[0].union(picks[1])), "id")  # at most 2 * texts_per_label ids
    rows = chosen.select("id", "label", F.substring("text", 1, size.bytes_per_text).alias("text")).collect()
    return [(r["label"], bytes(r["text"])) for r in sorted(rows, key=lambda r: (str(r["id"]), r["text"]))]


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, size: SampleSize = SampleSize()
) -> QualityModel:
    """A model from the texts of ``docs`` whose ids ``labels`` marks 1 (good) or 0 (bad)."""
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, size)
    by_label = [[t for label, t in sample if label == v] for v in (0, 1)]
    if min(map(len, by_label)) < 2:
        share = len(by_label[1]) / len(sample) if sample else 0.5
        return QualityModel(None, np.array([share]))
    trained = True
    try:
        dictionaries = tuple(build_dictionary(texts[::2], trained) for texts in by_label)
    except zstandard.ZstdError:  # too little text to train on: use the text itself
        trained = False
        dictionaries = tuple(build_dictionary(texts[::2], trained) for texts in by_label)
    compressors = [compressor(d, trained) for d in dictionaries]
    rest = [(v, t) for v in (0, 1) for t in by_label[v][1::2]]
    # Both labels are sampled alike; weighting the constant back restores their true shares.
    weights = logistic_fit(np.array([features(t, compressors) for _, t in rest]), np.array([v for v, _ in rest]))
    good, bad = (labels.where(F.col(label_col) == v).count() for v in (1, 0))
    weights[0] += math.log(good / bad) - math.log(len(by_label[1][1::2]) / len(by_label[0][1::2]))
    return QualityModel(dictionaries, weights, trained)


def score_quality(docs: DataFrame, text_col: str, model: QualityModel, carry: list[str] | None = None) -> DataFrame:
    """``row, score`` for every row of ``docs``: the columns in ``carry`` (default: all) and the
    probability that the text is good."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    row = F.struct(*(carry or ["*"])).alias("row")
    inside = not carry or text_col in carry  # then the text need not be sent a second time
    rows = docs.select(row) if inside else docs.select(row, F.col(text_col).alias("text"))
    schema = rows.select("row", F.lit(0.0).alias("score")).schema

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = shared.value.scorer()
        for batch in batches:
            texts = pc.struct_field(batch["row"], text_col) if inside else batch["text"]
            scores = pa.array([score((t.as_py() or "").encode()) for t in texts], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["row"], scores], ["row", "score"])

    return rows.mapInArrow(of_batches, schema)


def keep_good(docs: DataFrame, text_col: str, model: QualityModel, threshold: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, unchanged."""
    return score_quality(docs, text_col, model).where(F.col("score") >= threshold).select("row.*")
