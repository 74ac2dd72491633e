"""A quality classifier: n-gram indicators scaled by naive Bayes ratios under a
linear support vector machine.

Features are the sets of words, pairs of consecutive words and runs of one to three
consecutive word shapes that occur in a text, hashed to ``FEATURES`` numbers. Words
are compared by their letters and digits, without regard to case. A word's shape is
its sequence of character classes, with a mark if it repeats the word before:
``Hello,`` is ``Aa,``. Each feature is scaled by the log ratio of its frequencies in
good and bad texts; a hinge-loss model over them is fitted by dual coordinate
descent. Words and shapes weigh the same in a text, however many it has of each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.shared import fold, read_table

SHAPE_BITS, WORD_BITS = 18, 20
FEATURES = (1 << SHAPE_BITS) + (1 << WORD_BITS)
MAX_FIT_ROWS = 20_000
MIN_SCORE = 0.7
MIX = np.uint64(0x9E3779B97F4A7C15)
HELD_OUT_FOLDS, HELD_OUT = 4, 2


def _class(c: str) -> str:
    if c.isalpha():
        return "a" if c == c.lower() else "A"
    return "9" if c.isdigit() else c


class Words(dict):
    """The hashed shape (low half) and letters (high half) of each word seen, forgotten when there are too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 200_000:
            self.clear()
        shape = "".join(k for k, _ in groupby(map(_class, word)))
        letters = word.lower() if word.isalnum() else "".join(filter(str.isalnum, word.lower())) or word
        shape, letters = (zlib.crc32(t.encode("utf-8", "replace")) for t in (shape, letters))
        self[word] = value = letters << 32 | shape & 0x7FFFFFFF
        return value


def _numbers(hashed: list[np.ndarray], bits: int) -> np.ndarray:
    """Sorted distinct numbers of ``bits`` bits for n-gram hashes."""
    found = np.concatenate(hashed)
    return np.unique((found ^ (found >> np.uint64(29))) * MIX >> np.uint64(64 - bits)).astype(np.int32)


def text_ngrams(text: str, seen: Words) -> np.ndarray:
    """Sorted numbers of the distinct shape and word n-grams of a text; an empty text has one of its own."""
    words = text.split()
    if not words:
        return np.zeros(1, dtype=np.int32)
    both = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))
    one, word = both & np.uint64(0xFFFFFFFF), both >> np.uint64(32)
    one[1:] += np.fromiter(map(eq, words[1:], words), np.uint64, len(words) - 1) << np.uint64(32)
    two = one[:-1] * MIX + one[1:]
    three = two[:-1] * MIX + one[2:]
    shapes = _numbers([one * MIX, two * MIX + np.uint64(1), three * MIX + np.uint64(2)], SHAPE_BITS)
    pairs = (word[:-1] * MIX + word[1:]) * MIX + np.uint64(1)
    return np.concatenate([shapes, _numbers([word * MIX, pairs], WORD_BITS) + np.int32(1 << SHAPE_BITS)])


def row_values(features: np.ndarray) -> np.ndarray:
    """The indicators of a text's features, with half of its unit length for shapes and half for words."""
    shapes = int(np.searchsorted(features, 1 << SHAPE_BITS))
    sizes = np.array([shapes, len(features) - shapes])
    return np.repeat(1 / np.sqrt(2 * np.maximum(sizes, 1)), sizes).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """``weights`` per feature, and the logistic curve that maps margins to scores."""

    weights: np.ndarray
    slope: float
    offset: float

    def margin(self, features: np.ndarray) -> float:
        return float(self.weights[features] @ row_values(features))

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features) + self.offset, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """Log ratio of each feature's smoothed frequency in good and bad texts."""
    positive, negative = np.ones(FEATURES), np.ones(FEATURES)
    for features, is_good in zip(rows, good):
        (positive if is_good else negative)[features] += 1
    return np.log(positive / positive.sum()) - np.log(negative / negative.sum())


def dual_coordinate_descent(rows: list[np.ndarray], labels: np.ndarray, scale: np.ndarray, cost: float = 1.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear hinge-loss model over unit-length rows of scaled indicators.

    ``labels`` are +1 and -1. Each step solves for one row's dual variable.
    """
    weights, alpha = np.zeros(len(scale)), np.zeros(len(rows))
    scale = scale.astype(np.float32)
    values = [scale[r] * row_values(r) for r in rows]
    norms = [float(v @ v) for v in values]
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            if norms[i]:
                gradient = labels[i] * (weights[rows[i]] @ values[i]) - 1
                new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
                weights[rows[i]] += (new - alpha[i]) * labels[i] * values[i]
                alpha[i] = new
    return weights * scale


def logistic_curve(margins: np.ndarray, good: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities, by Newton's method with a small penalty."""
    x, w = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - good) + 0.01 * (w - [1.0, 0.0])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, gradient), -2, 2)
    return max(float(w[0]), 1e-3), float(w[1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = Words()
    for batch in batches:
        found = [text_ngrams(t or "", seen) for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "quality", "features"])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_FIT_ROWS) -> QualityModel:
    """A model of ``labels.quality`` (1 good, 0 bad; other values are ignored).

    It is fitted on at most ``max_rows`` labelled rows, chosen by a hash of their ids; a
    fifth of them sets the logistic curve. Without labelled rows every text scores one half.
    """
    docs = docs.select("doc_id", "text")
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # chosen by id first, so that only the chosen texts are moved
    chosen = docs.select("doc_id").join(known, "doc_id").orderBy(*order).limit(max_rows).distinct()
    texts = docs.join(F.broadcast(chosen), "doc_id").select(F.col("doc_id").cast("long").alias("doc_id"), "quality", "text")
    sample = texts.mapInArrow(_features, "doc_id long, quality int, features array<int>").orderBy(*order).limit(max_rows).toArrow()
    good = np.array(sample.column("quality").to_pylist(), dtype=float)
    rows = [r.values.to_numpy() for r in sample.column("features")]
    if not len(rows):
        return QualityModel(np.zeros(FEATURES), 1.0, 0.0)
    curve = np.arange(len(rows)) % 5 == 4 if len(rows) >= 50 else np.ones(len(rows), dtype=bool)
    fit = ~curve if len(rows) >= 50 else curve
    fitted = [r for r, f in zip(rows, fit) if f]
    weights = dual_coordinate_descent(fitted, 2 * good[fit] - 1, log_count_ratios(fitted, good[fit]))
    model = QualityModel(weights, 1.0, 0.0)
    margins = np.array([model.margin(r) for r, c in zip(rows, curve) if c])
    return QualityModel(weights.astype(np.float32), *logistic_curve(margins, good[curve]))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for every row, from 0 (bad) to 1 (good)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Words()
        for batch in batches:
            scores = [shared.value.score(text_ngrams(t or "", seen)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from three quarters of the labels."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs, read_table(spark, root, "labels").where(fold(HELD_OUT_FOLDS) != HELD_OUT))
    scores = score_quality(docs, model)
    return scores.select("doc_id", (fold(HELD_OUT_FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
