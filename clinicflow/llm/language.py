"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the
element-wise product (binding) of its letters' vectors, each rotated by its place;
a text's vector is the sum (bundle) of its trigrams' vectors, and a language's
prototype the sum over its training texts. A text gets the language whose
prototype has the largest cosine with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.shared import fold, read_table

DIMENSIONS = 1024
SYMBOLS = 1024
HELD_OUT_FOLDS = 5
UNKNOWN = "und"


@lru_cache
def letter_vectors(dimensions: int) -> np.ndarray:
    """One vector per symbol; symbol 0 stands for everything between words."""
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.int8), (SYMBOLS, dimensions))


@lru_cache
def symbol_of_code_point() -> np.ndarray:
    """Letters share ``SYMBOLS - 1`` symbols; all other characters, emoji too, are 0."""
    return np.array([1 + p % (SYMBOLS - 1) if chr(p).isalpha() else 0 for p in range(sys.maxunicode + 1)], dtype=np.int64)


def trigrams(text: str) -> np.ndarray:
    """Codes of all letter trigrams of a text, word ends included; empty if it has no letter."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    symbols = symbol_of_code_point()[points]
    if not symbols.any():
        return np.empty(0, dtype=np.int64)
    symbols = symbols[np.append(True, (symbols[1:] != 0) | (symbols[:-1] != 0))]
    return (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]


def trigram_vectors(codes: np.ndarray, dimensions: int) -> np.ndarray:
    """The bound vector of each trigram code, as float32 rows."""
    letters = letter_vectors(dimensions)
    first, second, third = codes // SYMBOLS**2, codes // SYMBOLS % SYMBOLS, codes % SYMBOLS
    return (np.roll(letters, 2, axis=1)[first] * np.roll(letters, 1, axis=1)[second] * letters[third]).astype(np.float32)


def _bundles(dimensions: int):
    """Per language and about a thousand texts, the sum of their vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1024) for b in batches for i in range(0, b.num_rows, 1024)):
            by_language: dict[str, list[np.ndarray]] = {}
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                by_language.setdefault(language, []).append(trigrams(text))
            for language, found in by_language.items():
                codes, counts = np.unique(np.concatenate(found), return_counts=True)
                total = np.zeros(dimensions)
                for i in range(0, len(codes), 4096):
                    total += counts[i : i + 4096] @ trigram_vectors(codes[i : i + 4096], dimensions)
                yield pa.RecordBatch.from_pydict({"lang": [language], "vector": [total.tolist()]})

    return run


def language_prototypes(docs: DataFrame, dimensions: int = DIMENSIONS) -> dict[str, np.ndarray]:
    """A unit vector for each value of ``lang``, learned from all rows that have one.

    Partial bundles are summed by Spark; one vector per language reaches the driver.
    """
    rows = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    parts = rows.mapInArrow(_bundles(dimensions), "lang string, vector array<double>")
    sums = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value"))
    vectors = sums.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("place", "value")))["value"].alias("vector")).collect()
    found = {r["lang"]: np.array(r["vector"]) for r in sorted(vectors, key=lambda r: r["lang"])}
    return {k: (v / np.linalg.norm(v)).astype(np.float32) for k, v in found.items() if v.any()}


class TrigramTable(dict):
    """Row of each trigram code in ``vectors``, made on first use.

    The table starts anew when it is full, which bounds a worker's memory.
    """

    def __init__(self, dimensions: int, rows: int = 32_768) -> None:
        self.vectors = np.empty((rows, dimensions), dtype=np.float32)

    def bundle(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        total = np.zeros(self.vectors.shape[1], dtype=np.float32)
        for i in range(0, len(codes), 4096):
            part = codes[i : i + 4096].tolist()
            if new := [c for c in part if c not in self]:
                if len(self) + len(new) > len(self.vectors):
                    self.clear()
                    new = part
                self.vectors[len(self) : len(self) + len(new)] = trigram_vectors(np.array(new), self.vectors.shape[1])
                self.update(zip(new, range(len(self), len(self) + len(new))))
            total += counts[i : i + 4096].astype(np.float32) @ self.vectors[[self[c] for c in part]]
        return total


def _predict(prototypes: dict[str, np.ndarray]):
    names, matrix = list(prototypes), np.array(list(prototypes.values()), dtype=np.float32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TrigramTable(matrix.shape[1]) if names else None
        for batch in batches:
            languages, scores = [], []
            for text in batch.column(1).to_pylist():
                codes, counts = np.unique(trigrams(text or ""), return_counts=True)
                if not len(codes) or not names:
                    languages.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                vector = table.bundle(codes, counts)
                cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
                languages.append(names[int(cosines.argmax())])
                scores.append(float(np.clip(cosines.max(), 0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row; the score is the cosine, at least 0.

    A null text and one without letters get ``und`` and 0.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_predict(prototypes), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents")
    prototypes = language_prototypes(docs.where(fold(HELD_OUT_FOLDS) != 0))
    found = predict_languages(docs, prototypes)
    return found.select("doc_id", (fold(HELD_OUT_FOLDS) == 0).alias("held_out"), "lang_pred", "score")


def in_known_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text has a language.

    Any text with a letter has one, also if ``prototypes`` is empty and cannot name it. A
    null in the column ``lang``, if there is one, becomes the predicted language.
    """
    predict, place = _predict(prototypes), docs.columns.index("text")
    lang = docs.columns.index("lang") if "lang" in docs.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            for found in predict(iter([pa.RecordBatch.from_arrays([texts, texts], ["doc_id", "text"])])):
                predicted = found.column("lang_pred")
                named = zip(predicted.to_pylist(), texts.to_pylist())
                kept = pa.array([language != UNKNOWN or len(trigrams(text or "")) > 0 for language, text in named], pa.bool_())
                if lang is not None:
                    known = pc.if_else(pc.equal(predicted, UNKNOWN), None, predicted)
                    batch = batch.set_column(lang, batch.schema.field(lang), pc.coalesce(batch.column(lang), known.cast(batch.schema.field(lang).type)))
                yield batch.filter(kept)

    return docs.mapInArrow(run, docs.schema)
