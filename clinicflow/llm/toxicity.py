"""A toxicity classifier: two language models, one of toxic and one of ordinary texts.

Both are Kneser-Ney models of words and the word before. A word's own probability comes
from the number of different words it follows, and its spelling variants support each
other: below a word stands its stem, the first ``STEM`` letters. Every level takes
``DISCOUNT`` off its counts and gives what is left to the level below, down to counts
that both classes share. An expression (a pair, word or stem) that doesn't tell the
classes apart, because it is rare or about as frequent in both, has no count of its own in
either model; the level below decides. So neither a language nor a topic that one class
happens to have more of speaks for that class.

A text's margin is the difference of its two log-likelihoods, divided by its number of
words. A logistic curve turns it into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.quality import logistic_curve
from clinicflow.llm.shared import fold, read_table, saved

WORD = re.compile(r"\w+")
STEM, DISCOUNT, MIN_SEEN = 5, 0.75, 5
#: An expression tells the classes apart from this chi-square value and this ratio of its frequencies on.
MIN_CHI_SQUARE, MIN_RATIO = 16, 3
MIN_SCORE = 0.7
HELD_OUT_FOLDS, HELD_OUT = 3, 1
#: One in so many labelled texts sets the logistic curve instead of being counted, up to ``MAX_CURVE_ROWS`` of them.
CURVE_FOLDS, MAX_CURVE_ROWS = 6, 20_000
#: At most so many labels are sent to every executor (16 bytes each); more are joined by a shuffle.
MAX_SENT_LABELS = 4_000_000
#: So many of the most frequent expressions are sent to every executor (12 bytes each); texts meet the others in a join.
MAX_SENT_RATIOS = 4_000_000


class WordIds(dict):
    """A word's number: the hash of its stem (high half) and of the word; forgotten when there are too many."""

    def __missing__(self, word: str) -> int:
        if len(self) > 300_000:
            self.clear()
        value = crc32(word[:STEM].encode()) << 32 | crc32(word.encode(), 1)
        self[word] = value = value - (value >> 63 << 64)
        return value


def word_ids(text: str, seen: WordIds) -> np.ndarray:
    words = WORD.findall(text.lower())
    return np.fromiter(map(seen.__getitem__, words), np.int64, len(words))


def stem_ids(words: np.ndarray) -> np.ndarray:
    return (words.view(np.uint64) >> np.uint64(32)).view(np.int64)


def pair_ids(words: np.ndarray) -> np.ndarray:
    """The number of each word together with the word before, which is 0 at the start of a text."""
    bits = words.view(np.uint64)
    turned = bits << np.uint64(23) | bits >> np.uint64(41)
    turned[1:] ^= bits[:-1]
    return turned.view(np.int64)


def _pair_column() -> Column:
    """:func:`pair_ids` as a column."""
    return F.shiftleft("word", 23).bitwiseOR(F.shiftrightunsigned("word", 41)).bitwiseXOR(F.col("before"))


PAIRS = "before long, word long, toxic long, ordinary long"


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of toxic and of ordinary texts that have each pair of words, in parts of bounded size."""
    seen, found, size = WordIds(), [], 0

    def part() -> pa.RecordBatch:
        before, word, toxic = (np.concatenate(c) for c in zip(*found))
        _, first, group = np.unique(before * np.int64(-7046029254386353131) + word, return_index=True, return_inverse=True)
        toxic_n = np.bincount(group, toxic, len(first)).astype(np.int64)
        n = np.bincount(group, minlength=len(first))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (before[first], word[first], toxic_n, n - toxic_n)], ["before", "word", "toxic", "ordinary"])

    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = word_ids(text or "", seen)
            once = np.unique(pair_ids(words), return_index=True)[1]
            found.append((np.append(0, words)[once], words[once], np.full(len(once), toxic, np.int8)))
            size += len(once)
            if size > 4_000_000:
                yield part()
                found, size = [], 0
    if size:
        yield part()


def expression_counts(labelled: DataFrame) -> DataFrame:
    """Occurrences in toxic and in ordinary texts, from rows of ``toxic, text``; a pair counts once a text.

    ``level`` 2 has the pairs of words that are frequent enough to matter, 1 all words,
    and 0 all words that stand before another. ``kinds`` counts the different words that
    a word of level 1 follows, in texts of both classes; ``toxic_kinds`` and
    ``ordinary_kinds`` those that follow a word of level 0, by class.
    """
    pairs = labelled.select("toxic", "text").mapInArrow(_pair_counts, PAIRS).groupBy("before", "word").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")
    )
    none = F.lit(0).cast("long")
    places = [F.struct(F.lit(level).alias("level"), before.alias("before"), word.alias("word")) for level, before, word in (
        (0, F.col("before"), none), (1, none, F.col("word")), (2, F.col("before"), F.col("word"))
    )]
    frequent = F.col("toxic") + F.col("ordinary") >= MIN_SEEN
    rows = pairs.select("toxic", "ordinary", F.explode(F.when(frequent, F.array(*places)).otherwise(F.array(*places[:2]))).alias("at"))
    return rows.groupBy("at.level", "at.before", "at.word").agg(
        F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"), F.count("*").alias("kinds"),
        F.count_if(F.col("toxic") > 0).alias("toxic_kinds"), F.count_if(F.col("ordinary") > 0).alias("ordinary_kinds"),
    )


def log_ratios(counts: DataFrame) -> DataFrame:
    """``id, value, n`` for every expression that tells the classes apart.

    A word's log ratio of probabilities in toxic and ordinary texts is the sum of the
    values of its stem, the word, and the pair with the word before. ``n`` is how
    often the expression was counted.
    """
    classes = ["toxic", "ordinary"]
    n = F.col("toxic") + F.col("ordinary")
    words = counts.where("level = 1").select("word", *classes, "kinds", F.shiftrightunsigned("word", 32).alias("stem"))
    stems = saved(words.groupBy("stem").agg(*[F.sum(c).alias(c) for c in [*classes, "kinds"]]), "toxicity-stems")
    seen = [F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in classes]
    total = stems.agg(*[F.sum(c).alias(c) for c in [*classes, "kinds"]], *seen).first()
    if not total["toxic"] or not total["ordinary"]:
        return stems.select(F.col("stem").alias("id"), F.lit(0.0).alias("value"), F.col("kinds").alias("n")).where("false")
    word_kinds = words.agg(*seen).first()
    both = total["toxic"] + total["ordinary"]
    expected = {c: n * (total[c] / both) for c in classes}
    share = {c: (F.col(c) + DISCOUNT) / total[c] for c in classes}
    tells = (F.greatest(*share.values()) >= MIN_RATIO * F.least(*share.values())) & (
        sum((F.col(c) - expected[c]) ** 2 / expected[c] for c in classes) >= MIN_CHI_SQUARE
    )

    def interpolated(count: str, size, kinds, below: Column) -> Column:
        return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / size + DISCOUNT * kinds / size * below

    def ratio(level: str) -> Column:
        return F.log(F.col(f"{level}_toxic") / F.col(f"{level}_ordinary"))

    shared = F.col("kinds") / total["kinds"]
    stems = stems.select("stem", F.col("kinds").alias("stem_kinds"), n.alias("stem_n"), *[
        F.when(tells, interpolated(c, total[c], total[f"{c}_kinds"], shared)).otherwise(shared).alias(f"stem_{c}") for c in classes
    ])
    below = {c: F.col(f"stem_{c}") * F.col("kinds") / F.col("stem_kinds") for c in classes}
    words = saved(words.join(stems, "stem").select("word", n.alias("word_n"), ratio("stem").alias("stem_ratio"), *[
        F.when(tells, interpolated(c, total[c], word_kinds[f"{c}_kinds"], below[c])).otherwise(below[c]).alias(f"word_{c}") for c in classes
    ]), "toxicity-words")
    before = counts.where("level = 0").select("before", *[F.col(c).alias(f"before_{c}") for c in [*classes, "toxic_kinds", "ordinary_kinds"]])
    pairs = counts.where("level = 2").where(tells).select("before", "word", *classes).join(before, "before").join(words, "word").select(
        _pair_column().alias("id"), n.alias("n"), ratio("word").alias("word_ratio"), *[
            F.when(F.col(f"before_{c}") == 0, F.col(f"word_{c}"))
            .otherwise(interpolated(c, F.greatest(f"before_{c}", F.lit(1)), F.col(f"before_{c}_kinds"), F.col(f"word_{c}"))).alias(f"pair_{c}")
            for c in classes
        ],
    )
    found = stems.select(F.col("stem").alias("id"), ratio("stem").alias("value"), F.col("stem_n").alias("n")).unionByName(
        words.select(F.col("word").alias("id"), (ratio("word") - F.col("stem_ratio")).alias("value"), F.col("word_n").alias("n"))
    ).unionByName(pairs.select("id", (ratio("pair") - F.col("word_ratio")).alias("value"), "n"))
    return found.where(F.abs("value") > 1e-6)


@dataclass(frozen=True)
class ToxicityModel:
    """Log ratios of the most frequent expressions, by rising ``ids``; those of all ``others``, if there are any; the curve."""

    ids: np.ndarray
    values: np.ndarray
    others: DataFrame | None
    slope: float = 1.0
    offset: float = 0.0


def _sums(ids: np.ndarray, values: np.ndarray, words: np.ndarray) -> tuple[float, np.ndarray]:
    """The sum of the log ratios of a text's expressions, and the expressions that have none."""
    wanted = np.concatenate([stem_ids(words), words, pair_ids(words)])
    place = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
    known = ids[place] == wanted
    return float(values[place[known]].sum()), wanted[~known]


def text_margins(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, margin`` for every row; 0 for a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ids, model.values))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, (ids, values) = WordIds(), shared.value
        for batch in batches:
            found = [(len(w), _sums(ids, values, w)[0] if len(w) and len(ids) else 0.0) for w in (word_ids(t or "", seen) for t in batch.column(1).to_pylist())]
            n, total = (np.array(c, dtype=float) for c in zip(*found)) if found else (np.zeros(0),) * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(n), pa.array(total / np.maximum(n, 1))], ["doc_id", "text_hash", "n", "margin"])

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, (ids, values) = WordIds(), shared.value
        for batch in batches:
            for text_hash, text in zip(batch.column(2).to_pylist(), batch.column(1).to_pylist()):
                words = word_ids(text or "", seen)
                wanted, times = np.unique(_sums(ids, values, words)[1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([text_hash] * len(wanted), pa.string()), pa.array(wanted), pa.array(times)], ["text_hash", "id", "times"])

    if not model.others:
        return texts.withColumn("text_hash", F.lit("")).mapInArrow(run, "doc_id long, text_hash string, n double, margin double").select("doc_id", "margin")
    texts = texts.withColumn("text_hash", F.md5(F.coalesce("text", F.lit(""))))
    rows = saved(texts.mapInArrow(run, "doc_id long, text_hash string, n double, margin double"), "toxicity-margins")
    # copies of a text add up in both sums, so that their quotient is that of one
    more = texts.mapInArrow(rest, "text_hash string, id long, times long").join(model.others, "id").groupBy("text_hash").agg(F.sum(F.col("value") * F.col("times")).alias("more"))
    more = rows.groupBy("text_hash").agg(F.sum("n").alias("n")).join(more, "text_hash").select("text_hash", (F.col("more") / F.col("n")).alias("more"))
    return rows.join(more, "text_hash", "left").select("doc_id", (F.col("margin") + F.coalesce("more", F.lit(0.0))).alias("margin"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_sent: int = MAX_SENT_RATIOS) -> ToxicityModel:
    """A model of ``labels.toxic`` (1 toxic, 0 ordinary; other values are ignored).

    All labelled texts are counted, but for one in ``CURVE_FOLDS``. Without texts of both
    classes every text scores alike, below one half.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = F.broadcast(known) if known.count() <= MAX_SENT_LABELS else known
    texts = docs.select("doc_id", "text")
    # of equal texts one is counted, so that a group of copies doesn't pass for the language of its class
    copies = texts.join(known, "doc_id").groupBy(F.xxhash64("text"), F.length("text"), "toxic").agg(F.min("doc_id").alias("doc_id"))
    known = saved(copies.select("doc_id", "toxic").distinct(), "toxicity-labels")
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(CURVE_FOLDS)) == 0
    counted = known.where(~for_curve)
    counted = F.broadcast(counted) if counted.count() <= MAX_SENT_LABELS else counted
    ratios = saved(log_ratios(saved(expression_counts(texts.join(counted, "doc_id")), "toxicity-counts")), "toxicity-ratios")
    order, others = [F.desc("n"), F.col("id")], None
    sent = ratios
    if ratios.count() > max_sent:
        least = ratios.orderBy(*order).select("n", "id").offset(max_sent).first()
        frequent = (F.col("n") > least["n"]) | (F.col("n") == least["n"]) & (F.col("id") < least["id"])
        sent, others = ratios.where(frequent), ratios.where(~frequent).select("id", "value")
    table = sent.select("id", F.col("value").cast("float")).toArrow()
    ids, values = (table.column(i).to_numpy() for i in range(2))
    rising = np.argsort(ids)
    model = ToxicityModel(ids[rising], values[rising], others)
    curve = known.where(for_curve).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_CURVE_ROWS)
    rows = text_margins(texts.where(for_curve), model).join(curve, "doc_id").select("margin", "toxic").toArrow()
    margins, toxic = (rows.column(i).to_numpy().astype(float) for i in range(2))
    scale = float(np.abs(margins).mean()) if len(margins) else 0.0
    if not scale or toxic.min() == toxic.max():
        return ToxicityModel(model.ids, model.values, others, 1.0, -1.0)
    slope, offset = logistic_curve(margins / scale, toxic)
    return ToxicityModel(model.ids, model.values, others, slope / scale, offset)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, from 0 (ordinary) to 1 (toxic)."""
    logit = F.col("margin") * model.slope + model.offset
    return text_margins(docs, model).select("doc_id", (1 / (1 + F.exp(-F.greatest(F.least(logit, F.lit(30.0)), F.lit(-30.0))))).alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents")
    model = fit_toxicity(docs, read_table(spark, root, "labels").where(fold(HELD_OUT_FOLDS) != HELD_OUT))
    scores = score_toxicity(docs, model)
    return scores.select("doc_id", (fold(HELD_OUT_FOLDS) == HELD_OUT).alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
