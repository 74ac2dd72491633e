"""Benchmark passages in documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of ten consecutive words. A document that
holds a window must hold its rarest word, so only that word (the prefix of the
window's words in order of rarity) is joined with the words of the documents.
The word's place must leave room for the whole window before the end of the text,
and the ten words there must equal the window.

The windows are broadcast in blocks of at most ``BLOCK_ROWS``. A larger benchmark
takes more passes; the documents are never shuffled with their text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, saved, text_of

WINDOW = 10
BLOCK_ROWS = 200_000
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII, with A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))
    return F.array_remove(F.split(lower, BETWEEN_WORDS), "")


def item_windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of each item: ``item_id, window_id, words``."""
    words = items.select("item_id", words_of(text_of(items)).alias("all")).where(F.size("all") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1))))
    windows = words.select("item_id", "all", starts.alias("start")).select("item_id", F.slice("all", F.col("start"), size).alias("words"))
    return windows.withColumn("window_id", F.md5(F.array_join("words", " "))).distinct()


def blocks(df: DataFrame, key: str, rows: int) -> list[DataFrame]:
    """``df`` cut by a hash of ``key`` into parts of about ``rows`` rows each."""
    n = max(1, -(-df.count() // rows))
    return [df.where(F.pmod(F.xxhash64(key), F.lit(n)) == i) for i in range(n)]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p)
    return out


def rarest_words(windows: DataFrame, texts: DataFrame, block_rows: int) -> DataFrame:
    """Each window with the word that the documents use least, and its place: ``token, offset``."""
    vocabulary = saved(windows.select(F.explode("words").alias("token")).distinct(), "benchmark-words")
    tokens = texts.select(F.explode("words").alias("token"))
    counts = _union([tokens.join(F.broadcast(b), "token").groupBy("token").count() for b in blocks(vocabulary, "token", block_rows)])
    places = windows.select("window_id", "words", F.posexplode("words").alias("offset", "token")).join(counts, "token")
    first = places.groupBy("window_id").agg(F.min(F.struct("count", "offset", "token", "words")).alias("rarest"))
    return first.select("window_id", "rarest.words", "rarest.offset", "rarest.token")


def contaminated_words(docs: DataFrame, items: DataFrame, size: int = WINDOW, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``.

    ``n_hit`` counts the words inside any occurrence of a window. An item of fewer
    than ``size`` words is one window; an item or document without words matches
    nothing. Null texts have no words. Repeated documents each get their row.
    """
    text = text_of(docs)
    texts = docs.select(F.col("doc_id"), F.xxhash64(text).alias("text_hash"), words_of(text).alias("words"))
    by_item = saved(item_windows(items.select("item_id", "text"), size), "benchmark-windows")
    windows = by_item.dropDuplicates(["window_id"]).select("window_id", "words")
    prefixes = saved(rarest_words(windows, texts, block_rows), "benchmark-prefixes")

    placed = texts.select("doc_id", "text_hash", F.col("words").alias("all"), F.posexplode("words").alias("place", "token"))
    start = F.col("place") - F.col("offset")
    found = _union([
        placed.join(F.broadcast(b), "token")
        .where((start >= 0) & (start + F.size("words") <= F.size("all")))
        .where(F.slice("all", F.greatest(start, F.lit(0)) + 1, F.size("words")) == F.col("words"))
        .select("doc_id", "text_hash", "window_id", start.alias("start"), (start + F.size("words")).alias("end"))
        for b in blocks(prefixes, "window_id", block_rows)
    ])
    found = saved(found.distinct(), "benchmark-hits")

    key = ["doc_id", "text_hash"]
    before = Window.partitionBy(*key).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    hits = found.select(*key, "start", "end").distinct().withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*key).agg(F.sum("fresh").alias("n_hit"))
    named = (
        found.select(*key, "window_id").distinct().join(by_item.select("window_id", F.col("item_id").cast("string").alias("item")), "window_id")
        .groupBy(*key).agg(F.array_sort(F.collect_set("item")).alias("items"))
    )
    marks = hits.alias("h").join(named.alias("n"), _same(hits, named)).select("h.doc_id", "h.text_hash", "n_hit", "items")
    sizes = texts.select(*key, F.size("words").cast("long").alias("n_words"))
    out = sizes.alias("s").join(marks.alias("m"), _same(sizes, marks), "left")
    n_hit, found_items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return out.select(
        "s.doc_id", "n_words", n_hit.cast("long").alias("n_hit"), F.size(found_items).cast("long").alias("n_items"),
        F.sha2(F.array_join(found_items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["text_hash"] == b["text_hash"])


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats the benchmark."""
    return contaminated_words(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
