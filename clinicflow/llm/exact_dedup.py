"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they agree after all white space is deleted. The index is
built in three steps:

1. A narrow pass stores one key per document: a 64-bit hash of the normalised
   text, its SHA-256 and its size.
2. The directory starts as one bucket and doubles: a bucket that holds more
   than ``capacity`` bytes of distinct text is split by the next bit of the hash,
   up to ``MAX_DEPTH`` bits. It never has more than ``2**MAX_DEPTH`` rows, whatever the
   size of the corpus, which is what allows it to be broadcast.
3. Texts are grouped by bucket, hash and bytes, which tells apart those whose hashes
   collide, and written to the index files. Copies are merged before the shuffle,
   so a text that makes up a third of the corpus arrives as one row per task.

The documents then look up their group in the index by their narrow keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, saved, text_of

MAX_DEPTH = 14
BUCKET_BYTES = 256 << 20


def without_space(text: Column) -> Column:
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def bucket_directory(keys: DataFrame, capacity: int = BUCKET_BYTES, max_depth: int = MAX_DEPTH) -> DataFrame:
    """``cell`` (the first ``max_depth`` bits of a hash), ``depth`` and ``bucket``.

    A bucket of depth d holds all hashes that share their first d bits. The
    depth of a cell is the least at which its bucket fits ``capacity``.
    """
    cells = (
        keys.groupBy("hash").agg(F.max("n_bytes").alias("n_bytes"))
        .groupBy(F.shiftrightunsigned("hash", 64 - max_depth).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    )
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth))))
    prefix = F.expr(f"shiftright(cell, {max_depth} - depth)")
    fits = (
        levels.groupBy("depth", prefix.alias("prefix")).agg(F.sum("n_bytes").alias("n_bytes"), F.collect_list("cell").alias("cells"))
        .where((F.col("n_bytes") <= capacity) | (F.col("depth") == max_depth))
        .select("depth", F.explode("cells").alias("cell"))
    )
    depth = fits.groupBy("cell").agg(F.min("depth").alias("depth"))
    return depth.select("cell", "depth", F.expr(f"shiftleft(shiftright(cell, {max_depth} - depth), {max_depth} - depth)").alias("bucket"))


def exact_duplicates(docs: DataFrame, capacity: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts, the longest original text stays (in code points), then the
    smallest ``doc_id``. A null text counts as empty. Rows that repeat a
    ``doc_id`` and its text are members of the group too, and are kept or dropped
    together. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of(docs).alias("text"))
    texts = texts.select("doc_id", F.length("text").alias("n_chars"), without_space(F.col("text")).alias("bytes"))
    texts = texts.withColumn("hash", F.xxhash64("bytes"))
    keys = saved(texts.select("doc_id", "hash", F.octet_length("bytes").alias("n_bytes"), F.unhex(F.sha2("bytes", 256)).alias("digest")), "text-keys")

    directory = F.broadcast(bucket_directory(keys, capacity))
    entries = (
        texts.withColumn("cell", F.shiftrightunsigned("hash", 64 - MAX_DEPTH)).join(directory, "cell")
        .groupBy("bucket", "hash", "bytes", "n_chars").agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_id"))
    )
    index = saved(entries.withColumn("digest", F.unhex(F.sha2("bytes", 256))), "text-index")

    groups = index.groupBy("hash", "digest").agg(
        F.sum("n_docs").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("first_id").isNull().alias("null"), "first_id"))["first_id"].alias("keep_id"),
    )
    # saved, so that the join below can split the keys of a text with very many copies
    return keys.join(saved(groups, "text-groups"), ["hash", "digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The duplicate group of every document of the corpus."""
    return exact_duplicates(read_table(spark, root, "documents"))
