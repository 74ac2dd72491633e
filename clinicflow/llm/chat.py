"""Logged chats as training text, without the snapshots that a longer log repeats.

A chat that is logged after every turn leaves many conversations, each a prefix
of the next. A turn's prefix hash sums the hashes of all turns up to it, so a
conversation is a prefix of a longer one exactly if its last prefix hash occurs
there before the last turn. Anti-joins on those hashes keep the longest ones.

Sums run within spans of ``SPAN`` turns and over the spans' totals, so one very
long conversation is spread over many tasks; it is rendered in several parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, saved

SPAN = 1024
SUMS = ["s0", "s1", "s2", "s3"]


def prefix_hashes(turns: DataFrame, span: int = SPAN) -> DataFrame:
    """``conv_id, turn``, the prefix hash up to that turn in ``SUMS``, and ``last``.

    Each of two 64-bit hashes is summed in halves, which cannot overflow.
    """
    hashed = turns.select("conv_id", "turn", F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64("text", F.lit("|"), "role", "turn").alias("b")).distinct()
    halves = [F.shiftrightunsigned("a", 32), F.col("a").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("b", 32), F.col("b").bitwiseAND(0xFFFFFFFF)]
    per_turn = hashed.groupBy("conv_id", F.floor(F.col("turn") / span).alias("span"), "turn").agg(*[F.sum(h).alias(s) for h, s in zip(halves, SUMS)])

    so_far = Window.partitionBy("conv_id", "span").orderBy("turn")
    inner = per_turn.select("conv_id", "span", "turn", *[F.sum(s).over(so_far).alias(s) for s in SUMS])
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    totals = per_turn.groupBy("conv_id", "span").agg(F.max("turn").alias("last_turn"), *[F.sum(s).alias(s) for s in SUMS])
    totals = totals.select(
        F.col("conv_id").alias("c"), F.col("span").alias("k"), *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"before_{s}") for s in SUMS],
        F.max("last_turn").over(Window.partitionBy("conv_id")).alias("end"),
    )
    joined = inner.join(totals, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("span") == F.col("k")))
    return joined.select("conv_id", "turn", *[(F.col(s) + F.col(f"before_{s}")).alias(s) for s in SUMS], (F.col("turn") == F.col("end")).alias("last"))


def longest_conversations(turns: DataFrame, span: int = SPAN) -> DataFrame:
    """``conv_id`` and ``n_copies`` of the conversations that no longer one begins with.

    Of equal conversations the smallest id stays.
    """
    hashes = saved(prefix_hashes(turns, span), "turn-prefixes")
    inside = hashes.where(~F.col("last")).select("turn", *SUMS).distinct()
    whole = hashes.where("last").groupBy("turn", *SUMS).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    return whole.join(inside, ["turn", *SUMS], "left_anti").select("conv_id", "n_copies")


def chat_texts(turns: DataFrame, span: int = SPAN, before: str = "<|{role}|>\n", after: str = "<|end|>\n") -> DataFrame:
    """The longest conversations as text: ``conv_id, part, n_turns, n_copies, text``.

    Turns follow their number; a null turn number counts as -1, a null role as
    ``unknown`` and a null text as empty. Repeated rows count once, and different
    rows of one number follow each other by role and text. A part holds the turns
    of one span; the parts of a conversation, joined in order, are its whole text.
    Rows without ``conv_id`` form one conversation.
    """
    clean = turns.select(
        F.col("conv_id"), F.coalesce("turn", F.lit(-1)).cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    longest = longest_conversations(clean, span).select(F.col("conv_id").alias("kept_id"), "n_copies")
    kept = clean.join(longest, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    parts = kept.groupBy("conv_id", "n_copies", F.floor(F.col("turn") / span).alias("part")).agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    head, tail = before.split("{role}")
    line = F.transform("turns", lambda t: F.concat(F.lit(head), t["role"], F.lit(tail), t["text"], F.lit(after)))
    return parts.select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"), "n_copies", F.array_join(line, "").alias("text"))


def chat_training_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every logged conversation once, in its longest form."""
    return chat_texts(read_table(spark, root, "conversations"))
