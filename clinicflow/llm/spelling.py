"""Groups spelling variants: rare words that differ by one letter from a much more frequent one.

The vocabulary is searched in blocks with a bit-sliced position index. Per position
and letter it holds the set of the block's words with that letter there, one bit a
word. For every word, two kinds of sets are carried from letter to letter: words
without an error so far, and words with one, whose letters are compared one place
further, in place or one place back after an inserted, replaced or missing letter.
Each step is a few bit operations for a whole block.

A block holds words that agree outside of a window of positions, so a letter that
differs must be in the window. The first block of a word length is all of its
words. Blocks above ``BLOCK_WORDS`` are split: two words with one error either agree
in the first half of the window or in the second. No pair is lost, and each is
found in one block only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.shared import saved

#: Latin-1 bytes to words: A-Z are lowered, a-z and everything from U+00C0 on stay, the rest separates.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
MIN_LETTERS, MIN_COUNT, MIN_RATIO = 6, 5, 5
BLOCK_WORDS, MAX_WINDOW = 4096, 32
#: Small blocks are searched together, up to so many words at a time.
BATCH_WORDS = 1024
BLOCK = ["letters", "head", "tail"]


def latin_words(text: str) -> list[bytes]:
    """The runs of letters up to U+00FF in a text, one byte a letter, with A-Z lowered."""
    return text.encode("latin-1", "replace").translate(LETTERS).split()


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in a task's texts, in parts of bounded size."""
    counts: Counter[bytes] = Counter()

    def part() -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= MIN_LETTERS]
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in words], pa.string()), pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(latin_words(text or ""))
            if len(counts) > 500_000:
                yield part()
                counts.clear()
    yield part()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` for words of at least ``MIN_LETTERS`` letters; a null text has none."""
    parts = docs.select("text").mapInArrow(_counts, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _split(rows: DataFrame) -> DataFrame:
    """Every row twice: in the block that also agrees in the first half of the window, and in the one for the second half."""
    half = F.expr("window div 2")
    short = F.col("letters") == F.length("word")
    kept = half + F.when(short, 0).otherwise(1)  # a longer word has one letter more in the window
    first = F.struct(
        F.concat("head", F.expr("left(middle, window div 2)")).alias("head"), F.col("tail"),
        F.expr("substring(middle, window div 2 + 1)").alias("middle"), (F.col("window") - half).alias("window"),
    )
    second = F.struct(
        F.col("head"), F.concat(F.expr("right(middle, window - window div 2)"), "tail").alias("tail"),
        F.substring(F.col("middle"), F.lit(1), kept).alias("middle"), half.alias("window"),
    )
    return rows.select("word", "n", "letters", F.explode(F.array(first, second)).alias("part")).select("word", "n", "letters", "part.*")


def vocabulary_blocks(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The rows of ``word, n`` in blocks of at most ``block_words`` words.

    Block ``letters`` holds words of so many letters and of one more, so that each
    word is in two. ``head`` and ``tail`` are what a block's words have in common, and
    ``middle`` is the rest of a word. A window of one position isn't split further: its
    block can't have more words than there are letters and pairs of letters.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length - 1, length)).alias("letters")).where("letters > 0").select(
        "word", "n", "letters", F.lit("").alias("head"), F.lit("").alias("tail"), F.col("word").alias("middle"), F.col("letters").alias("window")
    )
    found = []
    while True:
        sizes = rows.groupBy(*BLOCK).agg(F.count("*").alias("size"), F.first("window").alias("window"))
        large = saved(sizes.where(((F.col("size") > block_words) | (F.col("window") > MAX_WINDOW)) & (F.col("window") > 1)).select(*BLOCK), "large-blocks")
        if large.isEmpty():
            break
        found.append(rows.join(large, BLOCK, "left_anti"))
        rows = saved(_split(rows.join(large, BLOCK, "left_semi")), "vocabulary-blocks")
    for part in found:
        rows = rows.unionByName(part)
    return rows


def _bits(rows: np.ndarray, columns: np.ndarray, n_rows: int, width: int) -> np.ndarray:
    """Bit sets of ``width`` 64-bit integers, with one bit set for each distinct row and column."""
    sets = np.zeros((n_rows, width), np.uint64)
    np.add.at(sets, (rows, columns // 64), np.uint64(1) << (columns % 64).astype(np.uint64))
    return sets


def near_words(middles: list[str], block: np.ndarray, short: np.ndarray, to_end: np.ndarray) -> np.ndarray:
    """For each word, the set of words of its block that differ from it by one letter.

    ``block`` numbers the words' blocks, ``short`` marks the shorter ones of a
    block, and ``to_end`` those whose window reaches the end of the word. Two of the
    longer words aren't compared: they meet as the shorter ones of another block.
    """
    n, lengths = len(middles), np.array([len(m) for m in middles])
    width, steps, at = -(-n // 64), int(lengths.max(initial=0)), np.arange(n)
    points = np.full((n, steps), -1, np.int64)
    points[np.arange(steps) < lengths[:, None]] = np.frombuffer("".join(middles).encode("utf-32-le"), np.uint32)
    word, place = np.nonzero(points >= 0)
    keys, row = np.unique(place << 32 | points[word, place], return_inverse=True)
    index = np.vstack([_bits(row, word, len(keys), width), np.zeros((1, width), np.uint64)])  # the last set is empty

    def with_letter(letters: np.ndarray, at_place: int) -> np.ndarray:
        wanted = at_place << 32 | letters
        found = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return index[np.where((keys[found] == wanted) & (letters >= 0) & (at_place >= 0), found, len(keys))]

    exact = _bits(block, at, int(block.max(initial=0)) + 1, width)[block]
    replaced, inserted, missing = (np.zeros((n, width), np.uint64) for _ in range(3))
    for i in range(steps):
        on = np.flatnonzero(lengths > i)
        letters = points[on, i]
        same = with_letter(letters, i)
        differ = exact[on] & ~same
        replaced[on] = replaced[on] & same | differ
        inserted[on] = (inserted[on] | differ) & with_letter(letters, i + 1)
        # where the window ends inside of the words, a letter missing at its end is found by the block of the window behind
        differ[(lengths[on] == i + 1) & ~to_end[on]] = 0
        missing[on] = missing[on] & with_letter(letters, i - 1) | differ
        exact[on] &= same
    inserted[to_end] |= exact[to_end]
    of_length = _bits(lengths, at, steps + 3, width)
    found = replaced & of_length[lengths] | inserted & of_length[lengths + 1]
    found[~short] = (missing & of_length[lengths - 1])[~short]
    return found


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word in a block: how many words there are near it, and the first of them.

    Rows come block by block, each with its most frequent words first.
    """

    def searched(rows: pa.Table, block: np.ndarray) -> list[pa.RecordBatch]:
        short, to_end = (rows.column(c).to_numpy() for c in ("short", "to_end"))
        near = near_words(rows.column("middle").to_pylist(), block - block[0], short, to_end)
        hit = np.flatnonzero(near.any(axis=1))
        near = near[hit]
        place = (near != 0).argmax(axis=1)
        lowest = near[np.arange(len(hit)), place]
        first = 64 * place + np.bitwise_count((lowest & (~lowest + np.uint64(1))) - np.uint64(1))
        best = rows.select(["word", "n"]).take(first)
        columns = [rows.column("word").take(hit), pa.array(np.bitwise_count(near).sum(axis=1).astype(np.int64)), best.column("word"), best.column("n")]
        return pa.Table.from_arrays(columns, ["word", "n_near", "form", "form_n"]).combine_chunks().to_batches()

    def complete(rows: pa.Table, last: bool) -> tuple[list[pa.RecordBatch], pa.Table]:
        """The results of all blocks that have ended, and the rows of the block that may go on."""
        key = rows.column("block").to_numpy()
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        ends, out, begin = np.append(starts[1:], len(key)), [], 0
        block = np.repeat(np.arange(len(starts)), ends - starts)
        for start, end in zip(starts[: len(starts) - (not last)], ends):
            if end - begin >= BATCH_WORDS or end == len(key):
                out += searched(rows.slice(begin, end - begin), block[begin:end])
                begin = end
        open_from = len(key) if last else starts[-1]
        if begin < open_from:
            out += searched(rows.slice(begin, open_from - begin), block[begin:open_from])
        return out, rows.slice(open_from)

    waiting: pa.Table | None = None
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([batch])
            out, waiting = complete(pa.concat_tables([waiting, rows]) if waiting else rows, last=False)
            yield from out
    if waiting:
        yield from complete(waiting, last=True)[0]


def nearest_forms(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """For each word that has near ones: ``n_near``, and the most frequent as ``form, form_n`` (ties: first in code-point order)."""
    rows = vocabulary_blocks(words, block_words).select(
        F.concat_ws("\0", *BLOCK).alias("block"), "word", "n", "middle",
        (F.col("letters") == F.length("word")).alias("short"), (F.col("tail") == "").alias("to_end"),
    )
    blocks = rows.repartition("block").sortWithinPartitions("block", F.desc("n"), "word")
    found = blocks.mapInArrow(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")
    )


def _roots(links: DataFrame) -> DataFrame:
    """``word, root`` for rows of ``word, form``, following forms to the last; each round doubles the steps taken."""
    links = saved(links.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        on = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(on, "root", "left_semi").isEmpty():
            return links
        links = saved(links.join(on, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-links")


def spelling_variants(words: DataFrame, min_ratio: int = MIN_RATIO, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each of the distinct words of ``word, n`` with the form it is probably meant to be.

    ``form`` is the most frequent word one letter away, if that is at least
    ``min_ratio`` (above 1) times as frequent as the word, and ``root`` the end of the
    chain of forms, or the word itself. Null and empty words and words without a count
    are left out; other columns are ignored.
    """
    words = saved(words.select("word", "n").where("word != '' and n is not null"), "vocabulary")
    near = nearest_forms(words, block_words)
    is_form: Column = F.col("form_n") >= min_ratio * F.col("n")
    rows = saved(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(rows.where("form is not null"))
    return rows.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spellings(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of whole texts that occur at least ``MIN_COUNT`` times."""
    return spelling_variants(word_counts(docs).where(F.col("n") >= MIN_COUNT))
