"""Best-fit packing of documents into fixed-length training sequences.

Only the histogram of piece lengths (at most ``capacity`` numbers) reaches the
driver. There, patterns of one to three lengths that fill a sequence get repeat
counts by non-negative least squares against the histogram. Counts are rounded
down, and what is left of the histogram goes, longest first, into the sequence it
fills best. The plan says which ranks of each length go where; Spark ranks the
pieces and looks their places up.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, saved
from clinicflow.llm.tokens import encoder, vocabulary_path

CAPACITY = 4096
BINS = 128
END_ID = 1
SLICE_BYTES = 8 << 20
MAX_WORDS = 300_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, shard int, shard_rank long"


def slices(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in parts of at most 2048 rows, whose texts have at most ``limit`` bytes beside the first one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    begins = np.flatnonzero(np.diff(ends // limit, prepend=-1) | (np.arange(len(ends)) % 2048 == 0)).tolist()
    return (batch.slice(i, j - i) for i, j in zip(begins, [*begins[1:], len(ends)]))


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID, slice_bytes: int = SLICE_BYTES, max_words: int = MAX_WORDS
) -> DataFrame:
    """Every text's ids with ``end_id``, cut into pieces of at most ``capacity``.

    Columns: ``doc_id, piece, start, length, ids_crc32`` and the piece's rank
    among those of its length that the same task made. A null text counts as empty.
    About ``slice_bytes`` of text are split into words at a time, and the ids of
    about ``max_words`` words are kept for later texts.
    """
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, made = TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            for part in slices(batch, slice_bytes):
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder(vocabulary, max_words).encode(part.column(1).to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        cut = ids[at : at + 4 * capacity]
                        length = len(cut) // 4
                        rows.append((doc_id, piece, at // 4, length, zlib.crc32(cut), shard, made[length]))
                        made[length] += 1
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in PIECES.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return saved(rows.mapInArrow(run, PIECES), "token-pieces")


def full_patterns(bins: int) -> np.ndarray:
    """All ways to fill ``bins`` with up to three parts, as rows of part sizes padded with 0."""
    pairs = [(a, bins - a, 0) for a in range(1, bins // 2 + 1)]
    triples = [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    return np.array([(bins, 0, 0), *pairs, *triples])


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray, steps: int = 400) -> np.ndarray:
    """``x >= 0`` that nearly minimises ``|matrix @ x - target|``, by accelerated projected gradients."""
    step = 1 / np.linalg.norm(matrix, 2) ** 2
    x = y = np.zeros(matrix.shape[1])
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(y - step * (matrix.T @ (matrix @ y - target)), 0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        y, x, momentum = new + (momentum - 1) / after * (new - x), new, after
    return x


class Sequences:
    """Groups of equally filled sequences: by free space, lists of ``(lengths, count)``."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.free = capacity, [[] for _ in range(capacity + 1)]

    def add(self, lengths: tuple[int, ...], count: int) -> None:
        if count:
            self.free[self.capacity - sum(lengths)].append((lengths, count))

    def fit(self, length: int, count: int) -> None:
        """Put ``count`` pieces where they leave the least space, then into new sequences."""
        for free in range(length, self.capacity):
            while self.free[free] and count:
                lengths, there = self.free[free].pop()
                placed = min(count, there)
                self.add((*lengths, length), placed)
                self.add(lengths, there - placed)
                count -= placed
            if not count:
                return
        each = self.capacity // length
        self.add((length,) * each, count // each)
        self.add((length,) * (count % each), int(count % each > 0))


def packing_plan(histogram: np.ndarray, bins: int = BINS) -> Sequences:
    """Sequences that hold ``histogram[n]`` pieces of each length ``n``."""
    capacity, left = len(histogram) - 1, histogram.copy()
    bins = min(bins, capacity)
    width = -(-capacity // bins)
    patterns = full_patterns(capacity // width)
    bin_of = -(-np.arange(capacity + 1) // width)
    binned = np.bincount(bin_of, weights=histogram, minlength=capacity // width + 2)[1 : capacity // width + 1]
    matrix = np.zeros((len(binned), len(patterns)))
    for part in patterns.T:
        np.add.at(matrix, (part[part > 0] - 1, np.flatnonzero(part)), 1)
    repeats = np.floor(non_negative_least_squares(matrix, binned)).astype(np.int64)

    plan = Sequences(capacity)
    for k in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        parts, wanted = patterns[k][patterns[k] > 0], int(repeats[k])
        while wanted:
            lengths, spare = [], left.copy() if len(parts) > 1 else left
            for i, part in enumerate(parts[::-1], 1):  # the longest length of the bin; the last part may fill all space left
                top = capacity - sum(lengths) if i == len(parts) else part * width
                inside = np.flatnonzero(spare[(part - 1) * width + 1 : top + 1])
                if not len(inside):
                    break
                lengths.append(int((part - 1) * width + 1 + inside[-1]))
                spare[lengths[-1]] -= len(parts) > 1
            if len(lengths) < len(parts):
                break
            count = min(wanted, *(int(left[n]) // lengths.count(n) for n in lengths))
            plan.add(tuple(lengths), count)
            for n in lengths:
                left[n] -= count
            wanted -= count
    for length in np.flatnonzero(left)[::-1].tolist():
        plan.fit(length, int(left[length]))
    return plan


def places(plan: Sequences) -> dict[int, np.ndarray]:
    """Per length, rows of ``first rank, first sequence, offset``, sorted by rank."""
    found, ranks, sequence = defaultdict(list), defaultdict(int), 0
    for groups in plan.free:
        for lengths, count in groups:
            offset = 0
            for length in lengths:
                found[length].append((ranks[length], sequence, offset))
                ranks[length] += count
                offset += length
            sequence += count
    return {length: np.array(rows) for length, rows in found.items()}


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (as ``token_pieces`` makes them) with ``sequence_id`` and ``offset``."""
    counts = saved(pieces.groupBy("shard", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    table = pieces.sparkSession.sparkContext.broadcast(places(packing_plan(histogram)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
                runs = table.value[int(lengths[rows[0]])]
                run_of = runs[np.searchsorted(runs[:, 0], ranks[rows], side="right") - 1]
                sequence[rows], offset[rows] = run_of[:, 1] + ranks[rows] - run_of[:, 0], run_of[:, 2]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], [*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("shard", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(bases, ["shard", "length"]).select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("shard_rank")).alias("rank"))
    return ranked.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, slice_bytes: int = SLICE_BYTES, max_words: int = MAX_WORDS) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Pieces of a sequence follow each other from offset 0 without gaps. Rows that
    repeat a ``doc_id`` are packed as documents of their own. A smaller ``slice_bytes``
    or ``max_words`` makes workers need less memory and more time.
    """
    return pack_pieces(token_pieces(docs, vocabulary_path(tokenizer_dir), capacity, slice_bytes=slice_bytes, max_words=max_words), capacity)


def packed_corpus(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document of the corpus in its training sequences."""
    return pack_documents(read_table(spark, root, "documents"))
