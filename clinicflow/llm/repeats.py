"""Removal of long byte strings that occur more than once in the corpus.

Repeats are found by sorting suffixes in buckets, with a cover sample that settles
long ties. Two suffixes are compared by their first few bytes, then by the class
of the sampled position that follows, and last by the bytes after it:

1. The cover is chosen by content. Every string of ``LENGTH`` bytes picks the
   smallest hash among the strings of ``CORE`` bytes inside it, so equal strings
   pick equal samples at equal offsets, wherever they stand.
2. Only samples that occur twice can lie in a repeat. A bitmap of fixed size
   holds them; where it lets others through, they cost work but change nothing.
3. Each bucket holds one sample's occurrences with up to ``GAP`` bytes on either
   side. It is sorted once per offset, and equal neighbours are repeats. Equal
   occurrences in one batch of documents are merged before they are sent.
   Buckets above ``MAX_BUCKET`` rows are counted by Spark instead of sorted in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, saved

LENGTH, CORE = 400, 273
GAP = LENGTH - CORE
SEGMENT = 1 << 19
PLACE_BITS = np.uint64(20)
MAX_BUCKET = 500_000
MAX_FILTER_BITS = 32

_random = np.random.default_rng(5)
BYTE = _random.integers(0, 2**64, 256, dtype=np.uint64)
BEFORE, AFTER = (_random.integers(0, 2**63, GAP, dtype=np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))
BASE = 0x9E3779B97F4A7C15
POWERS, INVERSES = (np.cumprod(np.append(np.uint64(1), np.full(SEGMENT + 2 * LENGTH, b, dtype=np.uint64))) for b in (BASE, pow(BASE, -1, 2**64)))


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` bytes in at most ``SEGMENT + 2 * LENGTH`` bytes."""
    sums = np.append(np.uint64(0), np.cumsum(BYTE[data] * POWERS[: len(data)]))
    hashes = (sums[size:] - sums[:-size]) * INVERSES[: len(data) - size + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def cover_sample(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the sampled cores of a text; long texts are read in segments."""
    places, cores = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for at in range(0, len(data) - LENGTH + 1, SEGMENT):
        first = max(at - 1, 0)
        hashes = gram_hashes(data[first : at + SEGMENT + LENGTH - 1], CORE)
        least, size = hashes >> PLACE_BITS << PLACE_BITS | np.arange(len(hashes), dtype=np.uint64), 1
        while size <= GAP:
            least, size = np.minimum(least[:-size], least[size:]), 2 * size
        picked = (least & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        picked = picked[np.append(at == 0, picked[1:] != picked[:-1])]
        places.append(picked + first)
        cores.append(hashes[picked])
    return np.concatenate(places), np.concatenate(cores)


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct cores of each batch; ``n`` is 2 for those that it holds more than once."""
    for batch in batches:
        found = [cover_sample(np.frombuffer(t or b"", np.uint8))[1] for t in batch.column(0).to_pylist()]
        cores, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(cores.view(np.int64)), pa.array(np.minimum(counts, 2))], ["core", "n"])


def core_filter(repeated: DataFrame) -> np.ndarray:
    """A bitmap of the repeated cores, sixteen bits for each, up to ``2**MAX_FILTER_BITS`` bits in all."""
    bits = int(np.clip(np.ceil(np.log2(max(repeated.count(), 1))) + 4, 15, MAX_FILTER_BITS))
    place = F.col("core").bitwiseAND((1 << bits) - 1)  # sampled hashes are small, so only their low bits are even
    parts = repeated.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(0x7FFF).alias("bit"))
    rows = parts.groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bitmap = np.zeros(1 << (bits - 3), np.uint8)
    for row in rows.toLocalIterator():
        bitmap[row["part"] << 12 : (row["part"] + 1) << 12] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def _passes(bitmap: np.ndarray, cores: np.ndarray) -> np.ndarray:
    place = cores & np.uint64(8 * len(bitmap) - 1)
    return bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 != 0


OCCURRENCES = "doc_id long, text_hash long, place long, core long, before binary, after binary, first long, last long"
NAMES = [c.split()[0] for c in OCCURRENCES.split(", ")]


def _occurrences(bitmap):
    """Occurrences of repeated cores, with the bytes around them.

    Occurrences that agree in all those bytes within a batch are repeats already:
    ``first`` and ``last`` say which bytes they cover, and only one of them keeps its
    bytes, to be found by others.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, all_cores, all_places, before, after, sizes = [], [], [], [], [], []
            for i, text in enumerate(batch.column(2).to_pylist()):
                text = text or b""
                places, cores = cover_sample(np.frombuffer(text, np.uint8))
                kept = _passes(bitmap.value, cores)
                all_cores.append(cores[kept])
                all_places.append(places[kept])
                for s in places[kept].tolist():
                    before.append(text[max(s - GAP, 0) : s])
                    after.append(text[s + CORE : s + LENGTH])
                rows.append(np.full(int(kept.sum()), i))
            if not before:
                continue
            cores, places, rows = np.concatenate(all_cores), np.concatenate(all_places), np.concatenate(rows)
            same: dict[tuple, int] = {}
            first_of = np.array([same.setdefault(k, i) for i, k in enumerate(zip(cores.tolist(), before, after))])
            many = np.bincount(first_of, minlength=len(cores))[first_of] > 1
            sent = first_of == np.arange(len(cores))
            start = places - np.array([len(b) for b in before])
            end = places + CORE + np.array([len(a) for a in after])
            columns = [
                batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)), pa.array(places), pa.array(cores.view(np.int64)),
                pa.array([b if s else None for b, s in zip(before, sent)], pa.binary()), pa.array([a if s else None for a, s in zip(after, sent)], pa.binary()),
                pa.array(start, mask=~many), pa.array(end, mask=~many),
            ]
            yield pa.RecordBatch.from_arrays(columns, NAMES)

    return run


def _padded(column: pa.Array, left: bool) -> tuple[np.ndarray, np.ndarray]:
    """Byte strings as rows of ``GAP`` bytes, and their lengths."""
    values = column.to_pylist()
    rows = b"".join([v.rjust(GAP, b"\0") if left else v.ljust(GAP, b"\0") for v in values])
    return np.frombuffer(rows, np.uint8).reshape(-1, GAP), np.array([len(v) for v in values])


def suffix_keys(table: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each offset of the core in a string: the offset, the rows that have such a string, and its key.

    Strings of one offset are equal exactly if their bytes before the core, the
    core's class and the bytes after it are.
    """
    (before, n_before), (after, n_after) = _padded(table["before"], True), _padded(table["after"], False)
    key = table["core"].to_numpy().view(np.uint64) * np.uint64(BASE)
    for i in range(GAP):
        key = key + BYTE[after[:, i]] * AFTER[i]
    for offset in range(GAP + 1):
        if offset:
            key = key + BYTE[before[:, GAP - offset]] * BEFORE[offset - 1] - BYTE[after[:, GAP - offset]] * AFTER[GAP - offset]
        inside = np.flatnonzero((n_before >= offset) & (n_after >= GAP - offset))
        yield offset, inside, key[inside]


def _sorted_bucket(table: pa.Table) -> pa.RecordBatch:
    """The bytes that repeats cover around each core of whole buckets."""
    low, high = np.full(len(table), GAP + 1), np.full(len(table), -1)
    for offset, rows, keys in suffix_keys(table):
        order = np.argsort(keys)
        equal = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
        found = rows[order[np.append(equal, equal + 1)]]
        low[found], high[found] = np.minimum(low[found], offset), offset
    hit = np.flatnonzero(high >= 0)
    place = table["place"].to_numpy()[hit]
    found = table.select(["doc_id", "text_hash"]).take(pa.array(hit)).combine_chunks()
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in found.columns]
    return pa.RecordBatch.from_arrays([*columns, pa.array(place - high[hit]), pa.array(place - low[hit] + LENGTH)], SPAN_NAMES)


SPANS = "doc_id long, text_hash long, first long, last long"
SPAN_NAMES = [c.split()[0] for c in SPANS.split(", ")]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort runs of whole buckets; rows arrive sorted by core."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cores = batch.column("core").to_numpy()
        ends = np.flatnonzero(cores[1:] != cores[:-1]) + 1
        if held and len(cores) and held[-1].column("core")[-1].as_py() != cores[0]:
            yield _sorted_bucket(pa.Table.from_batches(held))
            held = []
        if len(ends):
            yield _sorted_bucket(pa.Table.from_batches([*held, batch.slice(0, ends[-1])]))
            held, batch = [], batch.slice(ends[-1])
        if batch.num_rows:
            held.append(batch)
    if held:
        yield _sorted_bucket(pa.Table.from_batches(held))


def _counted_buckets(rows: DataFrame) -> DataFrame:
    """What ``_buckets`` finds, for buckets of any size: Spark counts the strings' keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for offset, inside, keys in suffix_keys(table):
                part = table.select(["doc_id", "text_hash", "place", "core"]).take(pa.array(inside)).append_column("key", pa.array(keys.view(np.int64)))
                yield from part.append_column("start_offset", pa.array(np.full(len(inside), offset))).to_batches()

    keys = rows.mapInArrow(run, "doc_id long, text_hash long, place long, core long, key long, start_offset long")
    repeated = keys.groupBy("core", "start_offset", "key").count().where("count > 1").drop("count")
    found = keys.join(repeated, ["core", "start_offset", "key"])
    return found.select("doc_id", "text_hash", (F.col("place") - F.col("start_offset")).alias("first"), (F.col("place") - F.col("start_offset") + LENGTH).alias("last"))


def repeated_spans(texts: DataFrame, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """``doc_id, text_hash, first, last``: bytes covered by strings that also start elsewhere.

    ``texts`` has ``doc_id, text_hash`` and ``text`` as bytes. Spans of a document may overlap.
    """
    cores = texts.select("text").mapInArrow(_cores, "core long, n long").groupBy("core").agg(F.sum("n").alias("n"))
    repeated = saved(cores.where("n > 1").select("core"), "repeated-cores")
    bitmap = texts.sparkSession.sparkContext.broadcast(core_filter(repeated))
    around = saved(texts.select("doc_id", "text_hash", "text").mapInArrow(_occurrences(bitmap), OCCURRENCES), "core-occurrences")

    spans = around.where("first is not null").select(*SPAN_NAMES)
    open_rows = around.where("before is not null").drop("first", "last")
    large = open_rows.groupBy("core").count().where(F.col("count") > max_bucket).select("core")
    if not large.isEmpty():
        spans = spans.union(_counted_buckets(open_rows.join(large, "core", "left_semi")))
        open_rows = open_rows.join(large, "core", "left_anti")
    return spans.union(open_rows.repartition("core").sortWithinPartitions("core").mapInArrow(_buckets, SPANS))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, and how many separate runs those were."""
    for batch in batches:
        kept, runs = [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            text, at, parts, n = text or b"", 0, [], 0
            for span in spans or ():
                if span["first"] > at or not n:
                    parts.append(text[at : span["first"]])
                    n += 1
                at = max(at, span["last"])
            kept.append(b"".join([*parts, text[at:]]))
            runs.append(n)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, (t or b"" for t in batch.column(1).to_pylist())), pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_spans", "kept"])


def without_repeats(docs: DataFrame, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_spans`` and the bytes ``kept``.

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts
    anywhere else, in the same document or another; strings are judged on the input.
    A null text counts as empty. Rows that repeat a document repeat its strings.
    What is kept may start or end inside a character.
    """
    text = F.col("text").cast("binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce(text, F.lit(b""))).alias("text_hash"), text.alias("text"))
    spans = repeated_spans(texts, max_bucket).groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("spans"))
    spans = spans.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "spans")
    both = texts.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    return both.select("doc_id", "text", "spans").mapInArrow(_cut, "doc_id long, n_bytes long, n_spans long, kept binary")


def repeat_report(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    found = without_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
