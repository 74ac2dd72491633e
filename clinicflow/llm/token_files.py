"""Token-id files: patched frame-of-reference blocks of whole documents.

A folder of token files has two Parquet tables. ``pages`` holds runs of whole
documents in ascending ``doc_id`` order, with their ids in blocks of ``BLOCK``
values; ``shards`` says how many ids precede each writer's pages. In a block, the
minimum is subtracted and each rest is packed in as many bits as most of them
need. The few larger rests are exceptions, stored whole beside their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.shared import read_table, work_folder
from clinicflow.llm.tokens import encoder, vocabulary_path

BLOCK, LANES = 256, 32
PAGE_TOKENS = 1 << 18
PERCENTILE = 90
END_ID = 2
PAGES = """shard int, page int, start long, doc_ids array<long>, lengths array<long>,
    minimums binary, widths binary, block_starts binary, packed binary, exception_places binary, exception_values binary"""
PAGE_COLUMNS = [part.split()[0] for part in PAGES.split(",")]


def _lanes(width: int) -> list[tuple[int, int, int]]:
    """Where the bits of ``LANES`` values go in ``width`` 32-bit words: value, word and left shift."""
    return [(i, word, i * width - 32 * word) for i in range(LANES) for word in range(i * width // 32, (i * width + width - 1) // 32 + 1)]


def _bits_together(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of values in ``width`` bits each; every 32 values fill ``width`` words, across which rows run in lanes."""
    lanes = (values & np.uint32((1 << width) - 1)).reshape(len(values), LANES, -1)
    words = np.zeros((len(values), width, lanes.shape[2]), dtype="<u4")
    for i, word, shift in _lanes(width):
        words[:, word] |= lanes[:, i] << np.uint32(shift) if shift >= 0 else lanes[:, i] >> np.uint32(-shift)
    return words.reshape(len(values), -1).view(np.uint8)


def _bits_apart(data: np.ndarray, width: int) -> np.ndarray:
    """The values that ``_bits_together`` packed."""
    words = np.ascontiguousarray(data).view("<u4").reshape(len(data), width, -1)
    lanes = np.zeros((len(data), LANES, words.shape[2]), dtype="<u4")
    for i, word, shift in _lanes(width):
        lanes[:, i] |= words[:, word] >> np.uint32(shift) if shift >= 0 else words[:, word] << np.uint32(-shift)
    return (lanes & np.uint32((1 << width) - 1)).reshape(len(data), -1)


def pack_blocks(ids: np.ndarray) -> tuple[bytes, ...]:
    """Minimums, widths, block starts, packed bits, exception places and values of uint32 ids."""
    blocks = -(-len(ids) // BLOCK)
    values = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, dtype="<u4")
    values[: len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    minimums = values.min(axis=1) if blocks else np.empty(0, "<u4")
    rests = values - minimums[:, None]
    usual = np.partition(rests, BLOCK * PERCENTILE // 100, axis=1)[:, BLOCK * PERCENTILE // 100]
    widths = np.ceil(np.log2(usual + 1.0)).astype(np.uint8)
    large = rests >> np.minimum(widths, 31)[:, None].astype("<u4") != 0
    large[widths >= 32] = False
    places, exceptions = np.flatnonzero(large).astype("<u4"), rests[large]
    starts = np.append(0, np.cumsum(widths.astype(np.int64) * (BLOCK // 8)))
    packed = np.empty(starts[-1], dtype=np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        packed[starts[rows][:, None] + np.arange(int(width) * BLOCK // 8)] = _bits_together(rests[rows], int(width))
    return minimums.tobytes(), widths.tobytes(), starts[:-1].astype("<i8").tobytes(), packed.tobytes(), places.tobytes(), exceptions.tobytes()


def unpack_blocks(n: int, minimums: bytes, widths: bytes, starts: bytes, packed: bytes, places: bytes, exceptions: bytes) -> np.ndarray:
    """The ``n`` ids that ``pack_blocks`` stored."""
    low, width_of, begin, data = np.frombuffer(minimums, "<u4"), np.frombuffer(widths, np.uint8), np.frombuffer(starts, "<i8"), np.frombuffer(packed, np.uint8)
    values = np.zeros((len(low), BLOCK), dtype="<u4")
    for width in np.unique(width_of[width_of > 0]):
        rows = np.flatnonzero(width_of == width)
        values[rows] = _bits_apart(data[begin[rows][:, None] + np.arange(int(width) * BLOCK // 8)], int(width))
    values.reshape(-1)[np.frombuffer(places, "<u4")] = np.frombuffer(exceptions, "<u4")
    return (values + low[:, None]).reshape(-1)[:n]


def _write_pages(vocabulary: str, end_id: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, page, start = TaskContext.get().partitionId(), 0, 0
        doc_ids, found, size = [], [], 0

        def full_page() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(found), "<u4")
            row = [shard, page, start, doc_ids, [len(f) // 4 for f in found], *pack_blocks(ids)]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), *[pa.binary()] * 6]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], PAGE_COLUMNS)

        for batch in batches:
            for i in range(0, batch.num_rows, 2048):
                part = batch.slice(i, 2048)
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder(vocabulary).encode(part.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    found.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= PAGE_TOKENS:
                        yield full_page()
                        page, start = page + 1, start + size
                        doc_ids, found, size = [], [], 0
        if found:
            yield full_page()

    return run


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder``.

    A null text counts as empty. Documents follow their ``doc_id``, a null id first;
    rows that repeat an id follow their text. A page holds whole documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    pages = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(_write_pages(vocabulary, end_id), PAGES)
    pages.write.parquet(f"{folder}/pages")
    sizes = docs.sparkSession.read.parquet(f"{folder}/pages").groupBy("shard").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n_tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("shard", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("shard_start")).write.parquet(f"{folder}/shards")


def _read_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            lengths = np.array(row["lengths"], dtype=np.int64)
            ends = np.cumsum(lengths)
            data = unpack_blocks(int(ends[-1]), *(row[c] for c in PAGE_COLUMNS[5:])).tobytes()
            starts = row["start"] + ends - lengths
            ids = [data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(ids, pa.binary())], ["doc_id", "start", "ids"])


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    pages, shards = spark.read.parquet(f"{folder}/pages"), spark.read.parquet(f"{folder}/shards")
    placed = pages.join(shards, "shard").withColumn("start", F.col("start") + F.col("shard_start")).select(*PAGE_COLUMNS)
    return placed.mapInArrow(_read_pages, "doc_id long, start long, ids binary")


def tokenised_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus to token files and report each document's place and checksum from them."""
    folder = work_folder(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), folder, vocabulary_path(tokenizer_dir))
    ids = F.col("ids")
    return read_token_files(spark, folder).select("doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32"))
