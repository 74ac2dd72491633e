"""Near duplicates by SimHash, searched with tables of distances to pivots.

Equal fingerprints are merged first. Two fingerprints that differ in at most
``d`` of 64 bits agree in at least ``n - d`` of ``n`` blocks, so each choice of
``n - d`` blocks cuts the fingerprints into cells, and all links lie within cells.
In a cell, the distances to a fixed set of reference fingerprints (the pivots)
discard most pairs: by the triangle inequality, two fingerprints whose distances
to any pivot differ by more than ``d`` are further apart than ``d``. The others
are compared bit by bit.

A cell emits one link per member that it joins to others, never all pairs.
Links then grow into components by alternating star steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clinicflow.llm.shared import read_table, saved

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is 1 if it is set in over half the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, shingles), repeat(42)), dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (as a signed long) of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t or b"", shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def cell_masks(rows: int, max_bits: int) -> list[int]:
    """Masks of the blocks that two linked fingerprints may share.

    More blocks make longer keys, and more of them: the fewest blocks are taken
    whose keys tell ``rows`` random fingerprints apart.
    """
    n = max_bits + 1
    while n < 2 * max_bits + 2 and 64 * (n - max_bits) // n < np.log2(max(rows, 1)) + 2:
        n += 1
    edges = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, n - max_bits)]
    assert len(masks) == comb(n, max_bits)
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of linked members: enough links to join all that belong together.

    Members are visited outward from a first one. Each is compared only with
    those not reached so far, so a dense group costs about one pass.
    """
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    left, queue = np.arange(len(prints)), []
    sources, targets = [], []
    while len(left):
        if not queue:
            queue, left = [left[0]], left[1:]
        i = queue.pop()
        near = (np.abs(table[left] - table[i]) <= max_bits).all(axis=1)
        near[near] = np.bitwise_count(prints[left[near]] ^ prints[i]) <= max_bits
        if near.any():
            found, left = left[near], left[~near]
            sources.append(np.full(len(found), i))
            targets.append(found)
            queue.extend(found)
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *sources]), np.concatenate([empty, *targets])


def _links_of_cells(max_bits: int):
    """Links within runs of rows that share ``mask`` and ``cell``; rows arrive sorted by them."""

    def within(cells: np.ndarray, prints: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, (cells[1:] != cells[:-1]).any(axis=1)))
        sizes = np.diff(np.append(starts, len(cells)))
        pairs = starts[sizes == 2]
        table = [np.bitwise_count(prints[pairs + k][:, None] ^ PIVOTS).astype(np.int8) for k in (0, 1)]
        pairs = pairs[(np.abs(table[0] - table[1]) <= max_bits).all(axis=1)]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        a, b = [pairs], [pairs + 1]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            i, j = spanning_links(prints[start : start + size], max_bits)
            a.append(i + start)
            b.append(j + start)
        a, b = ids[np.concatenate(a)], ids[np.concatenate(b)]
        return pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            mask, cell, prints, ids = (c.to_numpy() for c in batch.columns)
            cells = np.stack([mask, cell], axis=1)
            begins = np.flatnonzero((cells != cells[-1]).any(axis=1))
            cut = begins[-1] + 1 if len(begins) else 0
            if held and (cut or (held[0][0][0] != cells[0]).any()):
                first = np.flatnonzero((cells != held[0][0][0]).any(axis=1))
                take = first[0] if len(first) else 0
                held.append((cells[:take], prints[:take].view(np.uint64), ids[:take]))
                yield within(*(np.concatenate(x) for x in zip(*held)))
                held = []
                cells, prints, ids, cut = cells[take:], prints[take:], ids[take:], cut - take
            if cut > 0:
                yield within(cells[:cut], prints[:cut].view(np.uint64), ids[:cut])
            held.append((cells[max(cut, 0) :], prints[max(cut, 0) :].view(np.uint64), ids[max(cut, 0) :]))
        if held:
            yield within(*(np.concatenate(x) for x in zip(*held)))

    return run


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a > b``) but the smallest of each component.

    Each round hangs all larger neighbours of a node, then the smaller ones, on
    the smallest. It ends when every node hangs on its component's smallest.
    """
    links, seen = saved(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        large = saved(large, "large-stars")
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a")
        small = small.select("a", F.col("root").alias("b")).union(small.where("b > root").select("b", "root"))
        links = saved(small.distinct(), "small-stars")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits.
    ``component_id`` is the smallest ``doc_id`` that links lead to, or null if no document
    there has one. Texts without words have fingerprint zero and are linked like any other.
    """
    prints = saved(fingerprints(docs, shingle_words), "fingerprints")
    classes = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    masks = F.explode(F.array(*[F.lit(m).cast("long") for m in cell_masks(classes.count(), max_bits)]))
    cells = classes.select(masks.alias("mask"), "fingerprint")
    cells = cells.select("mask", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("cell"), "fingerprint", F.col("fingerprint").alias("node"))
    links = cells.repartition("mask", "cell").sortWithinPartitions("mask", "cell").mapInArrow(_links_of_cells(max_bits), "a long, b long")
    found = components(links.where("a > b"))
    classes = classes.join(found.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    classes = classes.select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    least = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = saved(classes.join(least, "component").select("fingerprint", "component_id"), "fingerprint-components")
    return prints.join(classes, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, root, "documents"))
