"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before kept and returns those it
keeps, with the same columns; the last returns the packed sequences. ``run``
applies all of them, writing every stage's result to shared storage.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm import decontaminate, exact_dedup, language, packing, simhash
from clinicflow.llm.shared import read_table, saved, text_of


ROW = "numbered_row"
#: The numbers of so many input files are sent to every executor.
MAX_FILES = 100_000


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for every row, in a column that is called ``ROW`` or longer.

    A ``doc_id`` may be null, or stand on several rows or texts. A row read from a file is
    numbered by its place there, which never changes; other rows, and those of more than
    ``MAX_FILES`` files, are numbered once and saved.
    """
    name = row_column(docs)
    try:
        placed = docs.select("*", F.col("_metadata.file_path").alias("file_path_of_row"), F.col("_metadata.row_index").alias(name))
        files = saved(placed.select("file_path_of_row").distinct(), "document-files")
    except AnalysisException:
        files = None
    if files is None or files.count() > MAX_FILES:
        return saved(docs.withColumn(name, F.monotonically_increasing_id()), "numbered-documents")
    numbers = files.withColumn("file_number", F.row_number().over(Window.orderBy("file_path_of_row")))
    key = F.shiftleft(F.col("file_number").cast("long"), 38) + F.col(name)
    return placed.join(F.broadcast(numbers), "file_path_of_row").select(*[F.col(f"`{c}`") for c in docs.columns], key.alias(name))


def row_column(docs: DataFrame) -> str:
    """``ROW``, made longer if a column of ``docs`` has that name."""
    name = ROW
    while name in docs.columns:
        name += "_"
    return name


def by_row(rows: DataFrame) -> DataFrame:
    """The texts of ``rows``, named by their row keys."""
    return rows.select(F.col(rows.columns[-1]).alias("doc_id"), "text")


def without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` but those whose row key is a ``doc_id`` of ``dropped``, without their keys.

    The dropped keys are saved first, so that their size is known: if there are few, no text is moved.
    """
    key = rows.columns[-1]
    dropped = saved(dropped.select(F.col("doc_id").alias(key)).distinct(), "dropped-rows")
    return rows.join(dropped, key, "left_anti").select(*[F.col(f"`{c}`") for c in rows.columns[:-1]])


def first_of_groups(rows: DataFrame, groups: DataFrame, *order: Column) -> DataFrame:
    """The first row of each group by ``order``, then by ``doc_id`` with null last.

    ``groups`` has the row key, as ``doc_id``, and ``group_id`` of every row.
    """
    places = [c.alias(f"place{i}") for i, c in enumerate([*order, F.col("doc_id").isNull(), F.col("doc_id")])]
    key = F.col(rows.columns[-1]).alias("row")
    members = saved(rows.select(key.alias("doc_id"), F.struct(*places, key).alias("place")).join(groups, "doc_id"), "group-members")
    first = members.groupBy("group_id").agg(F.min("place")["row"].alias("doc_id"))
    return without(rows, members.join(first, "doc_id", "left_anti"))


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any letter, which have no language, go; the others get one if their ``lang`` is missing."""
    return language.in_known_languages(docs, language.language_prototypes(docs))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of texts that agree but for white space, the longest stays."""
    rows = with_row_keys(docs)
    groups = exact_dedup.exact_duplicates(by_row(rows)).select("doc_id", F.col("keep_id").alias("group_id"))
    return first_of_groups(rows, groups, -F.length(text_of(rows)))


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each near-duplicate component, the document with the smallest id stays."""
    rows = with_row_keys(docs)
    groups = simhash.near_duplicates(by_row(rows)).select("doc_id", F.col("component_id").alias("group_id"))
    return first_of_groups(rows, groups)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that repeat a benchmark passage go."""
    rows = with_row_keys(docs)
    found = decontaminate.contaminated_words(by_row(rows), read_table(spark, root, "benchmark"))
    return without(rows, found.where("contaminated"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The place of every remaining document in the training sequences.

    The workers still hold memory of earlier stages, so they tokenise little text at a time
    and keep the ids of few words.
    """
    return packing.pack_documents(docs, slice_bytes=1 << 20, max_words=75_000)


STAGES = [
    ("language", known_language),
    ("exact duplicates", one_of_equal_texts),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
