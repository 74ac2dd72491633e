"""Ingest: read every clinic table, type and decode it, and publish one
consistent snapshot version.

Legacy byte columns become text, columns get their declared names and
types, and the request log keeps one row per arrival number (a request
logged twice is one request). Other tables keep repeated rows, which are
legitimate there (repeated schedule blocks, repeated insurer links).

Appointments and visits are written partitioned by their date column, so
the date ranges of the dashboards, campaigns and listings become partition
filters on a published version and read only the days they cover.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.sources import snapshots
from clinicflow.sources.requests import once_per_seq
from clinicflow.sources.tables import TABLE_NAMES, Tables, typed


# Date partitioning of the fact tables in a published version.
PARTITION_COLUMNS = {"marcacao": ["mar_data"], "mov": ["mov_data"]}


def snapshot_tables(t: Tables) -> dict[str, DataFrame]:
    out = {name: t[name] for name in TABLE_NAMES}
    out["requisicoes"] = once_per_seq(out["requisicoes"])
    # Rows of a day come together before the write: a few files a day, and large days are split.
    for name, columns in PARTITION_COLUMNS.items():
        out[name] = out[name].hint("rebalance", *[F.col(c) for c in columns])
    return out


def _counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, parts)


def ingest_report(t: Tables, published: dict[str, DataFrame] | None = None) -> DataFrame:
    """Rows read and rows in the snapshot, per table."""
    rows_in = _counts({name: t.raw(name) for name in TABLE_NAMES}, "rows_in")
    rows_out = _counts(published if published is not None else snapshot_tables(t), "rows_out")
    return rows_in.join(rows_out, "table_name").select(
        "table_name", F.col("rows_in").cast("long"), F.col("rows_out").cast("long")
    ).orderBy("table_name")


def ingest_snapshot(t: Tables, root: str, version: int) -> DataFrame:
    """Publish all tables as ``version`` under ``root`` and report the counts read back."""
    snapshots.publish(root, version, snapshot_tables(t), PARTITION_COLUMNS)
    spark = t.spark
    published = {name: snapshots.read_table(spark, root, version, name) for name in TABLE_NAMES}
    return ingest_report(t, published)


def open_snapshot(t: Tables, root: str, version: int | None = None) -> Tables:
    """``t`` with every table that was published under ``root`` read from its newest version.

    Tables that no version holds stay those of ``t``.
    """
    folders = snapshots.table_folders(t.spark, root, version)
    if not folders:
        raise FileNotFoundError(f"no published snapshot under {root}")
    for name, folder in folders.items():
        t = t.with_table(name, typed(t.spark.read.parquet(folder), name))
    return t


# Reference SQL (DuckDB).
INGEST_SNAPSHOT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_in, "
    + ("count(DISTINCT seq)" if name == "requisicoes" else "count(*)")
    + f" AS rows_out FROM {name}"
    for name in TABLE_NAMES
) + " ORDER BY table_name"
