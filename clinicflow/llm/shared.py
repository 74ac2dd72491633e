"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A corpus table, in a session whose Python workers can import this package.

    On a cluster the package is installed or shipped with ``--py-files``; workers
    on this machine find it next to the caller's copy.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).parents[2]))
    return spark.read.parquet(f"{root}/{name}.parquet")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder name below ``spark.checkpoint.dir``, which all executors share.

    A session in one process (``local[n]``) that has no such setting gets a
    temporary folder; on a cluster the setting is required.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="clinicflow-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet on shared storage and read back.

    Later steps read the files, so a lost executor costs no recomputation of
    what led to them.
    """
    path = work_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(df: DataFrame, text: str = "text") -> Column:
    """The text column, with null read as the empty text."""
    return F.coalesce(df[text], F.lit(""))


def fold(parts: int) -> Column:
    """A document's fold, from 0 to ``parts - 1``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts
