"""What a stream's batches leave for later ones: outcomes and changed appointments.

Each batch records the appointments it changed. Every ``COMPACT_EVERY``-th batch
records all changed so far instead, so a batch reads at most that many earlier
records, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.plans import sinks

COMPACT_EVERY = 50
BATCH = ["batch_id"]


def _schema(columns: str) -> T.StructType:
    return T.StructType.fromDDL(columns + ", batch_id long")


def batches(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The published rows of all batches, with their ``batch_id``; none before the first batch."""
    schema = _schema(columns)
    found = sinks.if_written(lambda: sinks.read_published(spark, path, BATCH, schema))
    return spark.createDataFrame([], schema) if found is None else found


def publish_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Publish a batch's rows, also when there are none: a retry replaces them."""
    this = rows.sparkSession.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
    sinks.publish(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), path, BATCH, covers=this)


def before(spark: SparkSession, path: str, batch_id: int, columns: str) -> DataFrame:
    """The last recorded columns of each appointment changed before ``batch_id``."""
    compacted = max(0, batch_id - 1) // COMPACT_EVERY * COMPACT_EVERY
    rows = batches(spark, path, columns).where((F.col("batch_id") >= compacted) & (F.col("batch_id") < batch_id))
    names = [f.name for f in T.StructType.fromDDL(columns)]
    return rows.groupBy("mar_codigo").agg(F.max_by(F.struct(*names[1:]), "batch_id").alias("last")).select("mar_codigo", "last.*")


def record(spark: SparkSession, path: str, batch_id: int, touched: DataFrame, columns: str) -> None:
    """Record the appointments that a batch changed."""
    if batch_id and batch_id % COMPACT_EVERY == 0:
        untouched = before(spark, path, batch_id, columns).join(touched.select("mar_codigo"), "mar_codigo", "left_anti")
        touched = touched.unionByName(untouched)
    publish_batch(touched, path, batch_id)


def without_repeats(requests: DataFrame, batch: DataFrame, batch_id: int, outcomes_path: str, columns: str) -> DataFrame:
    """``requests`` without those that an earlier batch has answered.

    Only outcomes inside this batch's range of arrival numbers can repeat one;
    the range reaches the Parquet scan, which skips the rest of the history.
    """
    lo, hi = batch.agg(F.min("seq"), F.max("seq")).first()
    earlier = batches(requests.sparkSession, outcomes_path, columns).where(
        (F.col("batch_id") < batch_id) & F.col("seq").between(F.lit(lo).cast("long"), F.lit(hi).cast("long"))
    )
    return requests.join(earlier.select("seq"), "seq", "left_anti")
