"""Patient actions and status resets as a stream.

The request log is read with ``readStream``; each micro-batch is applied by
``foreachBatch`` with the same screening and replay as the batch job:

* each batch starts from the statuses that earlier batches left and records
  those it changed (see :mod:`clinicflow.streaming.state`), so it writes in
  proportion to its requests, not to the appointments or the stream's history;
* requests whose arrival number already has an outcome from an earlier
  batch are skipped, so a request logged twice yields one outcome even when
  its copies land in different batches;
* outcomes are published per batch (a retry adds a new attempt that readers
  take instead of the old one) and the streaming checkpoint records
  progress, so a restart neither skips nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clinicflow.plans import sinks, transitions
from clinicflow.sources import requests as rq
from clinicflow.sources.tables import SCHEMAS, Tables
from clinicflow.streaming import state

STATUS_SCHEMA = "mar_codigo long, mar_ligou int"
OUTCOME_SCHEMA = transitions.ANSWER_SCHEMA


def appointments_before(base: Tables, state_root: str, batch_id: int) -> DataFrame:
    """The appointment table as the batches before ``batch_id`` left it."""
    over = state.before(base.spark, state_root, batch_id, STATUS_SCHEMA).select(
        "mar_codigo", F.col("mar_ligou").alias("_new"), F.lit(True).alias("_hit")
    )
    m = base.marcacao
    return m.join(over, "mar_codigo", "left").withColumn(
        "mar_ligou", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("mar_ligou"))
    ).select(*m.columns)


def apply_batch(base: Tables, batch: DataFrame, batch_id: int, state_root: str, outcomes_path: str) -> None:
    """Apply one micro-batch of raw requests (see the module notes)."""
    spark = base.spark
    t = base.with_table("marcacao", appointments_before(base, state_root, batch_id))
    reqs = state.without_repeats(rq.actions(batch, include_reset=True), batch, batch_id, outcomes_path, OUTCOME_SCHEMA)
    # Continue from written outcomes: a lost task reads them again.
    done = sinks.staged(transitions.replay_requests(t, reqs), outcomes_path)
    state.publish_batch(done, outcomes_path, batch_id)
    touched = done.where(F.col("status_after").isNotNull()).groupBy(F.col("codigo").alias("mar_codigo")).agg(
        F.max_by("status_after", "seq").cast("int").alias("mar_ligou")
    )
    state.record(spark, state_root, batch_id, touched, STATUS_SCHEMA)


def start(
    spark: SparkSession,
    base_root: str,
    source_dir: str,
    state_root: str,
    outcomes_path: str,
    checkpoint: str,
    files_per_batch: int | None = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over request files in ``source_dir``."""
    base = Tables(spark, base_root)
    reader = spark.readStream.schema(SCHEMAS["requisicoes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(base, df, batch_id, state_root, outcomes_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    """Outcome rows of every processed request."""
    return state.batches(spark, outcomes_path, OUTCOME_SCHEMA).select(*transitions.OUTCOME_COLUMNS)
