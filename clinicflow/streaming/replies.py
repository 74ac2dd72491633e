"""Messaging replies as a stream.

Each micro-batch of the request log is applied with the same matching and
fold as the batch job, starting from the reply columns that earlier batches
left; it records those of the appointments it changed (see
:mod:`clinicflow.streaming.state`). Replies already answered by an earlier
batch (a request logged twice) are skipped; outcomes are published per batch
(a retry adds a new attempt that readers take instead of the old one), so a
retried batch is idempotent, and the streaming checkpoint makes a restart
resume exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinicflow.plans import replies, sinks
from clinicflow.sources.tables import SCHEMAS, Tables
from clinicflow.streaming import state

STATE_SCHEMA = (
    "mar_codigo long, mar_confirmado int, mar_dtconf timestamp, mar_cancelado int, mar_dtcanc timestamp, mar_motivo string, "
    "mar_notif_token string"
)
OUTCOME_SCHEMA = "seq long, label string, path string, matched long, applied long"


def apply_batch(base: Tables, batch: DataFrame, batch_id: int, state_root: str, outcomes_path: str) -> None:
    """Apply one micro-batch of raw requests (see the module notes)."""
    labelled = state.without_repeats(replies.labelled_replies(batch), batch, batch_id, outcomes_path, OUTCOME_SCHEMA)
    outcomes, touched = replies.apply_replies(base.marcacao, labelled, earlier=state.before(base.spark, state_root, batch_id, STATE_SCHEMA))
    touched = sinks.staged(touched, state_root)
    state.publish_batch(outcomes, outcomes_path, batch_id)
    state.record(base.spark, state_root, batch_id, touched, STATE_SCHEMA)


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
    base = Tables(spark, base_root)
    reader = spark.readStream.schema(SCHEMAS["requisicoes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source_dir).writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(base, df, batch_id, state_root, outcomes_path)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def outcomes(spark: SparkSession, outcomes_path: str) -> DataFrame:
    return state.batches(spark, outcomes_path, OUTCOME_SCHEMA).drop("batch_id")
