"""The dashboard's status totals per appointment day, kept current by a stream.

Spark's keyed state holds the status of each appointment that a request has named and the
arrival numbers of the requests that decided it, in one entry for ``WIDTH`` neighbouring
codes: Python is called once for them, not for every appointment. Every batch records how many
appointments moved from one group of statuses to another on each day. The totals are
those of the appointment table plus all moves, so they can be read after every batch, and
reading them costs as much as there are days with moves, not requests.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clinicflow.functions import status as st
from clinicflow.operators.replay import BLOCKING, CONFIRMED
from clinicflow.plans.transitions import ACTION_TARGETS
from clinicflow.sources import requests as rq
from clinicflow.sources.tables import SCHEMAS, load_tables
from clinicflow.streaming import state

GROUPS = {
    "pendentes": [0, 1, st.WHATSAPP], "confirmados": [st.CONFIRMED], "cancelados": [st.CANCELLED], "remarcados": [st.RESCHEDULED],
    "enviados": [st.SENT],
}
WIDTH = 1024
# Stands for "no such request": before every arrival number.
NEVER = -(2**63)
MOVE_SCHEMA = "data date, " + ", ".join(f"{g} long" for g in GROUPS)


def follow_requests(key: tuple, parts: Iterator[pd.DataFrame], held: GroupState) -> Iterator[pd.DataFrame]:
    """The statuses before and after their new requests of ``WIDTH`` appointments with neighbouring codes.

    A status follows from the last request that set a fixed one and the last
    confirmation, both by arrival number. So a request that comes again changes nothing.
    """
    if held.exists:
        fixed, since, confirmed = np.frombuffer(zlib.decompress(held.get[0]), np.int64).reshape(3, WIDTH).copy()
    else:
        fixed, since, confirmed = np.array([[0], [NEVER], [NEVER]]).repeat(WIDTH, axis=1)

    def statuses() -> np.ndarray:
        return np.where((confirmed > since) & ~np.isin(fixed, BLOCKING), CONFIRMED, fixed)

    before, days = statuses(), np.empty(WIDTH, object)
    for rows in parts:
        rows = rows.sort_values("seq")
        at, seq, target = rows["codigo"].to_numpy() % WIDTH, rows["seq"].to_numpy(), rows["target"].to_numpy()
        days[at] = rows["data"].to_numpy()
        new = (since[at] == NEVER) & (confirmed[at] == NEVER)
        fixed[at[new]] = before[at[new]] = rows["stored"].to_numpy()[new]
        confirms = target == 0
        np.maximum.at(confirmed, at[confirms], seq[confirms])
        later = ~confirms & (seq > since[at])  # of several for one appointment, the last stays
        since[at[later]], fixed[at[later]] = seq[later], target[later]
    held.update((zlib.compress(np.stack([fixed, since, confirmed]).tobytes(), 1),))
    after = statuses()
    if len(moved := np.flatnonzero(before != after)):
        yield pd.DataFrame({"data": days[moved], "before": before[moved], "after": after[moved]})


def _in_group(status: Column, codes: list[int]) -> Column:
    return status.isin(codes).cast("long")


def start(
    spark: SparkSession, base_root: str, source_dir: str, moves: str, checkpoint: str, files_per_batch: int | None = 1, available_now: bool = True,
) -> StreamingQuery:
    """Follow the request files in ``source_dir``, which must come in order of arrival, and record the moves under ``moves``."""
    appointments = load_tables(spark, base_root).marcacao.select(
        F.col("mar_codigo").alias("codigo"), F.col("mar_data").alias("data"), F.coalesce("mar_ligou", F.lit(0)).alias("stored")
    )
    reader = spark.readStream.schema(SCHEMAS["requisicoes"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    requests = rq.logged_actions(reader.parquet(source_dir), include_reset=True).where("codigo != 0")
    fixed = F.create_map(*[F.lit(x) for action, status in ACTION_TARGETS.items() if status is not None for x in (action, status)])
    named = requests.join(appointments, "codigo").select(
        F.shiftright("codigo", WIDTH.bit_length() - 1).alias("block"), "codigo", "seq", F.coalesce(F.try_element_at(fixed, "action"), F.lit(0)).alias("target"),
        "data", "stored",
    )
    changed = named.groupBy("block").applyInPandasWithState(
        follow_requests, "data date, before int, after int", "statuses binary", "update", GroupStateTimeout.NoTimeout
    )

    def record(batch: DataFrame, batch_id: int) -> None:
        moved = batch.groupBy("data").agg(*[
            F.sum(_in_group(F.col("after"), codes) - _in_group(F.col("before"), codes)).alias(group) for group, codes in GROUPS.items()
        ])
        state.publish_batch(moved, moves, batch_id)

    writer = changed.writeStream.outputMode("update").foreachBatch(record).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_totals(spark: SparkSession, base_root: str, moves: str) -> DataFrame:
    """All days with their appointments in total and by group of statuses, after every batch so far."""
    status = F.coalesce("mar_ligou", F.lit(0))
    stored = load_tables(spark, base_root).marcacao.groupBy(F.col("mar_data").alias("data")).agg(
        F.count("*").alias("total"), *[F.sum(_in_group(status, codes)).alias(group) for group, codes in GROUPS.items()]
    )
    moved = state.batches(spark, moves, MOVE_SCHEMA).select("data", F.lit(0).cast("long").alias("total"), *GROUPS)
    return stored.unionByName(moved).groupBy("data").agg(*[F.sum(c).alias(c) for c in ["total", *GROUPS]])
