"""Appointments stored by day, with the dashboard's totals of each day.

The clinic's database is extracted again and again, and most days of an extract are
those of the one before. Each day has a checksum over its rows. A refresh writes only
the days whose checksum differs from the stored one, and counts only those again. The
dashboards then add up a few stored totals instead of reading appointments.

Checksums are recorded last, so days of a refresh that was interrupted are written again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.plans import funnel
from clinicflow.plans.sinks import if_written, publish, read_published
from clinicflow.sources.tables import SCHEMAS, Tables

BY_DAY = ["mar_data"]
DIMENSIONS = ["mar_esp", "mar_medico", "mar_local"]
STAGES = ["total", "sent", "confirmed", "cancelled", "rescheduled", "pending"]
TOTALS_SCHEMA = T.StructType([
    *[SCHEMAS["marcacao"][c] for c in [*BY_DAY, *DIMENSIONS]], *[T.StructField(c, T.LongType()) for c in STAGES],
])


def on_days(days: Iterable[dt.date | None]) -> Column:
    """True for rows of these days, as a condition that picks partitions and row groups before anything is read."""
    days = set(days)
    dated = ", ".join(f"DATE'{d.isoformat()}'" for d in sorted(days - {None})) or "NULL"
    return F.expr(f"mar_data IN ({dated})" + (" OR mar_data IS NULL" if None in days else ""))


def day_checksums(appointments: DataFrame) -> DataFrame:
    """``mar_data`` and ``sum``: how many rows a day has, and the sum of their hashes, which no order of rows changes.

    Whether a value is null is hashed beside it, as null alone leaves a hash as it was.
    """
    values = [c for name in sorted(appointments.columns) for c in (F.col(name), F.col(name).isNull())]
    rows = appointments.select("mar_data", F.xxhash64(*values).cast("decimal(20,0)").alias("hash"))
    return rows.groupBy("mar_data").agg(F.struct(F.count("*").alias("n_rows"), F.sum("hash").cast("decimal(38,0)").alias("checksum")).alias("sum"))


def changed_days(appointments: DataFrame, folder: str) -> DataFrame:
    """``mar_data`` and the new ``sum`` of the days that differ from those stored, vanished days included."""
    new = day_checksums(appointments).select("mar_data", "sum", F.lit(None).cast("timestamp").alias("stored_at"))
    old = if_written(lambda: appointments.sparkSession.read.parquet(f"{folder}/checksums"))
    both = new if old is None else new.unionByName(old)
    none = F.expr("named_struct('n_rows', 0L, 'checksum', CAST(0 AS decimal(38,0)))")
    sides = both.groupBy("mar_data").agg(
        F.coalesce(F.max(F.when(F.col("stored_at").isNull(), F.col("sum"))), none).alias("sum"),
        F.coalesce(F.max_by("sum", "stored_at"), none).alias("before"),
    )
    return sides.where("sum <> before").select("mar_data", "sum")


def refresh_days(appointments: DataFrame, folder: str, days: Iterable[dt.date | None] | None = None) -> list[dt.date | None]:
    """Store the changed days of ``appointments`` and their totals below ``folder``; returns these days.

    A source that knows which days may have changed names them in ``days``: no others are
    read. The list of days that passes through here has at most one entry per calendar day.
    """
    spark = appointments.sparkSession
    changed = changed_days(appointments, folder)
    if days is not None:
        # the condition reaches both sides' scans, so other days are neither read nor taken for vanished ones
        changed = changed.where(on_days(days))
    found = changed.collect()
    if not found:
        return []
    changed = spark.createDataFrame(found, changed.schema)
    wanted = on_days(r.mar_data for r in found)
    publish(appointments.where(wanted).hint("rebalance", F.col("mar_data")), f"{folder}/appointments", BY_DAY, covers=changed)
    totals = day_totals(stored_appointments(spark, folder).where(wanted))
    publish(totals.hint("rebalance", F.col("mar_data")), f"{folder}/totals", BY_DAY, covers=changed)
    changed.withColumn("stored_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{folder}/checksums")
    return [r.mar_data for r in found]


def day_totals(appointments: DataFrame) -> DataFrame:
    """Appointments per funnel stage, for each day, specialty, doctor and site.

    A send proves a confirmation of the same code and date, so a day needs no other day.
    """
    rows = funnel.with_validated(appointments, appointments, *DIMENSIONS)
    return rows.groupBy(*BY_DAY, *DIMENSIONS).agg(*funnel.stage_counts())


def stored_appointments(spark: SparkSession, folder: str) -> DataFrame:
    """The appointments of all stored days."""
    schema = SCHEMAS["marcacao"]
    text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BinaryType) else f.dataType) for f in schema])
    return read_published(spark, f"{folder}/appointments", BY_DAY, text).select(*schema.names)


def stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals of all stored days."""
    return read_published(spark, f"{folder}/totals", BY_DAY, TOTALS_SCHEMA)


def _summed() -> list[Column]:
    return [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in STAGES]


def funnel_metrics(
    totals: DataFrame, as_of: dt.date, start: dt.date | None = None, end: dt.date | None = None,
    specialty: int | None = None, doctor: int | None = None, site: int | None = None,
) -> DataFrame:
    """:func:`clinicflow.plans.funnel.funnel_metrics` from stored totals."""
    start, end = funnel.date_range(as_of, start, end, funnel.METRICS_LOOKBACK_DAYS)
    return funnel.metrics_row(funnel.dimension_filters(funnel.in_range(totals, start, end), specialty, doctor, site).agg(*_summed()))


def daily_stats(totals: DataFrame, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """The rows of :func:`clinicflow.plans.funnel.daily_stats` from stored totals, for all days or a range."""
    if start is not None:
        totals = totals.where(F.col("mar_data") >= F.lit(start))
    if end is not None:
        totals = totals.where(F.col("mar_data") <= F.lit(end))
    return funnel.day_rows(totals.groupBy("mar_data").agg(*_summed()))


def daily_totals(t: Tables, folder: str) -> DataFrame:
    """Bring the stored days up to date with the appointments of ``t``, and return every day's statistics."""
    refresh_days(t.marcacao, folder)
    return daily_stats(stored_totals(t.spark, folder))


# Reference SQL (DuckDB).
DAILY_TOTALS_SQL = funnel.day_rows_sql("true")
