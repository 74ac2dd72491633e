"""New times for patients who asked for another date.

Appointments and free times of a doctor are numbered, and equal numbers belong together,
so no time is offered twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.plans.availability import HORIZON_DAYS, free_slots_horizon
from clinicflow.sources.tables import Tables


def numbered_by_day(rows: DataFrame, doctor: str, day: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, their number from 1 per doctor, by ``day``, then ``order``.

    Days are counted first, so one task sorts a doctor's day, never all rows of a doctor.
    """
    earlier = Window.partitionBy(doctor).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(doctor, day).count().select(doctor, day, F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy(doctor, day).orderBy(*order))
    return rows.withColumn("inside", inside).join(days, [doctor, day]).withColumn("place", F.col("before") + F.col("inside")).drop("before", "inside")


def reschedule_offers(t: Tables, as_of: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """A free time with the same doctor for every appointment from ``as_of`` on that is to be rescheduled.

    ``t`` holds the appointments with their present statuses. The earliest appointment
    gets the earliest time (of several sites, the lowest). The new date, time and site are
    null if the doctor has no free time left, or the appointment no doctor.
    """
    asked = t.marcacao.where((F.col("mar_data") >= F.lit(as_of)) & (F.col("mar_ligou") == st.RESCHEDULED)).select(
        "mar_codigo", "mar_medico", F.col("mar_data").alias("data_anterior")
    )
    slots = free_slots_horizon(t, as_of, days).select(F.col("medico_id").alias("mar_medico"), F.col("data").alias("nova_data"), F.explode("slots").alias("slot"))
    times = slots.groupBy("mar_medico", "nova_data", F.col("slot.hora").alias("nova_hora")).agg(F.min("slot.local").alias("novo_local"))
    served = numbered_by_day(asked.where("mar_medico IS NOT NULL"), "mar_medico", "data_anterior", "mar_codigo")
    offered = served.join(numbered_by_day(times, "mar_medico", "nova_data", "nova_hora"), ["mar_medico", "place"], "left").drop("place")
    return offered.unionByName(asked.where("mar_medico IS NULL"), allowMissingColumns=True).select(
        "mar_codigo", "mar_medico", "data_anterior", "nova_data", "nova_hora", "novo_local"
    )
