"""Appointments that clash with the schedule, and slots that contradict their bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.functions.calendar import hhmm, minutes_of_day, weekday_name
from clinicflow.plans import sqltext as sq
from clinicflow.plans.availability import blocks_sql, weekly_blocks
from clinicflow.plans.transitions import booking_outcomes, bookings_after
from clinicflow.sources.tables import Tables

# H:MM, HH:MM or HH:MM:SS, from 0:00 to 23:59:59.
TIME_OF_DAY = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]$|^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def live_appointments(t: Tables) -> DataFrame:
    """Appointments neither cancelled nor rescheduled, with doctor, date and a readable time (``minute`` of the day)."""
    given_up = F.coalesce(F.col("mar_ligou").isin(st.CANCELLED, st.RESCHEDULED) | (F.col("mar_cancelado") == 1), F.lit(False))
    time = F.trim("mar_hora")
    return t.marcacao.where(
        ~given_up & F.col("mar_medico").isNotNull() & F.col("mar_data").isNotNull() & time.rlike(TIME_OF_DAY)
    ).select("mar_codigo", "mar_medico", "mar_data", "mar_local", minutes_of_day(time).alias("minute"))


def schedule_conflicts(t: Tables) -> DataFrame:
    """Live appointments that share their doctor's time with others or lie outside the working hours.

    The blocks of a doctor's weekday are one short list, distinct by
    construction, so each appointment meets one row of the schedule.
    """
    live = live_appointments(t)
    same_time = ["mar_medico", "mar_data", "minute"]
    taken = live.groupBy(*same_time).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = weekly_blocks(t, None).groupBy(F.col("medico_id").alias("mar_medico"), "weekday").agg(
        F.collect_set(F.struct("local", "start_min", "end_min")).alias("blocks")
    )

    def holds(b: Column) -> Column:
        here = F.col("mar_local").isNull() | F.coalesce(b["local"] == F.col("mar_local"), F.lit(False))
        return here & (b["start_min"] <= F.col("minute")) & (F.col("minute") < b["end_min"])

    found = live.withColumn("weekday", weekday_name(F.col("mar_data"))).join(taken, same_time, "left").join(
        blocks, ["mar_medico", "weekday"], "left"
    )
    return found.select(
        "mar_codigo", "mar_medico", "mar_data", hhmm(F.col("minute")).alias("hora"), "mar_local",
        F.coalesce(F.col("n") - 1, F.lit(0)).cast("long").alias("mesmo_horario"),
        (~F.coalesce(F.exists("blocks", holds), F.lit(False))).alias("fora_da_agenda"),
    ).where("mesmo_horario > 0 OR fora_da_agenda")


def slot_audit(t: Tables) -> DataFrame:
    """Slots with a problem once all logged cancellations are applied, the gravest problem first."""
    bookings, slots = bookings_after(t, booking_outcomes(t))
    status = F.upper(F.trim("status"))
    held = bookings.where(F.col("horario_id").isNotNull()).groupBy("horario_id").agg(
        F.count_if(status == "ATIVO").alias("ativos"), F.count_if(status == "CONCLUIDO").alias("concluidos")
    )
    known = slots.select(F.col("id").alias("horario_id"), "livre", F.lit(True).alias("known"))
    active, done = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("ativos", "concluidos"))
    problem = (
        F.when((active > 0) & F.col("known").isNull(), "missing_slot")
        .when(active >= 2, "double_booked")
        .when((F.col("livre") == 1) & (active == 1), "free_but_booked")
        .when((F.col("livre") == 0) & (active + done == 0), "taken_without_booking")
    )
    return held.join(known, "horario_id", "full").select(
        "horario_id", "livre", active.alias("ativos"), problem.alias("problema")
    ).where(F.col("problema").isNotNull())


# Reference SQL (DuckDB).
SCHEDULE_CONFLICTS_SQL = f"""
WITH live AS (
  SELECT mar_codigo, mar_medico, mar_data, mar_local, CAST(split_part(h, ':', 1) AS INT) * 60 + CAST(split_part(h, ':', 2) AS INT) AS minute
  FROM (SELECT *, trim(mar_hora, ' ') AS h FROM marcacao)
  WHERE coalesce(mar_ligou, 0) NOT IN (42, 43) AND coalesce(mar_cancelado, 0) <> 1
    AND mar_medico IS NOT NULL AND mar_data IS NOT NULL AND regexp_matches(h, '{TIME_OF_DAY}')
),
f AS (
  SELECT l.*, (SELECT count(*) FROM live o WHERE o.mar_medico = l.mar_medico AND o.mar_data = l.mar_data AND o.minute = l.minute) - 1 AS mesmo_horario,
    NOT EXISTS (SELECT 1 FROM ({blocks_sql()}) b WHERE b.medico_id = l.mar_medico AND (l.mar_local IS NULL OR b.local = l.mar_local)
      AND b.weekday = {sq.weekday_sql("l.mar_data")} AND b.start_min <= l.minute AND l.minute < b.end_min) AS fora_da_agenda
  FROM live l
)
SELECT mar_codigo, mar_medico, mar_data, printf('%02d:%02d', minute // 60, minute % 60) AS hora, mar_local, mesmo_horario, fora_da_agenda
FROM f WHERE mesmo_horario > 0 OR fora_da_agenda
"""

SLOT_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT TRY_CAST(corpo ->> 'id' AS BIGINT) AS id FROM requisicoes
           WHERE rota = '/api/cancelar-agendamento' AND json_valid(corpo) AND json_type(corpo) = 'OBJECT'),
b AS (SELECT a.id, horario_id, CASE WHEN c.id IS NULL THEN upper(trim(status, ' ')) ELSE 'CANCELADO' END AS status, c.id IS NOT NULL AS hit
      FROM agendamento a LEFT JOIN c USING (id) WHERE horario_id IS NOT NULL),
n AS (SELECT horario_id, count(*) FILTER (WHERE status = 'ATIVO') AS ativos, count(*) FILTER (WHERE status = 'CONCLUIDO') AS done, bool_or(hit) AS hit
      FROM b GROUP BY ALL),
j AS (SELECT coalesce(n.horario_id, h.id) AS horario_id, CASE WHEN hit AND h.id IS NOT NULL THEN 1 ELSE livre END AS livre,
             coalesce(ativos, 0) AS ativos, coalesce(done, 0) AS done, h.id IS NOT NULL AS known
      FROM n FULL JOIN horarios h ON h.id = n.horario_id)
SELECT horario_id, livre, ativos,
  CASE WHEN ativos > 0 AND NOT known THEN 'missing_slot' WHEN ativos > 1 THEN 'double_booked'
       WHEN livre = 1 AND ativos = 1 THEN 'free_but_booked' WHEN livre = 0 AND ativos + done = 0 THEN 'taken_without_booking' END AS problema
FROM j WHERE problema IS NOT NULL
"""
