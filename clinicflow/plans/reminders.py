"""What reminders achieve: confirmations after a send, their effect, and who may miss a visit."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.functions.rates import percent_1dp
from clinicflow.plans.transitions import action_outcomes
from clinicflow.sources.tables import Tables


def confirmations_after_send(t: Tables) -> DataFrame:
    """Reminded appointments and those confirmed while their status was still "sent", per day and doctor.

    Only the requests for reminded appointments are replayed; no other request bears on them.
    """
    sent = t.marcacao.where(F.col("mar_ligou") == st.SENT)
    confirmed = action_outcomes(t.with_table("marcacao", sent)).where(
        (F.col("action") == "confirmar") & (F.col("outcome") == "applied") & (F.col("status_before") == st.SENT)
    ).select(F.col("codigo").alias("mar_codigo")).distinct().withColumn("confirmed", F.lit(True))
    dated = sent.select("mar_codigo", "mar_data", "mar_medico")
    per_day = dated.join(confirmed, "mar_codigo", "left").groupBy(F.col("mar_data").alias("data"), "mar_medico").agg(
        F.count(F.lit(1)).alias("enviadas"), F.count_if(F.col("confirmed")).alias("confirmadas")
    )
    doctors = t.medico.select(F.col("med_codigo").alias("mar_medico"), F.trim("med_nome").alias("medico"))
    return per_day.join(doctors, "mar_medico", "left").select(
        "data", "mar_medico", "medico", "enviadas", "confirmadas",
        percent_1dp(F.col("confirmadas"), F.col("enviadas")).alias("taxa_confirmacao"),
    )


def known_outcomes(t: Tables, before: dt.date | None = None) -> DataFrame:
    """Appointments whose linked visit was attended or missed (``mar_codigo``, ``missed``).

    With ``before``, visits dated from that day on are not looked at.
    """
    status = F.upper(F.trim("mov_status"))
    visits = t.mov.where(status.isin("ATENDIDO", "FALTOU"))
    if before is not None:
        visits = visits.where(F.col("mov_data").isNull() | (F.col("mov_data") < F.lit(before)))
    visits = visits.select("mov_codigo", (status == "FALTOU").alias("missed"))
    links = t.appointment_visits.where(F.col("mar_codigo").isNotNull())
    return links.join(visits, "mov_codigo").groupBy("mar_codigo").agg(F.max("missed").alias("missed"))


def reminder_effect(t: Tables) -> DataFrame:
    """Two rows, without and with a reminder: confirmed, cancelled and missed appointments and their rates.

    Of a reminded appointment, only status changes after the first send count.
    """
    to, at = F.col("status_after"), F.col("changed_at")
    changes = t.status_history.where(at.isNotNull() & F.col("mar_codigo").isNotNull()).groupBy("mar_codigo").agg(
        F.min(F.when(to == st.SENT, at)).alias("sent"),
        F.max(F.when(to == st.CONFIRMED, at)).alias("confirmed"),
        F.max(F.when(to == st.CANCELLED, at)).alias("cancelled"),
    )

    def counts(last: str) -> Column:
        return F.count_if(F.col(last).isNotNull() & (F.col("sent").isNull() | (F.col(last) > F.col("sent"))))

    rows = t.marcacao.select("mar_codigo").join(changes, "mar_codigo", "left").join(known_outcomes(t), "mar_codigo", "left")
    found = rows.groupBy(F.col("sent").isNotNull().alias("lembrado")).agg(
        F.count(F.lit(1)).alias("agendamentos"), counts("confirmed").alias("confirmados"), counts("cancelled").alias("cancelados"),
        F.count("missed").alias("visitas"), F.count_if(F.col("missed")).alias("faltas"),
    )
    both = t.spark.range(2).select((F.col("id") == 1).alias("lembrado"))
    numbers = ["agendamentos", "confirmados", "cancelados", "visitas", "faltas"]
    return both.join(found, "lembrado", "left").select(
        "lembrado", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in numbers]
    ).select(
        "*",
        percent_1dp(F.col("confirmados"), F.col("agendamentos")).alias("taxa_confirmacao"),
        percent_1dp(F.col("cancelados"), F.col("agendamentos")).alias("taxa_cancelamento"),
        percent_1dp(F.col("faltas"), F.col("visitas")).alias("taxa_falta"),
    ).orderBy("lembrado")


# Estimating missed visits ---------------------------------------------------------

RISK_CUTOFF = dt.date(2024, 1, 1)
RISK_SIGNS = ["last_status", "doctor", "specialty", "hour"]
# A value of a sign seen this often weighs half as much as its own rate of misses suggests.
HALF_TRUST = 50


def risk_signs(t: Tables) -> DataFrame:
    """What is known of each dated appointment before its day, as texts ('' for nothing)."""
    a = t.marcacao.where(F.col("mar_data").isNotNull()).select("mar_codigo", "mar_data", "mar_medico", "mar_esp", "mar_hora")
    h = t.status_history.select("mar_codigo", "changed_at", "id", "status_after")
    last = h.join(a.select("mar_codigo", "mar_data"), "mar_codigo").where(F.to_date("changed_at") < F.col("mar_data")).groupBy(
        "mar_codigo"
    ).agg(F.max_by("status_after", F.struct("changed_at", "id")).alias("last_status"))

    def text(c: Column) -> Column:
        return F.coalesce(c.cast("string"), F.lit(""))

    return a.join(last, "mar_codigo", "left").select(
        "mar_codigo", "mar_data", text(F.col("last_status")).alias("last_status"), text(F.col("mar_medico")).alias("doctor"),
        text(F.col("mar_esp")).alias("specialty"), text(F.split_part(F.trim("mar_hora"), F.lit(":"), F.lit(1))).alias("hour"),
    )


def no_show_risk(t: Tables, cutoff: dt.date = RISK_CUTOFF) -> DataFrame:
    """The chance, from 0 to 1, that each appointment dated from ``cutoff`` on is missed.

    Learnt from appointments and visits before ``cutoff``: each value of a sign
    (last status change, doctor, specialty, hour) shifts the log-odds of a miss
    by how far its own rate lies from the overall one, less so if it was seldom
    seen. Unseen values shift nothing; with nothing to learn from all get 0.5.
    """
    signs = risk_signs(t)
    past = signs.where(F.col("mar_data") < F.lit(cutoff)).join(known_outcomes(t, cutoff), "mar_codigo")
    total = past.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("missed")).alias("missed")).first()
    rate = (total["missed"] + 1) / (total["n"] + 2)
    overall = math.log(rate / (1 - rate))

    scored = signs.where(F.col("mar_data") >= F.lit(cutoff))
    odds = F.lit(overall)
    for sign in RISK_SIGNS:
        missed = F.count_if(F.col("missed")) + HALF_TRUST * rate
        attended = F.count_if(~F.col("missed")) + HALF_TRUST * (1 - rate)
        shifts = past.groupBy(sign).agg((F.log(missed / attended) - overall).alias("shift_" + sign))
        scored = scored.join(shifts, sign, "left")
        odds = odds + F.coalesce(F.col("shift_" + sign), F.lit(0.0))
    return scored.select("mar_codigo", "mar_data", (1 / (1 + F.exp(-odds))).alias("risco"))


# Reference SQL (DuckDB).
REMINDER_EFFECT_SQL = """
WITH h AS (SELECT * FROM status_history WHERE changed_at IS NOT NULL),
s AS (SELECT mar_codigo, min(changed_at) AS sent FROM h WHERE status_after = 44 GROUP BY ALL),
v AS (SELECT a.mar_codigo, bool_or(upper(trim(mov_status, ' ')) = 'FALTOU') AS missed FROM appointment_visits a JOIN mov USING (mov_codigo)
      WHERE upper(trim(mov_status, ' ')) IN ('ATENDIDO', 'FALTOU') GROUP BY ALL),
m AS (SELECT s.sent IS NOT NULL AS lembrado, v.missed,
        EXISTS (SELECT 1 FROM h WHERE h.mar_codigo = m.mar_codigo AND status_after = 41 AND (s.sent IS NULL OR changed_at > s.sent)) AS conf,
        EXISTS (SELECT 1 FROM h WHERE h.mar_codigo = m.mar_codigo AND status_after = 42 AND (s.sent IS NULL OR changed_at > s.sent)) AS canc
      FROM marcacao m LEFT JOIN s USING (mar_codigo) LEFT JOIN v USING (mar_codigo)),
n AS (SELECT l.lembrado, count(m.lembrado) AS agendamentos, count(*) FILTER (WHERE conf) AS confirmados, count(*) FILTER (WHERE canc) AS cancelados,
             count(missed) AS visitas, count(*) FILTER (WHERE missed) AS faltas
      FROM (VALUES (false), (true)) l(lembrado) LEFT JOIN m USING (lembrado) GROUP BY ALL)
SELECT *, coalesce(floor(1000 * confirmados / nullif(agendamentos, 0) + 0.5) / 10, 0) AS taxa_confirmacao,
  coalesce(floor(1000 * cancelados / nullif(agendamentos, 0) + 0.5) / 10, 0) AS taxa_cancelamento,
  coalesce(floor(1000 * faltas / nullif(visitas, 0) + 0.5) / 10, 0) AS taxa_falta
FROM n ORDER BY lembrado
"""
