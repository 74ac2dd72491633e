"""Visit outcomes: how often patients miss their visits.

A visit's outcome is read from ``mov_status`` after trimming and upper-casing
(the front desk types it in any case and with padding): ``ATENDIDO`` is an
attended visit, ``FALTOU`` a missed one. Scheduled and cancelled visits have
no outcome yet and are left out of both counts.

Both reports are one grouped aggregate over the visit table: Spark computes
partial counts on every task before the shuffle, so a doctor or patient
holding a large share of all visits never piles up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.rates import percent_1dp
from clinicflow.functions.text import trim_ws
from clinicflow.plans import sqltext as sq
from clinicflow.sources.tables import Tables

ATTENDED = "ATENDIDO"
MISSED = "FALTOU"


def visit_outcome(status: Column) -> Column:
    """ATENDIDO, FALTOU, or NULL for a visit without an outcome."""
    s = F.upper(trim_ws(status))
    return F.when(s.isin(ATTENDED, MISSED), s)


def week_start(date: Column) -> Column:
    """The Monday of the date's week."""
    return F.date_sub(date, (F.dayofweek(date) + 5) % 7)


def _outcomes(t: Tables, start: dt.date | None, end: dt.date | None, *columns: str) -> DataFrame:
    v = t.mov.select("mov_data", *columns, visit_outcome(F.col("mov_status")).alias("outcome"))
    if start is not None:
        v = v.where(F.col("mov_data") >= F.lit(start))
    if end is not None:
        v = v.where(F.col("mov_data") <= F.lit(end))
    return v.where(F.col("outcome").isNotNull())


def _counts() -> list[Column]:
    o = F.col("outcome")
    return [F.count_if(o == ATTENDED).alias("atendidos"), F.count_if(o == MISSED).alias("faltas")]


def no_show_rates(t: Tables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Attended and missed visits per week (Monday), doctor and specialty, with the missed share.

    Every visit with an outcome counts, over the whole table unless an
    inclusive ``start``/``end`` range is given. Visits without a date, doctor
    or specialty form their own groups (NULL key). ``taxa_falta`` is the
    percentage of missed visits, rounded half up to one decimal.
    """
    v = _outcomes(t, start, end, "mov_medico", "mov_esp")
    g = v.groupBy(
        week_start(F.col("mov_data")).alias("semana"),
        F.col("mov_medico").alias("medico_id"),
        F.col("mov_esp").alias("especialidade_id"),
    ).agg(*_counts())
    visits = F.col("atendidos") + F.col("faltas")
    return g.select(
        "semana", "medico_id", "especialidade_id", visits.alias("visitas"), "atendidos", "faltas",
        percent_1dp(F.col("faltas"), visits).alias("taxa_falta"),
    )


def frequent_no_shows(t: Tables, min_missed: int = 2, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Patients who missed at least ``min_missed`` visits, with their record and contact.

    One row per patient code: visits with an outcome, missed visits, missed
    share, the last missed date, and the patient's name and phone (NULL when
    the code is not in the patient table). The visits are reduced to one row
    per patient and filtered before the patient table is joined, so only the
    patients in the report are moved; the joined rows are then reduced to one
    per code (the lowest name and the lowest phone among its rows), so a code
    stored twice never duplicates a row.
    """
    v = _outcomes(t, start, end, "mov_paciente").where(F.col("mov_paciente").isNotNull())
    per = v.groupBy(F.col("mov_paciente").alias("pac_codigo")).agg(
        *_counts(), F.max(F.when(F.col("outcome") == MISSED, F.col("mov_data"))).alias("ultima_falta"),
    ).where(F.col("faltas") >= F.lit(min_missed))
    people = t.paciente.where(F.col("pac_codigo").isNotNull()).select(
        "pac_codigo", F.trim("pac_nome").alias("pac_nome"), F.trim("pac_celular").alias("pac_celular")
    )
    # An inner join lets the small per-patient side be broadcast, so the patient
    # table is only scanned; codes missing from it are added back with an anti
    # join against the matched codes, which are no more than the report's rows.
    matched = per.join(people, "pac_codigo", "inner")
    missing = per.join(matched.select("pac_codigo"), "pac_codigo", "left_anti").select(
        "pac_codigo", F.lit(None).cast("string").alias("pac_nome"), F.lit(None).cast("string").alias("pac_celular"),
        "atendidos", "faltas", "ultima_falta",
    )
    joined = matched.unionByName(missing).groupBy("pac_codigo").agg(
        F.min("pac_nome").alias("pac_nome"), F.min("pac_celular").alias("pac_celular"),
        *[F.max(c).alias(c) for c in ("atendidos", "faltas", "ultima_falta")],
    )
    visits = F.col("atendidos") + F.col("faltas")
    return joined.select(
        "pac_codigo", "pac_nome", "pac_celular",
        visits.alias("visitas"), "atendidos", "faltas", percent_1dp(F.col("faltas"), visits).alias("taxa_falta"), "ultima_falta",
    )


# Reference SQL (DuckDB) over the whole visit table.
_WS = "[ \\t\\n\\x0B\\f\\r]"
_STATUS_SQL = f"upper(regexp_replace(mov_status, '^{_WS}+|{_WS}+$', '', 'g'))"
_OUTCOME_SQL = f"CASE WHEN {_STATUS_SQL} IN ('ATENDIDO', 'FALTOU') THEN {_STATUS_SQL} END"

NO_SHOW_RATES_SQL = f"""
WITH v AS (SELECT mov_data, mov_medico, mov_esp, {_OUTCOME_SQL} AS outcome FROM mov),
g AS (SELECT CAST(date_trunc('week', mov_data) AS DATE) AS semana, mov_medico AS medico_id, mov_esp AS especialidade_id,
             count(*) FILTER (WHERE outcome = 'ATENDIDO') AS atendidos, count(*) FILTER (WHERE outcome = 'FALTOU') AS faltas
      FROM v WHERE outcome IS NOT NULL GROUP BY ALL)
SELECT semana, medico_id, especialidade_id, atendidos + faltas AS visitas, atendidos, faltas,
       {sq.percent_sql("faltas", "atendidos + faltas")} AS taxa_falta
FROM g
"""

FREQUENT_NO_SHOWS_SQL = f"""
WITH v AS (SELECT mov_data, mov_paciente, {_OUTCOME_SQL} AS outcome FROM mov WHERE mov_paciente IS NOT NULL),
per AS (SELECT mov_paciente AS pac_codigo, count(*) FILTER (WHERE outcome = 'ATENDIDO') AS atendidos,
               count(*) FILTER (WHERE outcome = 'FALTOU') AS faltas, max(CASE WHEN outcome = 'FALTOU' THEN mov_data END) AS ultima_falta
        FROM v WHERE outcome IS NOT NULL GROUP BY 1),
people AS (SELECT pac_codigo, min({sq.trim_sql(sq.cp1252_sql("pac_nome"))}) AS pac_nome, min({sq.trim_sql("pac_celular")}) AS pac_celular
           FROM paciente WHERE pac_codigo IS NOT NULL GROUP BY 1)
SELECT per.pac_codigo, people.pac_nome, people.pac_celular, atendidos + faltas AS visitas, atendidos, faltas,
       {sq.percent_sql("faltas", "atendidos + faltas")} AS taxa_falta, ultima_falta
FROM per LEFT JOIN people ON people.pac_codigo = per.pac_codigo
WHERE faltas >= 2
"""
