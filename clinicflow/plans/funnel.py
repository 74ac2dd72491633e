"""Confirmation-funnel analytics for the dashboard.

All counts are single-pass conditional aggregates, so Spark computes them
with a partial aggregate on every task and a tiny final merge. The
"validated confirmation" count needs to know whether a status-44 row exists
for the same appointment code and date; only confirmations and sends are
matched for it, by a semi-join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.functions.calendar import br_date, iso_date, weekday_name
from clinicflow.functions.rates import percent_1dp
from clinicflow.plans import sqltext as sq
from clinicflow.sources.tables import Tables

METRICS_LOOKBACK_DAYS = 7
CHARTS_LOOKBACK_DAYS = 30
ACTIVE_LOOKBACK_DAYS = 90
TOP_K = 10


def date_range(as_of: dt.date, start: dt.date | None, end: dt.date | None, lookback: int) -> tuple[dt.date, dt.date]:
    """Inclusive range; the start defaults to ``as_of - lookback`` even when ``end`` is given."""
    return (start or as_of - dt.timedelta(days=lookback), end or as_of)


def in_range(df: DataFrame, start: dt.date, end: dt.date, column: str = "mar_data") -> DataFrame:
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def dimension_filters(df: DataFrame, specialty=None, doctor=None, site=None) -> DataFrame:
    """Optional equality filters; a NULL value never matches."""
    for col, value in (("mar_esp", specialty), ("mar_medico", doctor), ("mar_local", site)):
        if value is not None:
            df = df.where(F.col(col) == F.lit(value))
    return df


def with_validated(rows: DataFrame, evidence: DataFrame, *keep: str) -> DataFrame:
    """(``mar_data``, ``mar_ligou``, ``validated`` and ``keep``): all rows, then once more each confirmation with a send behind it.

    ``evidence`` is any table with ``mar_codigo``, ``mar_data`` and
    ``mar_ligou``; its status-44 rows prove a send. Only confirmations and
    sends are matched by code and date; all other rows are counted in place.
    """
    sends = evidence.where(F.col("mar_ligou") == st.SENT).select("mar_codigo", "mar_data")
    validated = rows.where(F.col("mar_ligou") == st.CONFIRMED).join(sends, ["mar_codigo", "mar_data"], "left_semi")
    columns = ["mar_data", "mar_ligou", *keep]
    return rows.select(*columns, F.lit(False).alias("validated")).unionByName(
        validated.select(*columns, F.lit(True).alias("validated"))
    )


def stage_counts() -> list[Column]:
    """Appointments per funnel stage over the rows of :func:`with_validated`."""
    s, row = F.col("mar_ligou"), ~F.col("validated")
    return [
        F.count_if(row).alias("total"),
        F.count_if(row & (s == st.SENT)).alias("sent"),
        F.count_if(F.col("validated")).alias("confirmed"),
        F.count_if(row & (s == st.CANCELLED)).alias("cancelled"),
        F.count_if(row & (s == st.RESCHEDULED)).alias("rescheduled"),
        F.count_if(row & (s.isNull() | s.isin(st.PENDING_CODES))).alias("pending"),
    ]


def metrics_row(counts: DataFrame) -> DataFrame:
    """The dashboard's metrics from one row of stage counts; the confirmation rate is capped at 100."""
    return counts.select(
        F.col("total").cast("long").alias("total_agendamentos"),
        F.col("sent").cast("long").alias("mensagens_enviadas"),
        F.col("confirmed").cast("long").alias("confirmados"),
        F.col("cancelled").cast("long").alias("cancelados"),
        F.col("rescheduled").cast("long").alias("remarcados"),
        F.col("pending").cast("long").alias("pendentes"),
        percent_1dp(F.col("sent"), F.col("total")).alias("taxa_envio"),
        F.least(F.lit(100.0), percent_1dp(F.col("confirmed"), F.col("sent"))).alias("taxa_confirmacao"),
    )


def day_rows(per_day: DataFrame) -> DataFrame:
    """The dashboard's row of each day from its stage counts, newest first; the confirmation rate is not capped."""
    d = F.col("mar_data")
    return per_day.select(
        iso_date(d).alias("data"),
        br_date(d).alias("data_formatada"),
        weekday_name(d, lower=True).alias("dia_semana"),
        "total",
        F.col("sent").alias("enviadas"),
        F.col("confirmed").alias("confirmadas"),
        F.col("cancelled").alias("canceladas"),
        percent_1dp(F.col("confirmed"), F.col("sent")).alias("taxa_confirmacao"),
    ).orderBy(F.col("data").desc())


def funnel_metrics(
    t: Tables,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    specialty: int | None = None,
    doctor: int | None = None,
    site: int | None = None,
    evidence: DataFrame | None = None,
) -> DataFrame:
    """One row: totals per funnel stage and the send and confirmation rates.

    A confirmation counts only when a status-44 row with the same code and
    date exists in ``evidence`` (the appointments themselves by default,
    where unique codes make it always 0; pass a status history for a useful
    count). The confirmation rate is capped at 100.
    """
    start, end = date_range(as_of, start, end, METRICS_LOOKBACK_DAYS)
    m = t.marcacao.select("mar_codigo", "mar_data", "mar_ligou", "mar_esp", "mar_medico", "mar_local")
    rows = dimension_filters(in_range(m, start, end), specialty, doctor, site)
    ev = evidence if evidence is not None else t.marcacao
    sends = in_range(ev.select("mar_codigo", "mar_data", "mar_ligou"), start, end)
    return metrics_row(with_validated(rows, sends).agg(*stage_counts()))


def effective_total(
    t: Tables,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    specialty: int | None = None,
    doctor: int | None = None,
    site: int | None = None,
) -> DataFrame:
    """Appointments in range whose status is a real funnel status (not NULL, 2, 3, 5, 12, 99)."""
    start, end = date_range(as_of, start, end, METRICS_LOOKBACK_DAYS)
    m = t.marcacao.select("mar_data", "mar_ligou", "mar_esp", "mar_medico", "mar_local")
    rows = dimension_filters(in_range(m, start, end), specialty, doctor, site)
    s = F.col("mar_ligou")
    return rows.agg(F.count_if(s.isNotNull() & ~s.isin(st.NOT_IN_FUNNEL)).cast("long").alias("total_real_agendamentos"))


def daily_stats(t: Tables, as_of: dt.date, end: dt.date | None = None, evidence: DataFrame | None = None) -> DataFrame:
    """Per-day counts from a week before ``as_of`` to ``end``, newest first.

    No dimension filter applies and the requested start is ignored, as on
    the dashboard. Days without appointments are absent. The confirmation
    rate is not capped.
    """
    start = as_of - dt.timedelta(days=METRICS_LOOKBACK_DAYS)
    end = end or as_of
    rows = in_range(t.marcacao.select("mar_codigo", "mar_data", "mar_ligou"), start, end)
    ev = evidence if evidence is not None else t.marcacao
    sends = in_range(ev.select("mar_codigo", "mar_data", "mar_ligou"), start, end)
    return day_rows(with_validated(rows, sends).groupBy("mar_data").agg(*stage_counts()))


def status_distribution(t: Tables, as_of: dt.date, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows per raw status code with its chart label; labels may repeat. Largest first."""
    start, end = date_range(as_of, start, end, CHARTS_LOOKBACK_DAYS)
    rows = in_range(t.marcacao.select("mar_data", "mar_ligou"), start, end)
    g = rows.groupBy("mar_ligou").agg(F.count(F.lit(1)).alias("quantidade"))
    return g.select(
        F.col("mar_ligou").cast("int").alias("codigo"),
        st.chart_label(F.col("mar_ligou")).alias("status"),
        F.col("quantidade").cast("long").alias("quantidade"),
    ).orderBy(F.col("quantidade").desc(), F.col("codigo").asc_nulls_first())


def hour_of(time_text: Column) -> Column:
    """Hour of an ``H:M`` time (hour 0-23, minute 0-59, nothing else), else NULL."""
    t = F.trim(time_text)
    pattern = r"^([0-9]{1,2}):([0-9]{1,2})$"
    h = F.regexp_extract(t, pattern, 1).try_cast("int")
    m = F.regexp_extract(t, pattern, 2).try_cast("int")
    ok = t.rlike(pattern) & (h <= 23) & (m <= 59)
    return F.when(ok, h)


def hourly_distribution(t: Tables, as_of: dt.date, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Appointments and plain confirmations (41) per hour, ascending.

    NULL times are left out; unreadable times form the NULL hour instead of
    failing the chart.
    """
    start, end = date_range(as_of, start, end, CHARTS_LOOKBACK_DAYS)
    rows = in_range(t.marcacao.select("mar_data", "mar_hora", "mar_ligou"), start, end).where(F.col("mar_hora").isNotNull())
    g = rows.groupBy(hour_of(F.col("mar_hora")).alias("hora")).agg(
        F.count(F.lit(1)).cast("long").alias("total_agendamentos"),
        F.count_if(F.col("mar_ligou") == st.CONFIRMED).cast("long").alias("confirmados"),
    )
    return g.orderBy(F.col("hora").asc_nulls_first())


def _top_by_name(
    t: Tables, as_of, start, end, k: int, fact_key: str, dim: DataFrame, dim_key: str, dim_name: str, out: str
) -> DataFrame:
    start, end = date_range(as_of, start, end, CHARTS_LOOKBACK_DAYS)
    rows = in_range(t.marcacao.select("mar_data", "mar_ligou", fact_key), start, end)
    s = F.col("mar_ligou")
    # Count per code first: the dimension join then touches one row per code.
    per_code = rows.groupBy(fact_key).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == st.CONFIRMED).alias("confirmados"),
        F.count_if(s == st.SENT).alias("enviados"),
    )
    named = per_code.join(dim.select(F.col(dim_key).alias(fact_key), F.rtrim(F.col(dim_name)).alias("_name")), fact_key, "left")
    per_name = named.groupBy("_name").agg(
        F.sum("total").cast("long").alias("total"),
        F.sum("confirmados").cast("long").alias("confirmados"),
        F.sum("enviados").cast("long").alias("enviados"),
    )
    return (
        per_name.select(F.trim(F.col("_name")).alias(out), "total", "confirmados", "enviados", "_name")
        .orderBy(F.col("total").desc(), F.col(out).asc_nulls_first(), F.col("_name").asc_nulls_first())
        .limit(k)
        .drop("_name")
    )


def top_specialties(t: Tables, as_of: dt.date, start=None, end=None, k: int = TOP_K) -> DataFrame:
    """The k specialty names with most appointments; namesakes merge, case does not."""
    return _top_by_name(t, as_of, start, end, k, "mar_esp", t.especialidade, "esp_codigo", "esp_nome", "especialidade")


def top_doctors(t: Tables, as_of: dt.date, start=None, end=None, k: int = TOP_K) -> DataFrame:
    """The k doctor names with most appointments; namesakes merge."""
    return _top_by_name(t, as_of, start, end, k, "mar_medico", t.medico, "med_codigo", "med_nome", "medico")


def _active(t: Tables, as_of: dt.date, days: int, fact_key: str, dim: DataFrame, dim_key: str, dim_name: str, fallback: str) -> DataFrame:
    since = as_of - dt.timedelta(days=days)
    # Distinct codes shrink the fact side in the partial aggregate before any exchange.
    used = t.marcacao.where(F.col("mar_data") >= F.lit(since)).select(F.col(fact_key).alias(dim_key)).distinct()
    name = F.trim(F.col(dim_name))
    return (
        dim.join(used, dim_key, "left_semi")
        .select(F.col(dim_key).alias("codigo"), name.alias("_sort"))
        .select(
            "codigo",
            F.coalesce(F.nullif(F.col("_sort"), F.lit("")), F.lit(fallback)).alias("nome"),
            "_sort",
        )
        .orderBy(F.col("_sort").asc_nulls_first(), "codigo")
        .drop("_sort")
    )


def active_specialties(t: Tables, as_of: dt.date, days: int = ACTIVE_LOOKBACK_DAYS) -> DataFrame:
    """Specialties with an appointment on or after ``as_of - days`` (future included)."""
    return _active(t, as_of, days, "mar_esp", t.especialidade, "esp_codigo", "esp_nome", "Especialidade não informada")


def active_doctors(t: Tables, as_of: dt.date, days: int = ACTIVE_LOOKBACK_DAYS) -> DataFrame:
    return _active(t, as_of, days, "mar_medico", t.medico, "med_codigo", "med_nome", "Médico não informado")


def active_sites(t: Tables, as_of: dt.date, days: int = ACTIVE_LOOKBACK_DAYS) -> DataFrame:
    return _active(t, as_of, days, "mar_local", t.unidade, "loc_codigo", "loc_nome", "Local não informado")


def dashboard_charts(t: Tables, as_of: dt.date, start=None, end=None, k: int = TOP_K) -> DataFrame:
    """The four charts of one range as one labelled result."""
    cols = ["chart", "label", "codigo", "total", "confirmados", "enviados"]
    null_long = F.lit(None).cast("long")
    status = status_distribution(t, as_of, start, end).select(
        F.lit("status").alias("chart"), F.col("status").alias("label"), F.col("codigo"),
        F.col("quantidade").alias("total"), null_long.alias("confirmados"), null_long.alias("enviados"),
    )
    hourly = hourly_distribution(t, as_of, start, end).select(
        F.lit("hora").alias("chart"), F.col("hora").cast("string").alias("label"), F.lit(None).cast("int").alias("codigo"),
        F.col("total_agendamentos").alias("total"), F.col("confirmados"), null_long.alias("enviados"),
    )
    spec = top_specialties(t, as_of, start, end, k).select(
        F.lit("especialidade").alias("chart"), F.col("especialidade").alias("label"), F.lit(None).cast("int").alias("codigo"),
        "total", "confirmados", "enviados",
    )
    docs = top_doctors(t, as_of, start, end, k).select(
        F.lit("medico").alias("chart"), F.col("medico").alias("label"), F.lit(None).cast("int").alias("codigo"),
        "total", "confirmados", "enviados",
    )
    return status.select(*cols).unionByName(hourly).unionByName(spec).unionByName(docs)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reporting week ending 2024-01-19, used by the
# tests to check the plans above on real tables.

_AS_OF = "DATE '2024-01-19'"
_WEEK = f"mar_data BETWEEN {_AS_OF} - 7 AND {_AS_OF}"
_MONTH = f"mar_data BETWEEN {_AS_OF} - 30 AND {_AS_OF}"

FUNNEL_METRICS_SQL = f"""
WITH r AS (SELECT * FROM marcacao WHERE {_WEEK}),
ev AS (SELECT DISTINCT mar_codigo, mar_data FROM marcacao WHERE mar_ligou = 44),
c AS (
  SELECT count(*) AS total_agendamentos,
         count(*) FILTER (WHERE mar_ligou = 44) AS mensagens_enviadas,
         count(*) FILTER (WHERE mar_ligou = 41 AND EXISTS (
             SELECT 1 FROM ev WHERE ev.mar_codigo = r.mar_codigo AND ev.mar_data = r.mar_data)) AS confirmados,
         count(*) FILTER (WHERE mar_ligou = 42) AS cancelados,
         count(*) FILTER (WHERE mar_ligou = 43) AS remarcados,
         count(*) FILTER (WHERE mar_ligou IS NULL OR mar_ligou IN (0, 1, 40)) AS pendentes
  FROM r)
SELECT total_agendamentos, mensagens_enviadas, confirmados, cancelados, remarcados, pendentes,
       {sq.percent_sql('mensagens_enviadas', 'total_agendamentos')} AS taxa_envio,
       least(100.0, {sq.percent_sql('confirmados', 'mensagens_enviadas')}) AS taxa_confirmacao
FROM c
"""

EFFECTIVE_TOTAL_SQL = f"""
SELECT count(*) FILTER (WHERE mar_ligou IS NOT NULL AND mar_ligou NOT IN (2, 3, 5, 12, 99)) AS total_real_agendamentos
FROM marcacao WHERE {_WEEK}
"""


def day_rows_sql(days: str) -> str:
    """The stage counts of the days that the condition ``days`` selects."""
    return f"""
WITH r AS (SELECT * FROM marcacao WHERE {days}),
ev AS (SELECT DISTINCT mar_codigo, mar_data FROM marcacao WHERE mar_ligou = 44),
d AS (
  SELECT mar_data, count(*) AS total,
         count(*) FILTER (WHERE mar_ligou = 44) AS enviadas,
         count(*) FILTER (WHERE mar_ligou = 41 AND EXISTS (
             SELECT 1 FROM ev WHERE ev.mar_codigo = r.mar_codigo AND ev.mar_data = r.mar_data)) AS confirmadas,
         count(*) FILTER (WHERE mar_ligou = 42) AS canceladas
  FROM r GROUP BY mar_data)
SELECT strftime(mar_data, '%Y-%m-%d') AS data, strftime(mar_data, '%d/%m/%Y') AS data_formatada,
       lower({sq.weekday_sql('mar_data')}) AS dia_semana,
       total, enviadas, confirmadas, canceladas,
       {sq.percent_sql('confirmadas', 'enviadas')} AS taxa_confirmacao
FROM d ORDER BY data DESC
"""


DAILY_STATS_SQL = day_rows_sql(_WEEK)

STATUS_DISTRIBUTION_SQL = f"""
SELECT mar_ligou AS codigo, {sq.status_chart_label_sql('mar_ligou')} AS status, count(*) AS quantidade
FROM marcacao WHERE {_MONTH}
GROUP BY mar_ligou ORDER BY quantidade DESC, codigo ASC NULLS FIRST
"""

_HOUR_SQL = (
    "CASE WHEN regexp_matches(trim(mar_hora, ' '), '^([0-9]{1,2}):([0-9]{1,2})$') "
    "AND CAST(regexp_extract(trim(mar_hora, ' '), '^([0-9]{1,2}):', 1) AS INT) <= 23 "
    "AND CAST(regexp_extract(trim(mar_hora, ' '), ':([0-9]{1,2})$', 1) AS INT) <= 59 "
    "THEN CAST(regexp_extract(trim(mar_hora, ' '), '^([0-9]{1,2}):', 1) AS INT) END"
)

HOURLY_DISTRIBUTION_SQL = f"""
SELECT {_HOUR_SQL} AS hora, count(*) AS total_agendamentos, count(*) FILTER (WHERE mar_ligou = 41) AS confirmados
FROM marcacao WHERE {_MONTH} AND mar_hora IS NOT NULL
GROUP BY 1 ORDER BY hora ASC NULLS FIRST
"""


def _top_sql(fact_key: str, dim: str, dim_key: str, name_expr: str, out: str) -> str:
    return f"""
WITH r AS (SELECT m.mar_ligou, {sq.rtrim_sql(name_expr)} AS g
           FROM marcacao m LEFT JOIN {dim} d ON d.{dim_key} = m.{fact_key}
           WHERE m.{_MONTH})
SELECT trim(g, ' ') AS {out}, count(*) AS total,
       count(*) FILTER (WHERE mar_ligou = 41) AS confirmados,
       count(*) FILTER (WHERE mar_ligou = 44) AS enviados
FROM r GROUP BY g
ORDER BY total DESC, {out} ASC NULLS FIRST, g ASC NULLS FIRST
LIMIT 10
"""


TOP_SPECIALTIES_SQL = _top_sql("mar_esp", "especialidade", "esp_codigo", sq.cp1252_sql("d.esp_nome"), "especialidade")
TOP_DOCTORS_SQL = _top_sql("mar_medico", "medico", "med_codigo", "d.med_nome", "medico")


def _active_sql(fact_key: str, dim: str, dim_key: str, name_expr: str, fallback: str) -> str:
    return f"""
WITH d AS (SELECT {dim_key} AS codigo, trim({name_expr}, ' ') AS s FROM {dim}
           WHERE {dim_key} IN (SELECT {fact_key} FROM marcacao WHERE mar_data >= {_AS_OF} - 90))
SELECT codigo, coalesce(nullif(s, ''), '{fallback}') AS nome FROM d
ORDER BY s ASC NULLS FIRST, codigo
"""


ACTIVE_SPECIALTIES_SQL = _active_sql("mar_esp", "especialidade", "esp_codigo", sq.cp1252_sql("esp_nome"), "Especialidade não informada")
ACTIVE_DOCTORS_SQL = _active_sql("mar_medico", "medico", "med_codigo", "med_nome", "Médico não informado")
ACTIVE_SITES_SQL = _active_sql("mar_local", "unidade", "loc_codigo", sq.cp1252_sql("loc_nome"), "Local não informado")

DASHBOARD_CHARTS_SQL = f"""
SELECT 'status' AS chart, status AS label, codigo, quantidade AS total, NULL::BIGINT AS confirmados, NULL::BIGINT AS enviados
FROM ({STATUS_DISTRIBUTION_SQL})
UNION ALL
SELECT 'hora', CAST(hora AS VARCHAR), NULL::INT, total_agendamentos, confirmados, NULL::BIGINT FROM ({HOURLY_DISTRIBUTION_SQL})
UNION ALL
SELECT 'especialidade', especialidade, NULL::INT, total, confirmados, enviados FROM ({TOP_SPECIALTIES_SQL})
UNION ALL
SELECT 'medico', medico, NULL::INT, total, confirmados, enviados FROM ({TOP_DOCTORS_SQL})
"""
