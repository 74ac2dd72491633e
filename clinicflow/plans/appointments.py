"""Appointment listings for the dashboard and the patient-action flow.

Listings page over the fact table first and join the three name
dimensions afterwards: the dimension joins are left joins on unique keys,
so they cannot change which rows make the page, and joining after the
top-k touches only ``limit`` rows instead of the whole range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.functions.text import contains_pattern, default_if_blank, icontains
from clinicflow.operators import paging
from clinicflow.operators.paging import Page, dashboard_page, page_counters
from clinicflow.plans import sqltext as sq
from clinicflow.plans.funnel import METRICS_LOOKBACK_DAYS, date_range, in_range
from clinicflow.sources import requests as rq
from clinicflow.sources.tables import Tables

LIST_COLUMNS = [
    "mar_codigo", "mar_medico", "mar_data", "mar_ligou", "mar_cadastro", "mar_hora",
    "nome_paciente", "mar_cel", "mar_esp", "medico_nome", "local_nome", "esp_nome",
]
CONFIRMATION_COLUMNS = [
    "codigo", "data", "hora", "paciente", "telefone", "status", "status_texto", "medico", "local", "especialidade",
]


def with_names(t: Tables, df: DataFrame) -> DataFrame:
    """Add trimmed doctor, site and specialty names (NULL when unmatched)."""
    med = t.medico.select(F.col("med_codigo").alias("mar_medico"), F.trim("med_nome").alias("medico_nome"))
    loc = t.unidade.select(F.col("loc_codigo").alias("mar_local"), F.trim("loc_nome").alias("local_nome"))
    esp = t.especialidade.select(F.col("esp_codigo").alias("mar_esp"), F.trim("esp_nome").alias("esp_nome"))
    return df.join(med, "mar_medico", "left").join(loc, "mar_local", "left").join(esp, "mar_esp", "left")


def appointment_rows(df: DataFrame, *extra: str) -> DataFrame:
    """The appointment columns of a listing, before the names are joined."""
    return df.select(
        *extra,
        "mar_codigo", "mar_medico", "mar_data", "mar_ligou", "mar_cadastro",
        F.substring("mar_hora", 1, 5).alias("mar_hora"),
        F.trim("mar_nome").alias("nome_paciente"),
        F.trim("mar_telefone").alias("mar_cel"),
        "mar_esp", "mar_local",
        F.col("mar_hora").alias("_hora_raw"),
    )


def list_appointments(t: Tables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Every appointment with its names; the range applies only when both ends are given."""
    m = t.marcacao
    if start is not None and end is not None:
        m = in_range(m, start, end)
    rows = with_names(t, appointment_rows(m))
    return rows.orderBy(
        F.col("mar_data").asc_nulls_first(), F.col("_hora_raw").asc_nulls_first(), F.col("mar_codigo")
    ).select(*LIST_COLUMNS)


def action_codes(t: Tables) -> DataFrame:
    """Distinct parsable appointment codes named by patient-action requests."""
    return rq.actions(t.requisicoes).where(F.col("codigo").isNotNull()).select("codigo").distinct()


def appointment_details(t: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Details per requested code; unknown codes come back with ``found = false``.

    The fact side is joined to the keys with an inner join first, so adaptive
    execution can broadcast the key table when it is small; the keys are then
    left-joined to the (small) matches.
    """
    keys = keys if keys is not None else action_codes(t)
    m = t.marcacao.join(keys.select(F.col("codigo").alias("mar_codigo")), "mar_codigo", "inner")
    med = t.medico.select(F.col("med_codigo").alias("mar_medico"), F.trim("med_nome").alias("medico"))
    loc = t.unidade.select(
        F.col("loc_codigo").alias("mar_local"),
        F.trim("loc_nome").alias("local_nome"),
        F.trim("loc_endereco").alias("local_endereco"),
        F.trim("loc_mapa").alias("local_mapa"),
    )
    esp = t.especialidade.select(F.col("esp_codigo").alias("mar_esp"), F.trim("esp_nome").alias("especialidade"))
    found = (
        m.join(med, "mar_medico", "left").join(loc, "mar_local", "left").join(esp, "mar_esp", "left")
        .select(
            F.col("mar_codigo").alias("codigo"), F.lit(True).alias("found"), "mar_data", F.trim("mar_hora").alias("mar_hora"),
            "especialidade", "mar_ligou", F.trim("mar_nome").alias("paciente"), "medico", "local_nome", "local_endereco", "local_mapa",
        )
    )
    out = keys.select("codigo").join(found, "codigo", "left")
    return out.select(
        "codigo", F.coalesce(F.col("found"), F.lit(False)).alias("found"), "mar_data", "mar_hora", "especialidade",
        "mar_ligou", "paciente", "medico", "local_nome", "local_endereco", "local_mapa",
    )


def confirmation_rows(
    t: Tables,
    as_of: dt.date,
    start: dt.date | None = None,
    end: dt.date | None = None,
    status: str | None = None,
    term: str | None = None,
) -> DataFrame:
    """Fact rows of the confirmation list: range, bucket and optional search term."""
    start, end = date_range(as_of, start, end, METRICS_LOOKBACK_DAYS)
    m = in_range(t.marcacao, start, end)
    pred = st.bucket_filter(F.col("mar_ligou"), status)
    if pred is not None:
        m = m.where(pred)
    if term is not None:
        m = m.where(search_predicate(term))
    return m


def search_predicate(term: str):
    """Name (case-insensitive), code as text or phone as stored contains the term."""
    term = term.strip()
    if not term:
        raise ValueError("search term must not be empty")
    pattern = contains_pattern(term)
    return (
        icontains(F.trim("mar_nome"), term)
        | F.col("mar_codigo").cast("string").like(pattern)
        | F.trim("mar_telefone").like(pattern)
    )


def _confirmation_page(t: Tables, rows: DataFrame, page: Page) -> DataFrame:
    hora = F.trim("mar_hora")
    facts = rows.select(
        "mar_codigo", "mar_data", hora.alias("hora"), "mar_nome", "mar_telefone", "mar_ligou",
        "mar_medico", "mar_local", "mar_esp",
    )
    order = [F.col("mar_data").desc_nulls_last(), F.col("hora").desc_nulls_last(), F.col("mar_codigo").desc()]
    if page.offset > paging.DEEP_OFFSET:
        top = paging.deep_page(facts, order, page, [F.col("mar_data"), F.substring("hora", 1, 2)])
    else:
        top = paging.paginate(facts, order, page)
    named = with_names(t, top)
    return named.select(
        F.col("mar_codigo").alias("codigo"),
        F.col("mar_data").alias("data"),
        F.coalesce(F.col("hora"), F.lit("")).alias("hora"),
        default_if_blank(F.trim("mar_nome"), "Nome não informado").alias("paciente"),
        F.coalesce(F.trim("mar_telefone"), F.lit("")).alias("telefone"),
        F.col("mar_ligou").alias("status"),
        st.row_label(F.col("mar_ligou")).alias("status_texto"),
        F.coalesce(F.col("medico_nome"), F.lit("")).alias("medico"),
        F.coalesce(F.col("local_nome"), F.lit("")).alias("local"),
        F.coalesce(F.col("esp_nome"), F.lit("")).alias("especialidade"),
        F.col("hora").alias("_hora"),
    ).orderBy(F.col("data").desc_nulls_last(), F.col("_hora").desc_nulls_last(), F.col("codigo").desc()).drop("_hora")


def list_confirmations(t: Tables, as_of: dt.date, start=None, end=None, status=None, page=None, limit=None) -> DataFrame:
    """The dashboard's confirmation list: newest first, paged (default 50 rows)."""
    rows = confirmation_rows(t, as_of, start, end, status)
    return _confirmation_page(t, rows, dashboard_page(page, limit))


def search_appointments(t: Tables, as_of: dt.date, term: str, start=None, end=None, status=None, page=None, limit=None) -> DataFrame:
    rows = confirmation_rows(t, as_of, start, end, status, term)
    return _confirmation_page(t, rows, dashboard_page(page, limit))


def validated_rows(t: Tables, as_of: dt.date, start=None, end=None, evidence: DataFrame | None = None) -> DataFrame:
    start, end = date_range(as_of, start, end, METRICS_LOOKBACK_DAYS)
    confirmed = in_range(t.marcacao, start, end).where(F.col("mar_ligou") == st.CONFIRMED)
    ev = evidence if evidence is not None else t.marcacao
    proof = in_range(ev, start, end).where(F.col("mar_ligou") == st.SENT).select("mar_codigo", "mar_data")
    return confirmed.join(proof, ["mar_codigo", "mar_data"], "left_semi")


def validated_confirmations(t: Tables, as_of: dt.date, start=None, end=None, page=None, limit=None, evidence=None) -> DataFrame:
    """Confirmed rows whose reminder send is evidenced for the same code and date."""
    return _confirmation_page(t, validated_rows(t, as_of, start, end, evidence), dashboard_page(page, limit))


def page_summary(t: Tables, as_of: dt.date, start=None, end=None, status=None, page=None, size=None) -> DataFrame:
    """Paging counters of the confirmation list, counted on the fact rows alone."""
    rows = confirmation_rows(t, as_of, start, end, status)
    return page_counters(rows.select("mar_codigo"), dashboard_page(page, size))


def confirmations_export(t: Tables, as_of: dt.date, start=None, end=None, status=None) -> DataFrame:
    """The whole confirmation list for a range, unpaged and unordered."""
    rows = confirmation_rows(t, as_of, start, end, status)
    named = with_names(t, rows)
    return named.select(
        F.col("mar_codigo").alias("codigo"),
        F.col("mar_data").alias("data"),
        F.coalesce(F.trim("mar_hora"), F.lit("")).alias("hora"),
        default_if_blank(F.trim("mar_nome"), "Nome não informado").alias("paciente"),
        F.coalesce(F.trim("mar_telefone"), F.lit("")).alias("telefone"),
        F.col("mar_ligou").alias("status"),
        st.row_label(F.col("mar_ligou")).alias("status_texto"),
        F.coalesce(F.col("medico_nome"), F.lit("")).alias("medico"),
        F.coalesce(F.col("local_nome"), F.lit("")).alias("local"),
        F.coalesce(F.col("esp_nome"), F.lit("")).alias("especialidade"),
    )


# Reference SQL (DuckDB), for the reporting week ending 2024-01-19.
_AS_OF = "DATE '2024-01-19'"


def _names_sql(where: str) -> str:
    return f"""
SELECT m.*, trim(d.med_nome, ' ') AS medico_nome, trim({sq.cp1252_sql('l.loc_nome')}, ' ') AS local_nome,
       trim({sq.cp1252_sql('e.esp_nome')}, ' ') AS esp_nome,
       trim({sq.cp1252_sql('m.mar_nome')}, ' ') AS nome, trim({sq.cp1252_sql('m.mar_telefone')}, ' ') AS fone
FROM marcacao m
LEFT JOIN medico d ON d.med_codigo = m.mar_medico
LEFT JOIN unidade l ON l.loc_codigo = m.mar_local
LEFT JOIN especialidade e ON e.esp_codigo = m.mar_esp
WHERE {where}
"""


LIST_APPOINTMENTS_SQL = f"""
SELECT mar_codigo, mar_medico, mar_data, mar_ligou, mar_cadastro, substr(mar_hora, 1, 5) AS mar_hora,
       nome AS nome_paciente, fone AS mar_cel, mar_esp, medico_nome, local_nome, esp_nome
FROM (SELECT *, mar_hora AS hora_raw FROM ({_names_sql('true')}))
ORDER BY mar_data ASC NULLS FIRST, hora_raw ASC NULLS FIRST, mar_codigo
"""

APPOINTMENT_DETAILS_SQL = f"""
WITH req AS (SELECT DISTINCT seq, corpo FROM requisicoes
             WHERE rota IN ('/api/confirmar', '/api/cancelar', '/api/reagendar')),
k AS (SELECT DISTINCT CAST(trim(c, ' ') AS BIGINT) AS codigo FROM (
        SELECT CASE WHEN coalesce(json_valid(corpo), false) AND json_type(corpo) = 'OBJECT' THEN corpo ->> 'codigo' END AS c FROM req)
      WHERE regexp_matches(trim(c, ' '), '^-?[0-9]{{1,18}}$'))
SELECT k.codigo, m.mar_codigo IS NOT NULL AS found, m.mar_data, trim(m.mar_hora, ' ') AS mar_hora,
       trim({sq.cp1252_sql('e.esp_nome')}, ' ') AS especialidade, m.mar_ligou,
       trim({sq.cp1252_sql('m.mar_nome')}, ' ') AS paciente, trim(d.med_nome, ' ') AS medico,
       trim({sq.cp1252_sql('l.loc_nome')}, ' ') AS local_nome, trim({sq.cp1252_sql('l.loc_endereco')}, ' ') AS local_endereco,
       trim(l.loc_mapa, ' ') AS local_mapa
FROM k LEFT JOIN marcacao m ON m.mar_codigo = k.codigo
LEFT JOIN medico d ON d.med_codigo = m.mar_medico
LEFT JOIN unidade l ON l.loc_codigo = m.mar_local
LEFT JOIN especialidade e ON e.esp_codigo = m.mar_esp
"""


def _confirmations_sql(where: str, paged: bool = True) -> str:
    tail = "ORDER BY data DESC NULLS LAST, hora_s DESC NULLS LAST, codigo DESC LIMIT 50" if paged else ""
    return f"""
SELECT codigo, data, hora, paciente, telefone, status, status_texto, medico, local, especialidade FROM (
SELECT mar_codigo AS codigo, mar_data AS data, coalesce(trim(mar_hora, ' '), '') AS hora, trim(mar_hora, ' ') AS hora_s,
       coalesce(nullif(nome, ''), 'Nome não informado') AS paciente, coalesce(fone, '') AS telefone,
       mar_ligou AS status, {sq.status_row_label_sql('mar_ligou')} AS status_texto,
       coalesce(medico_nome, '') AS medico, coalesce(local_nome, '') AS local, coalesce(esp_nome, '') AS especialidade
FROM ({_names_sql(where)}) {tail})
"""


_WEEK = f"m.mar_data BETWEEN {_AS_OF} - 7 AND {_AS_OF}"
LIST_CONFIRMATIONS_SQL = _confirmations_sql(_WEEK)
SEARCH_TERM = "MA"
SEARCH_APPOINTMENTS_SQL = _confirmations_sql(
    f"{_WEEK} AND (upper(trim({sq.cp1252_sql('m.mar_nome')}, ' ')) LIKE '%{SEARCH_TERM}%' ESCAPE '\\' "
    f"OR CAST(m.mar_codigo AS VARCHAR) LIKE '%{SEARCH_TERM}%' ESCAPE '\\' "
    f"OR trim({sq.cp1252_sql('m.mar_telefone')}, ' ') LIKE '%{SEARCH_TERM}%' ESCAPE '\\')"
)
VALIDATED_CONFIRMATIONS_SQL = _confirmations_sql(
    f"{_WEEK} AND m.mar_ligou = 41 AND EXISTS (SELECT 1 FROM marcacao x WHERE x.mar_ligou = 44 "
    "AND x.mar_codigo = m.mar_codigo AND x.mar_data = m.mar_data)"
)
PAGE_SUMMARY_SQL = f"""
SELECT count(*) AS total, CAST(ceil(count(*) / 50.0) AS BIGINT) AS total_pages, 1 AS page, 50 AS size,
       1 < ceil(count(*) / 50.0) AS has_next, false AS has_prev
FROM marcacao m WHERE {_WEEK}
"""
CONFIRMATIONS_EXPORT_SQL = _confirmations_sql(_WEEK, paged=False)
