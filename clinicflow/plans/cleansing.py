"""Whole-table cleansing jobs: decoded text, phones, names, addresses,
status labels and calendar columns. Each is a single projection, so it runs
as one map-only stage inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import status as st
from clinicflow.functions.calendar import br_date, iso_date, minutes_of_day, weekday_name
from clinicflow.functions.names import clean_patient_name, name_reject_reason
from clinicflow.functions.phones import messaging_phone, phone_is_valid
from clinicflow.functions.text import decode_cp1252, trim_ws
from clinicflow.plans import sqltext as sq
from clinicflow.sources.tables import Tables, legacy_text_columns


def decode_legacy_text(df: DataFrame, columns: list[str], trim: str | None = "both") -> DataFrame:
    """Decode Windows-1252 byte columns in place; trim spaces at 'both' ends, 'right' or not at all."""
    out = df
    for c in columns:
        v = decode_cp1252(F.col(c))
        if trim == "both":
            v = F.trim(v)
        elif trim == "right":
            v = F.rtrim(v)
        out = out.withColumn(c, v)
    return out


def decoded_appointments(t: Tables) -> DataFrame:
    """Appointment codes with decoded, space-trimmed name and phone text."""
    raw = t.undecoded("marcacao")
    cols = legacy_text_columns("marcacao")
    return decode_legacy_text(raw.select("mar_codigo", *cols), cols, "both")


def normalize_phones(t: Tables) -> DataFrame:
    phone = messaging_phone(t.marcacao["mar_telefone"])
    return t.marcacao.select("mar_codigo", phone.alias("phone")).withColumn("phone_valid", phone_is_valid(F.col("phone")))


def clean_patient_names(t: Tables) -> DataFrame:
    raw = F.col("mar_nome")
    return t.marcacao.select("mar_codigo", clean_patient_name(raw).alias("name"), name_reject_reason(raw).alias("reason"))


def site_link(address):
    return F.regexp_substr(address, F.lit(r"https?://[^\s]+"))


def site_address(address):
    pos = F.instr(F.lower(address), "localização")
    return F.when(pos > 0, trim_ws(F.substring(address, F.lit(1), pos - 1))).otherwise(address)


def split_site_addresses(t: Tables) -> DataFrame:
    a = F.col("loc_endereco")
    return t.unidade.select("loc_codigo", site_address(a).alias("address"), site_link(a).alias("link"))


def label_statuses(t: Tables) -> DataFrame:
    s = F.col("mar_ligou")
    return t.marcacao.select(
        "mar_codigo", "mar_ligou",
        st.row_label(s).alias("status_texto"), st.chart_label(s).alias("chart_label"), st.bucket(s).alias("bucket"),
    )


def add_calendar_columns(t: Tables) -> DataFrame:
    d, h = F.col("mar_data"), F.col("mar_hora")
    return t.marcacao.select(
        "mar_codigo",
        iso_date(d).alias("data"),
        br_date(d).alias("data_formatada"),
        weekday_name(d).alias("dia_semana"),
        F.trim(h).alias("hora"),
        minutes_of_day(h).alias("minutos"),
    )


# Reference SQL (DuckDB).
_WS = "[ \\t\\n\\x0B\\f\\r]"

DECODE_LEGACY_TEXT_SQL = f"""
SELECT mar_codigo, trim({sq.cp1252_sql('mar_nome')}, ' ') AS mar_nome,
       trim({sq.cp1252_sql('mar_telefone')}, ' ') AS mar_telefone
FROM marcacao
"""

NORMALIZE_PHONES_SQL = f"""
WITH p AS (SELECT mar_codigo, {sq.cp1252_sql('mar_telefone')} AS t FROM marcacao)
SELECT mar_codigo, CASE WHEN t IS NULL OR t = '' THEN '' ELSE '55' || regexp_replace(t, '[^0-9]', '', 'g') END AS phone,
       length(CASE WHEN t IS NULL OR t = '' THEN '' ELSE '55' || regexp_replace(t, '[^0-9]', '', 'g') END) >= 12 AS phone_valid
FROM p
"""

CLEAN_PATIENT_NAMES_SQL = f"""
WITH n AS (SELECT mar_codigo, regexp_replace({sq.cp1252_sql('mar_nome')}, '^{_WS}+|{_WS}+$', '', 'g') AS t FROM marcacao),
r AS (SELECT mar_codigo, t, CASE WHEN t IS NULL OR t = '' THEN 'empty'
      WHEN length(t) < 3 OR regexp_matches(t, '^[0-9]+$') OR upper(t) IN ('CANCELAR', 'CONFIRMAR', 'REAGENDAR') THEN 'invalid' END AS reason FROM n)
SELECT mar_codigo, CASE WHEN reason IS NULL THEN t ELSE 'Paciente' END AS name, reason FROM r
"""

SPLIT_SITE_ADDRESSES_SQL = f"""
WITH a AS (SELECT loc_codigo, {sq.cp1252_sql('loc_endereco')} AS t FROM unidade)
SELECT loc_codigo,
       CASE WHEN strpos(lower(t), 'localização') > 0
            THEN regexp_replace(substr(t, 1, strpos(lower(t), 'localização') - 1), '^{_WS}+|{_WS}+$', '', 'g')
            ELSE t END AS address,
       nullif(regexp_extract(t, 'https?://[^ \\t\\n\\x0B\\f\\r]+'), '') AS link
FROM a
"""

LABEL_STATUSES_SQL = f"""
SELECT mar_codigo, mar_ligou, {sq.status_row_label_sql('mar_ligou')} AS status_texto,
       {sq.status_chart_label_sql('mar_ligou')} AS chart_label, {sq.status_bucket_sql('mar_ligou')} AS bucket
FROM marcacao
"""

_LEAD_INT = "coalesce(TRY_CAST(nullif(regexp_extract({p}, '^{ws}*([+-]?[0-9]+)', 1), '') AS INT), 0)"

ADD_CALENDAR_COLUMNS_SQL = f"""
SELECT mar_codigo, strftime(mar_data, '%Y-%m-%d') AS data, strftime(mar_data, '%d/%m/%Y') AS data_formatada,
       {sq.weekday_sql('mar_data')} AS dia_semana, trim(mar_hora, ' ') AS hora,
       coalesce({_LEAD_INT.format(p="split_part(mar_hora, ':', 1)", ws=_WS)} * 60
                + {_LEAD_INT.format(p="split_part(mar_hora, ':', 2)", ws=_WS)}, 0) AS minutos
FROM marcacao
"""
