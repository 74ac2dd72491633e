"""The registered patient behind each appointment.

Appointments carry no patient code, only a name and a phone as somebody typed them. A
phone that ends like a patient's makes that patient a candidate, and the name decides.

Patients are counted per phone, and per phone and name, before appointments meet them.
So a front desk's phone, given by thousands of patients and on thousands of
appointments, adds one row to each appointment, not thousands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.names import name_reject_reason
from clinicflow.functions.text import digits, without_accents
from clinicflow.plans import sqltext as sq
from clinicflow.sources.tables import Tables

PHONE_DIGITS = 8


def letters_of(name: Column) -> Column:
    """A name's letters without case and accents; null if it has none."""
    return F.nullif(F.regexp_replace(without_accents(name), r"\P{L}", ""), F.lit(""))


def phone_ending(phone: Column) -> Column:
    """The last eight digits; null if there are fewer."""
    return F.nullif(F.regexp_extract(digits(phone), f"[0-9]{{{PHONE_DIGITS}}}$", 0), F.lit(""))


def link_patients(t: Tables) -> DataFrame:
    """One row per appointment: ``mar_codigo, pac_codigo, vinculo, candidatos``.

    ``vinculo`` is ``nome`` if a candidate has the appointment's name (of several, the
    lowest code is taken), ``telefone`` if the appointment has no usable name and there is
    only one candidate, else ``nenhum``. A usable name that differs is never linked by
    phone alone, as families share phones.
    """
    patients = t.paciente.select("pac_codigo", phone_ending(F.col("pac_celular")).alias("ending"), letters_of(F.col("pac_nome")).alias("letters"))
    patients = patients.where("ending IS NOT NULL")
    by_name = patients.where("letters IS NOT NULL").groupBy("ending", "letters").agg(F.min("pac_codigo").alias("named"))
    by_phone = patients.groupBy("ending").agg(F.count("*").alias("n"), F.min("pac_codigo").alias("only"))
    appointments = t.marcacao.select(
        "mar_codigo", phone_ending(F.col("mar_telefone")).alias("ending"), letters_of(F.col("mar_nome")).alias("letters"),
        name_reject_reason(F.col("mar_nome")).isNotNull().alias("unusable"),
    )
    found = appointments.join(by_phone, "ending", "left").join(by_name, ["ending", "letters"], "left")
    link = F.when(F.col("named").isNotNull(), "nome").when((F.col("n") == 1) & F.col("unusable"), "telefone").otherwise("nenhum")
    return found.withColumn("vinculo", link).select(
        "mar_codigo",
        F.when(F.col("vinculo") == "nome", F.col("named")).when(F.col("vinculo") == "telefone", F.col("only")).alias("pac_codigo"),
        "vinculo",
        F.coalesce("n", F.lit(0)).cast("long").alias("candidatos"),
    )


# Reference SQL (DuckDB).
def _letters_sql(column: str) -> str:
    return f"nullif(regexp_replace(lower(strip_accents({sq.cp1252_sql(column)})), '[^\\p{{L}}]', '', 'g'), '')"


def _ending_sql(text: str) -> str:
    return f"nullif(regexp_extract(regexp_replace({text}, '[^0-9]', '', 'g'), '[0-9]{{8}}$'), '')"


LINK_PATIENTS_SQL = f"""
WITH p AS (SELECT pac_codigo, {_ending_sql('pac_celular')} AS ending, {_letters_sql('pac_nome')} AS letters FROM paciente),
a AS (SELECT mar_codigo, {_ending_sql(sq.cp1252_sql('mar_telefone'))} AS ending, {_letters_sql('mar_nome')} AS letters,
             regexp_replace({sq.cp1252_sql('mar_nome')}, '^\\s+|\\s+$', '', 'g') AS name FROM marcacao),
c AS (SELECT a.mar_codigo, a.name, count(pac_codigo) AS n, min(pac_codigo) AS lowest,
             min(pac_codigo) FILTER (WHERE a.letters = p.letters) AS named
      FROM a LEFT JOIN p USING (ending) GROUP BY ALL),
v AS (SELECT *, CASE WHEN named IS NOT NULL THEN 'nome'
                     WHEN n = 1 AND (name IS NULL OR length(name) < 3 OR regexp_full_match(name, '[0-9]+')
                                     OR upper(name) IN ('CANCELAR', 'CONFIRMAR', 'REAGENDAR')) THEN 'telefone'
                     ELSE 'nenhum' END AS vinculo FROM c)
SELECT mar_codigo, CASE vinculo WHEN 'nome' THEN named WHEN 'telefone' THEN lowest END AS pac_codigo, vinculo, n AS candidatos FROM v
"""
