"""Patient matching by tax id and by phone.

Both lookups are batched: a table of probes is matched with one equi-join
instead of one query per probe. The "cleaned CPF or raw document" rule is an
OR of two columns, so each patient contributes up to two match keys
(``explode``) and the OR becomes a plain equi-join. Each side is reduced to
one row per key before the join (the lowest patient code per key; the
newest visit per patient), so a key shared by many patients or a patient
with many visits never fans out in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import digits, trim_ws
from clinicflow.plans import sqltext as sq
from clinicflow.sources.tables import Tables


def probe_digits(probes: DataFrame) -> DataFrame:
    """Distinct probe texts with their digits; probes without digits match nothing."""
    p = probes.select(F.col("probe").cast("string").alias("probe")).distinct()
    return p.withColumn("key", digits(F.col("probe"))).where(F.col("key") != "")


def match_patients_by_cpf(t: Tables, probes: DataFrame) -> DataFrame:
    """For each probe, the lowest-coded patient whose cleaned CPF or document equals its digits."""
    p = t.paciente
    cpf_clean = F.translate(F.col("pac_cpf"), ".- ", "")
    doc = F.rtrim(F.col("pac_doc"))
    keyed = p.select(
        F.explode(F.array_distinct(F.array(cpf_clean, doc))).alias("key"),
        F.struct("pac_codigo", F.rtrim("pac_nome").alias("pac_nome"), doc.alias("pac_cpf"),
                 F.rtrim("pac_celular").alias("celular")).alias("p"),
    ).where(F.col("key").isNotNull() & (F.col("key") != ""))
    wanted = probe_digits(probes)
    best = keyed.join(wanted, "key", "left_semi").groupBy("key").agg(F.min("p").alias("p"))
    return wanted.join(best, "key", "inner").select(
        "probe", "p.pac_codigo", "p.pac_nome", "p.pac_cpf", "p.celular"
    )


def latest_visit_by_phone(t: Tables, probes: DataFrame) -> DataFrame:
    """For each probe, the newest visit (date, then highest code) of any patient with that phone."""
    phone_key = F.translate(F.col("pac_celular"), "()- ", "")
    patients = t.paciente.select(
        "pac_codigo", phone_key.alias("key"), F.trim("pac_nome").alias("paciente_nome"),
        F.trim("pac_celular").alias("paciente_celular"),
    ).where(F.col("key").isNotNull() & (F.col("key") != ""))
    matched = probe_digits(probes).join(patients, "key", "inner")
    visits = t.mov.join(matched.select(F.col("pac_codigo").alias("mov_paciente")), "mov_paciente", "left_semi")
    latest = visits.groupBy(F.col("mov_paciente").alias("pac_codigo")).agg(
        F.max(F.struct("mov_data", "mov_codigo", "mov_medico", "mov_esp")).alias("v")
    )
    per_probe = matched.join(latest, "pac_codigo", "inner").groupBy("probe").agg(
        F.max(F.struct("v.mov_data", "v.mov_codigo", "v.mov_medico", "v.mov_esp", "paciente_nome", "paciente_celular")).alias("b")
    )
    med = t.medico.select(F.col("med_codigo").alias("mov_medico"), F.trim("med_nome").alias("medico_nome"))
    esp = t.especialidade.select(F.col("esp_codigo").alias("mov_esp"), F.trim("esp_nome").alias("especialidade_nome"))
    flat = per_probe.select("probe", "b.*")
    return flat.join(med, "mov_medico", "left").join(esp, "mov_esp", "left").select(
        "probe", "mov_codigo", "mov_data", "paciente_nome", "paciente_celular", "medico_nome", "especialidade_nome"
    )


def name_key(name: Column) -> Column:
    """A name as a merge key: trimmed, inner whitespace runs made one space, upper case."""
    return F.upper(F.regexp_replace(trim_ws(name), r"\s+", " "))


def patient_keys(t: Tables) -> DataFrame:
    """One row per (key kind, key, patient code) a patient can be merged on.

    Kind ``documento``: the cleaned CPF and the document, as the CPF match
    reads them (a patient whose two clean to the same digits gives one key).
    Kind ``nome``: the normalised full name, since people registered again
    under a new code usually keep their name but not their papers. Rows
    without a code cannot be merged with anyone and are left out; a code
    stored twice gives one row per key with its lowest name.
    """
    p = t.paciente.where(F.col("pac_codigo").isNotNull()).select(
        "pac_codigo", F.rtrim("pac_nome").alias("pac_nome"), "pac_cpf", "pac_doc"
    )
    cpf_clean = F.translate(F.col("pac_cpf"), ".- ", "")
    by_doc = p.select(
        F.lit("documento").alias("tipo"), F.explode(F.array_distinct(F.array(cpf_clean, F.rtrim("pac_doc")))).alias("chave"),
        "pac_codigo", "pac_nome",
    )
    by_name = p.select(F.lit("nome").alias("tipo"), name_key(F.col("pac_nome")).alias("chave"), "pac_codigo", "pac_nome")
    keyed = by_doc.unionByName(by_name).where(F.col("chave").isNotNull() & (F.col("chave") != ""))
    return keyed.groupBy("tipo", "chave", "pac_codigo").agg(F.min("pac_nome").alias("pac_nome"))


def duplicate_patients(t: Tables) -> DataFrame:
    """Candidate repeated registrations: every code sharing a key with another code.

    One row per (kind, key, patient code) for keys held by at least two
    codes, with the lowest code of the key (the record to keep when merging)
    and the number of codes holding it. Name keys also pair namesakes, so
    they are candidates to review, while document keys are strong evidence.
    The key groups are counted with a partial aggregate and joined back on
    the key, so even a placeholder CPF or a common name held by a third of
    all patients is counted across tasks and no pairs are built.
    """
    keys = patient_keys(t)
    groups = keys.groupBy("tipo", "chave").agg(
        F.count(F.lit(1)).alias("pacientes"), F.min("pac_codigo").alias("primeiro_codigo")
    ).where(F.col("pacientes") >= 2)
    return keys.join(groups, ["tipo", "chave"], "inner").select(
        "tipo", "chave", "pac_codigo", "pac_nome", "primeiro_codigo", "pacientes"
    )


_WS = "[ \\t\\n\\x0B\\f\\r]"

# Reference SQL (DuckDB).
DUPLICATE_PATIENTS_SQL = f"""
WITH p AS (SELECT pac_codigo, rtrim({sq.cp1252_sql("pac_nome")}, ' ') AS pac_nome, pac_cpf, pac_doc
           FROM paciente WHERE pac_codigo IS NOT NULL),
k AS (
  SELECT 'documento' AS tipo, unnest(list_distinct([replace(replace(replace(pac_cpf, '.', ''), '-', ''), ' ', ''), rtrim(pac_doc, ' ')])) AS chave,
         pac_codigo, pac_nome FROM p
  UNION ALL
  SELECT 'nome', upper(regexp_replace(regexp_replace(pac_nome, '^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')), pac_codigo, pac_nome FROM p),
kp AS (SELECT tipo, chave, pac_codigo, min(pac_nome) AS pac_nome FROM k WHERE chave IS NOT NULL AND chave <> '' GROUP BY 1, 2, 3),
g AS (SELECT tipo, chave, count(*) AS pacientes, min(pac_codigo) AS primeiro_codigo FROM kp GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT kp.tipo, kp.chave, kp.pac_codigo, kp.pac_nome, g.primeiro_codigo, g.pacientes FROM kp JOIN g USING (tipo, chave)
"""
