"""Reminder and satisfaction-survey campaigns.

A campaign run is a row of ``runs`` (one per run date), so the same job
serves today's run or a year of backfill. Run dates are turned into target
dates with an ``explode`` of a weekday rule and joined to the facts on the
date: an equi-join whose small side (at most two dates per run) Spark
broadcasts from its known size, so the fact table is never shuffled.
Messages are not sent: they go to an outbox table keyed by a stable
``message_id``, so a rerun replaces rather than repeats.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.calendar import br_date
from clinicflow.functions.names import DEFAULT_PATIENT_NAME, clean_patient_name, name_reject_reason
from clinicflow.functions.phones import messaging_phone, phone_is_valid
from clinicflow.functions.text import default_if_blank, trim_ws
from clinicflow.plans import sqltext as sq
from clinicflow.plans.sinks import staged, write_parquet
from clinicflow.plans.appointments import LIST_COLUMNS, appointment_rows, with_names
from clinicflow.sources.tables import Tables

REMINDER = "lembrete"
SURVEY = "pesquisa"
HIDDEN_DOCTOR_SPECIALTY = 36
REMINDER_EXCLUDED_STATUSES = (2,)
HOLIDAY_EXCLUDED_STATUSES = (2, 44)
CLOSE_SESSION_CAMPAIGN = 3
CLOSE_SESSION_SCRIPT = 0
CLINIC_NAME = "Clínica"
REMINDER_TEMPLATE = "lembrete_consulta"
SURVEY_TEMPLATE = "pesquisa_satisfacao"
CHANNEL = "whatsapp"
ATTENDED = "ATENDIDO"
FIRST_RUN = dt.date(2024, 1, 15)
LAST_RUN = dt.date(2024, 1, 21)
ROUTE_DAYS = 3


def run_dates(spark: SparkSession, first: dt.date = FIRST_RUN, last: dt.date = LAST_RUN) -> DataFrame:
    """One row per run date from ``first`` to ``last``, inclusive."""
    n = max(0, (last - first).days + 1)
    return spark.range(n).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("run_date"))


def reminder_target_dates(run_date: Column) -> Column:
    """Monday-Thursday: next day; Friday: Saturday and Monday; weekends: none."""
    dow = F.dayofweek(run_date)
    return (
        F.when(dow.between(2, 5), F.array(F.date_add(run_date, 1)))
        .when(dow == 6, F.array(F.date_add(run_date, 1), F.date_add(run_date, 3)))
        .otherwise(F.array().cast("array<date>"))
    )


def survey_covered_dates(run_date: Column) -> Column:
    """Monday: the Friday and Saturday before; Tuesday-Saturday: the day before; Sunday: none."""
    dow = F.dayofweek(run_date)
    return (
        F.when(dow == 2, F.array(F.date_sub(run_date, 3), F.date_sub(run_date, 2)))
        .when(dow.between(3, 7), F.array(F.date_sub(run_date, 1)))
        .otherwise(F.array().cast("array<date>"))
    )


def targets(runs: DataFrame, rule) -> DataFrame:
    """(run_date, target_date) pairs of the distinct run dates."""
    r = runs.select("run_date").distinct()
    return r.select("run_date", F.explode(rule(F.col("run_date"))).alias("target_date"))


def on_target_days(facts: DataFrame, runs: DataFrame, rule, date_col: str) -> DataFrame:
    """``facts`` dated on a target day of some run, once per such run, with its ``run_date``.

    The run dates, one row a day, are read first for the earliest and latest
    target day: with these two bounds the scan skips all other history.
    """
    days = targets(runs, rule).withColumnRenamed("target_date", date_col)
    first, last = days.agg(F.min(date_col), F.max(date_col)).first()
    return facts.where(F.col(date_col).between(F.lit(first).cast("date"), F.lit(last).cast("date"))).join(days, date_col, "inner")


def _eligible(m: DataFrame, excluded: tuple[int, ...]) -> DataFrame:
    s = F.col("mar_ligou")
    return m.where(F.col("mar_cadastro").isNotNull() & s.isNotNull() & ~s.isin(list(excluded)))


def _listing(t: Tables, facts: DataFrame, *extra: str) -> DataFrame:
    return with_names(t, appointment_rows(facts, *extra))


def reminder_audience(t: Tables, runs: DataFrame, excluded: tuple[int, ...] = REMINDER_EXCLUDED_STATUSES) -> DataFrame:
    """Appointments to remind per run date, with their listing columns.

    NULL statuses are skipped, as are the excluded codes (2 by default);
    cancelled and confirmed appointments are reminded too.
    """
    hit = on_target_days(_eligible(t.marcacao, excluded), runs, reminder_target_dates, "mar_data")
    rows = _listing(t, hit, "run_date")
    return rows.select("run_date", F.col("mar_data").alias("target_date"), *LIST_COLUMNS, "_hora_raw").orderBy(
        "run_date", "target_date", F.col("_hora_raw").asc_nulls_first(), "mar_codigo"
    ).drop("_hora_raw")


def holiday_reminder_audience(
    t: Tables, start: dt.date, end: dt.date, excluded: tuple[int, ...] = HOLIDAY_EXCLUDED_STATUSES
) -> DataFrame:
    """Reminders over an explicit date range, skipping appointments already sent (44)."""
    m = _eligible(t.marcacao.where(F.col("mar_data").between(F.lit(start), F.lit(end))), excluded)
    return _listing(t, m).orderBy("mar_data", F.col("_hora_raw").asc_nulls_first(), "mar_codigo").select(*LIST_COLUMNS)


def _map(*pairs: tuple[str, Column]) -> Column:
    """A string map of the pairs whose value is not NULL, in the given key order."""
    entries = F.array(*[F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in pairs])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))


def reminder_fields(hora: Column) -> Column:
    """Template fields of a reminder; HORA and MEDICO only when they have text."""
    esp = F.col("mar_esp")
    show_doctor = esp.isNull() | (esp != HIDDEN_DOCTOR_SPECIALTY)
    medico = F.when(show_doctor & (F.col("medico_nome") != ""), F.col("medico_nome"))
    return _map(
        ("DATA", br_date(F.col("mar_data"))),
        ("PROCEDIMENTO", default_if_blank(F.col("esp_nome"), "Procedimento")),
        ("LOCAL", default_if_blank(F.col("local_nome"), "Unidade")),
        ("CODIGO", F.col("mar_codigo").cast("string")),
        ("HORA", F.when(hora != "", hora)),
        ("MEDICO", medico),
    )


def reminder_messages(audience: DataFrame) -> DataFrame:
    """Message records for a reminder audience; no row is dropped for a bad phone or name."""
    phone = messaging_phone(F.col("mar_cel"))
    hora = F.col("mar_hora")
    return audience.select(
        "run_date",
        "mar_codigo",
        phone.alias("platform_id"),
        phone_is_valid(phone).alias("phone_valid"),
        clean_patient_name(F.col("nome_paciente")).alias("contact_name"),
        reminder_fields(hora).alias("fields"),
        hora.alias("_hora"),
    ).select(
        "run_date", "mar_codigo", "platform_id", "phone_valid", "contact_name", "fields",
        F.array(
            F.col("contact_name"), F.col("fields")["DATA"], F.coalesce(F.col("_hora"), F.lit("")),
            F.col("fields")["PROCEDIMENTO"],
        ).alias("placeholders"),
        F.lit(CLOSE_SESSION_CAMPAIGN).alias("close_session"),
    )


def route_templates(t: Tables, as_of: dt.date, clinic_name: str = CLINIC_NAME, days: int = ROUTE_DAYS) -> DataFrame:
    """Template and fields per appointment in ``as_of .. as_of + days``.

    Imaging (specialty 36) uses RESSO with the procedure; an arrival-order
    appointment uses ORDEM with the doctor; the rest use AGENDA with both.
    """
    m = t.marcacao.where(F.col("mar_data").between(F.lit(as_of), F.lit(as_of + dt.timedelta(days=days))))
    rows = with_names(t, m.select("mar_codigo", "mar_data", "mar_hora", "mar_esp", "mar_chegada", "mar_medico", "mar_local"))
    esp, chegada = F.col("mar_esp"), F.col("mar_chegada")
    template = (
        F.when(esp == HIDDEN_DOCTOR_SPECIALTY, F.lit("RESSO"))
        .when(chegada.isNotNull() & (chegada != 0), F.lit("ORDEM"))
        .otherwise(F.lit("AGENDA"))
    )
    tpl = F.col("template")
    procedimento = F.when(tpl != "ORDEM", default_if_blank(F.col("esp_nome"), "Consulta"))
    medico = F.when(tpl != "RESSO", default_if_blank(F.col("medico_nome"), "Médico"))
    fields = _map(
        ("LOCAL", F.lit(clinic_name)),
        ("DATA", br_date(F.col("mar_data"))),
        ("HORA", F.coalesce(F.trim("mar_hora"), F.lit(""))),
        ("ENDERECO", default_if_blank(F.col("local_nome"), "Unidade")),
        ("PROCEDIMENTO", procedimento),
        ("MEDICO", medico),
    )
    return rows.withColumn("template", template).select(
        "mar_codigo", "template", fields.alias("fields"), F.lit(CLOSE_SESSION_SCRIPT).alias("close_session")
    )


def _surveyed_visits(t: Tables, runs: DataFrame) -> DataFrame:
    return on_target_days(t.mov.where(F.col("mov_status") == ATTENDED), runs, survey_covered_dates, "mov_data")


def survey_audience(t: Tables, runs: DataFrame) -> DataFrame:
    """Attended visits per run date with their patient's trimmed name and phone.

    The patient table is large, so the (small) day's visits are matched to
    it with an inner join, which Spark may plan as a broadcast of the visits
    while streaming the patients; visits without a patient are added back
    with an anti join on the visit key. A left outer join would instead have
    to broadcast or shuffle the whole patient table.
    """
    visits = _surveyed_visits(t, runs).select("run_date", "mov_codigo", "mov_data", "mov_status", "mov_paciente")
    pac = t.paciente.select(
        F.col("pac_codigo").alias("mov_paciente"),
        F.trim("pac_nome").alias("nome_paciente"),
        F.trim("pac_celular").alias("celular_paciente"),
    )
    matched = visits.join(pac, "mov_paciente", "inner")
    lonely = visits.join(matched.select("run_date", "mov_codigo"), ["run_date", "mov_codigo"], "left_anti").select(
        "*", F.lit(None).cast("string").alias("nome_paciente"), F.lit(None).cast("string").alias("celular_paciente")
    )
    cols = ["run_date", "mov_codigo", "mov_data", "mov_status", "nome_paciente", "celular_paciente"]
    return matched.select(*cols).unionByName(lonely.select(*cols)).orderBy(
        "run_date", F.col("mov_data").desc(), "mov_codigo"
    )


def survey_invitations(audience: DataFrame) -> DataFrame:
    """Every survey audience row with its platform id, name, fields and a reject reason."""
    phone = messaging_phone(F.col("celular_paciente"))
    return audience.select(
        "run_date",
        "mov_codigo",
        phone.alias("platform_id"),
        default_if_blank(trim_ws(F.col("nome_paciente")), DEFAULT_PATIENT_NAME).alias("contact_name"),
        _map(("DATA", br_date(F.col("mov_data")))).alias("fields"),
        F.col("mov_data").alias("target_date"),
        F.lit(CLOSE_SESSION_CAMPAIGN).alias("close_session"),
        F.when(~phone_is_valid(phone), F.lit("bad_phone")).alias("reject_reason"),
    )


def survey_messages(audience: DataFrame) -> DataFrame:
    """Accepted survey invitations (usable phone)."""
    return survey_invitations(audience).where(F.col("reject_reason").isNull()).drop("reject_reason", "target_date")


def survey_rejects(audience: DataFrame) -> DataFrame:
    return survey_invitations(audience).where(F.col("reject_reason").isNotNull())


def _summary(runs: DataFrame, audience: DataFrame, campaign: str, rule, date_col: str) -> DataFrame:
    per_run = audience.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_set(date_col)).alias("dates")
    )
    r = runs.select("run_date").distinct()
    return r.join(per_run, "run_date", "left").select(
        F.lit(campaign).alias("campaign"),
        "run_date",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("dates"), F.array().cast("array<date>")).alias("dates"),
        (F.size(rule(F.col("run_date"))) == 0).alias("skipped"),
    )


def campaign_summary(t: Tables, runs: DataFrame) -> DataFrame:
    """Per campaign and run: audience rows (before phone rejects), dates covered, skipped day.

    The collected date set per run holds at most two dates.
    """
    reminded = on_target_days(_eligible(t.marcacao, REMINDER_EXCLUDED_STATUSES), runs, reminder_target_dates, "mar_data")
    rem = _summary(runs, reminded, REMINDER, reminder_target_dates, "mar_data")
    sur = _summary(runs, _surveyed_visits(t, runs), SURVEY, survey_covered_dates, "mov_data")
    return rem.unionByName(sur).orderBy("campaign", "run_date")


def message_id(campaign: Column, run_date: Column, source_id: Column) -> Column:
    """Stable id of one campaign message: the same run over the same data gives the same id."""
    return F.sha2(F.concat_ws("|", campaign, run_date.cast("string"), source_id.cast("string")), 256)


OUTBOX_COLUMNS = [
    "message_id", "campaign", "run_date", "source_id", "platform_id", "contact_name", "channel", "template",
    "placeholders", "fields", "close_session", "type", "is_hsm",
]


def reminder_outbox(t: Tables, runs: DataFrame, template: str = REMINDER_TEMPLATE) -> DataFrame:
    """Outbox rows of the daily reminder run, one per (run date, appointment).

    Besides the outbox columns, each row carries ``phone_valid`` and the
    audit ``outcome``: bad_phone, bad_name (sent with the default name) or
    queued.
    """
    hit = on_target_days(_eligible(t.marcacao, REMINDER_EXCLUDED_STATUSES), runs, reminder_target_dates, "mar_data")
    return composed_reminders(t, hit, template)


def composed_reminders(t: Tables, hit: DataFrame, template: str = REMINDER_TEMPLATE) -> DataFrame:
    """The reminder message of each appointment and ``run_date`` in ``hit``."""
    rows = with_names(
        t, hit.select("run_date", "mar_codigo", "mar_data", "mar_hora", "mar_nome", "mar_telefone", "mar_esp", "mar_medico", "mar_local")
    )
    phone = messaging_phone(F.col("mar_telefone"))
    hora = F.substring(F.trim("mar_hora"), 1, 5)
    built = rows.select(
        message_id(F.lit(REMINDER), F.col("run_date"), F.col("mar_codigo")).alias("message_id"),
        F.lit(REMINDER).alias("campaign"),
        "run_date",
        F.col("mar_codigo").alias("source_id"),
        phone.alias("platform_id"),
        phone_is_valid(phone).alias("phone_valid"),
        clean_patient_name(F.col("mar_nome")).alias("contact_name"),
        name_reject_reason(F.col("mar_nome")).alias("name_reason"),
        reminder_fields(hora).alias("fields"),
        F.col("mar_data").alias("target_date"),
        F.coalesce(hora, F.lit("")).alias("_hora"),
    )
    return built.select(
        "*",
        F.lit(CHANNEL).alias("channel"),
        F.lit(template).alias("template"),
        F.array(F.col("contact_name"), F.col("fields")["DATA"], F.col("_hora"), F.col("fields")["PROCEDIMENTO"]).alias("placeholders"),
        F.lit(CLOSE_SESSION_CAMPAIGN).alias("close_session"),
        F.lit("text").alias("type"),
        F.lit(1).alias("is_hsm"),
        F.when(~F.col("phone_valid"), F.lit("bad_phone"))
        .when(F.col("name_reason").isNotNull(), F.lit("bad_name"))
        .otherwise(F.lit("queued"))
        .alias("outcome"),
    ).drop("_hora")


def outgoing_messages(t: Tables, runs: DataFrame) -> DataFrame:
    """Every message of both campaigns with its ``outcome`` so far: queued, or why it isn't sent."""
    surveys = survey_outbox(t, runs).select(*OUTBOX_COLUMNS, F.coalesce("reject_reason", F.lit("queued")).alias("outcome"))
    return reminder_outbox(t, runs).select(*OUTBOX_COLUMNS, "outcome").unionByName(surveys)


def survey_outbox(t: Tables, runs: DataFrame, template: str = SURVEY_TEMPLATE) -> DataFrame:
    """Outbox rows of the daily survey run for every audience row, with ``reject_reason``."""
    inv = survey_invitations(survey_audience(t, runs))
    return inv.select(
        message_id(F.lit(SURVEY), F.col("run_date"), F.col("mov_codigo")).alias("message_id"),
        F.lit(SURVEY).alias("campaign"),
        "run_date",
        F.col("mov_codigo").alias("source_id"),
        "platform_id",
        "contact_name",
        F.lit(CHANNEL).alias("channel"),
        F.lit(template).alias("template"),
        F.array().cast("array<string>").alias("placeholders"),
        "fields",
        "close_session",
        F.lit("text").alias("type"),
        F.lit(1).alias("is_hsm"),
        "target_date",
        "reject_reason",
    )


REMINDER_RUN_COLUMNS = [
    "message_id", "campaign", "run_date", "source_id", "platform_id", "phone_valid", "contact_name", "fields",
]
SURVEY_RUN_COLUMNS = [c for c in REMINDER_RUN_COLUMNS if c != "phone_valid"]


def audit_rows(outbox: DataFrame, logged_at: dt.datetime, outcome: Column, detail: Column) -> DataFrame:
    """Audit-log rows (campaign, run_date, logged_at, source_id, outcome, detail)."""
    return outbox.select(
        "campaign", "run_date", F.lit(logged_at).cast("timestamp").alias("logged_at"), "source_id",
        outcome.alias("outcome"), detail.alias("detail"),
    )


def write_campaign_run(
    outbox: DataFrame,
    audit: DataFrame,
    summary: DataFrame,
    outbox_path: str,
    audit_path: str,
    summary_path: str,
) -> None:
    """Publish one or more campaign runs.

    Every table is partitioned by campaign and run date and published (see
    :mod:`clinicflow.plans.sinks`): rerunning a day adds a new attempt that
    ``sinks.read_published`` returns instead of the old one, so readers never
    see a message or a log line twice and no file is removed. ``summary`` has
    a row for every run, so a rerun without messages empties its day.
    """
    days = ["campaign", "run_date"]
    write_parquet(summary, summary_path, days)
    write_parquet(outbox.select(*OUTBOX_COLUMNS), outbox_path, days, covers=summary)
    write_parquet(audit, audit_path, days, covers=summary)


def run_reminder_campaign(
    t: Tables, runs: DataFrame, logged_at: dt.datetime, outbox_path: str, audit_path: str, summary_path: str,
    template: str = REMINDER_TEMPLATE,
) -> DataFrame:
    """Build and publish the reminder runs: outbox, one audit row per message, run summary.

    Returns the messages, those with an unusable phone included.
    """
    ob = staged(reminder_outbox(t, runs, template), outbox_path)
    audit = audit_rows(ob, logged_at, F.col("outcome"), F.col("platform_id"))
    summary = _summary(runs, ob, REMINDER, reminder_target_dates, "target_date")
    write_campaign_run(ob, audit, summary, outbox_path, audit_path, summary_path)
    return ob.select(*REMINDER_RUN_COLUMNS)


def run_survey_campaign(
    t: Tables, runs: DataFrame, logged_at: dt.datetime, outbox_path: str, audit_path: str, summary_path: str,
    template: str = SURVEY_TEMPLATE,
) -> DataFrame:
    """Build and publish the survey runs: accepted invitations, rejected phones in the audit log.

    Returns the accepted invitations.
    """
    ob = staged(survey_outbox(t, runs, template), outbox_path)
    accepted = ob.where(F.col("reject_reason").isNull())
    rejected = ob.where(F.col("reject_reason").isNotNull())
    audit = audit_rows(rejected, logged_at, F.col("reject_reason"), F.col("platform_id"))
    summary = _summary(runs, ob, SURVEY, survey_covered_dates, "target_date")
    write_campaign_run(accepted, audit, summary, outbox_path, audit_path, summary_path)
    return accepted.select(*SURVEY_RUN_COLUMNS)


# Reference SQL (DuckDB) for the runs of 15-21 January 2024.
_RUNS = "SELECT CAST(DATE '2024-01-15' + CAST(i AS INT) AS DATE) AS run_date FROM range(7) t(i)"
_REMINDER_TARGETS = f"""
SELECT run_date, unnest(CASE WHEN dayofweek(run_date) BETWEEN 1 AND 4 THEN [run_date + 1]
                             WHEN dayofweek(run_date) = 5 THEN [run_date + 1, run_date + 3]
                             ELSE CAST([] AS DATE[]) END) AS target_date
FROM ({_RUNS})
"""
_SURVEY_TARGETS = f"""
SELECT run_date, unnest(CASE WHEN dayofweek(run_date) = 1 THEN [run_date - 3, run_date - 2]
                             WHEN dayofweek(run_date) BETWEEN 2 AND 6 THEN [run_date - 1]
                             ELSE CAST([] AS DATE[]) END) AS target_date
FROM ({_RUNS})
"""
_NAMED = f"""
SELECT m.*, trim(d.med_nome, ' ') AS medico_nome, trim({sq.cp1252_sql('l.loc_nome')}, ' ') AS local_nome,
       trim({sq.cp1252_sql('e.esp_nome')}, ' ') AS esp_nome,
       trim({sq.cp1252_sql('m.mar_nome')}, ' ') AS nome_paciente, trim({sq.cp1252_sql('m.mar_telefone')}, ' ') AS mar_cel,
       {sq.cp1252_sql('m.mar_nome')} AS nome_raw, {sq.cp1252_sql('m.mar_telefone')} AS fone_raw
FROM marcacao m
LEFT JOIN medico d ON d.med_codigo = m.mar_medico
LEFT JOIN unidade l ON l.loc_codigo = m.mar_local
LEFT JOIN especialidade e ON e.esp_codigo = m.mar_esp
"""
_LIST = ("mar_codigo, mar_medico, mar_data, mar_ligou, mar_cadastro, substr(mar_hora, 1, 5) AS mar_hora, "
         "nome_paciente, mar_cel, mar_esp, medico_nome, local_nome, esp_nome")

REMINDER_AUDIENCE_SQL = f"""
SELECT tg.run_date, tg.target_date, {_LIST}
FROM ({_NAMED}) n JOIN ({_REMINDER_TARGETS}) tg ON tg.target_date = n.mar_data
WHERE n.mar_cadastro IS NOT NULL AND n.mar_ligou IS NOT NULL AND n.mar_ligou <> 2
ORDER BY tg.run_date, tg.target_date, n.mar_hora ASC NULLS FIRST, n.mar_codigo
"""

HOLIDAY_REMINDER_AUDIENCE_SQL = f"""
SELECT {_LIST} FROM ({_NAMED}) n
WHERE n.mar_data BETWEEN DATE '2024-01-19' AND DATE '2024-01-26'
  AND n.mar_cadastro IS NOT NULL AND n.mar_ligou IS NOT NULL AND n.mar_ligou NOT IN (2, 44)
ORDER BY n.mar_data, n.mar_hora ASC NULLS FIRST, n.mar_codigo
"""

_WS = "[ \\t\\n\\x0B\\f\\r]"


def _clean_name_sql(raw: str) -> str:
    t = f"regexp_replace({raw}, '^{_WS}+|{_WS}+$', '', 'g')"
    bad = (f"({t} IS NULL OR {t} = '' OR length({t}) < 3 OR regexp_matches({t}, '^[0-9]+$') "
           f"OR upper({t}) IN ('CANCELAR', 'CONFIRMAR', 'REAGENDAR'))")
    return f"CASE WHEN {bad} THEN 'Paciente' ELSE {t} END"


def _name_reason_sql(raw: str) -> str:
    t = f"regexp_replace({raw}, '^{_WS}+|{_WS}+$', '', 'g')"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN 'empty' WHEN length({t}) < 3 OR regexp_matches({t}, '^[0-9]+$') "
            f"OR upper({t}) IN ('CANCELAR', 'CONFIRMAR', 'REAGENDAR') THEN 'invalid' END")


def _phone_sql(raw: str) -> str:
    return f"(CASE WHEN {raw} IS NULL OR {raw} = '' THEN '' ELSE '55' || regexp_replace({raw}, '[^0-9]', '', 'g') END)"


def _map_sql(*pairs: tuple[str, str]) -> str:
    entries = ", ".join(f"{{'key': '{k}', 'value': CAST({v} AS VARCHAR)}}" for k, v in pairs)
    return f"map_from_entries(list_filter([{entries}], lambda e: e.value IS NOT NULL))"


def _reminder_fields_sql(hora: str) -> str:
    return _map_sql(
        ("DATA", "strftime(mar_data, '%d/%m/%Y')"),
        ("PROCEDIMENTO", "coalesce(nullif(esp_nome, ''), 'Procedimento')"),
        ("LOCAL", "coalesce(nullif(local_nome, ''), 'Unidade')"),
        ("CODIGO", "CAST(mar_codigo AS VARCHAR)"),
        ("HORA", f"CASE WHEN {hora} <> '' THEN {hora} END"),
        ("MEDICO", "CASE WHEN (mar_esp IS NULL OR mar_esp <> 36) AND medico_nome <> '' THEN medico_nome END"),
    )


REMINDER_MESSAGES_SQL = f"""
WITH a AS (SELECT tg.run_date, n.*, substr(n.mar_hora, 1, 5) AS hora5
           FROM ({_NAMED}) n JOIN ({_REMINDER_TARGETS}) tg ON tg.target_date = n.mar_data
           WHERE n.mar_cadastro IS NOT NULL AND n.mar_ligou IS NOT NULL AND n.mar_ligou <> 2),
b AS (SELECT run_date, mar_codigo, {_phone_sql('mar_cel')} AS platform_id, {_clean_name_sql('nome_paciente')} AS contact_name,
             {_reminder_fields_sql('hora5')} AS fields, hora5 FROM a)
SELECT run_date, mar_codigo, platform_id, length(platform_id) >= 12 AS phone_valid, contact_name, fields,
       [contact_name, fields['DATA'], coalesce(hora5, ''), fields['PROCEDIMENTO']] AS placeholders, 3 AS close_session
FROM b
"""

ROUTE_TEMPLATES_SQL = f"""
WITH a AS (SELECT n.*, CASE WHEN mar_esp = 36 THEN 'RESSO' WHEN mar_chegada IS NOT NULL AND mar_chegada <> 0 THEN 'ORDEM'
                            ELSE 'AGENDA' END AS template
           FROM ({_NAMED}) n WHERE mar_data BETWEEN DATE '2024-01-19' AND DATE '2024-01-22')
SELECT mar_codigo, template,
       {_map_sql(("LOCAL", "'Clínica'"), ("DATA", "strftime(mar_data, '%d/%m/%Y')"), ("HORA", "coalesce(trim(mar_hora, ' '), '')"),
                 ("ENDERECO", "coalesce(nullif(local_nome, ''), 'Unidade')"),
                 ("PROCEDIMENTO", "CASE WHEN template <> 'ORDEM' THEN coalesce(nullif(esp_nome, ''), 'Consulta') END"),
                 ("MEDICO", "CASE WHEN template <> 'RESSO' THEN coalesce(nullif(medico_nome, ''), 'Médico') END"))} AS fields,
       0 AS close_session
FROM a
"""

SURVEY_AUDIENCE_SQL = f"""
SELECT tg.run_date, v.mov_codigo, v.mov_data, v.mov_status, trim({sq.cp1252_sql('p.pac_nome')}, ' ') AS nome_paciente,
       trim(p.pac_celular, ' ') AS celular_paciente
FROM mov v JOIN ({_SURVEY_TARGETS}) tg ON tg.target_date = v.mov_data
LEFT JOIN paciente p ON p.pac_codigo = v.mov_paciente
WHERE v.mov_status = 'ATENDIDO'
ORDER BY tg.run_date, v.mov_data DESC, v.mov_codigo
"""

_SURVEY_ROWS = f"""
SELECT run_date, mov_codigo, mov_data, {_phone_sql('celular_paciente')} AS platform_id,
       coalesce(nullif(regexp_replace(nome_paciente, '^{_WS}+|{_WS}+$', '', 'g'), ''), 'Paciente') AS contact_name,
       {_map_sql(("DATA", "strftime(mov_data, '%d/%m/%Y')"))} AS fields
FROM ({SURVEY_AUDIENCE_SQL})
"""

SURVEY_MESSAGES_SQL = f"""
SELECT run_date, mov_codigo, platform_id, contact_name, fields, 3 AS close_session
FROM ({_SURVEY_ROWS}) WHERE length(platform_id) >= 12
"""

CAMPAIGN_SUMMARY_SQL = f"""
WITH r AS ({_RUNS}),
ra AS (SELECT run_date, count(*) AS n, list_sort(list(DISTINCT target_date)) AS dates FROM ({REMINDER_AUDIENCE_SQL}) GROUP BY run_date),
sa AS (SELECT run_date, count(*) AS n, list_sort(list(DISTINCT mov_data)) AS dates FROM ({SURVEY_AUDIENCE_SQL}) GROUP BY run_date)
SELECT 'lembrete' AS campaign, r.run_date, coalesce(ra.n, 0) AS rows, coalesce(ra.dates, CAST([] AS DATE[])) AS dates,
       dayofweek(r.run_date) IN (0, 6) AS skipped
FROM r LEFT JOIN ra ON ra.run_date = r.run_date
UNION ALL
SELECT 'pesquisa', r.run_date, coalesce(sa.n, 0), coalesce(sa.dates, CAST([] AS DATE[])), dayofweek(r.run_date) = 0
FROM r LEFT JOIN sa ON sa.run_date = r.run_date
ORDER BY campaign, run_date
"""

DAILY_REMINDER_RUN_SQL = f"""
WITH a AS (SELECT tg.run_date, n.*, substr(trim(n.mar_hora, ' '), 1, 5) AS hora5
           FROM ({_NAMED}) n JOIN ({_REMINDER_TARGETS}) tg ON tg.target_date = n.mar_data
           WHERE n.mar_cadastro IS NOT NULL AND n.mar_ligou IS NOT NULL AND n.mar_ligou <> 2)
SELECT sha256(concat_ws('|', 'lembrete', CAST(run_date AS VARCHAR), CAST(mar_codigo AS VARCHAR))) AS message_id,
       'lembrete' AS campaign, run_date, mar_codigo AS source_id, {_phone_sql('fone_raw')} AS platform_id,
       length({_phone_sql('fone_raw')}) >= 12 AS phone_valid, {_clean_name_sql('nome_raw')} AS contact_name,
       {_reminder_fields_sql('hora5')} AS fields
FROM a
"""

DAILY_SURVEY_RUN_SQL = f"""
SELECT sha256(concat_ws('|', 'pesquisa', CAST(run_date AS VARCHAR), CAST(mov_codigo AS VARCHAR))) AS message_id,
       'pesquisa' AS campaign, run_date, mov_codigo AS source_id, platform_id, contact_name, fields
FROM ({_SURVEY_ROWS}) WHERE length(platform_id) >= 12
"""
