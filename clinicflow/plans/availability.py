"""Free-slot generation from weekly working blocks.

A block (doctor, site, weekday, start, end, step) applies to a date when its
weekday name matches. Slots are generated inside each row with
``explode(sequence(...))`` and booked times are removed with a left anti
join, which keeps the duplicates that overlapping or repeated blocks make.
Day spines join the blocks on the weekday name, an equi-join, so no
doctor-by-date cross product is ever built.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.calendar import hhmm, minutes_of_day, weekday_name
from clinicflow.functions.rates import percent_1dp
from clinicflow.plans import sqltext as sq
from clinicflow.plans.catalog import doctors_by_insurer_specialty
from clinicflow.sources.tables import Tables

DEFAULT_STEP = 15
HORIZON_DAYS = 14


def schedule_config(t: Tables, doctors: DataFrame, site: int | None = None) -> DataFrame:
    """Weekly blocks of the given doctors (column ``medico_id``), optionally at one site."""
    a = t.agenda
    if site is not None:
        a = a.where(F.col("age_local") == F.lit(site))
    wanted = doctors.select(F.col("medico_id").alias("age_medico"))
    rows = a.join(wanted, "age_medico", "left_semi").select(
        "age_medico", "age_local", F.rtrim("age_dia").alias("age_dia"), F.rtrim("age_inicio").alias("age_inicio"),
        F.rtrim("age_fim").alias("age_fim"), "age_int",
    )
    return rows.orderBy(
        "age_medico", F.col("age_dia").asc_nulls_first(), F.col("age_inicio").asc_nulls_first(),
        F.col("age_local").asc_nulls_first(), F.col("age_fim").asc_nulls_first(), F.col("age_int").asc_nulls_first(),
    )


def occupied_slots(
    t: Tables, site: int | None = None, doctor_dates: DataFrame | None = None, days: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Distinct booked HH:MM per doctor and date, in any status ('' for a missing time).

    ``days``, the first and last day wanted, lets the scan skip all others.
    """
    m = t.marcacao.where(F.col("mar_medico").isNotNull())
    if days is not None:
        m = m.where(F.col("mar_data").between(*map(F.lit, days)))
    if site is not None:
        m = m.where(F.col("mar_local") == F.lit(site))
    if doctor_dates is not None:
        m = m.join(
            doctor_dates.select(F.col("medico_id").alias("mar_medico"), F.col("data").alias("mar_data")),
            ["mar_medico", "mar_data"], "left_semi",
        )
    hora = F.coalesce(F.substring(F.rtrim("mar_hora"), 1, 5), F.lit(""))
    return m.select("mar_medico", "mar_data", hora.alias("hora")).distinct()


def weekly_blocks(t: Tables, site: int | None) -> DataFrame:
    a = t.agenda
    if site is not None:
        a = a.where(F.col("age_local") == F.lit(site))
    step = F.coalesce(F.nullif(F.col("age_int"), F.lit(0)), F.lit(DEFAULT_STEP))
    return a.select(
        F.col("age_medico").alias("medico_id"),
        F.col("age_local").alias("local"),
        F.upper(F.rtrim("age_dia")).alias("weekday"),
        minutes_of_day(F.rtrim("age_inicio")).alias("start_min"),
        minutes_of_day(F.rtrim("age_fim")).alias("end_min"),
        step.alias("step"),
    )


def _slot_minutes() -> F.Column:
    s, e, k = F.col("start_min"), F.col("end_min"), F.col("step")
    ok = (k > 0) & (s + k <= e)
    return F.when(ok, F.sequence(s, e - k, k)).otherwise(F.array().cast("array<int>"))


def _free(t: Tables, block_days: DataFrame, site: int | None, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
    """Slots of (block, date) rows minus the booked times of the same doctor and date."""
    slots = block_days.select(
        "medico_id", "data", "local", "start_min", F.explode(_slot_minutes()).alias("minute")
    ).withColumn("hora", hhmm(F.col("minute")))
    taken = occupied_slots(t, site, block_days.select("medico_id", "data").distinct(), days).select(
        F.col("mar_medico").alias("medico_id"), F.col("mar_data").alias("data"), "hora"
    )
    return slots.join(taken, ["medico_id", "data", "hora"], "left_anti")


def free_slots(t: Tables, doctor_dates: DataFrame, site: int | None = None) -> DataFrame:
    """Free times for the requested (``medico_id``, ``data``) pairs, one row per block and time."""
    pairs = doctor_dates.select("medico_id", "data").distinct().withColumn("weekday", weekday_name(F.col("data")))
    block_days = pairs.join(weekly_blocks(t, site), ["medico_id", "weekday"], "inner")
    return _free(t, block_days, site).select("medico_id", "data", "hora", "local", F.lit("AGENDA").alias("fonte"))


def date_spine(spark, as_of: dt.date, days: int) -> DataFrame:
    """The dates as_of .. as_of + days - 1 (nothing for days <= 0)."""
    n = max(0, int(days))
    return spark.range(n).select(F.date_add(F.lit(as_of), F.col("id").cast("int")).alias("data")).withColumn(
        "weekday", weekday_name(F.col("data"))
    )


def free_slots_horizon(
    t: Tables, as_of: dt.date, days: int = HORIZON_DAYS, doctors: DataFrame | None = None, site: int | None = None
) -> DataFrame:
    """Free slots of every doctor (default: all doctors with blocks) per day, nested.

    Days without a free slot are omitted; each day's slots are ordered by
    block start, then time. A day holds at most a day's worth of slots per
    block, so the per-day list is small and bounded.
    """
    blocks = weekly_blocks(t, site)
    if doctors is not None:
        blocks = blocks.join(doctors.select("medico_id"), "medico_id", "left_semi")
    spine = date_spine(t.spark, as_of, days)
    block_days = blocks.join(F.broadcast(spine), "weekday", "inner")
    free = _free(t, block_days, site, (as_of, as_of + dt.timedelta(days=max(0, int(days) - 1))))
    nested = free.groupBy("medico_id", "data").agg(
        F.sort_array(F.collect_list(F.struct("start_min", "minute", "local", "hora"))).alias("s")
    )
    return nested.select(
        "medico_id", "data",
        F.transform("s", lambda x: F.struct(x["hora"].alias("hora"), x["local"].alias("local"))).alias("slots"),
    ).orderBy("medico_id", "data")


def earliest_slots(t: Tables, as_of: dt.date, days: int = HORIZON_DAYS) -> DataFrame:
    """The earliest free slot for each insurer and specialty, over all doctors who accept and practise them.

    Each doctor's earliest slot is found first, so one row a doctor meets the insurers.
    Ties go to the lowest doctor, then to the lowest site, null last.
    """
    slots = free_slots_horizon(t, as_of, days).select(F.col("medico_id").alias("med_codigo"), "data", F.explode("slots").alias("slot"))
    place = F.struct("data", F.col("slot.hora").alias("hora"), "med_codigo", F.col("slot.local").isNull().alias("no_site"), F.col("slot.local").alias("local"))
    first = slots.groupBy("med_codigo").agg(F.min(place).alias("first"))
    pairs = doctors_by_insurer_specialty(t).select("con_codigo", "esp_codigo", "med_codigo").distinct()
    found = pairs.join(first, "med_codigo", "left").groupBy("con_codigo", "esp_codigo").agg(
        F.count("*").alias("medicos"), F.count("first").alias("medicos_livres"), F.min("first").alias("first")
    )
    return found.select(
        "con_codigo", "esp_codigo", "medicos", "medicos_livres", "first.data", "first.hora", "first.med_codigo", F.col("first.local").alias("loc_codigo")
    )


UTILISATION_LOOKBACK_DAYS = 30


def slot_utilisation(
    t: Tables, as_of: dt.date, start: dt.date | None = None, end: dt.date | None = None, site: int | None = None
) -> DataFrame:
    """Booked share of the generated slots per doctor and site over an inclusive date range.

    The range defaults to the 30 days before ``as_of`` through ``as_of``. A
    slot is generated exactly as the free-slot list generates it (repeated or
    overlapping blocks give repeated slots) and is booked when the doctor has
    an appointment at that date and time, in any status, so ``livres`` equals
    the number of free-slot rows for the same days. The date spine holds one
    row per day of the range and is broadcast; the booked times are the
    doctor-day pairs' distinct appointment times, joined on (doctor, date,
    time), one row per key, so no slot is counted twice.
    """
    start = start or as_of - dt.timedelta(days=UTILISATION_LOOKBACK_DAYS)
    end = end or as_of
    spine = date_spine(t.spark, start, (end - start).days + 1)
    block_days = weekly_blocks(t, site).join(F.broadcast(spine), "weekday", "inner")
    slots = block_days.select(
        "medico_id", "data", "local", F.explode(_slot_minutes()).alias("minute")
    ).withColumn("hora", hhmm(F.col("minute")))
    taken = occupied_slots(t, site, block_days.select("medico_id", "data").distinct(), (start, end)).select(
        F.col("mar_medico").alias("medico_id"), F.col("mar_data").alias("data"), "hora", F.lit(True).alias("_booked")
    )
    per = slots.join(taken, ["medico_id", "data", "hora"], "left").groupBy("medico_id", "local").agg(
        F.count(F.lit(1)).alias("horarios"), F.count_if(F.col("_booked")).alias("ocupados")
    )
    return per.select(
        "medico_id", "local", "horarios", "ocupados", (F.col("horarios") - F.col("ocupados")).alias("livres"),
        percent_1dp(F.col("ocupados"), F.col("horarios")).alias("taxa_ocupacao"),
    )


# Reference SQL (DuckDB).
OCCUPIED_SLOTS_SQL = """
SELECT DISTINCT mar_medico, mar_data, coalesce(substr(rtrim(mar_hora, ' '), 1, 5), '') AS hora
FROM marcacao WHERE mar_medico IS NOT NULL
"""

_MIN = "coalesce(TRY_CAST(nullif(regexp_extract(split_part({c}, ':', {i}), '^[ \\t\\n\\x0B\\f\\r]*([+-]?[0-9]+)', 1), '') AS INT), 0)"


def _minutes_sql(c: str) -> str:
    return f"coalesce({_MIN.format(c=c, i=1)} * 60 + {_MIN.format(c=c, i=2)}, 0)"


def blocks_sql() -> str:
    return f"""
SELECT age_medico AS medico_id, age_local AS local, upper(rtrim(age_dia, ' ')) AS weekday,
       {_minutes_sql("rtrim(age_inicio, ' ')")} AS start_min, {_minutes_sql("rtrim(age_fim, ' ')")} AS end_min,
       coalesce(nullif(age_int, 0), 15) AS step
FROM agenda
"""


def free_sql(block_days: str) -> str:
    """Free slots of a (block, date) relation with columns medico_id, data, local, start_min, end_min, step."""
    return f"""
WITH bd AS ({block_days}),
s AS (SELECT medico_id, data, local, start_min, unnest(CASE WHEN step > 0 AND start_min + step <= end_min
            THEN generate_series(start_min, end_min - step, step) ELSE [] END) AS minute FROM bd),
f AS (SELECT *, lpad(CAST(minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(minute % 60 AS VARCHAR), 2, '0') AS hora FROM s)
SELECT * FROM f WHERE NOT EXISTS (
  SELECT 1 FROM marcacao m WHERE m.mar_medico = f.medico_id AND m.mar_data = f.data
  AND coalesce(substr(rtrim(m.mar_hora, ' '), 1, 5), '') = f.hora)
"""


FREE_SLOTS_HORIZON_SQL = f"""
WITH d AS (SELECT CAST(DATE '2024-01-19' + CAST(i AS INT) AS DATE) AS data FROM range(14) t(i)),
dw AS (SELECT data, ['DOMINGO','SEGUNDA-FEIRA','TERÇA-FEIRA','QUARTA-FEIRA','QUINTA-FEIRA','SEXTA-FEIRA','SÁBADO'][dayofweek(data) + 1] AS weekday FROM d),
fr AS ({free_sql(f"SELECT b.*, dw.data FROM ({blocks_sql()}) b JOIN dw ON dw.weekday = b.weekday")})
SELECT medico_id, data, list({{'hora': hora, 'local': local}} ORDER BY start_min, minute, local, hora) AS slots
FROM fr GROUP BY medico_id, data ORDER BY medico_id, data
"""

SLOT_UTILISATION_SQL = f"""
WITH d AS (SELECT CAST(DATE '2023-12-20' + CAST(i AS INT) AS DATE) AS data FROM range(31) t(i)),
dw AS (SELECT data, {sq.weekday_sql("data")} AS weekday FROM d),
bd AS (SELECT b.*, dw.data FROM ({blocks_sql()}) b JOIN dw ON dw.weekday = b.weekday),
s AS (SELECT medico_id, data, local, unnest(CASE WHEN step > 0 AND start_min + step <= end_min
            THEN generate_series(start_min, end_min - step, step) ELSE [] END) AS minute FROM bd),
f AS (SELECT *, lpad(CAST(minute // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(minute % 60 AS VARCHAR), 2, '0') AS hora FROM s),
k AS (SELECT f.medico_id, f.local, EXISTS (
        SELECT 1 FROM marcacao m WHERE m.mar_medico = f.medico_id AND m.mar_data = f.data
        AND coalesce(substr(rtrim(m.mar_hora, ' '), 1, 5), '') = f.hora) AS booked FROM f)
SELECT medico_id, local, count(*) AS horarios, count(*) FILTER (WHERE booked) AS ocupados,
       count(*) FILTER (WHERE NOT booked) AS livres, {sq.percent_sql("count(*) FILTER (WHERE booked)", "count(*)")} AS taxa_ocupacao
FROM k GROUP BY ALL
"""

EARLIEST_SLOTS_SQL = f"""
WITH s AS (SELECT medico_id, data, unnest(slots) AS slot FROM ({FREE_SLOTS_HORIZON_SQL})),
p AS (SELECT DISTINCT l.convenio_id AS con_codigo, m.med_espec AS esp_codigo, m.med_codigo
      FROM servicos_medico_convenio l JOIN medico m ON m.med_codigo = l.medico_id WHERE m.med_espec IS NOT NULL),
r AS (SELECT p.*, s.data, s.slot.hora AS hora, s.slot.local AS loc_codigo, row_number() OVER (
        PARTITION BY con_codigo, esp_codigo ORDER BY s.data NULLS LAST, s.slot.hora, p.med_codigo, s.slot.local NULLS LAST) AS place
      FROM p LEFT JOIN s ON s.medico_id = p.med_codigo),
n AS (SELECT con_codigo, esp_codigo, count(DISTINCT med_codigo) AS medicos, count(DISTINCT med_codigo) FILTER (data IS NOT NULL) AS medicos_livres
      FROM r GROUP BY ALL)
SELECT n.*, r.data, r.hora, CASE WHEN r.data IS NOT NULL THEN r.med_codigo END AS med_codigo, r.loc_codigo
FROM n JOIN r ON r.place = 1 AND r.esp_codigo = n.esp_codigo AND r.con_codigo IS NOT DISTINCT FROM n.con_codigo
"""
