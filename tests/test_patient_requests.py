"""Replies in free words, and new times for patients who ask for another date."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clinicflow import load_tables
from clinicflow.plans import availability, free_text, offers
from clinicflow.sources.tables import SCHEMAS, typed

# Made-up replies, upper-cased as the log's parser leaves them.
MEANINGS = {
    "SIM, VOU": "confirmado", "CONFIRMADO!!": "confirmado", "👍": "confirmado", "PODE CONFIRMAR SIM": "confirmado",
    "NÃO VOU FALTAR": "confirmado", "NÃO VOU PODER IR": "cancelado", "INFELIZMENTE NÃO POSSO": "cancelado",
    "CANCELAR POR FAVOR ....": "cancelado", "PRECISO DESMARCAR": "cancelado", "NÃO, OBRIGADO": "cancelado",
    "QUERO REMARCAR": "reagendar", "NÃO POSSO, TEM OUTRO DIA": "reagendar", "SIM, MAS QUERO CANCELAR": "duvidoso",
    "CONFIRMO ATÉ QUANDO?": "duvidoso", "NÃO QUERO CANCELAR": None, "OBRIGADO!": None, "": None, "SIMONE": None,
}


def test_meaning_of_free_words(spark):
    rows = spark.createDataFrame([(t,) for t in [*MEANINGS, None]], "text string").select("text", free_text.meaning(F.col("text")))
    assert dict(map(tuple, rows.collect())) == MEANINGS | {None: None}


def table(spark, name, rows):
    schema = SCHEMAS[name]
    return typed(spark.createDataFrame([[r.get(c) for c in schema.names] for r in rows], schema), name)


@pytest.mark.parametrize("asked", [3, 60])
def test_no_time_is_offered_twice(spark, tmp_path, asked):
    as_of = dt.date(2024, 1, 19)  # a Friday
    block = {"age_medico": 1, "age_local": 7, "age_dia": "SEXTA-FEIRA", "age_inicio": "08:00", "age_fim": "10:00", "age_int": 15}
    agenda = [block, block, block | {"age_local": 3, "age_inicio": "09:00"}, block | {"age_medico": 2, "age_local": None, "age_fim": "08:30"}]
    rows = [
        {"mar_codigo": i, "mar_medico": [1, 1, 2, None, 5][i % 5], "mar_data": as_of + dt.timedelta(days=i * 7 % 11 - 1), "mar_hora": "08:15", "mar_ligou": 43 if i % 6 else 41}
        for i in range(asked)
    ]
    t = load_tables(spark, str(tmp_path))
    t = t.with_table("marcacao", table(spark, "marcacao", rows)).with_table("agenda", table(spark, "agenda", agenda))

    times = {}
    for r in availability.free_slots_horizon(t, as_of).collect():
        for s in r.slots:
            times.setdefault(r.medico_id, {}).setdefault((r.data, s.hora), []).append(s.local)
    expected = set()
    for doctor in (1, 2, None, 5):
        served = sorted((r["mar_data"], r["mar_codigo"]) for r in rows if r["mar_medico"] == doctor and r["mar_ligou"] == 43 and r["mar_data"] >= as_of)
        free = sorted(times.get(doctor, {}).items())
        for i, (day, code) in enumerate(served):
            (new_day, hour), sites = free[i] if i < len(free) else ((None, None), [None])
            expected.add((code, doctor, day, new_day, hour, min((s for s in sites if s is not None), default=None)))
    found = [tuple(r) for r in offers.reschedule_offers(t, as_of).collect()]
    assert set(found) == expected and len(found) == len(expected)
