"""Worked examples of the visit-outcome, duplicate-patient and slot-utilisation reports."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from builders import write_tables
from clinicflow.plans import attendance, availability, patients

D = dt.date


def test_no_show_rates_week_and_status_spelling(spark, tmp_path):
    # Monday 2024-01-15 to Sunday 2024-01-21 is one week; 2024-01-22 starts the next.
    visits = [
        {"mov_codigo": 1, "mov_data": D(2024, 1, 15), "mov_status": "ATENDIDO", "mov_medico": 7, "mov_esp": 3},
        {"mov_codigo": 2, "mov_data": D(2024, 1, 21), "mov_status": " faltou\t", "mov_medico": 7, "mov_esp": 3},
        {"mov_codigo": 3, "mov_data": D(2024, 1, 17), "mov_status": "atendido ", "mov_medico": 7, "mov_esp": 3},
        {"mov_codigo": 4, "mov_data": D(2024, 1, 22), "mov_status": "FALTOU", "mov_medico": 7, "mov_esp": 3},
        {"mov_codigo": 5, "mov_data": D(2024, 1, 16), "mov_status": "CANCELADO", "mov_medico": 7, "mov_esp": 3},
        {"mov_codigo": 6, "mov_data": D(2024, 1, 16), "mov_status": None, "mov_medico": 7, "mov_esp": 3},
        {"mov_codigo": 7, "mov_data": None, "mov_status": "FALTOU", "mov_medico": None, "mov_esp": 3},
    ]
    t = write_tables(spark, str(tmp_path), mov=visits)
    got = {(r.semana, r.medico_id): (r.visitas, r.atendidos, r.faltas, r.taxa_falta) for r in attendance.no_show_rates(t).collect()}
    assert got == {
        (D(2024, 1, 15), 7): (3, 2, 1, 33.3),
        (D(2024, 1, 22), 7): (1, 0, 1, 100.0),
        (None, None): (1, 0, 1, 100.0),
    }


def test_frequent_no_shows_threshold_and_repeated_codes(spark, tmp_path):
    visits = [{"mov_codigo": i, "mov_data": D(2024, 1, i), "mov_status": s, "mov_paciente": p}
              for i, (s, p) in enumerate([("FALTOU", 1), ("FALTOU", 1), ("ATENDIDO", 1), ("FALTOU", 2), ("FALTOU", 3), ("FALTOU", 3)], 1)]
    # Made-up people; code 1 is stored twice, code 3 is missing from the patient table.
    people = [{"pac_codigo": 1, "pac_nome": " Ana Lima ", "pac_celular": "(00) 90000-0001"},
              {"pac_codigo": 1, "pac_nome": "Ana Lima", "pac_celular": "(00) 90000-0001"},
              {"pac_codigo": 2, "pac_nome": "Bia", "pac_celular": None}]
    t = write_tables(spark, str(tmp_path), mov=visits, paciente=people)
    got = {r.pac_codigo: tuple(r)[1:] for r in attendance.frequent_no_shows(t).collect()}
    assert got == {
        1: ("Ana Lima", "(00) 90000-0001", 3, 1, 2, 66.7, D(2024, 1, 2)),
        3: (None, None, 2, 0, 2, 100.0, D(2024, 1, 6)),
    }


def test_duplicate_patients_by_document_and_name(spark, tmp_path):
    # Made-up tax ids and names.
    people = [
        {"pac_codigo": 10, "pac_nome": "Ana  Lima", "pac_cpf": "111.222.333-44", "pac_doc": None},
        {"pac_codigo": 11, "pac_nome": " ana lima", "pac_cpf": None, "pac_doc": "11122233344  "},
        {"pac_codigo": 12, "pac_nome": "Bia", "pac_cpf": "555 666 777 88", "pac_doc": "55566677788"},
        {"pac_codigo": 12, "pac_nome": "Bia", "pac_cpf": "555 666 777 88", "pac_doc": "55566677788"},
        {"pac_codigo": None, "pac_nome": "Bia", "pac_cpf": "55566677788", "pac_doc": None},
        {"pac_codigo": 13, "pac_nome": "", "pac_cpf": "", "pac_doc": "  "},
        {"pac_codigo": 14, "pac_nome": "", "pac_cpf": None, "pac_doc": None},
    ]
    t = write_tables(spark, str(tmp_path), paciente=people)
    got = sorted(tuple(r) for r in patients.duplicate_patients(t).collect())
    assert got == [
        ("documento", "11122233344", 10, "Ana  Lima", 10, 2),
        ("documento", "11122233344", 11, " ana lima", 10, 2),
        ("nome", "ANA LIMA", 10, "Ana  Lima", 10, 2),
        ("nome", "ANA LIMA", 11, " ana lima", 10, 2),
    ]


def test_slot_utilisation_agrees_with_free_slots(spark, tmp_path):
    # Monday blocks: 08:00-09:00 every 30 min at site 1, repeated once; 10:00-10:30 every 15 min at site 2.
    blocks = [
        {"age_medico": 5, "age_local": 1, "age_dia": "SEGUNDA-FEIRA", "age_inicio": "08:00", "age_fim": "09:00", "age_int": 30},
        {"age_medico": 5, "age_local": 1, "age_dia": "segunda-feira ", "age_inicio": "08:00", "age_fim": "09:00", "age_int": 30},
        {"age_medico": 5, "age_local": 2, "age_dia": "SEGUNDA-FEIRA", "age_inicio": "10:00", "age_fim": "10:30", "age_int": None},
        {"age_medico": 6, "age_local": 1, "age_dia": "TERÇA-FEIRA", "age_inicio": "08:00", "age_fim": "08:00", "age_int": 15},
    ]
    booked = [
        {"mar_codigo": 1, "mar_data": D(2024, 1, 15), "mar_hora": "08:30 ", "mar_medico": 5, "mar_ligou": 42},
        {"mar_codigo": 2, "mar_data": D(2024, 1, 15), "mar_hora": "08:30", "mar_medico": 5, "mar_ligou": 0},
        {"mar_codigo": 3, "mar_data": D(2024, 1, 15), "mar_hora": "10:15", "mar_medico": 5, "mar_ligou": None},
        {"mar_codigo": 4, "mar_data": D(2024, 1, 22), "mar_hora": "08:00", "mar_medico": 5, "mar_ligou": 0},
    ]
    t = write_tables(spark, str(tmp_path), agenda=blocks, marcacao=booked)
    got = {(r.medico_id, r.local): tuple(r)[2:] for r in
           availability.slot_utilisation(t, D(2024, 1, 19), start=D(2024, 1, 15), end=D(2024, 1, 19)).collect()}
    # Doctor 6's block has no room for a slot, so it generates no group.
    assert got == {(5, 1): (4, 2, 2, 50.0), (5, 2): (2, 1, 1, 50.0)}
    pairs = spark.createDataFrame([(5, D(2024, 1, 15))], "medico_id long, data date")
    free = availability.free_slots(t, pairs).groupBy("local").count().collect()
    assert {r.local: r["count"] for r in free} == {k[1]: v[2] for k, v in got.items() if k[0] == 5}


def test_no_show_rates_whole_table_matches_row_count(spark, tmp_path):
    visits = [{"mov_codigo": i, "mov_data": D(2024, 1, 1 + i % 20), "mov_status": ["ATENDIDO", "FALTOU", "AGENDADO"][i % 3],
               "mov_medico": i % 4, "mov_esp": i % 2} for i in range(300)]
    t = write_tables(spark, str(tmp_path), mov=visits)
    r = attendance.no_show_rates(t).agg(F.sum("visitas").alias("v"), F.sum("faltas").alias("f")).first()
    assert (r.v, r.f) == (200, 100)


# Made-up tax ids and names in the formats people type them.
CPFS = [None, "", "111.222.333-44", "111 222 333 44", "11122233344", "555.666.777-88"]
DOCS = [None, "  ", "11122233344", "11122233344  ", "99988877766"]
NAMES = [None, "", "Ana Lima", " ana  lima", "ANA LIMA\t", "Bia", "bia ", "Zé"]


def _duplicates_by_hand(people):
    keys = {}
    for code, name, cpf, doc in people:
        if code is None:
            continue
        shown = name.rstrip(" ") if name is not None else None
        found = set()
        if cpf is not None:
            found.add(("documento", cpf.replace(".", "").replace("-", "").replace(" ", "")))
        if doc is not None:
            found.add(("documento", doc.rstrip(" ")))
        if name is not None:
            found.add(("nome", " ".join(name.split()).upper()))
        for k in found:
            if k[1] == "":
                continue
            prev = keys.setdefault(k, {}).get(code)
            keys[k][code] = shown if prev is None else (prev if shown is None else min(prev, shown))
    rows = []
    for (kind, key), codes in keys.items():
        if len(codes) >= 2:
            rows += [(kind, key, c, n, min(codes), len(codes)) for c, n in codes.items()]
    return sorted(rows, key=repr)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(people=st.lists(st.tuples(st.sampled_from([None, 1, 2, 3, 4, 5]), st.sampled_from(NAMES), st.sampled_from(CPFS),
                                 st.sampled_from(DOCS)), min_size=1, max_size=8))
def test_duplicate_patients_equal_hand_grouping(spark, tmp_path_factory, people):
    rows = [{"pac_codigo": c, "pac_nome": n, "pac_cpf": cpf, "pac_doc": doc} for c, n, cpf, doc in people]
    t = write_tables(spark, str(tmp_path_factory.mktemp("people")), paciente=rows)
    got = sorted((tuple(r) for r in patients.duplicate_patients(t).collect()), key=repr)
    assert got == _duplicates_by_hand(people)


WEEKDAYS = ["SEGUNDA-FEIRA", "segunda-feira ", "TERÇA-FEIRA", "QUARTA-FEIRA", "SABADO"]
WEEKDAY_OF = ["SEGUNDA-FEIRA", "TERÇA-FEIRA", "QUARTA-FEIRA", "QUINTA-FEIRA", "SEXTA-FEIRA", "SÁBADO", "DOMINGO"]


def _utilisation_by_hand(blocks, booked, start, end):
    taken = {(m, d, (h or "").rstrip(" ")[:5]) for m, d, h in booked if m is not None}
    out = {}
    for med, loc, day, a, b, step in blocks:
        k = 15 if step in (None, 0) else step
        s, e = a * 60, b * 60
        for n in range((end - start).days + 1):
            d = start + dt.timedelta(days=n)
            if WEEKDAY_OF[d.weekday()] != day.strip(" ").upper() or not (k > 0 and s + k <= e):
                continue
            for minute in range(s, e - k + 1, k):
                c = out.setdefault((med, loc), [0, 0])
                c[0] += 1
                c[1] += (med, d, f"{minute // 60:02d}:{minute % 60:02d}") in taken
    return {key: (n, b, n - b, ((2000 * b + n) // (2 * n)) / 10 if n else 0.0) for key, (n, b) in out.items()}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    blocks=st.lists(st.tuples(st.integers(1, 2), st.integers(1, 2), st.sampled_from(WEEKDAYS), st.integers(7, 9), st.integers(8, 10),
                              st.sampled_from([None, 0, 15, 30, -5])), min_size=1, max_size=4),
    booked=st.lists(st.tuples(st.sampled_from([None, 1, 2]), st.integers(0, 6), st.sampled_from(["08:00", "08:15 ", "8:30", "09:00:00", None])),
                    max_size=8),
)
def test_slot_utilisation_equal_hand_count(spark, tmp_path_factory, blocks, booked):
    start = D(2024, 1, 15)
    agenda = [{"age_medico": m, "age_local": loc, "age_dia": day, "age_inicio": f"{a:02d}:00", "age_fim": f"{b:02d}:00", "age_int": k}
              for m, loc, day, a, b, k in blocks]
    appts = [{"mar_codigo": i, "mar_medico": m, "mar_data": start + dt.timedelta(days=d), "mar_hora": h}
             for i, (m, d, h) in enumerate(booked, 1)]
    t = write_tables(spark, str(tmp_path_factory.mktemp("slots")), agenda=agenda, marcacao=appts)
    end = start + dt.timedelta(days=6)
    got = {(r.medico_id, r.local): tuple(r)[2:] for r in availability.slot_utilisation(t, end, start=start, end=end).collect()}
    want = _utilisation_by_hand(blocks, [(m, start + dt.timedelta(days=d), h) for m, d, h in booked], start, end)
    assert got == want
