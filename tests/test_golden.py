"""Worked examples of each rule, on tables the tests build."""

import datetime as dt

from pyspark.sql import functions as F

from builders import request, write_tables
from clinicflow.functions.names import clean_patient_name, name_reject_reason
from clinicflow.functions.phones import messaging_phone, phone_is_valid
from clinicflow.functions.text import decode_cp1252
from clinicflow.plans import availability, campaigns, cleansing, funnel, transitions

D = dt.date
AS_OF = D(2024, 1, 19)


def test_cp1252_bytes(spark):
    df = spark.createDataFrame([(bytes([0xE7, 0x80, 0x93]),), (bytes([0x81, 0x41]),)], "b binary")
    got = [r[0] for r in df.select(decode_cp1252(F.col("b"))).collect()]
    assert got == ["ç€“", "\x81A"]


def test_phones(spark):
    # Made-up phone numbers in the formats people type.
    df = spark.createDataFrame([("(00) 90000-0001",), ("+55 00 90000-0001",), ("n/a",), (None,), ("",)], "p string")
    p = messaging_phone(F.col("p"))
    got = [tuple(r) for r in df.select(p, phone_is_valid(p)).collect()]
    assert got == [("5500900000001", True), ("555500900000001", True), ("55", False), ("", False), ("", False)]


def test_patient_names(spark):
    df = spark.createDataFrame([(" Ana ",), ("Zé",), ("123",), ("Reagendar",), (None,), ("\tMaria Souza\n",)], "n string")
    got = [tuple(r) for r in df.select(clean_patient_name(F.col("n")), name_reject_reason(F.col("n"))).collect()]
    assert got == [("Ana", None), ("Paciente", "invalid"), ("Paciente", "invalid"), ("Paciente", "invalid"),
                   ("Paciente", "empty"), ("Maria Souza", None)]


def test_site_addresses(spark, tmp_path):
    t = write_tables(spark, str(tmp_path), unidade=[
        {"loc_codigo": 1, "loc_endereco": "Rua A Localização: https://example.org/a"},
        {"loc_codigo": 2, "loc_endereco": "Rua B http://example.org/b"},
        {"loc_codigo": 3, "loc_endereco": None},
    ])
    got = {r.loc_codigo: (r.address, r.link) for r in cleansing.split_site_addresses(t).collect()}
    assert got == {1: ("Rua A", "https://example.org/a"), 2: ("Rua B http://example.org/b", "http://example.org/b"), 3: (None, None)}


TEN = [None, 0, 1, 2, 40, 41, 42, 43, 44, 44]


def _ten(tmp_path, spark, **extra):
    rows = [{"mar_codigo": i + 1, "mar_data": AS_OF, "mar_ligou": s, "mar_hora": "08:00"} for i, s in enumerate(TEN)]
    return write_tables(spark, str(tmp_path), marcacao=rows, **extra)


def test_funnel_ten_codes(spark, tmp_path):
    t = _ten(tmp_path, spark)
    r = funnel.funnel_metrics(t, AS_OF).first()
    assert (r.total_agendamentos, r.mensagens_enviadas, r.confirmados, r.cancelados, r.remarcados, r.pendentes) == (10, 2, 0, 1, 1, 4)
    assert (r.taxa_envio, r.taxa_confirmacao) == (20.0, 0.0)
    evidence = spark.createDataFrame([(6, AS_OF, 44)], "mar_codigo long, mar_data date, mar_ligou int")
    r = funnel.funnel_metrics(t, AS_OF, evidence=evidence).first()
    assert (r.confirmados, r.taxa_confirmacao) == (1, 50.0)
    assert funnel.effective_total(t, AS_OF).first()[0] == 8
    dist = funnel.status_distribution(t, AS_OF).collect()
    labels = [x.status for x in dist]
    assert len(dist) == 9 and labels.count("Agendado") == 2 and labels.count("Pendente") == 2
    assert sum(x.quantidade for x in dist) == 10


def test_funnel_no_rows(spark, tmp_path):
    t = write_tables(spark, str(tmp_path))
    r = funnel.funnel_metrics(t, AS_OF).first()
    assert tuple(r) == (0, 0, 0, 0, 0, 0, 0.0, 0.0)


def _slots(spark, tmp_path, start, end, step, booked):
    t = write_tables(
        spark, str(tmp_path),
        agenda=[{"age_medico": 1, "age_local": 1, "age_dia": "SEXTA-FEIRA", "age_inicio": start, "age_fim": end, "age_int": step}],
        marcacao=[{"mar_codigo": i + 1, "mar_medico": 1, "mar_data": AS_OF, "mar_hora": h, "mar_ligou": 42} for i, h in enumerate(booked)],
    )
    pairs = spark.createDataFrame([(1, AS_OF)], "medico_id long, data date")
    return [r.hora for r in availability.free_slots(t, pairs).orderBy("hora").collect()]


def test_free_slot_rules(spark, tmp_path):
    assert _slots(spark, tmp_path / "a", "08:00", "09:10", 20, ["08:20"]) == ["08:00", "08:40"]
    assert _slots(spark, tmp_path / "b", "08:00", "08:30", 0, ["08:05"]) == ["08:00", "08:15"]
    assert _slots(spark, tmp_path / "c", "08:00", "08:10", 15, []) == []
    assert _slots(spark, tmp_path / "d", "08:00", "09:00", -15, []) == []


def test_free_and_occupied_are_disjoint(spark, tmp_path):
    t = write_tables(
        spark, str(tmp_path),
        agenda=[{"age_medico": 1, "age_local": 1, "age_dia": "sexta-feira ", "age_inicio": "08:00", "age_fim": "12:00", "age_int": 15}],
        marcacao=[{"mar_codigo": i, "mar_medico": 1, "mar_data": AS_OF, "mar_hora": h} for i, h in enumerate(["08:15", "09:30 ", "10:00:00", None])],
    )
    pairs = spark.createDataFrame([(1, AS_OF)], "medico_id long, data date")
    free = {r.hora for r in availability.free_slots(t, pairs).collect()}
    taken = {r.hora for r in availability.occupied_slots(t).collect()}
    assert not free & taken and "08:00" in free and len(free) == 16 - 3


def test_reminder_and_survey_days(spark):
    runs = spark.createDataFrame([(D(2024, 1, 18),), (D(2024, 1, 19),), (D(2024, 1, 20),)], "run_date date")
    got = sorted((r.run_date, r.target_date) for r in campaigns.targets(runs, campaigns.reminder_target_dates).collect())
    assert got == [(D(2024, 1, 18), D(2024, 1, 19)), (D(2024, 1, 19), D(2024, 1, 20)), (D(2024, 1, 19), D(2024, 1, 22))]
    runs = spark.createDataFrame([(D(2024, 1, 20),), (D(2024, 1, 21),), (D(2024, 1, 22),)], "run_date date")
    got = sorted((r.run_date, r.target_date) for r in campaigns.targets(runs, campaigns.survey_covered_dates).collect())
    assert got == [(D(2024, 1, 20), D(2024, 1, 19)), (D(2024, 1, 22), D(2024, 1, 19)), (D(2024, 1, 22), D(2024, 1, 20))]


def test_reminder_fields_hide_imaging_doctor(spark, tmp_path):
    t = write_tables(
        spark, str(tmp_path),
        marcacao=[
            {"mar_codigo": 1, "mar_data": D(2024, 1, 19), "mar_ligou": 0, "mar_cadastro": 1, "mar_medico": 1, "mar_esp": 36, "mar_hora": "08:00"},
            {"mar_codigo": 2, "mar_data": D(2024, 1, 19), "mar_ligou": 0, "mar_cadastro": 1, "mar_medico": 1, "mar_esp": None, "mar_hora": None},
        ],
        medico=[{"med_codigo": 1, "med_nome": "Dr. Caio"}],
    )
    runs = spark.createDataFrame([(D(2024, 1, 18),)], "run_date date")
    msgs = {r.mar_codigo: r for r in campaigns.reminder_messages(campaigns.reminder_audience(t, runs)).collect()}
    assert "MEDICO" not in msgs[1].fields and msgs[2].fields["MEDICO"] == "Dr. Caio"
    assert "HORA" not in msgs[2].fields and msgs[2].placeholders[2] == ""
    assert msgs[1].fields["PROCEDIMENTO"] == "Procedimento" and msgs[1].fields["LOCAL"] == "Unidade"


def test_template_routing(spark, tmp_path):
    t = write_tables(spark, str(tmp_path), marcacao=[
        {"mar_codigo": 1, "mar_data": AS_OF, "mar_esp": 36, "mar_chegada": 1},
        {"mar_codigo": 2, "mar_data": AS_OF, "mar_esp": 2, "mar_chegada": 1},
        {"mar_codigo": 3, "mar_data": AS_OF, "mar_esp": 2, "mar_chegada": 0},
    ])
    got = {r.mar_codigo: (r.template, sorted(r.fields)) for r in campaigns.route_templates(t, AS_OF).collect()}
    assert got[1] == ("RESSO", ["DATA", "ENDERECO", "HORA", "LOCAL", "PROCEDIMENTO"])
    assert got[2] == ("ORDEM", ["DATA", "ENDERECO", "HORA", "LOCAL", "MEDICO"])
    assert got[3][0] == "AGENDA" and {"MEDICO", "PROCEDIMENTO"} <= set(got[3][1])


def test_action_sequence(spark, tmp_path):
    acts = ["confirmar", "confirmar", "cancelar", "confirmar", "reset", "confirmar"]
    route = {"confirmar": "/api/confirmar", "cancelar": "/api/cancelar", "reset": "/api/dashboard/reset-status"}
    reqs = [request(i + 1, route[a], {"codigo": 7}) for i, a in enumerate(acts)]
    reqs += [request(20, "/api/confirmar", {"codigo": ""}), request(21, "/api/cancelar", {"codigo": "99"}),
             request(22, "/api/confirmar", "{truncated"), request(6, route["confirmar"], {"codigo": 7})]
    t = write_tables(spark, str(tmp_path), marcacao=[{"mar_codigo": 7, "mar_ligou": 44}], requisicoes=reqs)
    got = {r.seq: (r.outcome, r.status_after) for r in transitions.apply_patient_actions(t).collect()}
    assert [got[i] for i in range(1, 7)] == [("applied", 41), ("already", 41), ("applied", 42), ("rejected", 42),
                                             ("applied", 40), ("applied", 41)]
    assert got[20][0] == "missing_code" and got[21][0] == "unknown_code" and got[22][0] == "missing_code"
    assert len(got) == 9


APPT = {"mar_codigo": 1, "mar_data": D(2024, 1, 20), "mar_telefone": "(00) 90000-1234", "mar_notif_token": "tk"}


def test_booking_cancellation(spark, tmp_path):
    reqs = [request(1, "/api/cancelar-agendamento", {"id": 5, "motivo": "Paciente desistiu"}),
            request(2, "/api/cancelar-agendamento", {"id": 5, "motivo": ""}),
            request(3, "/api/cancelar-agendamento", {"motivo": "x"}),
            request(4, "/api/cancelar-agendamento", {"id": 6}),
            request(5, "/api/cancelar-agendamento", {"id": 9})]
    t = write_tables(spark, str(tmp_path), requisicoes=reqs,
                     agendamento=[{"id": 5, "horario_id": 50, "status": "ATIVO"}, {"id": 6, "horario_id": 60, "status": "ATIVO"},
                                  {"id": 7, "horario_id": 70, "status": "ATIVO"}],
                     horarios=[{"id": 50, "livre": 0}, {"id": 70, "livre": 0}])
    out = transitions.booking_outcomes(t)
    got = {r.seq: (r.outcome, r.slot_freed) for r in out.collect()}
    assert got == {1: ("cancelled", True), 2: ("cancelled", True), 3: ("missing_id", None), 4: ("cancelled", False), 5: ("unknown_id", None)}
    bookings, slots = transitions.bookings_after(t, out)
    b = {r.id: (r.status, r.motivo) for r in bookings.collect()}
    assert b == {5: ("CANCELADO", None), 6: ("CANCELADO", None), 7: ("ATIVO", None)}
    assert {r.id: r.livre for r in slots.collect()} == {50: 1, 70: 0}
