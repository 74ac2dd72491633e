"""Reruns replace what they cover, and written tables keep everything a job does not change."""

import datetime as dt
import json

from builders import write_tables
from clinicflow import jobs

DAY = dt.date(2024, 1, 16)
AT = dt.datetime(2024, 1, 15, 8)


def receipt(i, code, stage, status=200, response=None):
    """A made-up provider receipt."""
    return {"receipt_id": i, "run_date": dt.date(2024, 1, 15), "mar_codigo": code, "stage": stage, "http_status": status,
            "received_at": AT + dt.timedelta(minutes=i), "response": json.dumps(response) if response else None}


def test_risk_ranks_missed_visits_higher(spark, tmp_path):
    """Reminded patients come here, others do not; visits from the cut-off on are not looked at."""
    days = [dt.date(2023, 12, 4) + dt.timedelta(days=i % 50) for i in range(200)]
    tables = {
        "marcacao": [{"mar_codigo": i, "mar_data": d, "mar_medico": i % 3} for i, d in enumerate(days)],
        "status_history": [{"id": i, "mar_codigo": i, "status_after": 44, "changed_at": dt.datetime(2023, 12, 1)} for i in range(0, 200, 2)],
        "appointment_visits": [{"mar_codigo": i, "mov_codigo": i} for i in range(200)],
        "mov": [{"mov_codigo": i, "mov_data": d, "mov_status": "faltou " if i % 2 else "ATENDIDO"} for i, d in enumerate(days)],
    }
    write_tables(spark, str(tmp_path / "a"), **tables)
    risk = {r.mar_codigo: r.risco for r in jobs.no_show_risk(spark, str(tmp_path / "a")).collect()}
    assert set(risk) == {i for i, d in enumerate(days) if d >= dt.date(2024, 1, 1)}
    assert min(v for k, v in risk.items() if k % 2) > max(v for k, v in risk.items() if not k % 2)
    past = [v for v in tables["mov"] if v["mov_data"] < dt.date(2024, 1, 1)]
    write_tables(spark, str(tmp_path / "b"), **{**tables, "mov": past})
    assert {r.mar_codigo: r.risco for r in jobs.no_show_risk(spark, str(tmp_path / "b")).collect()} == risk


def test_deliveries_are_read_from_the_providers_tables(spark, tmp_path):
    # Made-up phones and names; the run of Monday 15 January reminds the appointments of the 16th.
    appointments = [{"mar_codigo": i, "mar_data": DAY, "mar_ligou": 0, "mar_cadastro": 1, "mar_nome": f"Ana Teste {'ABCDEF'[i]}", "mar_hora": "08:00", "mar_medico": 1,
                     "mar_telefone": f"(00) 90000-000{i}"} for i in range(1, 6)] + [{"mar_codigo": 6, "mar_data": DAY, "mar_ligou": 0, "mar_cadastro": 1, "mar_nome": "x", "mar_telefone": "1"}]
    receipts = [
        *(receipt(i, 1, s, response={"id": 70}) for i, s in enumerate(["contact", "fields", "send"])),
        receipt(10, 2, "contact", response={"id": "81"}), receipt(11, 2, "fields", 500),
        receipt(20, 3, "contact", response={"id": ""}), receipt(30, 4, "contact", response={"_id": 83}), receipt(31, 4, "fields"), receipt(32, 4, "send", 500),
    ]
    root, run = str(tmp_path / "clinic"), dt.date(2024, 1, 15)
    write_tables(spark, root, marcacao=appointments, receipts=receipts, medico=[{"med_codigo": 1, "med_nome": "Rui"}],
                 contacts=[{"contact_id": 70, "phone": "5500900000001", "name": "Ana", "fields": '{"A": "1"}'}, {"contact_id": 9, "phone": None}])
    by_code = lambda rows, *columns: {r.source_id: tuple(r[c] for c in columns) for r in rows}
    resolved = by_code(jobs.resolve_contacts(spark, root, run, run).collect(), "contact_id", "resolution")
    assert resolved == {1: (70, "existing"), **{i: (None, "create") for i in range(2, 7)}}
    created = {r.phone[-1]: (r.contact_id, r.created) for r in jobs.reconcile_contact_ids(spark, root, run, run).collect()}
    assert created == {"2": (81, True), "3": (None, False), "4": (83, True), "5": (None, False), "1": (None, False)}
    book = {r.contact_id: r.fields for r in jobs.update_contact_fields(spark, root, run, run).collect()}
    assert set(book) == {9, 70, 81, 83} and book[70]["A"] == "1" and book[81]["CODIGO"] == "2"
    marked = {r.mar_codigo: (r.failure, r.status_after) for r in jobs.mark_sent(spark, root, run, run).collect()}
    assert marked == {1: (None, 44), 2: ("fields_failure", 0), 3: ("contact_failure", 0), 4: ("send_failure", 0), 5: ("contact_failure", 0), 6: ("contact_failure", 0)}
    report = {r.run_date: tuple(r)[1:] for r in jobs.delivery_report(spark, root, run, run + dt.timedelta(days=1)).collect()}
    assert report == {run: (6, 1, 1, 1, 1, 2, 0, 0), run + dt.timedelta(days=1): (0,) * 8}
    for _ in range(2):  # a rerun replaces the log
        log = by_code(jobs.write_audit_log(spark, root, run, run, str(tmp_path / "log")).collect(), "outcome")
        assert log == {1: ("sent",), 2: ("fields_failure",), 3: ("contact_failure",), 4: ("send_failure",), 5: ("queued",), 6: ("bad_phone",)}
