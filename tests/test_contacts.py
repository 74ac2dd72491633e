"""Worked examples of contact resolution, id reconciliation, field merging, delivery status and the audit log."""

import datetime as dt
import json

from builders import write_tables
from clinicflow.plans import contacts

D = dt.date
MSG = "message_id string, campaign string, run_date date, source_id long, platform_id string, contact_name string, fields map<string,string>"
RECEIPT = "message_id string, phone string, seq long, received_at timestamp, stage string, ok boolean, response string"


def _contacts(spark, rows):
    return spark.createDataFrame(rows, contacts.CONTACT_SCHEMA)


def test_resolve_contacts_existing_new_and_empty_phone(spark):
    # Made-up phones and names.
    msgs = spark.createDataFrame([
        ("m1", "lembrete", D(2024, 1, 15), 1, "5500900000001", "Ana", {}),
        ("m2", "lembrete", D(2024, 1, 16), 2, "5500900000002", "Bia", {}),
        ("m3", "lembrete", D(2024, 1, 15), 3, "5500900000002", "Beatriz", {}),
        ("m4", "lembrete", D(2024, 1, 15), 4, "", "Caio", {}),
        ("m5", "pesquisa", D(2024, 1, 15), 5, "5500955000003", "", {}),
    ], MSG)
    existing = _contacts(spark, [("c2", "5500900000001", "Ana", None, 55, None, "1", {}),
                                 ("c1", "5500900000001", "Ana L", None, 55, None, "1", {}),
                                 ("c9", "", "Nobody", None, 55, None, "1", {})])
    resolved, created = contacts.resolve_contacts(msgs, existing)
    got = {r.message_id: (r.contact_id, r.resolution) for r in resolved.collect()}
    assert got == {"m1": ("c1", "existing"), "m2": (None, "create"), "m3": (None, "create"),
                   "m4": (None, "no_phone"), "m5": (None, "create")}
    new = {r.phone: (r.name, r.number, r.ddi, r.default_language, r.opt_in, r.fields) for r in created.collect()}
    # The earliest message (run date, then campaign, then source row) names the contact; an empty name gets the default.
    assert new == {"5500900000002": ("Beatriz", "00900000002", 55, "pt-BR", "1", {}),
                   "5500955000003": ("Paciente", "00955000003", 55, "pt-BR", "1", {})}


def test_reconcile_contact_ids_from_responses(spark):
    created = _contacts(spark, [(None, "p1", "Ana", "1", 55, "pt-BR", "1", {}), (None, "p2", "Bia", "2", 55, "pt-BR", "1", {}),
                                (None, "p3", "Caio", "3", 55, "pt-BR", "1", {})])
    t0 = dt.datetime(2024, 1, 15, 8, 0)
    receipts = spark.createDataFrame([
        ("m1", "p1", 2, t0, "contact", True, json.dumps({"data": {"_id": ""}, "id": "x9"})),
        ("m1", "p1", 1, t0, "contact", True, json.dumps({"_id": "x1"})),
        ("m2", "p2", 3, t0, "contact", False, json.dumps({"_id": "x2"})),
        ("m3", "p3", 4, t0, "contact", True, "not json"),
    ], RECEIPT)
    got = {r.phone: (r.contact_id, r.created) for r in contacts.reconcile_contact_ids(created, receipts).collect()}
    assert got == {"p1": ("x1", True), "p2": (None, False), "p3": (None, False)}


def test_update_contact_fields_last_write_wins(spark):
    book = _contacts(spark, [("c1", "p1", "Ana", None, 55, None, "1", {"a": "1", "b": "2"}),
                             ("c2", "p2", "Bia", None, 55, None, "1", None)])
    msgs = spark.createDataFrame([
        ("m1", "lembrete", D(2024, 1, 15), 1, "p1", "Ana", {"b": "3", "c": "4"}),
        ("m2", "lembrete", D(2024, 1, 16), 1, "p1", "Ana", {"c": "5"}),
        ("m3", "lembrete", D(2024, 1, 16), 2, "", "Caio", {"a": "0"}),
    ], MSG)
    got = {r.contact_id: r.fields for r in contacts.update_contact_fields(book, msgs).collect()}
    assert got == {"c1": {"a": "1", "b": "3", "c": "5"}, "c2": None}


def test_delivery_mark_sent_and_audit_log(spark, tmp_path):
    t = write_tables(spark, str(tmp_path), marcacao=[{"mar_codigo": 1, "mar_ligou": 0}, {"mar_codigo": 2, "mar_ligou": 41},
                                                     {"mar_codigo": 3, "mar_ligou": 42}])
    run = D(2024, 1, 15)
    outbox = spark.createDataFrame([
        ("m1", "lembrete", run, 1, "p1", "Ana", {}), ("m2", "lembrete", run, 2, "p2", "Bia", {}),
        ("m3", "lembrete", run, 3, "p3", "Caio", {}), ("s1", "pesquisa", run, 9, "p9", "Duda", {}),
    ], MSG)
    t0 = dt.datetime(2024, 1, 15, 8, 0)
    receipts = spark.createDataFrame(
        [("m1", "p1", i, t0, s, True, "{}") for i, s in enumerate(contacts.STAGES)]
        + [("m2", "p2", 10, t0, "contact", True, "{}"), ("m2", "p2", 11, t0, "fields", False, "{}"),
           ("m2", "p2", 12, t0, "fields", False, "{}"), ("s1", "p9", 20, t0, "contact", True, "{}")]
        + [("s1", "p9", 21, t0, s, True, "{}") for s in ("fields", "send")],
        RECEIPT,
    )
    marked = {r.mar_codigo: (r.delivered, r.failure, r.status_before, r.status_after)
              for r in contacts.mark_sent(t, outbox, receipts).collect()}
    assert marked == {1: (True, None, 0, 44), 2: (False, "fields_failure", 41, 41), 3: (False, "contact_failure", 42, 42)}
    delivery = contacts.delivery_status(outbox, receipts)
    outcomes = spark.createDataFrame([
        ("lembrete", run, 1, "m1", "queued"), ("lembrete", run, 2, "m2", "queued"), ("lembrete", run, 3, "m3", "bad_name"),
        ("pesquisa", run, 8, "s0", "bad_phone"), ("pesquisa", run, 9, "s1", "queued"),
    ], "campaign string, run_date date, source_id long, message_id string, outcome string")
    log = {r.source_id: (r.outcome, r.detail) for r in contacts.audit_log(outcomes, delivery, t0).collect()}
    assert log == {1: ("sent", "sent"), 2: ("fields_failure", "fields_failure"), 3: ("bad_name", "contact_failure"),
                   8: ("bad_phone", None), 9: ("sent", "sent")}
