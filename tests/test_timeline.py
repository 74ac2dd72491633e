"""The lasting status history: made-up request logs applied in parts, whole and again."""

import datetime as dt

from builders import request, write_tables
from clinicflow import jobs, load_tables
from clinicflow.plans.snapshot import open_snapshot

ROUTES = ["/api/confirmar", "/api/cancelar", "/api/reagendar", "/api/dashboard/reset-status"]
LOG = [request(i, ROUTES[i * 7 % 4], {"codigo": i * i % 9}) for i in range(1, 60)]
LOG += [LOG[3], LOG[40], request(60, "/api/confirmar", "{broken")]
APPOINTMENTS = [{"mar_codigo": i, "mar_data": dt.date(2024, 1, 16), "mar_ligou": [None, 40, 41, 42][i % 4], "mar_motivo": "x"} for i in range(1, 8)]
STORED = [{"id": i, "mar_codigo": [1, 2, 77, None][i % 4], "status_before": 0, "status_after": i % 3, "changed_at": dt.datetime(2024, 2, 1)} for i in range(20)]


def timeline_of(spark, root, out):
    return {tuple(r) for r in jobs.status_timeline(spark, str(root), str(out)).collect()}


def test_a_log_in_parts_leaves_the_history_of_the_whole(spark, tmp_path):
    parts = {"whole": LOG, "first": [r for r in LOG if r["seq"] < 25], "second": [r for r in LOG if r["seq"] >= 25]}
    for name, rows in parts.items():
        write_tables(spark, str(tmp_path / name), marcacao=APPOINTMENTS, status_history=STORED, requisicoes=rows)
    whole = timeline_of(spark, tmp_path / "whole", tmp_path / "a")
    first = timeline_of(spark, tmp_path / "first", tmp_path / "b")
    assert first < whole and timeline_of(spark, tmp_path / "second", tmp_path / "b") == whole
    assert timeline_of(spark, tmp_path / "first", tmp_path / "b") == whole  # a part that comes again adds nothing
    answers = jobs.apply_patient_actions(spark, str(tmp_path / "whole"), str(tmp_path / "a")).collect()
    again = [jobs.apply_patient_actions(spark, str(tmp_path / p), str(tmp_path / "b")).collect() for p in ("first", "second")]
    assert sorted(answers) == sorted(again[0] + again[1]) and len(answers) == 60

    last = {r["mar_codigo"]: r["mar_ligou"] for r in APPOINTMENTS} | {r.codigo: r.status_after for r in sorted(answers) if r.status_after is not None}
    kept = load_tables(spark, str(tmp_path / "b"))
    now = open_snapshot(kept, str(tmp_path / "b/tables")).marcacao.collect()
    assert {r.mar_codigo: r.mar_ligou for r in now} == last and {r.mar_motivo for r in now} == {"x"}
