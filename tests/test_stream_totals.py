"""Streamed status totals against the batch replay, with requests that come again after a restart."""

import datetime as dt
from collections import Counter

from builders import request, write_tables
from clinicflow.plans import transitions
from clinicflow.streaming import totals

ROUTES = ["/api/confirmar", "/api/cancelar", "/api/reagendar", "/api/dashboard/reset-status"]


def test_totals_after_each_restart_equal_the_batch_replay(spark, tmp_path):
    root, source = str(tmp_path / "clinic"), str(tmp_path / "requests")
    appointments = [
        {"mar_codigo": i, "mar_data": None if i == 5 else dt.date(2024, 1, 16 + i % 3), "mar_ligou": [None, 41, 42, 44, 7][i % 5]} for i in range(0, 12)
    ]
    log = [request(i, ROUTES[i * 7 % 4], {"codigo": i * i % 14}) for i in range(1, 50)]
    parts = [log[:20], [*log[20:], log[3], log[19], log[30]], [log[45], request(50, "/webhook/mensagens", "{")]]
    seen = []
    for i, part in enumerate(parts):
        t = write_tables(spark, root, marcacao=appointments, requisicoes=part)
        t.raw("requisicoes").write.parquet(f"{source}/part={i}")
        totals.start(spark, root, f"{source}/*", str(tmp_path / "moves"), str(tmp_path / "state"), files_per_batch=None).awaitTermination()
        seen += part
        t = write_tables(spark, root, marcacao=appointments, requisicoes=seen)
        now = transitions.appointments_with_status(t, transitions.action_outcomes(t)).collect()
        expected = {}
        for r in now:
            day = expected.setdefault(r.mar_data, Counter(total=0))
            day["total"] += 1
            for group, codes in totals.GROUPS.items():
                day[group] += (r.mar_ligou or 0) in codes
        got = {r.data: {c: r[c] for c in ("total", *totals.GROUPS)} for r in totals.daily_totals(spark, root, str(tmp_path / "moves")).collect()}
        assert got == {k: dict(v) for k, v in expected.items()}


def test_state_is_kept_for_blocks_of_appointments(spark, tmp_path):
    root, source, state = (str(tmp_path / x) for x in ("clinic", "requests", "state"))
    codes = range(1_000_000, 1_005_000)
    appointments = [{"mar_codigo": i, "mar_data": dt.date(2024, 1, 16), "mar_ligou": 44} for i in codes]
    t = write_tables(spark, root, marcacao=appointments, requisicoes=[request(i, ROUTES[1], {"codigo": i}) for i in codes])
    t.raw("requisicoes").write.parquet(f"{source}/part=0")
    query = totals.start(spark, root, f"{source}/*", str(tmp_path / "moves"), state, files_per_batch=None)
    query.awaitTermination()
    entries = max(op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"])
    assert entries <= len(codes) // totals.WIDTH + 2
    assert [(r.total, r.cancelados) for r in totals.daily_totals(spark, root, str(tmp_path / "moves")).collect()] == [(5000, 5000)]
