"""The set-based replays equal plain sequential folds."""

import datetime as dt
import re

import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import folds
from builders import request, write_tables
from clinicflow.plans import transitions
from clinicflow.sources.tables import load_tables
from oracle import data_root

ROUTES = {"confirmar": "/api/confirmar", "cancelar": "/api/cancelar", "reagendar": "/api/reagendar",
          "reset": "/api/dashboard/reset-status"}
ALL_ROUTES = dict(folds.ACTION_ROUTES, **{folds.RESET_ROUTE: "reset"})


def _action_fold(root):
    req = pq.read_table(f"{root}/requisicoes.parquet").to_pandas()
    m = pq.read_table(f"{root}/marcacao.parquet", columns=["mar_codigo", "mar_ligou"]).to_pandas()
    statuses = {}
    for c, s in zip(m.mar_codigo, m.mar_ligou):
        statuses.setdefault(int(c), None if s != s else int(s))
    want, _ = folds.fold_actions(zip(req.seq, req.rota, req.corpo), statuses, ALL_ROUTES)
    return want


def test_actions_equal_fold_on_tables(spark):
    root = data_root("sf0.001")
    want = _action_fold(root)
    for width in (1 << 20, 5):
        got = {r.seq: (r.codigo, r.action, r.outcome, r.status_before, r.status_after)
               for r in transitions.apply_patient_actions(load_tables(spark, root), chunk_width=width).collect()}
        assert got == want


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    start=st.lists(st.sampled_from([None, 0, 1, 40, 41, 42, 43, 44]), min_size=3, max_size=3),
    events=st.lists(st.tuples(st.integers(1, 4), st.sampled_from(sorted(ROUTES))), min_size=1, max_size=14),
    width=st.sampled_from([1, 2, 3, 1 << 20]),
)
def test_actions_equal_fold_random(spark, tmp_path_factory, start, events, width):
    reqs = [request(i + 1, ROUTES[a], {"codigo": code}) for i, (code, a) in enumerate(events)]
    root = str(tmp_path_factory.mktemp("acts"))
    t = write_tables(spark, root, marcacao=[{"mar_codigo": i + 1, "mar_ligou": s} for i, s in enumerate(start)], requisicoes=reqs)
    want, _ = folds.fold_actions([(r["seq"], r["rota"], r["corpo"]) for r in reqs], {i + 1: s for i, s in enumerate(start)}, ALL_ROUTES)
    got = {r.seq: (r.codigo, r.action, r.outcome, r.status_before, r.status_after)
           for r in transitions.apply_patient_actions(t, chunk_width=width).collect()}
    assert got == want


def test_actions_without_code_or_number(spark, tmp_path):
    """Code 0 is no appointment even if a row has it, and a request without a number has no place in the order."""
    reqs = [request(1, ROUTES["confirmar"], {"codigo": 0}), request(2, ROUTES["confirmar"], {}), request(3, ROUTES["cancelar"], {"codigo": 1}),
            request(3, ROUTES["cancelar"], {"codigo": 1}), request(4, ROUTES["cancelar"], {"codigo": 9}),
            {**request(5, ROUTES["cancelar"], {"codigo": 2}), "seq": None}]
    t = write_tables(spark, str(tmp_path), marcacao=[{"mar_codigo": c, "mar_ligou": None} for c in range(3)], requisicoes=reqs)
    got = [tuple(r) for r in transitions.apply_patient_actions(t).orderBy("seq").collect()]
    assert got == [
        (1, 0, "confirmar", "missing_code", None, None), (2, None, "confirmar", "missing_code", None, None),
        (3, 1, "cancelar", "applied", None, 42), (4, 9, "cancelar", "unknown_code", None, None),
    ]


# Made-up appointment phones; senders type all of them or only their last nine digits.
PHONES = ["(00) 90000-0001", "(00) 90000-0002"]
SENDERS = ["00900000001", "900000001", "00900000002", "0001"]
TEXTS = ["SIM", " cancelar ", "2", "oi"]
