"""Reminder responses against a plain sequential model of the reminder calendar and the reply rules."""

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

import folds
from clinicflow import load_tables
from clinicflow.plans import responses
from oracle import data_root


def _targets(run: dt.date) -> list[dt.date]:
    wd = run.weekday()  # Monday is 0
    if wd <= 3:
        return [run + dt.timedelta(days=1)]
    if wd == 4:
        return [run + dt.timedelta(days=1), run + dt.timedelta(days=3)]
    return []


def _percent(n: int, d: int) -> float:
    return ((2000 * n + d) // (2 * d)) / 10 if d else 0.0


def _model(root: str) -> dict:
    m = pq.read_table(f"{root}/marcacao.parquet").to_pylist()
    req = pq.read_table(f"{root}/requisicoes.parquet").to_pylist()
    apps = []
    for r in m:
        tel = r["mar_telefone"].decode("latin-1") if r["mar_telefone"] is not None else ""
        apps.append(dict(code=r["mar_codigo"], date=r["mar_data"], digits=re.sub("[^0-9]", "", tel),
                         token=r["mar_notif_token"], cancelado=r["mar_cancelado"]))
    ts = [x["received_at"].replace(tzinfo=None) if x["received_at"] else None for x in req]
    _, state = folds.fold_replies([(x["seq"], t, x["rota"], x["corpo"]) for x, t in zip(req, ts)], apps)
    runs = {d - dt.timedelta(days=k) for r in m if (d := r["mar_data"]) for k in (1, 3)}
    per_run = defaultdict(lambda: [0, 0, 0, 0, 0, 0])
    for r in m:
        if r["mar_cadastro"] is None or r["mar_ligou"] is None or r["mar_ligou"] == 2:
            continue
        for run in runs:
            if r["mar_data"] not in _targets(run):
                continue
            events = [e for e in state[r["mar_codigo"]].get("applied", []) if run <= e[2].date() <= r["mar_data"]]
            c = per_run[run]
            c[0] += 1
            if events:
                _, label, _, path = max(events)
                c[1] += 1
                c[2] += label == "confirmado"
                c[3] += label == "cancelado"
                c[4] += path == "token"
                c[5] += path == "phone"
    return {run: (*c, _percent(c[1], c[0]), _percent(c[2], c[0])) for run, c in per_run.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd", "sf0.01"])
def test_reminder_responses_equal_sequential_model(spark, scale):
    root = data_root(scale)
    want = _model(root)
    got = {r.run_date: tuple(r)[1:] for r in responses.reminder_responses(load_tables(spark, root)).collect()}
    assert got == want
    assert sum(v[1] for v in got.values()) > 0 or scale == "sf0.001"


def _reply_days(root: str) -> dict:
    m = pq.read_table(f"{root}/marcacao.parquet").to_pylist()
    req = pq.read_table(f"{root}/requisicoes.parquet").to_pylist()
    apps = []
    for r in m:
        tel = r["mar_telefone"].decode("latin-1") if r["mar_telefone"] is not None else ""
        apps.append(dict(code=r["mar_codigo"], date=r["mar_data"], digits=re.sub("[^0-9]", "", tel),
                         token=r["mar_notif_token"], cancelado=r["mar_cancelado"]))
    rows = [(x["seq"], x["received_at"].replace(tzinfo=None) if x["received_at"] else None, x["rota"], x["corpo"]) for x in req]
    out, _ = folds.fold_replies(rows, apps)
    day_of = {seq: ts.date() if ts else None for seq, ts, _, _ in rows}
    summary = defaultdict(lambda: [0, 0, 0])
    for seq, (label, path, matched, applied) in out.items():
        c = summary[(day_of[seq], label, path)]
        c[0] += 1
        c[1] += applied > 0
        c[2] += matched == 0
    return {k: tuple(v) for k, v in summary.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reply_daily_summary_equals_sequential_model(spark, scale):
    root = data_root(scale)
    got = {(r.dia, r.label, r.path): (r.respostas, r.aplicadas, r.sem_agendamento)
           for r in responses.reply_daily_summary(load_tables(spark, root)).collect()}
    assert got == _reply_days(root)


def test_reminder_responses_for_chosen_runs_equal_those_rows_of_every_run(spark):
    from clinicflow import jobs

    root = data_root("sf0.01")
    first, last = dt.date(2024, 1, 8), dt.date(2024, 1, 19)
    week = {tuple(r) for r in jobs.reminder_responses(spark, root, first=first, last=last).collect()}
    every = {tuple(r) for r in jobs.reminder_responses(spark, root).collect() if first <= r.run_date <= last}
    assert week == every and len(week) == 10
