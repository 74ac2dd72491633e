"""Stored days and their totals: only changed days are written and counted again."""

import datetime as dt

import pytest

from clinicflow import load_tables
from clinicflow.plans import funnel, stored_days
from clinicflow.sources.tables import SCHEMAS, typed

DAYS = [dt.date(2024, 1, d) for d in (12, 15, 16, 17, 19)] + [None]
ROWS = [
    {"mar_codigo": i // 2 if i % 7 == 0 else i, "mar_data": DAYS[i % 6], "mar_ligou": [None, 40, 41, 42, 43, 44, 41][i % 7], "mar_esp": i % 3 or None,
     "mar_medico": i % 4, "mar_local": 1, "mar_nome": "João"}
    for i in range(90)
]


def refreshed(spark, tmp_path, rows, **kw):
    schema = SCHEMAS["marcacao"]
    rows = [[r[c].encode("cp1252") if c == "mar_nome" and c in r else r.get(c) for c in schema.names] for r in rows]
    t = load_tables(spark, str(tmp_path)).with_table("marcacao", typed(spark.createDataFrame(rows, schema), "marcacao"))
    return t, stored_days.refresh_days(t.marcacao, str(tmp_path / "kept"), **kw)


def check(spark, tmp_path, t):
    kept, as_of = str(tmp_path / "kept"), dt.date(2024, 1, 19)
    totals = stored_days.stored_totals(spark, kept)
    for wanted in ({}, {"specialty": 1, "doctor": 2}, {"site": 9}, {"start": dt.date(2024, 1, 16)}):
        assert stored_days.funnel_metrics(totals, as_of, **wanted).collect() == funnel.funnel_metrics(t, as_of, **wanted).collect()
    assert stored_days.daily_stats(totals, dt.date(2024, 1, 12), as_of).collect() == funnel.daily_stats(t, as_of).collect()
    assert sorted(map(str, stored_days.stored_appointments(spark, kept).collect())) == sorted(map(str, t.marcacao.collect()))


def test_only_changed_days_are_written_again(spark, tmp_path):
    t, days = refreshed(spark, tmp_path, ROWS)
    assert set(days) == set(DAYS)
    check(spark, tmp_path, t)
    assert refreshed(spark, tmp_path, ROWS[::-1])[1] == []

    moved = [r | {"mar_esp": None, "mar_medico": 1} if i == 1 else r for i, r in enumerate(ROWS)]
    t, days = refreshed(spark, tmp_path, moved)  # a changed row
    assert days == [DAYS[1]]
    check(spark, tmp_path, t)
    fewer = [r for r in moved if r["mar_data"] not in (DAYS[2], None)] + [ROWS[3]]
    t, days = refreshed(spark, tmp_path, fewer)  # two days vanish, a third has a row twice
    assert set(days) == {DAYS[2], None, DAYS[3]}
    check(spark, tmp_path, t)
    assert refreshed(spark, tmp_path, fewer)[1] == []
    assert refreshed(spark, tmp_path, ROWS, days=[DAYS[2], DAYS[4]])[1] == [DAYS[2]]


def test_nulls_that_change_places_change_a_day(spark, tmp_path):
    assert refreshed(spark, tmp_path, [{"mar_codigo": 1, "mar_data": DAYS[0], "mar_esp": 5}])[1] == [DAYS[0]]
    assert refreshed(spark, tmp_path, [{"mar_codigo": 1, "mar_data": DAYS[0], "mar_medico": 5}])[1] == [DAYS[0]]


def test_an_empty_table_stores_nothing(spark, tmp_path):
    assert refreshed(spark, tmp_path, [])[1] == []


@pytest.mark.parametrize("days", [DAYS[:2], [DAYS[0], None]])
def test_named_days_pick_partitions(spark, tmp_path, days):
    refreshed(spark, tmp_path, ROWS)
    found = stored_days.stored_appointments(spark, str(tmp_path / "kept")).where(stored_days.on_days(days))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [") == 2 and plan.count("PartitionFilters: []") == 1  # none for the list of published days
    assert {r.mar_data for r in found.select("mar_data").distinct().collect()} == set(days)
