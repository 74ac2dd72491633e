"""Nested reports carry exactly the rows of the flat reports they combine."""

from clinicflow import jobs
from oracle import data_root


def test_metrics_report_matches_parts(spark):
    root = data_root("sf0.001")
    r = jobs.dashboard_metrics_report(spark, root).collect()
    assert len(r) == 1
    r = r[0]
    assert tuple(r.metricas_gerais) == tuple(jobs.funnel_metrics(spark, root).first())
    assert [tuple(x) for x in r.estatisticas_diarias] == [tuple(x) for x in jobs.daily_stats(spark, root).collect()]
    assert (r.periodo.inicio, r.periodo.fim) == ("2024-01-12", "2024-01-19")


def test_page_report_matches_parts(spark):
    root = data_root("sf0.01")
    r = jobs.confirmations_page_report(spark, root, page=2, limit=7).first()
    assert [tuple(x) for x in r.data] == [tuple(x) for x in jobs.list_confirmations(spark, root, page=2, limit=7).collect()]
    assert tuple(r.meta) == tuple(jobs.page_summary(spark, root, page=2, size=7).first())
