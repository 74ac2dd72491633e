"""Nested, JSON-shaped reports of the dashboard, for export with ``sinks.export_json``.

Each report is one row whose arrays are bounded by the request (the days of
the metrics range, the rows of one page), so collecting them into a single
row never gathers an unbounded group. Single-row parts are combined by a
union and a first-non-null aggregate rather than a join without keys.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.paging import dashboard_page, page_counters
from clinicflow.plans import appointments, funnel
from clinicflow.plans.funnel import METRICS_LOOKBACK_DAYS, date_range
from clinicflow.sources.tables import Tables


def one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into a single row."""
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in u.columns])


def dashboard_metrics_report(t: Tables, as_of: dt.date, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row: ``periodo`` {inicio, fim}, ``metricas_gerais`` (the funnel) and
    ``estatisticas_diarias`` (the per-day rows, newest first)."""
    start, end = date_range(as_of, start, end, METRICS_LOOKBACK_DAYS)
    metrics = funnel.funnel_metrics(t, as_of, start, end)
    daily = funnel.daily_stats(t, as_of, end)
    general = metrics.select(F.struct(*metrics.columns).alias("metricas_gerais"))
    days = daily.agg(F.sort_array(F.collect_list(F.struct(*daily.columns)), asc=False).alias("estatisticas_diarias"))
    return one_row(general, days).select(
        F.struct(F.lit(start.isoformat()).alias("inicio"), F.lit(end.isoformat()).alias("fim")).alias("periodo"),
        "metricas_gerais",
        "estatisticas_diarias",
    )


def confirmations_page_report(t: Tables, as_of: dt.date, start=None, end=None, status=None, page=None, limit=None) -> DataFrame:
    """One row: ``data`` (the page's rows, in list order) and ``meta`` (the page counters)."""
    p = dashboard_page(page, limit)
    rows = appointments.list_confirmations(t, as_of, start, end, status, p.page, p.size)
    order = Window.orderBy(F.col("data").desc_nulls_last(), F.col("hora").desc_nulls_last(), F.col("codigo").desc())
    numbered = rows.withColumn("_pos", F.row_number().over(order))
    data = numbered.agg(F.sort_array(F.collect_list(F.struct("_pos", *rows.columns))).alias("_rows")).select(
        F.transform("_rows", lambda r: r.dropFields("_pos")).alias("data")
    )
    meta = page_counters(appointments.confirmation_rows(t, as_of, start, end, status).select("mar_codigo"), p)
    return one_row(data, meta.select(F.struct(*meta.columns).alias("meta")))
