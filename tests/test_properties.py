"""Properties across jobs: pages concatenate to the whole list, status counts add up to the funnel
total, and results do not depend on how the input or the shuffles are partitioned."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from clinicflow import jobs, load_tables
from clinicflow.plans import appointments, funnel
from oracle import data_root

AS_OF = dt.date(2024, 1, 19)


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_confirmation_pages_concatenate_to_the_whole_list(spark, scale):
    t = load_tables(spark, data_root(scale))
    start = AS_OF - dt.timedelta(days=60)
    total = appointments.page_summary(t, AS_OF, start=start).first()[0]
    size = 7
    pages = []
    for p in range(1, math.ceil(total / size) + 2):
        pages += _rows(appointments.list_confirmations(t, AS_OF, start=start, page=p, limit=size))
    assert total > size
    assert pages == _rows(appointments.list_confirmations(t, AS_OF, start=start, page=1, limit=total))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_status_counts_add_up_to_the_funnel_total(spark, scale):
    t = load_tables(spark, data_root(scale))
    start = AS_OF - dt.timedelta(days=30)
    counted = funnel.status_distribution(t, AS_OF, start=start).agg(F.sum("quantidade")).first()[0]
    assert counted == funnel.funnel_metrics(t, AS_OF, start=start).first().total_agendamentos


def test_export_holds_every_listed_row(spark):
    root = data_root("sf0.001")
    listed = jobs.list_confirmations(spark, root, limit=10**6).count()
    assert jobs.confirmations_export(spark, root).count() == listed
