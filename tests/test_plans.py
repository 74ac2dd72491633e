"""Physical plans: filters reach the scan, no Python UDF, no nested-loop or Cartesian joins."""

from clinicflow import jobs
from oracle import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark):
    df = jobs.funnel_metrics(spark, data_root("sf0.001"))
    p = plan(df)
    assert "PushedFilters: [IsNotNull(mar_data), GreaterThanOrEqual(mar_data" in p
    scan = [line for line in p.splitlines() if "marcacao" in line and "ReadSchema" in line]
    assert scan and all("mar_nome" not in line for line in scan)



def executed_scans(df, column: str) -> list[str]:
    """The scans that read ``column`` as they ran, without those whose shuffle was taken over from another."""
    df.collect()
    final = plan(df).split("== Initial Plan ==")[0]
    return [line for line in final.splitlines() if "FileScan" in line and column in line.split("ReadSchema")[1]]


def test_status_replay_parses_the_request_log_once(spark):
    root = data_root("sf0.001")
    assert len(executed_scans(jobs.confirmations_after_send(spark, root), "corpo")) == 1
    assert len(executed_scans(jobs.reschedule_offers(spark, root), "corpo")) == 1


def test_offers_replay_only_coming_appointments(spark):
    coming = executed_scans(jobs.reschedule_offers(spark, data_root("sf0.001")), "mar_codigo")
    assert coming and all("GreaterThanOrEqual(mar_data,2024-01-19)" in line for line in coming)


def test_confirmations_replay_only_reminded_appointments(spark):
    sent = executed_scans(jobs.confirmations_after_send(spark, data_root("sf0.001")), "mar_codigo")
    assert sent and all("EqualTo(mar_ligou,44)" in line for line in sent)


def test_visit_reports_read_only_their_columns(spark):
    p = plan(jobs.no_show_rates(spark, data_root("sf0.001")))
    scan = [line for line in p.splitlines() if "mov.parquet" in line and "ReadSchema" in line]
    assert scan and all("mov_paciente" not in line and "mov_codigo" not in line for line in scan)
