"""Writers: exports read back equal, reruns replace, versions publish atomically."""

import datetime as dt

import pytest

from clinicflow import jobs
from oracle import data_root


def test_export_round_trip(spark, tmp_path):
    root = data_root("sf0.001")
    direct = jobs.confirmations_export(spark, root)
    back = jobs.confirmations_export(spark, root, out=str(tmp_path / "export"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, direct.collect()))
    assert any(p.name.startswith("data=") for p in (tmp_path / "export").iterdir())
    # Exporting again publishes a new attempt; readers see each row once.
    again = jobs.confirmations_export(spark, root, out=str(tmp_path / "export"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, direct.collect()))


def test_command_line_runs_a_job_and_writes_its_rows(spark, tmp_path, capsys):
    from clinicflow.__main__ import job_names, run

    root = data_root("sf0.001")
    assert run(["list_jobs"]) == 0
    assert "funnel_metrics" in capsys.readouterr().out.split()
    assert {"no_show_rates", "reminder_responses", "free_slots_horizon"} <= set(job_names())
    out = str(tmp_path / "no_shows")
    assert run(["no_show_rates", root, "--out", out], spark=spark) == 0
    assert sorted(map(repr, spark.read.parquet(out).collect())) == sorted(map(repr, jobs.no_show_rates(spark, root).collect()))
    # An existing output is never replaced.
    with pytest.raises(Exception):
        run(["no_show_rates", root, "--out", out], spark=spark)
    assert spark.read.parquet(out).count() == jobs.no_show_rates(spark, root).count()
