"""Run one job and write its rows from the command line.

``python -m clinicflow``, or ``spark-submit clinicflow/__main__.py`` with the
package on the executors' Python path (``--py-files``):

    python -m clinicflow funnel_metrics /data/clinic --out /data/reports/funnel
    python -m clinicflow list_jobs

The job is any public function of :mod:`clinicflow.jobs`; it reads the
tables under ``root`` and its rows are written to ``--out`` as Parquet (or
JSON). The output folder must not exist yet: nothing already there is
replaced. The session is the cluster's (master and
settings come from ``spark-submit``), with the settings the jobs assume.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clinicflow import jobs


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def run(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="clinicflow", description="Run one clinicflow job and write its rows.")
    parser.add_argument("job", help="job name, or list_jobs")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)
    if args.job == "list_jobs":
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; run list_jobs")
    if not args.root or not args.out:
        parser.error("a job needs root and --out")
    if spark is None:
        from clinicflow.session import build_session

        spark = build_session(app_name=f"clinicflow-{args.job}")
    df = getattr(jobs, args.job)(spark, args.root)
    df.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(run())
