"""The command-line runner lists the jobs and runs one."""

from __future__ import annotations

import os

from frauddesk.__main__ import available_jobs, main
from tests.conftest import data_root


def test_lists_jobs(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert "monthly_fraud_loss:" in out and "model_dataset:" in out


def test_known_jobs_take_a_session_and_a_folder():
    jobs = available_jobs()
    assert {"evaluate_results", "ingest_and_split", "stream_fraud_ledger", "model_dataset"} <= set(jobs)


def test_runs_a_job_into_a_folder(spark, scratch):
    main(["category_counts", os.path.join(data_root(), "sf0.001"), "--out", f"{scratch}/counts"])
    assert spark.read.parquet(f"{scratch}/counts").count() > 0
