"""Tests that every job handles empty input tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from forumflow.jobs import JOBS
from tests.support import write_tables


def test_jobs_return_no_rows_for_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    (tmp_path / "lines").mkdir()
    options = {"load_capture": {"capture_dir": f"{tmp_path}/lines"}}

    def run_job(name):
        return JOBS[name](spark, data_dir, **options.get(name, {})).collect()

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(run_job, name) for name in JOBS}
    outcomes = {
        name: future.exception() or future.result() for name, future in futures.items()
    }
    assert {name: outcome for name, outcome in outcomes.items() if outcome} == {}
