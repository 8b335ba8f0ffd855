"""Tests that every job with an exact result matches the reference model or reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from forumflow.jobs import JOBS
from tests.model import EXACT_JOBS, expected_results
from tests.support import assert_table

TOLERANCES = {"post_link_rank": 1e-3}


@pytest.fixture(scope="module")
def results(request, spark, capture):
    """Run the selected jobs concurrently, since planning a single query leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, capture).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_returns_the_expected_rows(results, model, name):
    for expected in expected_results(name, model):
        assert_table(results[name].result(), expected, TOLERANCES.get(name, 1e-9))
