"""A slow, simple reference implementation of the jobs that shares no logic with the library."""

from __future__ import annotations

from pathlib import Path

import duckdb

from forumflow.jobs import JOBS, get_reference_sql
from forumflow.sources.tables import SCHEMAS
from tests.model import archive, deliveries, jobs, links
from tests.model.crawl import CrawlModel

_MODEL_FUNCTIONS = vars(archive) | vars(deliveries) | vars(jobs) | vars(links)

EXACT_JOBS = [
    name
    for name, job in JOBS.items()
    if name in _MODEL_FUNCTIONS or hasattr(CrawlModel, name) or get_reference_sql(job)
]


def expected_results(job_name, model):
    """Yield a job's expected result sets from the reference model, its reference SQL, or both."""
    if job_name in _MODEL_FUNCTIONS:
        yield _MODEL_FUNCTIONS[job_name](model)
    if hasattr(CrawlModel, job_name):
        yield getattr(model, job_name)
    if query := get_reference_sql(JOBS[job_name]):
        yield run_sql(query, model.data_dir)


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]
