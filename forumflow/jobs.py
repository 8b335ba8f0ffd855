"""Job registry used by the CLI and by schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from forumflow.analytics import (
    authors,
    engagement,
    history,
    links,
    search,
    sketches,
    terms,
)
from forumflow.audits import details, fetching, listings, runs, tuning
from forumflow.learning import labels, reception, topics
from forumflow.plans import (
    archive,
    capture,
    exports,
    extraction,
    frontiers,
    post_changes,
    posts,
    site_exports,
    steps,
)
from forumflow.streaming import deliveries, monitors, records, sightings

Job = Callable[..., DataFrame]

_MODULES = (
    exports,
    site_exports,
    posts,
    post_changes,
    steps,
    extraction,
    frontiers,
    capture,
    archive,
    fetching,
    listings,
    details,
    runs,
    tuning,
    history,
    engagement,
    authors,
    terms,
    search,
    links,
    sketches,
    records,
    monitors,
    sightings,
    deliveries,
    labels,
    reception,
    topics,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Find the public functions with the signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function).return_annotation == "DataFrame"
    }


JOBS = discover_jobs(*_MODULES)

# Ad hoc query jobs, whose results the CLI prints.
QUERY_JOBS = (search.search_posts,)


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB SQL query, or None if its package does not provide one."""
    sql_file = resources.files(job.__module__) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
