"""Command-line interface: ``forumflow JOB DATA_DIR OUTPUT_DIR [options]``."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame

from forumflow.jobs import QUERY_JOBS, JOBS, Job
from forumflow.session import build_session
from forumflow.sources.storage import save
from forumflow.sources.tables import InputError


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job-specific parameter."""
    parser = argparse.ArgumentParser(
        prog="forumflow", description="Run one job over a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder of the input tables")
        subparser.add_argument(
            "output_dir", help="the folder to publish the outputs in"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output_dir":
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_infer_option_kwargs(parameter),
                )
    return parser


def _infer_option_kwargs(parameter: inspect.Parameter) -> dict:
    """Infer the ``add_argument`` keyword arguments from a parameter's default value."""
    default = parameter.default
    if default is parameter.empty:
        return {"required": True}
    if default is None:
        return {"type": int if parameter.annotation.startswith("int") else str}
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat},
        tuple: {"nargs": "+"},
    }
    kwargs = kwargs_by_type.get(type(default), {"type": type(default)})
    return {**kwargs, "default": default, "help": "default: %(default)s"}


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run a job. If it produces no output of its own, save its result under the job's name."""
    options = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("forumflow").setLevel(logging.INFO)
    name = options.pop("job")
    job, spark = jobs[name], build_session()
    try:
        if job in QUERY_JOBS:
            _print_rows(job(spark, **options))
        elif "output_dir" in inspect.signature(job).parameters:
            job(spark, **options)
        else:
            output_dir = options.pop("output_dir")
            save(job(spark, **options), output_dir, name)
    except InputError as error:
        raise SystemExit(f"forumflow: {error}") from error


def _print_rows(df: DataFrame) -> None:
    """Print the header and rows in order as TSV, collecting one partition at a time."""
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
