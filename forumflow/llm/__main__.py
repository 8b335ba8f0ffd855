"""Command-line entry point: ``forumflow-corpus JOB DATA_DIR OUTPUT_DIR [options]``."""

from forumflow import cli
from forumflow.jobs import discover_jobs
from forumflow.llm import queries


def main() -> None:
    cli.main(jobs=discover_jobs(queries))


if __name__ == "__main__":
    main()
