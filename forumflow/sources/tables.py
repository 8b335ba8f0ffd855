"""Declared schemas and batch and streaming readers for the input tables.

A data folder stores each table as ``<name>.parquet``, either a file or a folder of files. A table
that a job has published there as ``<name>``, as ``load_capture`` does, takes precedence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from forumflow.session import configure_for_pages
from forumflow.sources.storage import VersionedFolder, exists, is_file

SCHEMAS = {
    # One row per logged HTTP attempt. Rows with the same response_id are duplicates.
    "responses": """
        response_id bigint, run_id bigint, site string, kind string, feed_id bigint, page int,
        item_id string, url string, attempt int, status int, body string, fetched_at timestamp""",
    # The Retry-After header of some responses. Rows with the same response_id are duplicates.
    "retry_headers": "response_id bigint, retry_after string",
    # One row per crawl of one site, with its settings as originally entered.
    "crawl_runs": """
        run_id bigint, site string, crawler string, feed_id bigint, started_at timestamp,
        start_text string, end_text string, only_year int, max_pages int, fetch_detail boolean""",
    # One row per paginated listing: an article category, a board, or a site's questions or posts.
    "feeds": """
        feed_id bigint, site string, dataset string, code string, feed_rank int, first_page int,
        list_url_template string, streak_limit int""",
    # One row per state file that a board run saved before it was stopped.
    "crawl_checkpoints": """
        checkpoint_id bigint, run_id bigint, stage string, saved_at timestamp, payload string""",
    # One row per CSV file exported by an earlier crawl.
    "csv_exports": "file_id bigint, site string, file_name string, file_text string",
    # One row per snapshot of a post. Rows with the same snapshot_id are duplicates.
    "post_snapshots": """
        snapshot_id bigint, site string, dataset string, post_id string, title string,
        author string, post_date date, url string, content string, category string, views bigint,
        likes bigint, dislikes bigint, comments bigint, tags array<string>, crawled_at timestamp""",
    # Raw web pages.
    "pages": "page_id bigint, url string, html string",
}


class InputError(ValueError):
    """A job received invalid input and has written no output."""


class SchemaError(InputError):
    """A declared column is missing from an input table or has the wrong type."""


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return (
        VersionedFolder(spark, f"{data_dir}/{name}").current()
        or f"{data_dir}/{name}.parquet"
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = configure_for_pages(spark).read.schema(SCHEMAS[name])
    return reader.parquet(_resolve_table_path(spark, data_dir, name))


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` if it exists, otherwise fall back to the published table."""
    location = f"{data_dir}/{name}.parquet"
    if not exists(spark, location):
        return read_table(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def read_stream(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table's files as a stream, in arrival order."""
    reader = configure_for_pages(spark).readStream.schema(SCHEMAS[name])
    location = _resolve_table_path(spark, data_dir, name)
    if is_file(spark, location):
        # A streaming file source requires a folder or a glob; braces turn the file name into a glob.
        parent, _, file_name = location.rpartition("/")
        location = f"{parent}/{{{file_name}}}"
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(location)


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail fast on schema mismatches that would cause null columns or read errors."""
    actual_types = dict(
        spark.read.parquet(_resolve_table_path(spark, data_dir, name)).dtypes
    )
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
