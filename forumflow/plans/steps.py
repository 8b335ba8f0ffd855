"""Jobs that expose individual crawl steps: date windows, requests, page counts and cutoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.operators import requests
from forumflow.operators.crawl import Crawl
from forumflow.operators.keyed import total
from forumflow.operators.paging import RUN_FEED_KEY
from forumflow.operators.runs import DATE_WINDOW_COLUMNS, with_date_windows
from forumflow.sources.tables import read_table


def run_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's user-entered settings into a publication date window, or mode 'invalid'."""
    return with_date_windows(read_table(spark, data_dir, "crawl_runs")).select(
        "run_id", *DATE_WINDOW_COLUMNS
    )


def resolve_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one outcome per request: 'ok', 'missing', 'auth_failed' or 'exhausted'.

    The first non-retryable attempt determines the outcome, provided it is within the crawler's
    attempt limit. The response to an 'ok' request is referred to as accepted.
    """
    return requests.build_outcome_log(read_table(spark, data_dir, "responses"))


def build_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the build id from each run's home page, which its JSON detail URLs require."""
    return requests.get_home_build_ids(read_table(spark, data_dir, "responses"))


def feed_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page count per run and feed, from the first page's total or pagination links."""
    return Crawl.load(spark, data_dir).page_counts.select(
        *RUN_FEED_KEY, "dataset", "page_count"
    )


def page_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw items and the posts within the date window per listing page of a valid run."""
    pages = Crawl.load(spark, data_dir, fields=["date_text"]).listed_pages
    return pages.select(*RUN_FEED_KEY, "page", "response_id", "raw_rows", "hits")


def listing_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's stop page, with the number of pages and hits kept and cut off.

    A feed stops after a streak of consecutive pages without hits or rows. Counting starts at the
    first page, so a date window far in the past can be cut off entirely.
    """
    pages = Crawl.load(spark, data_dir, fields=["date_text"]).listed_pages
    is_cut, hits = F.col("is_cut"), F.col("hits")
    return pages.groupBy(*RUN_FEED_KEY, "stop_page", "reason").agg(
        F.count_if(~is_cut).alias("pages_kept"),
        total(F.when(~is_cut, hits)).alias("hits_kept"),
        F.count_if(is_cut).alias("pages_cut"),
        total(F.when(is_cut, hits)).alias("hits_cut"),
    )
