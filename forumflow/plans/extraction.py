"""Jobs that parse every captured page into flat rows, regardless of its run's settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import (
    ARTICLES,
    BOARD,
    FEED_POSTS,
    QUESTIONS,
    Dataset,
    select_export_columns,
    field_of,
)
from forumflow.functions import dates
from forumflow.functions.html import extract_body_html, html_text
from forumflow.functions.text import coalesce_to_empty
from forumflow.operators import details, requests
from forumflow.operators.listings import ListingParser, with_feed_codes
from forumflow.sources.tables import read_table


def article_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per article listing item whose ID is all digits.

    Missing or zero counters become ''. Duplicate and undated articles are kept.
    """
    columns = ["article_id", "title", "url", "category", "author", "created_at"]
    return _read_listing_records(
        spark, data_dir, ARTICLES, [*columns, "views", "assent", "dissent", "comments"]
    )


def board_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per post row in the board listings, with the post's canonical URL.

    Notices, headers and rows without a usable title are excluded.
    """
    columns = ["document_srl", "title", "url", "category", "date", "views", "comments"]
    return _read_listing_records(spark, data_dir, BOARD, columns)


def question_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per question listing object, with trimmed text and integer counters."""
    return _read_listing_records(spark, data_dir, QUESTIONS, QUESTIONS.csv_columns)


def feed_post_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per object in the feed post listings.

    Authors are normalized from their varying formats, and an empty description falls back to the
    text of the post's HTML.
    """
    return _read_listing_records(spark, data_dir, FEED_POSTS, FEED_POSTS.csv_columns)


def _read_listing_records(
    spark: SparkSession, data_dir: str, dataset: Dataset, columns: Sequence[str]
) -> DataFrame:
    parser = ListingParser([dataset], [field_of(column) for column in columns])
    pages = parser.loaded_pages(read_table(spark, data_dir, "responses"))
    if dataset is BOARD:
        pages = with_feed_codes(pages, read_table(spark, data_dir, "feeds"))
    return parser.records(pages).select(
        "response_id", "pos", *select_export_columns(columns)
    )


def listing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three date parsers to every listing date string to show where each one fails."""
    parser = ListingParser(fields=["date_text"])
    pages = parser.loaded_pages(read_table(spark, data_dir, "responses"))
    records = parser.records(
        with_feed_codes(pages, read_table(spark, data_dir, "feeds"))
    )
    group_keys = [
        "dataset",
        "date_text",
        dates.utc_year("fetched_at").alias("crawl_year"),
    ]
    date_text = F.col("date_text")
    return (
        records.groupBy(*group_keys)
        .agg(F.count("*").alias("records"))
        .withColumns(
            {
                "loose_date": dates.loose_date(date_text),
                "iso_date": dates.iso_date(date_text),
                "inferred_year": dates.infer_year(date_text, F.col("crawl_year")),
            }
        )
    )


def article_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every HTTP 200 article detail, from JSON or JSON embedded in HTML."""
    responses = read_table(spark, data_dir, "responses").filter(
        F.col("kind").isin(*ARTICLES.detail_kinds) & (F.col("status") == 200)
    )
    parsed_df = requests.deduplicate_responses(details.parse_articles(responses))
    return parsed_df.select(
        "response_id", "kind", "item_id", *select_export_columns(["content_text"])
    )


def board_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the category, date, tags and body text of every board detail page, excluding ads."""
    return _read_board_details(
        spark, data_dir, ["category", "date", "tags", "content_text"]
    )


def board_detail_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each board detail page's labelled counters, using vote buttons for missing votes."""
    return _read_board_details(
        spark, data_dir, ["views", "assent", "dissent", "comments"]
    )


def _read_board_details(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    pages = details.parse_successful_details(
        read_table(spark, data_dir, "responses"), BOARD
    )
    return pages.select("response_id", "item_id", *select_export_columns(columns))


def board_content_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each board post's body as HTML, for display or later extraction, or '' if missing.

    The site's original markup is preserved. Each script, style and ad is replaced with an empty
    comment, so the text of this HTML exactly matches the post's ``content_text``.
    """
    pages = requests.filter_successful(
        read_table(spark, data_dir, "responses"), BOARD.detail_kinds
    )
    bodies = pages.select(
        "response_id", "item_id", extract_body_html("body").alias("content_html")
    )
    return requests.deduplicate_responses(bodies)


def html_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the plain text of every raw web page, using the same rules as for post bodies."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select(
        "page_id", coalesce_to_empty(html_text("html")).alias("page_text")
    )
