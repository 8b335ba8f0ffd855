"""Streaming jobs that parse incoming responses into records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import BOARD, select_export_columns, field_of, listing_kinds
from forumflow.operators.details import (
    DETAIL_FIELDS,
    parse_successful_details,
    merge_detail,
)
from forumflow.operators.listings import ListingParser, with_feed_codes
from forumflow.operators.requests import deduplicate_responses, filter_successful
from forumflow.operators.runs import (
    DATE_WINDOW_COLUMNS,
    is_valid,
    is_in_date_window,
    with_date_windows,
)
from forumflow.sources.storage import resolve_output_folder
from forumflow.sources.tables import read_stream, read_table
from forumflow.streaming.sinks import DeduplicatedTable, append_stream, for_each_batch

# Maximum delay between fetching a listing row and fetching a matching detail page.
DETAIL_DELAY_MICROS = 3_600_000_000

# Response ids are assigned in arrival order, so a batch spans one or two id ranges of this size.
_RESPONSES_PER_RANGE = 2**24

_RECORD_KEY = ("response_id", "pos")
_RECORD_SCHEMA = """response_id bigint, pos int, run_id bigint, dataset string,
    post_id string, title string, date_text string, crawled_at timestamp"""

_ENRICHED_COLUMNS = (
    "document_srl",
    "title",
    "category",
    "date",
    "views",
    "assent",
    "dissent",
    "comments",
    "tags",
    "content_text",
)


def stream_listing_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Append incoming listing records from all datasets that fall within their run's date window.

    Retry budgets and early stopping require a complete run and are not applied. Redelivered
    responses are deduplicated. Each batch reloads the runs and feeds, so a live stream picks up
    runs added after it started, provided each run is added before its responses arrive.
    """
    parser = ListingParser(fields=["post_id", "title", "date_text"])
    pages = parser.parse(
        filter_successful(read_stream(spark, data_dir, "responses"), listing_kinds())
    )
    folder = resolve_output_folder(spark, output_dir, "stream_listing_records")
    table = open_listing_records_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        runs, feeds = (
            read_table(batch.sparkSession, data_dir, t) for t in ("crawl_runs", "feeds")
        )
        windows = (
            with_date_windows(runs)
            .filter(is_valid())
            .select("run_id", *DATE_WINDOW_COLUMNS)
        )
        joined_pages = with_feed_codes(deduplicate_responses(batch), feeds).join(
            windows, "run_id"
        )
        records = parser.records(joined_pages).filter(
            is_in_date_window(F.col("date_text"))
        )
        metadata_cols = [*_RECORD_KEY, "run_id", "dataset"]
        crawled_at = F.col("fetched_at")
        table.add(
            records.select(
                *metadata_cols, *parser.fields, crawled_at.alias("crawled_at")
            ),
            batch_id,
        )

    for_each_batch(pages, folder, process_batch, every_seconds)
    return table.read()


def open_listing_records_table(spark: SparkSession, folder: str) -> DeduplicatedTable:
    """The table in the folder of ``stream_listing_records``, which can be read while it runs."""
    id_range = F.floor(F.col("response_id") / _RESPONSES_PER_RANGE)
    return DeduplicatedTable(
        spark, f"{folder}/table", _RECORD_SCHEMA, _RECORD_KEY, id_range
    )


def stream_board_enrichment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Join board listing rows to their detail pages, in any arrival order, and append the result.

    A row matches every detail page of its post that the same run fetched within the next hour.
    """
    responses = read_stream(spark, data_dir, "responses")
    fetched_micros = F.unix_micros("fetched_at")
    parser = ListingParser([BOARD], [field_of(column) for column in _ENRICHED_COLUMNS])
    pages = with_feed_codes(
        parser.loaded_pages(responses), read_table(spark, data_dir, "feeds")
    )
    # Adding the hour bucket to the join key reduces skew from frequently fetched posts and limits
    # candidates to nearby details. The small listing row is replicated to both possible buckets.
    listings = (
        parser.records(pages)
        .filter(F.col("post_id") != "")
        .select(
            "pos",
            "run_id",
            *parser.fields,
            F.col("response_id").alias("listing_response_id"),
            fetched_micros.alias("listed"),
            F.explode(
                F.array(_time_bucket(fetched_micros), _time_bucket(fetched_micros) + 1)
            ).alias("period"),
        )
    )
    details = parse_successful_details(responses, BOARD).select(
        "run_id",
        F.col("item_id").alias("post_id"),
        _time_bucket(fetched_micros).alias("period"),
        F.col("response_id").alias("detail_response_id"),
        fetched_micros.alias("fetched"),
        F.struct(*DETAIL_FIELDS[BOARD]).alias("detail"),
    )
    within_delay = (F.col("fetched") - F.col("listed")).between(0, DETAIL_DELAY_MICROS)
    joined = merge_detail(
        listings.join(details, ["run_id", "post_id", "period"]).filter(within_delay)
    )
    enriched = joined.select(
        "listing_response_id",
        "pos",
        "detail_response_id",
        "run_id",
        *select_export_columns(_ENRICHED_COLUMNS),
    )
    folder = resolve_output_folder(spark, output_dir, "stream_board_enrichment")
    return append_stream(enriched, folder, every_seconds)


def _time_bucket(micros: Column) -> Column:
    return F.floor(micros / DETAIL_DELAY_MICROS)
