"""Streaming jobs that monitor running crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import listing_kinds
from forumflow.operators import requests
from forumflow.operators.bloom import bit_mask
from forumflow.operators.paging import RUN_FEED_KEY
from forumflow.sources.storage import resolve_output_folder, release, stage_with_metrics
from forumflow.sources.tables import read_stream, read_table
from forumflow.streaming.sinks import (
    MergeOnReadTable,
    UpsertTable,
    for_each_batch,
    upsert_stream,
)

# A window triggers an alert when it reaches both this attempt count and this failure rate.
ALERT_MIN_ATTEMPTS = 10
ALERT_FAILURE_RATE = 0.25

_PAGES_PER_WORD = 64

# Number of bitmap partitions, and the size of the consecutive run id ranges assigned to them.
_SHELVES, _RUNS_PER_STRETCH = 1024, 4096


def stream_request_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Upsert each request's outcome as its attempts arrive, in any order.

    A request is reported as 'exhausted' until a terminal attempt arrives.
    """
    outcomes = requests.build_outcome_log(read_stream(spark, data_dir, "responses"))
    folder = resolve_output_folder(spark, output_dir, "stream_request_outcomes")
    return upsert_stream(outcomes, folder, requests.REQUEST_KEY, every_seconds)


def stream_error_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Count failed and throttled attempts per site and five-minute window, with an alert flag."""
    responses = read_stream(spark, data_dir, "responses").select(
        "response_id", "site", "status", "fetched_at"
    )
    status = F.col("status")
    attempts = F.col("attempts")
    windowed_counts = (
        requests.deduplicate_responses(responses)
        .groupBy("site", F.window("fetched_at", "5 minutes"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(requests.is_failure(status)).alias("failures"),
            F.count_if(status == 429).alias("throttled"),
        )
    )
    alert = (attempts >= ALERT_MIN_ATTEMPTS) & (
        F.col("failures") >= ALERT_FAILURE_RATE * attempts
    )
    rates = windowed_counts.select(
        "site",
        F.col("window.start").alias("window_start"),
        "attempts",
        "failures",
        "throttled",
        alert.alias("alert"),
    )
    folder = resolve_output_folder(spark, output_dir, "stream_error_rates")
    return upsert_stream(rates, folder, ["site", "window_start"], every_seconds)


def stream_feed_progress(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Track the resume point per run and feed: ``last_page``, the last page before the first gap.

    Loaded pages are stored in bitmaps, so duplicates need no streaming state and a late page
    fills its gap.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_feed_progress")
    pages = requested_pages(read_stream(spark, data_dir, "responses"))
    page_bits = build_page_bitmaps(pages, read_table(spark, data_dir, "feeds"))
    bitmaps = MergeOnReadTable(
        spark, f"{folder}/bitmaps", page_bits.schema, merge_marks, ["shelf"]
    )
    progress = UpsertTable(
        spark, f"{folder}/table", compute_feed_progress(page_bits).schema, RUN_FEED_KEY
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_bits = build_page_bitmaps(
            batch, read_table(batch.sparkSession, data_dir, "feeds")
        )
        changes, metrics = stage_with_metrics(
            merge_marks(new_bits), "marks", shelves=F.collect_set("shelf")
        )
        bitmaps.add(changes, batch_id)
        stored = bitmaps.read().filter(F.col("shelf").isin(list(metrics["shelves"])))
        affected = stored.join(
            changes.select(RUN_FEED_KEY).distinct(), RUN_FEED_KEY, "left_semi"
        )
        progress.add(compute_feed_progress(affected), batch_id)
        release(changes)

    for_each_batch(pages, folder, process_batch, every_seconds)
    return progress.read()


def requested_pages(responses: DataFrame) -> DataFrame:
    """Return the page of each listing response, with ``done`` set if the fetch succeeded."""
    listings = responses.filter(F.col("kind").isin(listing_kinds()))
    return listings.select(
        *RUN_FEED_KEY, "page", requests.is_successful().alias("done")
    )


def build_page_bitmaps(pages: DataFrame, feeds: DataFrame) -> DataFrame:
    """Map each page to a 64-bit ``word`` of its feed's bitmap, setting its bit if it loaded."""
    offset = F.col("page").cast("bigint") - F.col("first_page")
    is_done = F.col("done")
    return (
        pages.join(feeds.select("feed_id", "first_page"), "feed_id")
        .filter(offset >= 0)
        .select(
            *RUN_FEED_KEY,
            "first_page",
            F.floor(offset / _PAGES_PER_WORD).alias("word"),
            F.when(is_done, bit_mask(offset % _PAGES_PER_WORD))
            .otherwise(0)
            .alias("bits"),
            F.when(is_done, F.col("page")).alias("highest_page"),
            F.pmod(F.floor(F.col("run_id") / _RUNS_PER_STRETCH), F.lit(_SHELVES)).alias(
                "shelf"
            ),
        )
    )


def merge_marks(marks: DataFrame) -> DataFrame:
    group_keys = [*RUN_FEED_KEY, "shelf", "first_page", "word"]
    return marks.groupBy(*group_keys).agg(
        F.bit_or("bits").alias("bits"), F.max("highest_page").alias("highest_page")
    )


def compute_feed_progress(marks: DataFrame) -> DataFrame:
    """Summarize the loaded pages per run and feed, and find the last page before the first gap."""
    word, bits = F.col("word"), F.col("bits")
    # A gap may fall in a word with no responses, so also probe word 0 and each word's successor.
    probes = marks.select(
        "*", F.explode(F.array(word, word + 1, F.lit(0))).alias("probe")
    )
    padded = probes.withColumns(
        {
            "bits": F.when(F.col("probe") == word, bits).otherwise(0),
            "word": F.col("probe"),
        }
    )
    contiguous_pages = F.length(F.regexp_extract(F.bin(bits), r"1*\z", 0))
    first_missing_page = F.when(
        contiguous_pages < _PAGES_PER_WORD,
        F.col("first_page") + word * _PAGES_PER_WORD + contiguous_pages,
    )
    return (
        merge_marks(padded)
        .groupBy(*RUN_FEED_KEY)
        .agg(
            F.sum(F.bit_count(bits)).alias("pages_done"),
            F.max("highest_page").alias("highest_page"),
            (F.min(first_missing_page) - 1).cast("int").alias("last_page"),
        )
    )
