"""Per-site exports for a user-supplied date range, built from all captured runs."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import (
    BOARD,
    DATASETS,
    RECORD_FIELDS,
    dataset_of_kind,
    detail_kinds,
    field_of,
    listing_kinds,
)
from forumflow.functions.text import has_text
from forumflow.operators.crawl import POSITION_COLUMNS
from forumflow.operators.details import (
    DETAIL_FIELDS,
    FALLBACK_KIND,
    get_accepted_details,
    filter_details_in_passes,
    merge_detail,
)
from forumflow.operators.keyed import first_per_key
from forumflow.operators.listings import ListingParser
from forumflow.operators.ordered import Ordering, number_block, with_row_number
from forumflow.operators.posts import POST_KEY
from forumflow.operators.runs import (
    DATE_WINDOW_COLUMNS,
    is_in_date_window,
    with_date_windows,
)
from forumflow.sources.capture import Capture
from forumflow.sources.export_files import to_export_lines, export_name, export_path
from forumflow.sources.named_files import publish_files
from forumflow.sources.storage import (
    resolve_output_folder,
    release,
    save,
    stage,
    stage_with_metrics,
)
from forumflow.sources.tables import InputError

log = logging.getLogger(__name__)

_SITE_EXPORT_KEY = ["site", "dataset"]

# Union of the columns in the four CSV schemas, excluding their id columns.
_COLUMNS = (
    "title",
    "url",
    "category",
    "author",
    "author_headline",
    "created_at",
    "date",
    "views",
    "assent",
    "dissent",
    "comments",
    "tags",
    "content_text",
    "description",
    "answer_count",
    "comment_count",
    "like_count",
    "view_count",
    "save_count",
    "crawled_at",
)


def export_site_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: str = "2026.01.10",
    end: str = "2026/02/05",
    site: str | None = None,
) -> DataFrame:
    """Export posts from ``start`` to ``end`` for one site or all, using the full CSV schemas.

    Uses every accepted page of every known run, regardless of the run's date window or stop page.
    The dates are parsed with each crawler's own rules, and rejected before anything is written if
    one of the site's crawlers cannot parse them. Each site and dataset with posts gets one file,
    named after the dates and the current time. Per-file counts are saved to the ``exports`` table.
    """
    capture = Capture.load(spark, data_dir)
    site_filter = F.lit(True) if site is None else F.col("site") == site
    windows = get_input_date_windows(capture.responses.filter(site_filter), start, end)
    if site is not None:
        site_run_ids = capture.responses.filter(site_filter).select("run_id").distinct()
        capture = capture.of_runs(capture.runs.join(site_run_ids, "run_id"))

    folder = resolve_output_folder(spark, output_dir, "export_site_dates")
    listed_posts = stage(
        get_posts_in_window(capture, windows).filter(site_filter), "posts"
    )
    rows = save(with_latest_details(listed_posts, capture), folder, "rows")
    release(listed_posts)

    export_names = F.broadcast(
        windows.select("dataset", export_name().alias("export_name"))
    )
    rows_with_path = rows.join(export_names, "dataset").withColumn(
        "path", export_path("site")
    )
    publish_files(folder, to_export_lines(rows_with_path))
    counts = rows_with_path.groupBy(*_SITE_EXPORT_KEY, "export_name", "path").agg(
        F.count("*").alias("records"),
        F.count_if(has_text("content")).alias("with_content"),
    )
    report = save(counts, folder, "exports")
    if log.isEnabledFor(logging.INFO):
        for export in report.toLocalIterator():
            log.info(
                "%(path)s: %(records)d rows, %(with_content)d with content",
                export.asDict(),
            )
    return rows.select(
        *POST_KEY, "run_id", "row_no", *map(_export_column_or_null, _COLUMNS)
    )


def get_input_date_windows(responses: DataFrame, start: str, end: str) -> DataFrame:
    """Return the date window, as of now, for each ``dataset`` whose crawler can parse the dates.

    Raises ``InputError`` if no crawler can parse them, or if ``responses`` contains listings from a
    crawler that cannot.
    """
    spark = responses.sparkSession
    now = datetime.now(UTC)
    settings = {"start_text": start, "end_text": end, "started_at": now}
    dataset_crawlers = pa.Table.from_pylist(
        [{"dataset": d.name, "crawler": d.crawler} for d in DATASETS]
    )
    run_settings = spark.createDataFrame(dataset_crawlers).withColumns(
        {
            "only_year": F.lit(None).cast("int"),
            **{k: F.lit(v) for k, v in settings.items()},
        }
    )
    windows = (
        with_date_windows(run_settings)
        .select("dataset", "started_at", *DATE_WINDOW_COLUMNS)
        .toArrow()
    )
    modes = dict(zip(windows["dataset"].to_pylist(), windows["mode"].to_pylist()))
    invalid_datasets = [
        dataset for dataset in DATASETS if modes[dataset.name] == "invalid"
    ]
    affected_listings = responses.filter(
        F.col("kind").isin(listing_kinds(invalid_datasets))
    )
    if invalid_datasets and (
        len(invalid_datasets) == len(DATASETS) or not affected_listings.isEmpty()
    ):
        raise InputError(
            f"{start!r} to {end!r} is no range of days; type them as YYYY-MM-DD."
        )
    return spark.createDataFrame(windows).filter(F.col("mode") != "invalid")


def get_posts_in_window(capture: Capture, windows: DataFrame) -> DataFrame:
    """Return the listed posts within their dataset's date window, deduplicated by post key.

    For each post, keeps the first occurrence in the latest run that lists it.
    """
    parser = ListingParser()
    pages = (
        parser.accepted_pages(capture.responses)
        .join(_rank_runs_by_recency(capture), "run_id")
        .join(capture.feeds.select("feed_id", "code", "feed_rank"), "feed_id")
        .join(F.broadcast(windows.select("dataset", *DATE_WINDOW_COLUMNS)), "dataset")
    )
    items_in_window = F.transform(
        "items", lambda item: F.when(is_in_date_window(item["date_text"]), item)
    )
    records = (
        parser.records(pages.withColumn("items", items_in_window))
        .filter((F.col("dataset") != BOARD.name) | (F.col("post_id") != ""))
        .withColumnRenamed("fetched_at", "crawled_at")
        .select(
            *_SITE_EXPORT_KEY,
            "run_id",
            "age",
            *POSITION_COLUMNS,
            *RECORD_FIELDS,
            "crawled_at",
        )
    )
    return first_per_key(records, POST_KEY, F.struct("age", *POSITION_COLUMNS))


def with_latest_details(posts: DataFrame, capture: Capture) -> DataFrame:
    """Add row numbers and detail fields to the output of ``get_posts_in_window``.

    Each post's detail comes from the latest run that fetched non-empty content for it, falling back
    to the detail from the post's own run.
    """
    block = F.struct(
        "age", "feed_rank", "feed_id", number_block("page").alias("stretch")
    )
    numbered = with_row_number(
        posts, Ordering(_SITE_EXPORT_KEY, ["age", *POSITION_COLUMNS], block), "row_no"
    )

    fields = DETAIL_FIELDS[BOARD]
    has_content = has_text("content")
    post_run_ids = posts.select(*POST_KEY, F.col("run_id").alias("own_run_id"))
    priority = F.struct(~has_content, "age", F.col("kind") == FALLBACK_KIND)
    best_details = (
        _get_accepted_details(posts, capture.responses, fields)
        .join(_rank_runs_by_recency(capture), "run_id")
        .join(post_run_ids, POST_KEY)
        .filter(has_content | (F.col("run_id") == F.col("own_run_id")))
        .groupBy(*POST_KEY)
        .agg(F.min_by(F.struct(*fields), priority).alias("detail"))
    )
    merged = merge_detail(numbered.join(best_details, POST_KEY, "left"))
    return merged.select(
        *_SITE_EXPORT_KEY, "run_id", "row_no", *RECORD_FIELDS, "crawled_at"
    )


def _get_accepted_details(
    posts: DataFrame, responses: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the posts' accepted details from all runs, filtering by key before parsing."""
    detail_requests = responses.filter(F.col("kind").isin(detail_kinds())).select(
        "run_id", "site", dataset_of_kind(F.col("kind")).alias("dataset"), "item_id"
    )
    matched_requests = detail_requests.withColumn("post_id", F.col("item_id")).join(
        posts, POST_KEY, "left_semi"
    )
    keys, metrics = stage_with_metrics(
        matched_requests.select("run_id", "item_id").distinct(),
        "requests",
        count=F.count("*"),
    )
    details = get_accepted_details(
        filter_details_in_passes(responses, keys, metrics["count"]), fields
    )
    return details.withColumnRenamed("item_id", "post_id")


def _rank_runs_by_recency(capture: Capture) -> DataFrame:
    """Return an ``age`` sort key per run that orders by start time, then run id, descending."""
    start_desc, run_id_desc = (
        F.bitwise_not(value) for value in (F.unix_micros("started_at"), "run_id")
    )
    age = F.struct(start_desc.alias("start"), run_id_desc.alias("id"))
    return capture.runs.select("run_id", age.alias("age"))


def _export_column_or_null(column: str) -> Column:
    """Return an export column, or null for datasets whose CSV schema does not include it."""
    datasets_with_column = [
        dataset.name for dataset in DATASETS if column in dataset.csv_columns
    ]
    return F.when(
        F.col("dataset").isin(datasets_with_column), F.col(field_of(column))
    ).alias(column)
