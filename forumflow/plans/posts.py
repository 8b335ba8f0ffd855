"""Jobs that build and maintain the post tables across sites and datasets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.text import has_text
from forumflow.operators.crawl import Crawl
from forumflow.operators.details import FALLBACK_KIND, get_accepted_details
from forumflow.operators.keyed import last_per_key
from forumflow.operators.listings import ListingParser, with_feed_codes
from forumflow.operators.posts import (
    POST_KEY,
    POST_VALUE_COLUMNS,
    read_current_posts,
    snapshot_order,
    cast_post_fields,
)
from forumflow.plans.post_table import PostTable
from forumflow.sources.capture import Capture
from forumflow.sources.csv_files import read_csv, write_csv
from forumflow.sources.storage import (
    VersionedFolder,
    new_shared_path,
    resolve_output_folder,
    save,
)
from forumflow.sources.tables import read_table

COMMON_COLUMNS = ("title", "author", "date", "url", "content")


def unify_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Combine the exported rows of all runs and datasets into one typed table, with '' as null."""
    posts = cast_post_fields(Crawl.load(spark, data_dir).posts(numbered=True))
    unified = posts.select(
        "run_id", "dataset", "row_no", "site", "post_id", *POST_VALUE_COLUMNS
    )
    return save(unified, output_dir, "unified_posts")


def latest_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest snapshot of each post, with its first-seen time and snapshot count."""
    snapshots = read_table(spark, data_dir, "post_snapshots")
    latest = last_per_key(
        snapshots, POST_KEY, snapshot_order(), first_seen=F.min("crawled_at")
    )
    # Aggregate separately, because a distinct count would shuffle every snapshot's text twice.
    counts = snapshots.groupBy(*POST_KEY).agg(
        F.count_distinct("snapshot_id").alias("sightings")
    )
    posts = latest.join(counts, POST_KEY).select(
        *POST_KEY, *POST_VALUE_COLUMNS, "snapshot_id", "first_seen", "sightings"
    )
    return save(posts, output_dir, "latest_posts")


def upsert_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str | None = None,
) -> DataFrame:
    """Upsert crawled posts into the current posts table and return it with an ``action`` column.

    Older rows never overwrite newer ones and missing text never overwrites existing text, so the
    upsert is idempotent. A post that ``apply_deletions`` removed from the same table is reinserted
    only if it was crawled after its deletion. Only runs that changed since the last merge are read,
    optionally limited to one ``site``, and only sites with changed posts are rewritten.
    """
    capture = Capture.load(spark, data_dir)
    if site is not None:
        capture = capture.of_runs(capture.runs.filter(F.col("site") == site))
    return PostTable.started(spark, data_dir, output_dir).merge_runs(capture)


def apply_deletions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove posts deleted on their source site from the current posts table, and log them.

    Returns the deletion status of every post.
    """
    snapshots, responses = (
        read_table(spark, data_dir, t) for t in ("post_snapshots", "responses")
    )
    return PostTable.started(spark, data_dir, output_dir).remove_deleted(
        snapshots, responses
    )


def publish_current_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 1, 31),
) -> DataFrame:
    """Update the current posts table and export the posts in a date range as CSV.

    Deletions are evaluated after the upsert, so a new post can also be detected as deleted, and a
    post crawled after its last 404 is retained. Returns the records read back from the files.
    """
    output_dir = output_dir or new_shared_path(spark, "delivery")
    capture = Capture.load(spark, data_dir)
    PostTable.started(spark, data_dir, output_dir).merge_runs(
        capture, capture.responses
    )
    return common_csv_export(spark, data_dir, output_dir, start, end, maintained=True)


def backfill_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one record per post from the full capture, ignoring date windows and early stops."""
    responses, feeds = (
        read_table(spark, data_dir, name) for name in ("responses", "feeds")
    )
    return save(get_all_listed_posts(responses, feeds), output_dir, "backfilled_posts")


def get_all_listed_posts(responses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return one row per post in any accepted listing, with first/last seen times and run count.

    The title and date come from the latest listing record. The content is the latest text fetched
    by any run; for articles, a JSON detail takes precedence over an HTML page.
    """
    parser = ListingParser(fields=["post_id", "title", "date_text", "content"])
    pages = with_feed_codes(parser.accepted_pages(responses), feeds)
    fetch_order = F.struct("fetched_at", "response_id", "pos")
    listed_posts = (
        parser.records(pages)
        .filter(F.col("post_id") != "")
        .groupBy(*POST_KEY)
        .agg(
            F.max_by(F.struct("title", "date_text"), fetch_order).alias("latest"),
            F.max_by("content", F.when(has_text("content"), fetch_order)).alias(
                "description"
            ),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
            F.count_distinct("run_id").alias("runs"),
        )
    )
    priority = F.struct(F.col("kind") != FALLBACK_KIND, "fetched_at", "response_id")
    detail_texts = (
        get_accepted_details(responses, ["content"])
        .filter(has_text("content"))
        .groupBy("site", "dataset", F.col("item_id").alias("post_id"))
        .agg(F.max_by("content", priority).alias("text"))
    )
    content = F.coalesce("description", "text").alias("content")
    return listed_posts.join(detail_texts, POST_KEY, "left").select(
        *POST_KEY, "latest.*", content, "first_seen", "last_seen", "runs"
    )


def common_csv_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 1, 31),
    maintained: bool = False,
) -> DataFrame:
    """Write posts published from ``start`` to ``end`` as CSV, using one schema for all datasets.

    Reads the latest snapshots or, if ``maintained`` is set, the current posts table in the output
    folder. The output is partitioned by dataset. Returns the records read back from the files.
    """
    if maintained:
        posts = PostTable.started(spark, data_dir, output_dir).read()
    else:
        posts = read_current_posts(
            spark, data_dir, "title", "author", "post_date", "url", "content"
        )
    posts_in_range = posts.filter(F.col("post_date").between(start, end))
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, "common_csv_export")
    ).publish() as folder:
        export_df = posts_in_range.withColumn("date", F.col("post_date").cast("string"))
        write_csv(export_df, folder, COMMON_COLUMNS, ["dataset"])
    return read_csv(spark, folder, COMMON_COLUMNS, ["dataset"]).select(
        "dataset", *COMMON_COLUMNS
    )
