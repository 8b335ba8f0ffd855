"""Crawl frontiers for the downloader: the URLs to fetch or refetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import (
    ARTICLES,
    BOARD,
    DETAIL_DATASETS,
    dataset_of_kind,
    listing_kinds,
    names,
)
from forumflow.functions.text import has_text
from forumflow.operators import requests
from forumflow.operators.crawl import RUN_POST_KEY, Crawl
from forumflow.operators.details import FALLBACK_KIND
from forumflow.operators.keyed import join_summary, union_by_name
from forumflow.operators.ordered import order_by_time, with_running_max
from forumflow.operators.paging import RUN_FEED_KEY, expand_pages
from forumflow.operators.posts import POST_KEY, cast_post_fields
from forumflow.operators.runs import is_valid
from forumflow.sources.storage import save, stage
from forumflow.sources.tables import read_table


def page_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every listing URL that a complete capture of each run would contain.

    ``page_count_audit`` reports feeds whose declared page count is too large to enumerate.
    """
    pages = expand_pages(Crawl.load(spark, data_dir).page_counts, F.col("page_count"))
    return save(pages.select(*RUN_FEED_KEY, "page", "url"), output_dir, "page_frontier")


def missing_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the expected listing pages that are missing from each run, with the reason.

    A feed's first page is always expected, and later pages up to its early stop. Restarted runs are
    excluded, because the pages they fetched before the interruption are not in the capture.
    """
    crawl = Crawl.load(spark, data_dir, fields=["date_text"])
    restarted_runs = (
        read_table(spark, data_dir, "crawl_checkpoints").select("run_id").distinct()
    )
    feeds = crawl.extents.filter(is_valid()).join(restarted_runs, "run_id", "left_anti")
    page_count_to_stop = F.col("stop_page").cast("bigint") - F.col("first_page") + 1
    expected_pages = expand_pages(
        feeds, F.greatest(F.coalesce(page_count_to_stop, "page_count"), F.lit(1))
    )

    join_keys = [*RUN_FEED_KEY, "dataset", "page"]
    failures = requests.get_failure_outcomes(crawl.responses, listing_kinds())
    missing_df = expected_pages.join(crawl.pages, join_keys, "left_anti").join(
        failures.withColumn("dataset", dataset_of_kind(F.col("kind"))),
        join_keys,
        "left",
    )
    reason = F.coalesce("outcome", F.lit("never_requested")).alias("reason")
    return save(
        missing_df.select(*RUN_FEED_KEY, "page", "url", reason),
        output_dir,
        "missing_pages",
    )


def detail_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the detail URLs for each run's deduplicated records; ``tier`` is the fetch priority.

    An article's JSON URL is tried first, but is only available if the run found the site's build ID.
    """
    crawl = Crawl.load(
        spark, data_dir, DETAIL_DATASETS, ["post_id", "url", "date_text"]
    )
    is_article = F.col("dataset") == ARTICLES.name
    records = crawl.unique_records.filter(is_article | F.col("fetch_detail"))
    records_with_build_id = join_summary(
        records, requests.get_home_build_ids(crawl.responses), ["run_id"], "left"
    )
    json_url = F.format_string(
        "https://%s/_next/data/%s/articles/%s.json", "site", "build_id", "post_id"
    )
    primary_url = F.when(~is_article, F.col("url")).when(
        F.col("build_id").isNotNull(), json_url
    )
    tiers = [
        F.struct(F.lit(1).alias("tier"), primary_url.alias("url")),
        F.struct(F.lit(2).alias("tier"), F.when(is_article, F.col("url")).alias("url")),
    ]
    detail_urls = records_with_build_id.select(
        *RUN_POST_KEY, F.inline(F.array(*tiers))
    ).filter(F.col("url").isNotNull())
    return save(detail_urls, output_dir, "detail_frontier")


def detail_refetch_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return exported posts without content, with the reason and the latest other run that has it.

    URLs that have no content in any run are written to a separate table for the downloader.
    """
    crawl = Crawl.load(
        spark, data_dir, DETAIL_DATASETS, ["post_id", "url", "date_text"]
    )
    final_tier_kinds = [FALLBACK_KIND, *BOARD.detail_kinds]
    flag_columns = [
        "filled",
        F.col("detail.kind").isin(final_tier_kinds).alias("loaded"),
    ]
    exported_df = crawl.detail_outcomes().filter(F.col("origin") != "listing")
    posts = stage(
        exported_df.select(*RUN_POST_KEY, "url", "crawled_at", *flag_columns), "posts"
    )

    latest_run_id = F.max_by("run_id", F.struct("crawled_at", "run_id"))
    content_sources = (
        posts.filter("filled")
        .groupBy("dataset", "url")
        .agg(latest_run_id.alias("donor_run_id"))
    )
    failures = requests.get_failure_outcomes(crawl.responses, final_tier_kinds).select(
        "run_id",
        "outcome",
        dataset_of_kind(F.col("kind")).alias("dataset"),
        F.col("item_id").alias("post_id"),
    )
    reason = F.coalesce(
        F.when(F.col("loaded"), "no_text"), "outcome", F.lit("never_requested")
    )
    posts_without_content = posts.filter(~F.col("filled")).join(
        failures, RUN_POST_KEY, "left"
    )
    queue = join_summary(
        posts_without_content, content_sources, ["dataset", "url"], "left"
    ).select(*RUN_POST_KEY, "url", reason.alias("reason"), "donor_run_id")
    queue = save(queue, output_dir, "detail_refetch_queue")
    save(
        queue.filter(F.col("donor_run_id").isNull()).select("url").distinct(),
        output_dir,
        "refetch_urls",
    )
    return queue


def changed_post_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental crawl: return the listed posts that needed a detail fetch at crawl time.

    A post qualifies if it was new, had no stored content, or its title or comment count had changed.
    """
    crawl = Crawl.load(
        spark,
        data_dir,
        DETAIL_DATASETS,
        ["post_id", "url", "date_text", "title", "comments"],
    )
    listed_posts = cast_post_fields(crawl.posts(numbered=True)).filter(
        F.col("post_id").isNotNull()
    )
    listed_posts = listed_posts.select(
        "run_id", "row_no", *POST_KEY, "url", "title", "comments", "crawled_at"
    )
    snapshots = read_table(spark, data_dir, "post_snapshots").filter(
        F.col("dataset").isin(names(DETAIL_DATASETS))
    )

    as_of_snapshot = F.col("known")
    reason = (
        F.when(as_of_snapshot.isNull(), "new")
        .when(~as_of_snapshot["filled"], "no_content")
        .when(~as_of_snapshot["title"].eqNullSafe(F.col("title")), "title")
        .when(
            F.zeroifnull(as_of_snapshot["comments"]) != F.zeroifnull("comments"),
            "comments",
        )
    )
    posts_with_snapshot = _with_as_of_snapshot(stage(listed_posts, "listed"), snapshots)
    changed_posts = posts_with_snapshot.withColumn("reason", reason).filter(
        F.col("reason").isNotNull()
    )
    return changed_posts.select(
        "run_id", "row_no", "dataset", "post_id", "url", "known.snapshot_id", "reason"
    )


def _with_as_of_snapshot(listed_posts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add ``known``, the post's latest snapshot at or before the row's ``crawled_at``.

    This as-of join unions both tables into one timeline per post. A join on the post key would
    instead pair every row of a frequently crawled post with each of its snapshots.
    """
    state = F.struct(
        "crawled_at",
        "snapshot_id",
        "title",
        "comments",
        has_text("content").alias("filled"),
    )
    snapshot_states = snapshots.groupBy(*POST_KEY, "crawled_at").agg(
        F.max(state).alias("state")
    )
    # Snapshots have a null run_id, so they sort before listing rows with the same timestamp.
    ordering = order_by_time(POST_KEY, "crawled_at", "run_id", "row_no")
    timeline = with_running_max(
        union_by_name([listed_posts, snapshot_states]),
        ordering,
        "known",
        F.col("state"),
    )
    return timeline.filter(F.col("run_id").isNotNull())
