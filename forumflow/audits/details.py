"""Detail page audits: content coverage, content source and wasted fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.datasets import (
    ARTICLES,
    BOARD,
    DETAIL_DATASETS,
    dataset_of_kind,
    detail_kinds,
    field_of,
)
from forumflow.functions.dates import utc_date
from forumflow.functions.text import digest, has_text, null_if_empty
from forumflow.operators import requests
from forumflow.operators.crawl import RUN_POST_KEY, Crawl
from forumflow.operators.details import (
    FALLBACK_KIND,
    get_accepted_details,
    get_post_details,
)
from forumflow.operators.keyed import first_per_key, total
from forumflow.operators.listings import ListingParser, with_feed_codes
from forumflow.operators.ordered import order_by_time, with_previous
from forumflow.sources.tables import read_table

# Columns present in both a board's listing and its detail pages.
SHARED_COLUMNS = ("category", "date", "views", "comments")

# A layout alert fires when a day reaches both the minimum page count and the blank page share,
# unless the historical blank share is already at or above the maximum baseline.
ALERT_MIN_PAGES = 10
ALERT_BLANK_SHARE = 0.5
ALERT_MAX_BASELINE = 0.25


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct articles collected per category and how many of them have a body."""
    fields = ["post_id", "url", "date_text", "category"]
    articles = (
        Crawl.load(spark, data_dir, [ARTICLES], fields)
        .detail_outcomes()
        .groupBy("url")
        .agg(
            F.max_by("category", F.struct("crawled_at", "run_id")).alias("category"),
            F.bool_or("filled").alias("has_body"),
        )
    )
    counts = articles.groupBy("category").agg(
        F.count("*").alias("articles"), F.count_if("has_body").alias("with_body")
    )
    return counts.withColumn("coverage", F.col("with_body") / F.col("articles"))


def needless_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detail responses and bytes per run and kind that no post in the run needed.

    Exports filter these out before parsing, and a crawler could skip them without losing data.
    Responses without a post id also count as needless. Stopped runs are evaluated using only
    their captured listings.
    """
    crawl = Crawl.load(
        spark, data_dir, DETAIL_DATASETS, ["post_id", "url", "date_text"]
    )
    detail_responses = crawl.responses.filter(
        F.col("kind").isin(detail_kinds())
    ).select(
        "response_id",
        "run_id",
        "kind",
        dataset_of_kind(F.col("kind")).alias("dataset"),
        F.col("item_id").alias("post_id"),
        F.octet_length("body").alias("body_bytes"),
    )
    posts_needing_details = crawl.needy_posts().withColumn("needed", F.lit(True))
    is_needless = F.isnull("needed")
    return (
        requests.deduplicate_responses(detail_responses)
        .join(posts_needing_details, RUN_POST_KEY, "left")
        .groupBy("run_id", "kind")
        .agg(
            F.count("*").alias("responses"),
            total("body_bytes").alias("body_bytes"),
            F.count_if(is_needless).alias("needless"),
            total(F.when(is_needless, F.col("body_bytes"))).alias("needless_bytes"),
        )
    )


def article_tier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's articles by content source, and the fallbacks caused by a stale build id."""
    crawl = Crawl.load(spark, data_dir, [ARTICLES], ["post_id", "date_text"])
    has_content = F.col("filled")
    is_from_html = has_content & (F.col("detail.kind") == FALLBACK_KIND)
    is_stale = is_from_html & (F.col("main_status") == 404)
    counts = (
        crawl.detail_outcomes()
        .groupBy("run_id")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(has_content & ~is_from_html).alias("from_json"),
            F.count_if(is_from_html).alias("from_html"),
            F.count_if(~has_content).alias("without_text"),
            F.count_if(is_stale).alias("stale_build"),
            F.min(F.when(is_stale, F.col("main_fetched_at"))).alias("stale_since"),
        )
    )
    build_ids = requests.get_home_build_ids(crawl.responses).select(
        "run_id", "build_id"
    )
    return build_ids.join(counts, "run_id", "right")


def listing_detail_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches between board listings and detail pages per site and field."""
    responses = read_table(spark, data_dir, "responses")
    fields = [field_of(column) for column in SHARED_COLUMNS]
    parser = ListingParser([BOARD], ["post_id", *fields])
    pages = with_feed_codes(
        parser.accepted_pages(responses), read_table(spark, data_dir, "feeds")
    )
    join_keys = ["run_id", "post_id"]
    listing_position = F.struct("feed_id", "page", "pos").alias("place")
    listing_records = (
        parser.records(pages)
        .filter(F.col("post_id") != "")
        .select(*join_keys, "site", *fields, listing_position)
    )
    listings_with_details = first_per_key(
        listing_records, join_keys, F.col("place")
    ).join(get_post_details(responses, fields, [BOARD]), join_keys)

    field_comparisons = [
        F.struct(
            F.lit(column).alias("field_name"),
            F.col(field).alias("listed"),
            F.col("detail")[field].alias("shown"),
        )
        for column, field in zip(SHARED_COLUMNS, fields)
    ]
    in_listing = has_text("listed")
    in_detail = has_text("shown")
    is_equal = F.col("listed") == F.col("shown")
    return (
        listings_with_details.select("site", F.inline(F.array(*field_comparisons)))
        .groupBy("site", "field_name")
        .agg(
            F.count_if(in_listing & is_equal).alias("agree"),
            F.count_if(in_listing & in_detail & ~is_equal).alias("differ"),
            F.count_if(in_listing & ~in_detail).alias("listing_only"),
            F.count_if(~in_listing & in_detail).alias("detail_only"),
            F.count_if(~in_listing & ~in_detail).alias("neither"),
        )
    )


def unchanged_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detail fetches and bytes spent on unchanged post content per site and kind."""
    content_hash = digest(null_if_empty("content")).alias("text")
    fetches = get_accepted_details(
        read_table(spark, data_dir, "responses"), [content_hash, "body_bytes"]
    )
    order = order_by_time(["site", "kind", "item_id"], "fetched_at", "response_id")
    is_unchanged = F.col("text") == F.col("previous.text")
    return (
        with_previous(fetches, order, "text")
        .groupBy("site", "kind")
        .agg(
            F.count("*").alias("fetches"),
            F.count("previous").alias("refetches"),
            F.count_if(is_unchanged).alias("unchanged"),
            total(F.when(is_unchanged, F.col("body_bytes"))).alias("wasted_bytes"),
        )
    )


def layout_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a site's detail pages still load but have stopped yielding text."""
    details = get_accepted_details(
        read_table(spark, data_dir, "responses"), [has_text("content").alias("filled")]
    )
    daily_counts = details.groupBy(
        "site", "kind", utc_date("fetched_at").alias("fetch_date")
    ).agg(
        F.count("*").alias("pages"), F.count_if(~F.col("filled")).alias("blank_pages")
    )
    # Window partitions hold one row per day, so they stay small even for the largest site.
    baseline_window = (
        Window.partitionBy("site", "kind")
        .orderBy("fetch_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_shares = daily_counts.withColumns(
        {
            "blank_share": F.col("blank_pages") / F.col("pages"),
            "baseline": F.sum("blank_pages").over(baseline_window)
            / F.sum("pages").over(baseline_window),
        }
    )
    should_alert = (
        (F.col("pages") >= ALERT_MIN_PAGES)
        & (F.col("blank_share") >= ALERT_BLANK_SHARE)
        & (F.zeroifnull("baseline") < ALERT_MAX_BASELINE)
    )
    return daily_shares.withColumn("alert", should_alert)
