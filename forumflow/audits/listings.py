"""Audits of listing pages: item outcomes and data quality checks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import ARTICLES, BOARD
from forumflow.functions import dates
from forumflow.functions import variants as V
from forumflow.functions.cases import evaluate_once, switch
from forumflow.operators import requests
from forumflow.operators.crawl import (
    POSITION_COLUMNS,
    RUN_POST_KEY,
    Crawl,
    is_missing_required_id,
)
from forumflow.operators.keyed import alias_columns, join_summary, total
from forumflow.operators.layouts import JSON_LAYOUTS
from forumflow.operators.listings import ListingParser, with_feed_codes
from forumflow.operators.ordered import order_by_number, with_previous
from forumflow.operators.paging import RUN_FEED_KEY, is_within_page_count
from forumflow.operators.runs import in_window, post_date
from forumflow.sources.storage import save, stage
from forumflow.sources.tables import read_table

QUARANTINED_OUTCOMES = ("invalid", "undated", "no_id")

_OUTCOME_FIELDS = ("post_id", "url", "date_text")
_ITEM_KEY = [*RUN_FEED_KEY, "page", "pos"]


def _load_unfiltered_crawl(spark: SparkSession, data_dir: str) -> Crawl:
    return replace(
        Crawl.load(spark, data_dir, fields=_OUTCOME_FIELDS), keep_unwanted=True
    )


def classify_listing_items(crawl: Crawl) -> DataFrame:
    """Return each raw item on the listed pages with its deduplication ``key`` and drop reason.

    ``fate`` holds the drop reason and is null for items that proceed to deduplication. The crawl
    must have ``keep_unwanted`` set.
    """
    items = crawl.reader.items(crawl.listed_pages)
    is_in_window = F.get("wanted", "pos")
    drop_reason = (
        F.when(~F.col("is_post"), "invalid")
        .when(is_in_window.isNull(), "undated")
        .when(~is_in_window, "outside")
        .when(F.col("is_cut"), "after_stop")
        .when(is_missing_required_id(), "no_id")
    )
    dedup_key = F.when(F.col("dataset") == BOARD.name, F.col("url")).otherwise(
        F.col("post_id")
    )
    return items.withColumns({"fate": drop_reason, "key": dedup_key})


def _deduplicate_items(classified: DataFrame) -> DataFrame:
    """Return the position of the first collected item for each key."""
    collected = classified.filter(F.col("fate").isNull())
    first_positions = collected.groupBy("run_id", "dataset", "key").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("place")
    )
    return first_positions.select("run_id", "place.feed_id", "place.page", "place.pos")


def listing_item_fates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the outcome of every listed item: 'kept', or the first reason it was dropped.

    The reasons are 'invalid', 'undated', 'outside', 'after_stop', 'no_id' and 'repeat'. Malformed
    items, as opposed to those that are just filtered out, are also written to a quarantine table.
    """
    classified = classify_listing_items(_load_unfiltered_crawl(spark, data_dir))
    # Join on position rather than key: positions are unique even when a post has many duplicates.
    # Hint a merge join, as Spark sizes this side from the compressed pages and might broadcast it.
    deduplicated = (
        _deduplicate_items(classified)
        .withColumn("if_first", F.lit("kept"))
        .hint("merge")
    )
    outcome = F.coalesce("fate", "if_first", F.lit("repeat")).alias("fate")
    labeled = classified.join(deduplicated, _ITEM_KEY, "left").select(
        *_ITEM_KEY, "dataset", "post_id", outcome, "response_id"
    )
    outcomes = stage(labeled, "fates")
    save(
        outcomes.filter(F.col("fate").isin(*QUARANTINED_OUTCOMES)),
        output_dir,
        "item_quarantine",
    )
    return outcomes.drop("response_id")


def record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, items, and records before and after deduplication, per run and feed."""
    crawl = _load_unfiltered_crawl(spark, data_dir)
    read_counts = crawl.listed_pages.groupBy(*RUN_FEED_KEY).agg(
        F.count("*").alias("pages"),
        F.sum("raw_rows").alias("items"),
        total(F.when(~F.col("is_cut"), F.col("hits"))).alias("collected"),
    )
    unique_counts = (
        _deduplicate_items(classify_listing_items(crawl))
        .groupBy(*RUN_FEED_KEY)
        .agg(F.count("*").alias("kept"))
    )
    feeds = crawl.extents.select(*RUN_FEED_KEY, "dataset")
    counts = stage(
        feeds.join(read_counts, RUN_FEED_KEY, "left")
        .join(unique_counts, RUN_FEED_KEY, "left")
        .fillna(0),
        "counts",
    )
    dataset_totals = counts.groupBy("run_id", "dataset").agg(
        F.sum("kept").alias("dataset_kept")
    )
    return join_summary(counts, dataset_totals, ["run_id", "dataset"]).select(
        *counts.columns, "dataset_kept"
    )


def page_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each feed's page count was derived and how many non-empty pages exceed it.

    A feed whose ``basis`` is 'overflow' declares more pages than can be numbered, so the work lists
    contain only some of them, or none. ``pages_beyond`` were captured, but most exports skip them.
    """
    crawl = Crawl.load(spark, data_dir, fields=["date_text"])
    feeds = crawl.extents.select(
        *RUN_FEED_KEY, "dataset", "basis", "declared_pages", "page_count"
    )
    non_empty_pages = crawl.pages.filter(
        F.col("is_read") & (F.col("raw_rows") > 0)
    ).join(feeds, RUN_FEED_KEY)
    excess_pages = non_empty_pages.filter(~is_within_page_count(F.col("page"))).groupBy(
        *RUN_FEED_KEY
    )
    metrics = {"pages_beyond": F.count("*"), "hits_beyond": F.sum("hits")}
    return feeds.join(
        excess_pages.agg(*alias_columns(metrics)), RUN_FEED_KEY, "left"
    ).fillna(0, list(metrics))


def cutoff_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report in-window posts a run missed by stopping early, and whether another run has them."""
    classified = classify_listing_items(_load_unfiltered_crawl(spark, data_dir))
    is_collected = F.col("fate").isNull()
    is_after_stop = F.col("fate") == "after_stop"
    per_run = (
        classified.filter((is_collected | is_after_stop) & (F.col("post_id") != ""))
        .groupBy("run_site", *RUN_POST_KEY)
        .agg(
            F.bool_or(is_collected).alias("is_kept"),
            F.min(
                F.when(is_after_stop, F.struct(*POSITION_COLUMNS, "stop_page"))
            ).alias("cut"),
        )
    )
    posts = stage(per_run, "posts")
    site_post_key = ["run_site", "dataset", "post_id"]
    across_runs = posts.groupBy(*site_post_key).agg(
        F.bool_or("is_kept").alias("kept_elsewhere")
    )
    return join_summary(
        posts.filter(~F.col("is_kept")), across_runs, site_post_key
    ).select(
        *RUN_POST_KEY, "cut.feed_id", "cut.page", "cut.stop_page", "kept_elsewhere"
    )


def undated_post_recovery(
    spark: SparkSession, data_dir: str, time_zone: str = "Asia/Seoul"
) -> DataFrame:
    """Report items dropped as undated that lenient parsing places in their run's date window.

    ``rule`` names the format that matched: 'compact', 'unpadded' or 'relative'. A relative date
    such as "3 hours ago" is resolved against the fetch time in the sites' time zone.
    """
    classified = classify_listing_items(_load_unfiltered_crawl(spark, data_dir))
    text = F.col("date_text")
    dates_by_rule = {
        "unpadded": dates.parse_unpadded_date(text),
        "compact": dates.iso_date(text),
        "relative": dates.parse_relative_date(text, "fetched_at", time_zone),
    }
    candidates = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), day.alias("post_date"))
            for rule, day in dates_by_rule.items()
        ]
    )
    first_match = F.slice(
        F.filter(candidates, lambda candidate: candidate["post_date"].isNotNull()), 1, 1
    )
    recovered = classified.filter(F.col("fate") == "undated").select(
        "*", F.inline(first_match)
    )
    return recovered.filter(in_window(F.col("post_date"))).select(
        *_ITEM_KEY, "dataset", "post_id", "date_text", "rule", "post_date"
    )


def crossposted_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report articles listed in multiple category feeds of a site, with feeds in crawl order."""
    parser = ListingParser([ARTICLES], ["post_id"])
    records = parser.records(
        parser.accepted_pages(read_table(spark, data_dir, "responses"))
    )
    feeds = read_table(spark, data_dir, "feeds").select("feed_id", "feed_rank", "code")
    per_feed = records.groupBy("site", "post_id", "feed_id").agg(
        F.count("*").alias("sightings")
    )
    articles = (
        per_feed.join(feeds, "feed_id")
        .groupBy("site", F.col("post_id").alias("article_id"))
        .agg(
            F.count("*").alias("feed_count"),
            F.sort_array(
                F.collect_list(F.struct("feed_rank", "feed_id", "code"))
            ).alias("feeds"),
            F.sum("sightings").alias("sightings"),
        )
    )
    feed_columns = [
        F.col("feeds.code").alias("feed_codes"),
        F.col("feeds")[0]["feed_id"].alias("first_feed_id"),
    ]
    return articles.filter(F.col("feed_count") > 1).select(
        "site", "article_id", "feed_count", *feed_columns, "sightings"
    )


def listing_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing page's date range and count posts newer than all on the previous page.

    Early stopping is only safe if feeds are sorted newest first.
    """
    pages = ListingParser(fields=["date_text"]).accepted_pages(
        read_table(spark, data_dir, "responses")
    )
    post_dates = F.array_compact(
        F.transform("items", lambda item: post_date(item["date_text"]))
    )
    dated_pages = (
        with_feed_codes(pages, read_table(spark, data_dir, "feeds"))
        .select(
            "response_id",
            "kind",
            *RUN_FEED_KEY,
            "page",
            evaluate_once(post_dates).alias("days"),
        )
        .filter(F.array_size("days") > 0)
        .withColumn("newest", F.array_max("days"))
    )
    out_of_order_dates = F.filter("days", lambda day: day > F.col("previous.newest"))
    return with_previous(
        dated_pages, order_by_number(["kind", *RUN_FEED_KEY], "page"), "page", "newest"
    ).select(
        "response_id",
        *RUN_FEED_KEY,
        "page",
        F.array_size("days").cast("bigint").alias("dated"),
        "newest",
        F.array_min("days").alias("oldest"),
        F.col("previous.page").alias("previous_page"),
        F.array_size(out_of_order_dates).cast("bigint").alias("out_of_order"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the item fields and JSON types of each listing kind to detect schema drift."""
    layouts = {dataset.listing_kind: layout for dataset, layout in JSON_LAYOUTS.items()}
    listings = requests.filter_successful(
        read_table(spark, data_dir, "responses"), list(layouts)
    )
    objects = switch(
        F.col("kind"),
        {kind: layout.raw_objects(F.col("body")) for kind, layout in layouts.items()},
    )
    # Append a null sentinel entry to each item; counting the sentinels gives the total item count.
    entries = F.transform(
        objects,
        lambda members: F.array_append(
            F.map_entries(
                F.transform_values(members, lambda _, value: V.json_type(value))
            ),
            None,
        ),
    )
    pages = listings.select(
        "response_id", "kind", "site", "fetched_at", F.flatten(entries).alias("entries")
    )
    field_stats = (
        requests.deduplicate_responses(pages)
        .select("*", F.explode("entries").alias("entry"))
        .groupBy(
            "kind",
            F.col("entry.key").alias("field_name"),
            F.col("entry.value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("items"),
            F.count_distinct("site").alias("sites"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    profile = stage(field_stats, "profile")
    is_field = F.col("field_name").isNotNull()
    totals = profile.filter(~is_field).select("kind", F.col("items").alias("all_items"))
    share = (F.col("items") / F.col("all_items")).alias("item_share")
    return (
        profile.filter(is_field)
        .join(totals, "kind")
        .select(
            "kind",
            "field_name",
            "json_type",
            "items",
            share,
            "sites",
            "first_seen",
            "last_seen",
        )
    )
