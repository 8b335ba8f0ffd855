"""Approximate analytics using mergeable sketches, for when exact results cost too much shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.analytics.authors import normalize_authors
from forumflow.datasets import dataset_of_kind, detail_kinds
from forumflow.functions.dates import format_month, utc_date
from forumflow.functions.text import words
from forumflow.operators import bloom
from forumflow.operators.keyed import with_rollup_levels
from forumflow.operators.posts import POST_KEY, read_current_posts
from forumflow.sources.storage import save
from forumflow.sources.tables import read_table

# 2**14 buckets give HyperLogLog a standard error of 0.8%.
_HLL_PRECISION = 14

# A quantile's rank error is at most 1 / accuracy, relative to the group size.
_QUANTILE_ACCURACY = 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct post and author counts by dataset and crawl month."""
    return estimate_distinct(read_table(spark, data_dir, "post_snapshots"))


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of views for each site and dataset."""
    return estimate_quantiles(read_current_posts(spark, data_dir, "views"))


def approx_frequent_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Estimate the words that make up at least ``min_share`` of each dataset's text."""
    posts = read_current_posts(spark, data_dir, "title", "content")
    return estimate_frequent_words(posts, min_share)


def approx_seen_posts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check requested posts against a Bloom filter of stored posts, saving the filter for reuse.

    There are no false negatives. Rarely, a new post is reported as seen (a false positive).
    """
    snapshots = read_table(spark, data_dir, "post_snapshots")
    bloom_filter = save(
        bloom.build_bloom_filter(snapshots, POST_KEY), output_dir, "seen_posts_filter"
    )
    kind, item_id = F.col("kind"), F.col("item_id")
    detail_responses = read_table(spark, data_dir, "responses").filter(
        kind.isin(detail_kinds()) & item_id.isNotNull()
    )
    requested_posts = detail_responses.select(
        "site", dataset_of_kind(kind).alias("dataset"), item_id.alias("post_id")
    )
    return bloom.with_membership(
        requested_posts.distinct(), POST_KEY, bloom_filter, "maybe_seen"
    )


def estimate_distinct(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct posts and authors from monthly HyperLogLog sketches.

    The sketches are merged for subtotal rows, in which rolled-up dimensions hold '*'.
    """
    author_hash = F.when(F.col("author").isNotNull(), F.xxhash64("site", "author"))
    dimensions = ["dataset", "crawl_month"]
    monthly_sketches = (
        normalize_authors(snapshots)
        .withColumn("crawl_month", format_month(utc_date("crawled_at")))
        .groupBy(*dimensions)
        .agg(
            F.hll_sketch_agg(F.xxhash64(*POST_KEY), _HLL_PRECISION).alias("posts"),
            F.hll_sketch_agg(author_hash, _HLL_PRECISION).alias("authors"),
        )
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in ("posts", "authors")
    ]
    return (
        with_rollup_levels(monthly_sketches, dimensions)
        .groupBy("depth", *dimensions)
        .agg(*estimates)
    )


def estimate_quantiles(posts: DataFrame) -> DataFrame:
    """Count posts with non-null views and estimate the view ``QUANTILES`` per site and dataset."""
    percentiles = F.percentile_approx(
        "views", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        percentiles[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    posts_with_views = posts.dropna(subset="views")
    return posts_with_views.groupBy("site", "dataset").agg(
        F.count("*").alias("posts"), *quantile_columns
    )


def estimate_frequent_words(posts: DataFrame, min_share: float) -> DataFrame:
    """Find each dataset's frequent words with a top-k sketch, avoiding a shuffle of all words.

    Every word that reaches ``min_share`` is returned. Counts are overestimated by less than a
    fifth of that share.
    """
    # The sketch's error is at most 3.5 / max_items_tracked, so at most ``top_k`` words can qualify.
    top_k, max_items_tracked = (
        F.lit(math.ceil(factor / min_share)) for factor in (1.25, 20)
    )
    frequent_words = F.call_function(
        "approx_top_k", F.col("word"), top_k, max_items_tracked
    )
    return (
        posts.select("dataset", F.explode(words("title", "content")).alias("word"))
        .groupBy("dataset")
        .agg(frequent_words.alias("frequent"), F.count("*").alias("total_words"))
        .select(
            "dataset", F.inline("frequent").alias("word", "occurrences"), "total_words"
        )
        .filter(F.col("occurrences") / F.col("total_words") >= min_share)
    )
