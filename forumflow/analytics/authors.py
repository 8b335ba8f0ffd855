"""Author activity and retention. An author is identified by site and trimmed name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions.text import null_if_empty, strip
from forumflow.operators.keyed import join_summary, total
from forumflow.operators.posts import read_current_posts
from forumflow.sources.storage import stage

_COUNTERS = ("views", "likes", "comments")


def author_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author's post count, engagement, active days and share of the site's posts."""
    return profile_authors(
        read_current_posts(spark, data_dir, "author", "post_date", *_COUNTERS)
    )


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly author retention, with cohorts defined by the month of the first post."""
    return monthly_cohorts(read_current_posts(spark, data_dir, "author", "post_date"))


def normalize_authors(posts: DataFrame) -> DataFrame:
    """Trim ``author`` and replace blank values with null."""
    return posts.withColumn("author", null_if_empty(strip("author")))


def profile_authors(posts: DataFrame) -> DataFrame:
    """Aggregate posts by site and author across all datasets, excluding posts with no author."""
    authored_posts = normalize_authors(posts).dropna(subset="author")
    author_stats = authored_posts.groupBy("site", "author").agg(
        F.count("*").alias("posts"),
        *[total(name).alias(name) for name in _COUNTERS],
        F.min("post_date").alias("first_date"),
        F.max("post_date").alias("last_date"),
        F.count_distinct("post_date").alias("active_days"),
    )
    profiles = stage(author_stats, "profiles")
    site_totals = profiles.groupBy("site").agg(F.sum("posts").alias("site_posts"))
    site_share = F.col("posts") / F.col("site_posts")
    return (
        join_summary(profiles, site_totals, ["site"])
        .withColumn("site_share", site_share)
        .drop("site_posts")
    )


def monthly_cohorts(posts: DataFrame) -> DataFrame:
    """Compute retention per dataset, first-post cohort, and month in which the cohort posted."""
    # Both the per-author set and the cohort window below are bounded by the number of months.
    author_months = (
        normalize_authors(posts)
        .dropna(subset=["author", "post_date"])
        .groupBy("site", "dataset", "author")
        .agg(F.collect_set(F.trunc("post_date", "month")).alias("months"))
    )
    months_later = F.months_between("month", "cohort").cast("int").alias("months_later")
    cohort_size = F.max("active_authors").over(Window.partitionBy("dataset", "cohort"))
    return (
        author_months.withColumn("cohort", F.array_min("months"))
        .withColumn("month", F.explode("months"))
        .groupBy("dataset", "cohort", months_later)
        .agg(F.count("*").alias("active_authors"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "retention": F.col("active_authors") / cohort_size,
            }
        )
    )
