"""Post volume and engagement metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.datasets import QUESTIONS
from forumflow.functions.dates import format_month, utc_date
from forumflow.functions.text import has_text, coalesce_to_empty, strip
from forumflow.operators.keyed import (
    alias_columns,
    join_summary,
    top_per_key,
    total,
    with_rollup_levels,
)
from forumflow.operators.ordered import (
    order_by_number,
    order_by_global_sort,
    with_row_number,
    with_running_sum,
)
from forumflow.operators.posts import COUNTERS, read_current_posts
from forumflow.sources.storage import stage


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per site, dataset and post date, with gaps filled and a rolling 7-day total."""
    return build_daily_series(
        read_current_posts(spark, data_dir, "post_date", "views", "comments")
    )


def engagement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posts, text coverage, counters and exact median views by dataset, category, month."""
    has_content = has_text("content").alias("filled")
    posts = read_current_posts(
        spark, data_dir, "category", "post_date", *COUNTERS, has_content
    )
    return rollup_engagement(posts, has_content=F.col("filled"))


def top_posts(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return the most viewed posts per site, dataset and month, with their share of its views."""
    posts = read_current_posts(spark, data_dir, "title", "post_date", "views", "likes")
    return most_viewed(posts, places)


def unanswered_questions(
    spark: SparkSession, data_dir: str, min_days: int = 7
) -> DataFrame:
    """Return questions still unanswered at least ``min_days`` after posting, ranked by views."""
    columns = ("title", "post_date", "views", "comments", "crawled_at")
    return rank_unanswered_questions(
        read_current_posts(spark, data_dir, *columns), min_days
    )


def build_daily_series(posts: DataFrame) -> DataFrame:
    """Build a zero-filled daily series per site and dataset, from first to last post date."""
    metrics = {
        "posts": F.count("*"),
        "views": total("views"),
        "comments": total("comments"),
    }
    is_active = F.col("post_date") == F.col("active_date")
    zero_filled_metrics = [
        F.when(is_active, F.col(name)).otherwise(0).alias(name) for name in metrics
    ]
    # Window partitions hold one row per day, so they stay small even for the largest site.
    series_window = Window.partitionBy("site", "dataset")
    gap_end_date = F.date_sub(
        F.lead("active_date").over(series_window.orderBy("active_date")), 1
    )
    rolling_7d_window = series_window.orderBy("post_date").rowsBetween(-6, 0)
    return (
        posts.dropna(subset="post_date")
        .groupBy("site", "dataset", F.col("post_date").alias("active_date"))
        .agg(*alias_columns(metrics))
        .withColumn("until", F.coalesce(gap_end_date, "active_date"))
        .withColumn("post_date", F.explode(F.sequence("active_date", "until")))
        .select("site", "dataset", "post_date", *zero_filled_metrics)
        .withColumn("posts_7d", F.sum("posts").over(rolling_7d_window))
    )


def rollup_engagement(posts: DataFrame, has_content: Column) -> DataFrame:
    """Aggregate dated posts by dataset, trimmed category and month, with subtotals.

    ``depth`` is the number of dimensions a row is grouped by; rolled-up dimensions hold '*'.
    """
    dimensions = ["dataset", "category", "post_month"]
    group_keys = ["depth", *dimensions]
    metrics = {
        "posts": F.count("*"),
        "with_content": F.count_if(has_content),
        **{name: total(name) for name in COUNTERS},
    }
    metric_sums = [F.sum(name).alias(name) for name in metrics]
    base_histogram = (
        posts.dropna(subset="post_date")
        .withColumn("category", coalesce_to_empty(strip("category")))
        .withColumn("post_month", format_month("post_date"))
        .groupBy(*dimensions, F.col("views").alias("value"))
        .agg(*alias_columns(metrics))
    )
    rollup_histogram = (
        with_rollup_levels(base_histogram, dimensions)
        .groupBy(*group_keys, "value")
        .agg(*metric_sums)
    )
    histogram = stage(rollup_histogram, "histogram")
    medians = compute_histogram_medians(
        histogram.dropna(subset="value"), group_keys, "value", "posts"
    )
    totals = histogram.groupBy(*group_keys).agg(*metric_sums)
    return totals.join(
        medians.withColumnRenamed("median", "median_views"), group_keys, "left"
    )


def compute_histogram_medians(
    histogram: DataFrame, keys: Sequence[str], value: str, count: str
) -> DataFrame:
    """Compute the exact ``median`` of each group from a histogram of its integer values.

    Spark's exact percentile would hold all of a group's distinct values in one task's memory.
    """
    cumulative_histogram = with_running_sum(
        histogram.select(*keys, value, count),
        order_by_number(keys, value),
        "last",
        F.col(count),
    )
    group_sizes = histogram.groupBy(*keys).agg(F.sum(count).alias("size"))
    cumulative_count = F.col("last")
    group_size = F.col("size")
    is_median_bin = (2 * (cumulative_count - F.col(count)) <= group_size) & (
        2 * cumulative_count >= group_size
    )
    return (
        join_summary(cumulative_histogram, group_sizes, keys)
        .filter(is_median_bin)
        .groupBy(*keys)
        .agg(F.avg(value).alias("median"))
    )


def most_viewed(posts: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` posts per site, dataset and month by views, then likes, then id.

    Posts with a null date or view count are excluded.
    """
    month = F.trunc("post_date", "month")
    group_keys = ["site", "dataset", "post_month"]
    dated_posts = posts.dropna(subset=["post_date", "views"]).withColumn(
        "post_month", month
    )
    candidates = stage(
        dated_posts.select(*group_keys, "post_id", "title", "views", "likes"), "rivals"
    )
    sort_order = [F.desc("views"), F.zeroifnull("likes").desc(), "post_id"]
    totals = candidates.groupBy(*group_keys).agg(F.sum("views").alias("all_views"))
    view_share = F.try_divide("views", "all_views").alias("view_share")
    top_ranked = top_per_key(candidates, group_keys, sort_order, places).join(
        totals, group_keys
    )
    return top_ranked.select(
        *group_keys, "place", "post_id", "title", "views", view_share
    )


def rank_unanswered_questions(posts: DataFrame, min_days: int) -> DataFrame:
    """Rank questions that were unanswered when last crawled, as ``priority`` within each site."""
    days_open = F.date_diff(utc_date("crawled_at"), "post_date")
    is_unanswered = (F.col("dataset") == QUESTIONS.name) & (F.col("comments") == 0)
    unanswered = posts.filter(is_unanswered & (days_open >= min_days)).select(
        "site", "post_id", "title", "post_date", days_open.alias("days_open"), "views"
    )
    sorted_df, order = order_by_global_sort(
        unanswered, ["site"], F.desc_nulls_last("views"), "post_date", "post_id"
    )
    return with_row_number(sorted_df, order, "priority").select(
        *unanswered.columns, "priority"
    )
