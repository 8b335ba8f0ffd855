"""Topic analytics: tag co-occurrence, keyword mentions and trending words."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions.text import clean_tags, words
from forumflow.operators.keyed import top_per_key, total
from forumflow.operators.posts import read_current_posts
from forumflow.session import get_shuffle_partitions
from forumflow.sources.storage import stage, stage_with_metrics

DEFAULT_KEYWORDS = ("ai", "remote", "junior", "offer", "contract")

_TAGS_PER_SLICE = 64


def tag_pairs(spark: SparkSession, data_dir: str, min_posts: int = 2) -> DataFrame:
    """Return the tag pairs that co-occur in at least ``min_posts`` posts, with their lift."""
    return frequent_tag_pairs(read_current_posts(spark, data_dir, "tags"), min_posts)


def keyword_mentions(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Compute the monthly share of each dataset's posts that mention each keyword."""
    mentions = find_mentions(keywords).alias("mentions")
    posts = read_current_posts(spark, data_dir, "post_date", "views", mentions)
    return compute_mention_shares(posts, F.col("mentions"))


def trending_terms(
    spark: SparkSession, data_dir: str, places: int = 20, min_posts: int = 5
) -> DataFrame:
    """Return each week's top words by week-over-week growth in share of posts."""
    posts = read_current_posts(spark, data_dir, "post_date", "title", "content")
    return rank_trending_words(posts, places, min_posts)


def frequent_tag_pairs(posts: DataFrame, min_posts: int) -> DataFrame:
    """Return pairs of cleaned tags sharing at least ``min_posts`` posts, with ``tag_a < tag_b``.

    Before pairs are generated, identical tag sets are deduplicated and tags that appear in fewer
    than ``min_posts`` posts are pruned, since they cannot be part of a frequent pair.
    """
    distinct_sets = (
        posts.groupBy(F.sort_array(clean_tags("tags")).alias("tags"))
        .agg(F.count("*").alias("posts"))
        .withColumn("set_id", F.monotonically_increasing_id())
        .filter(F.array_size("tags") > 0)
    )
    tag_sets, metrics = stage_with_metrics(
        distinct_sets, "tag_sets", posts=total("posts")
    )
    exploded_tags = tag_sets.select("set_id", "posts", F.explode("tags").alias("tag"))
    tag_counts = exploded_tags.groupBy("tag").agg(F.sum("posts").alias("tag_posts"))
    frequent_tags = stage(tag_counts.filter(F.col("tag_posts") >= min_posts), "tags")
    pruned_sets = (
        exploded_tags.join(frequent_tags, "tag")
        .groupBy("set_id", "posts")
        .agg(F.sort_array(F.collect_list("tag")).alias("tags"))
    )
    support_product = F.col("posts_a").cast("double") * F.col("posts_b")
    lift = F.col("posts") * float(metrics["posts"]) / support_product
    return (
        _generate_tag_pairs(pruned_sets)
        .groupBy("tag_a", "tag_b")
        .agg(F.sum("posts").alias("posts"))
        .filter(F.col("posts") >= min_posts)
        .join(frequent_tags.toDF("tag_a", "posts_a"), "tag_a")
        .join(frequent_tags.toDF("tag_b", "posts_b"), "tag_b")
        .select("tag_a", "tag_b", "posts", "posts_a", "posts_b", lift.alias("lift"))
    )


def _generate_tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """Generate all pairs within each sorted ``tags`` array, splitting long arrays across tasks."""
    num_tags = F.array_size("tags")
    slices = tag_sets.filter(num_tags > 1).withColumn(
        "start", F.explode(F.sequence(F.lit(1), num_tags, F.lit(_TAGS_PER_SLICE)))
    )
    left_tags = slices.repartition(
        get_shuffle_partitions(tag_sets.sparkSession), "set_id", "start"
    ).select(
        "*",
        F.posexplode(F.slice("tags", F.col("start"), _TAGS_PER_SLICE)).alias(
            "offset", "tag_a"
        ),
    )
    remaining_tags = F.slice("tags", F.col("start") + F.col("offset") + 1, num_tags)
    return left_tags.select("posts", "tag_a", F.explode(remaining_tags).alias("tag_b"))


def find_mentions(keywords: Sequence[str]) -> Column:
    """Build an array that flags whether each ``keyword`` is ``mentioned`` in the title or content.

    Only ASCII letters and digits count as word characters, so a keyword still matches with a
    Korean particle attached.
    """
    text = F.concat_ws("\n", "title", "content")

    def match_keyword(keyword: str) -> Column:
        pattern = f"(?i)(?<![a-z0-9]){re.escape(keyword)}(?![a-z0-9])"
        return F.struct(
            F.lit(keyword).alias("keyword"), text.rlike(pattern).alias("mentioned")
        )

    return F.array(*map(match_keyword, keywords))


def compute_mention_shares(posts: DataFrame, mentions: Column) -> DataFrame:
    """Aggregate ``find_mentions`` output by dataset, month and keyword, omitting empty months."""
    is_mentioned = F.col("mentioned")
    return (
        posts.dropna(subset="post_date")
        .select("*", F.inline(mentions))
        .groupBy(
            "dataset", F.trunc("post_date", "month").alias("post_month"), "keyword"
        )
        .agg(
            F.count("*").alias("posts"),
            F.count_if(is_mentioned).alias("mentions"),
            (F.count_if(is_mentioned) / F.count("*")).alias("mention_share"),
            total(F.when(is_mentioned, F.col("views"))).alias("views"),
        )
    )


def rank_trending_words(posts: DataFrame, places: int, min_posts: int) -> DataFrame:
    """Return the top words by ``growth`` for each week whose previous week has posts.

    Growth is the ratio of a word's share of posts this week to its share the previous week, with
    add-one smoothing on the word counts.
    """
    is_word = F.col("word") != ""
    word_counts = _count_weekly_words(posts).filter(
        ~is_word | (F.col("posts") >= min_posts)
    )
    word_counts = stage(word_counts, "word_counts")
    weekly_totals = word_counts.filter(~is_word & (F.col("previous_posts") > 0)).select(
        "week_start",
        F.col("posts").cast("double").alias("this_week"),
        F.col("previous_posts").cast("double").alias("last_week"),
    )
    smoothed_current = F.col("posts") + 1
    smoothed_previous = F.col("previous_posts") + 1
    growth = (
        smoothed_current * F.col("last_week") / (smoothed_previous * F.col("this_week"))
    )
    # With 25 decimal places, distinct ratios of counts below 10**12 never compare equal.
    count_ratio = smoothed_current.cast("decimal(13,0)") / smoothed_previous.cast(
        "decimal(24,0)"
    )
    sort_order = [count_ratio.desc(), F.desc("posts"), "word"]
    return (
        top_per_key(word_counts.filter(is_word), ["week_start"], sort_order, places)
        .join(weekly_totals, "week_start")
        .select(
            "week_start",
            "place",
            "word",
            "posts",
            "previous_posts",
            growth.alias("growth"),
        )
    )


def _count_weekly_words(posts: DataFrame) -> DataFrame:
    """Count the posts containing each word per week, alongside the previous week's count.

    The empty string is a sentinel word that counts all posts.
    """
    distinct_words = F.array_append(F.array_distinct(words("title", "content")), "")
    # Window partitions hold one row per week, so they stay small even for the most common word.
    previous_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        posts.dropna(subset="post_date")
        .select(
            F.trunc("post_date", "week").alias("week_start"),
            F.explode(distinct_words).alias("word"),
        )
        .groupBy("week_start", "word")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "previous_posts",
            F.coalesce(F.sum("posts").over(previous_week_window), F.lit(0)),
        )
    )
