"""The graph of posts that link to each other by address."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.text import split_on_whitespace
from forumflow.operators import graph
from forumflow.operators.keyed import join_summary
from forumflow.operators.posts import current_posts
from forumflow.sources.storage import stage
from forumflow.sources.tables import read_table

_PREFIX_BUCKETS = 1024


def build_link_graph(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The current posts that have an address (``node``, ``post_date``), and the links between them.

    A link is a token of a post's text that is exactly the address of another post.
    """
    # A token can only be an address if it opens like one. This bounded set of hashes drops nearly
    # all of the text before any shuffle, and never a true link.
    openings = snapshots.select(_prefix_bucket(F.col("url"))).distinct().collect()
    candidates = F.filter(
        split_on_whitespace("content"),
        lambda token: _prefix_bucket(token).isin([row[0] for row in openings]),
    )
    latest = current_posts(
        snapshots,
        [F.col("url").alias("node"), "post_date", candidates.alias("candidates")],
    )
    posts = stage(latest.dropna(subset="node"), "posts")

    mentions = posts.select(
        F.col("node").alias("src"), F.explode("candidates").alias("dst")
    )
    links = join_summary(
        mentions.filter(F.col("src") != F.col("dst")),
        posts.select(F.col("node").alias("dst")).distinct(),
        ["dst"],
    )
    return posts.drop("candidates"), stage(
        links.select("src", "dst").distinct(), "links"
    )


def _prefix_bucket(text: Column) -> Column:
    return F.pmod(F.hash(F.substring(text, 1, 5)), F.lit(_PREFIX_BUCKETS))


def post_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank posts by the links that other posts make to them (PageRank; the scores sum to 1)."""
    posts, links = build_link_graph(read_table(spark, data_dir, "post_snapshots"))
    ranks = graph.page_rank(stage(posts.select("node").distinct(), "nodes"), links)
    return ranks.select("node", "in_degree", "out_degree", "score").toDF(
        "url", "in_links", "out_links", "score"
    )


def discussion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the posts that links tie together, in either direction and across sites."""
    posts, links = build_link_graph(read_table(spark, data_dir, "post_snapshots"))
    clusters = graph.connected_components(posts.select("node").distinct(), links)
    return clusters.toDF("url", "cluster_url", "cluster_size")


def linked_post_reach(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 1, 31),
) -> DataFrame:
    """The posts published from ``start`` to ``end`` and all that they lead to, at any depth.

    An export of these can be read without following a link out of it.
    """
    posts, links = build_link_graph(read_table(spark, data_dir, "post_snapshots"))
    starts = (
        posts.filter(F.col("post_date").between(start, end)).select("node").distinct()
    )
    return graph.shortest_hops(starts, links).toDF("url", "hops", "start_url")
