"""Streaming jobs that process incoming post snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.text import has_text
from forumflow.operators.keyed import first_per_key
from forumflow.operators.posts import POST_KEY, POST_VALUE_COLUMNS, snapshot_order
from forumflow.sources.storage import resolve_output_folder
from forumflow.sources.tables import read_stream
from forumflow.streaming.sinks import (
    DeduplicatedTable,
    MergeOnReadTable,
    for_each_batch,
)

_NEW_POSTS_SCHEMA = """site string, dataset string, post_id string,
    snapshot_id bigint, title string, crawled_at timestamp"""


def stream_new_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Emit each post exactly once, using its earliest snapshot in the first batch containing it."""
    snapshots = read_stream(spark, data_dir, "post_snapshots").select(
        *POST_KEY, "snapshot_id", "title", "crawled_at"
    )
    folder = resolve_output_folder(spark, output_dir, "stream_new_posts")
    posts = open_new_posts_table(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        earliest_snapshots = first_per_key(batch, POST_KEY, snapshot_order())
        posts.add(earliest_snapshots.hint("rebalance", "site"), batch_id)

    for_each_batch(snapshots, folder, process_batch, every_seconds)
    return posts.read()


def open_new_posts_table(spark: SparkSession, folder: str) -> DeduplicatedTable:
    """Open the output table of ``stream_new_posts``. It is readable while the stream runs."""
    return DeduplicatedTable(
        spark, f"{folder}/table", _NEW_POSTS_SCHEMA, POST_KEY, F.xxhash64("site")
    )


def stream_upsert_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Upsert snapshots into a table of current posts, preserving content when a fetch fails.

    A late-arriving older snapshot can backfill missing content, but never overwrites newer values.
    """
    folder = resolve_output_folder(spark, output_dir, "stream_upsert_posts")
    snapshots = read_stream(spark, data_dir, "post_snapshots").withColumn(
        "content_recency", F.when(has_text("content"), snapshot_order())
    )
    posts = MergeOnReadTable(
        spark, f"{folder}/table", snapshots.schema, merge_sightings
    )
    for_each_batch(
        snapshots,
        folder,
        lambda batch, batch_id: posts.add(merge_sightings(batch), batch_id),
        every_seconds,
    )
    return posts.read().select(*POST_KEY, *POST_VALUE_COLUMNS, "snapshot_id")


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Return one row per post with its latest values, choosing content by ``content_recency``."""
    values = F.struct(
        "snapshot_id", *[name for name in POST_VALUE_COLUMNS if name != "content"]
    )
    merged = sightings.groupBy(*POST_KEY).agg(
        F.max_by(values, snapshot_order()).alias("latest"),
        F.max_by("content", "content_recency").alias("content"),
        F.max("content_recency").alias("content_recency"),
    )
    return merged.select(*POST_KEY, "latest.*", "content", "content_recency")
