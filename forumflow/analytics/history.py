"""Change history of posts across consecutive snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.text import digest
from forumflow.operators.keyed import alias_columns, last_per_key
from forumflow.operators.ordered import order_by_time, with_previous, with_running_sum
from forumflow.operators.posts import POST_KEY
from forumflow.sources.storage import save, stage
from forumflow.sources.tables import read_table

_MICROS_PER_DAY = 86_400_000_000


def post_edit_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of each post's title and content, with validity intervals."""
    history = build_text_versions(read_table(spark, data_dir, "post_snapshots"))
    return save(history, output_dir, "post_edit_history")


def counter_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the views, likes and comments that each post gained between consecutive crawls."""
    return compute_counter_deltas(read_table(spark, data_dir, "post_snapshots"))


def build_text_versions(snapshots: DataFrame) -> DataFrame:
    """Return one row per post and ``version``, valid from its first snapshot to the next version.

    Snapshots without content are failed fetches and are ignored. Reverting an edit creates a new
    version.
    """
    snapshots = snapshots.filter(F.col("content") != "")
    # Run the ordered steps on hashes, so the full text is shuffled only once, in the final join.
    text_hash = digest(F.to_json(F.struct("title", "content"))).alias("text")
    hashed_snapshots = snapshots.select(
        *POST_KEY, "crawled_at", "snapshot_id", text_hash
    ).distinct()
    texts = snapshots.select("snapshot_id", "title", "content").dropDuplicates(
        ["snapshot_id"]
    )
    history = _collapse_unchanged_snapshots(hashed_snapshots).join(texts, "snapshot_id")
    columns = ["version", "title", "content", "valid_from", "valid_to", "sightings"]
    return history.select(*POST_KEY, *columns)


def _collapse_unchanged_snapshots(snapshots: DataFrame) -> DataFrame:
    """Collapse a post's consecutive snapshots with equal ``text``, keeping the first one's id."""
    order = order_by_time(POST_KEY, "crawled_at", "snapshot_id")
    is_changed = ~F.col("text").eqNullSafe(F.col("previous.text"))
    flagged = (
        with_previous(snapshots, order, "text")
        .withColumn("opens", is_changed)
        .drop("text", "previous")
    )
    is_version_start = F.col("opens")
    row_version = F.col("own_version")
    versioned = with_running_sum(
        stage(flagged, "edits"), order, "own_version", is_version_start.cast("int")
    )

    # The snapshot that starts a version also ends the previous one, so emit it for both.
    affected_versions = F.sequence(
        F.when(is_version_start & (row_version > 1), row_version - 1).otherwise(
            row_version
        ),
        row_version,
    )
    is_own_version = F.col("version") == row_version
    return (
        versioned.withColumn("version", F.explode(affected_versions.cast("array<int>")))
        .groupBy(*POST_KEY, "version")
        .agg(
            F.min(
                F.when(is_own_version & is_version_start, F.col("snapshot_id"))
            ).alias("snapshot_id"),
            F.min("crawled_at").alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("crawled_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("sightings"),
        )
    )


def compute_counter_deltas(snapshots: DataFrame) -> DataFrame:
    """Return counter deltas for each post and crawl after the first.

    Snapshots of a post with the same timestamp are deduplicated to the highest ``snapshot_id``.
    """
    counters = ("views", "likes", "comments")
    crawl_key = [*POST_KEY, "crawled_at"]
    counter_snapshots = snapshots.select(*crawl_key, "snapshot_id", *counters)
    crawls = last_per_key(counter_snapshots, crawl_key, F.col("snapshot_id"))
    lagged = with_previous(
        crawls, order_by_time(POST_KEY, "crawled_at"), "crawled_at", *counters
    )

    previous = F.col("previous")
    deltas = {f"{name}_gained": F.col(name) - previous[name] for name in counters}
    elapsed_days = (
        F.unix_micros("crawled_at") - F.unix_micros(previous["crawled_at"])
    ) / _MICROS_PER_DAY
    return lagged.filter(previous.isNotNull()).select(
        *crawl_key,
        previous["crawled_at"].alias("previous_at"),
        *alias_columns(deltas),
        (deltas["views_gained"] / elapsed_days).alias("views_per_day"),
        (F.least(*deltas.values(), F.lit(0)) < 0).alias("fell"),
    )
