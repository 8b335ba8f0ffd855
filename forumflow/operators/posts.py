"""Build and maintain the typed posts table shared by all datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import BOARD, dataset_of_kind, detail_kinds
from forumflow.functions.text import null_if_empty, to_count
from forumflow.operators.details import FALLBACK_KIND
from forumflow.operators.keyed import last_per_key, join_summary
from forumflow.operators.runs import post_date
from forumflow.sources.tables import SCHEMAS, read_table

# Post ids are not unique across sites or datasets.
POST_KEY = ["site", "dataset", "post_id"]
COUNTERS = ("views", "likes", "dislikes", "comments")
POST_VALUE_COLUMNS = (
    "title",
    "author",
    "post_date",
    "url",
    "content",
    "category",
    *COUNTERS,
    "tags",
    "crawled_at",
)
POST_SCHEMA = SCHEMAS["post_snapshots"].replace("snapshot_id bigint,", "")

_TEXT_COLUMNS = ("post_id", "title", "author", "url", "content", "category")


def cast_post_fields(records: DataFrame) -> DataFrame:
    """Cast string fields to their target types, convert '' to null, and add ``post_date``."""
    tags = F.array_remove(F.split("tags", ", "), "")
    conversions = {
        **{name: null_if_empty(name) for name in _TEXT_COLUMNS},
        **{name: to_count(name) for name in COUNTERS},
        "tags": F.when(F.array_size(tags) > 0, tags),
    }
    typed_columns = {
        name: value for name, value in conversions.items() if name in records.columns
    }
    return records.withColumns(
        {**typed_columns, "post_date": post_date(F.col("date_text"))}
    )


def snapshot_order() -> Column:
    """Return the sort key for snapshots. Late-arriving older ones never supersede newer ones."""
    return F.struct("crawled_at", "snapshot_id")


def current_posts(
    snapshots: DataFrame, columns: Sequence[str | Column] = POST_VALUE_COLUMNS
) -> DataFrame:
    """Return each post's key and the given columns or aliased expressions of its latest snapshot.

    Only the requested columns are shuffled, so prefer a derived value over a long text column.
    """
    projected = snapshots.select(
        *POST_KEY, *columns, snapshot_order().alias("_recency")
    )
    return last_per_key(projected, POST_KEY, F.col("_recency")).drop("_recency")


def read_current_posts(
    spark: SparkSession, data_dir: str, *columns: str | Column
) -> DataFrame:
    """Apply ``current_posts`` to the snapshots in ``data_dir``. Defaults to all columns."""
    return current_posts(
        read_table(spark, data_dir, "post_snapshots"), columns or POST_VALUE_COLUMNS
    )


def merge_posts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming posts into stored posts and record the result for each in ``action``.

    Both inputs must have one row per post. Only a strictly later crawl replaces a stored row, and
    it never overwrites content or tags with null: missing values mean a failed fetch, not an edit.
    """
    old, new = F.col("old"), F.col("new")
    joined = stored.select(*POST_KEY, F.struct(*POST_VALUE_COLUMNS).alias("old")).join(
        incoming.select(*POST_KEY, F.struct(*POST_VALUE_COLUMNS).alias("new")),
        POST_KEY,
        "full",
    )
    updated = new
    for name in ("content", "tags"):
        updated = updated.withField(name, F.coalesce(new[name], old[name]))
    action = merge_action(old, new)
    merged_row = F.when(action == "updated", updated).otherwise(F.coalesce(old, new))
    return joined.withColumns({"row": merged_row, "action": action}).select(
        *POST_KEY, "row.*", "action"
    )


def merge_action(old: Column, new: Column) -> Column:
    """Return 'inserted', 'updated' or 'kept' for two post structs, either of which may be null.

    A null ``crawled_at`` sorts first: it never replaces a row, and any non-null value replaces it.
    """
    old_crawled_at = old["crawled_at"]
    new_crawled_at = new["crawled_at"]
    is_later = F.coalesce(new_crawled_at > old_crawled_at, new_crawled_at.isNotNull())
    return F.when(old.isNull(), "inserted").when(is_later, "updated").otherwise("kept")


def detect_deletions(observations: DataFrame, responses: DataFrame) -> DataFrame:
    """Return when each observed post was last seen live and when its page first 404ed after that.

    A 404 from an article's JSON URL is ignored because the build id in the URL may be stale.
    If a post has no last-seen timestamp, any other 404 counts as a deletion.
    """
    kind = F.col("kind")
    status = F.col("status")
    last_alive_at = F.col("last_alive_at")
    details = responses.filter(kind.isin(detail_kinds()) & F.col("item_id").isNotNull())
    keyed_details = details.withColumns(
        {"dataset": dataset_of_kind(kind), "post_id": F.col("item_id")}
    )
    crawled = observations.select(*POST_KEY, "crawled_at", F.lit(True).alias("known"))
    fetched = keyed_details.filter(status == 200).select(
        *POST_KEY, "fetched_at", F.lit(False)
    )
    last_seen = (
        crawled.union(fetched)
        .groupBy(*POST_KEY)
        .agg(
            F.max("crawled_at").alias("last_alive_at"),
            F.bool_or("known").alias("known"),
        )
        .filter("known")
        .drop("known")
    )
    not_found = keyed_details.filter(
        (status == 404) & kind.isin(FALLBACK_KIND, *BOARD.detail_kinds)
    )
    is_later = last_alive_at.isNull() | (F.col("fetched_at") > last_alive_at)
    later_not_found = join_summary(not_found, last_seen, POST_KEY).filter(is_later)
    deletions = later_not_found.groupBy(*POST_KEY).agg(
        F.min("fetched_at").alias("deleted_at")
    )
    return last_seen.join(deletions, POST_KEY, "left").withColumn(
        "deleted", F.col("deleted_at").isNotNull()
    )
