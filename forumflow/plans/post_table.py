"""The incrementally maintained current posts table and its deletion log."""

from __future__ import annotations

from collections.abc import Set
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.text import has_text
from forumflow.operators.changes import diff_rows
from forumflow.operators.crawl import POSITION_COLUMNS, Crawl
from forumflow.operators.keyed import last_per_key, union_by_name
from forumflow.operators.posts import (
    POST_KEY,
    POST_SCHEMA,
    POST_VALUE_COLUMNS,
    detect_deletions,
    merge_action,
    merge_posts,
    read_current_posts,
    cast_post_fields,
)
from forumflow.operators.runs import with_date_windows
from forumflow.plans.run_log import RunLog
from forumflow.sources.capture import Capture
from forumflow.sources.site_table import SiteTable, site_shard
from forumflow.sources.storage import (
    Table,
    empty_dataframe,
    resolve_output_folder,
    release,
    stage,
    stage_with_metrics,
)


@dataclass(frozen=True)
class _StagedRows:
    """A staged DataFrame and the table partitions it affects."""

    rows: DataFrame
    shards: Set[int]

    @classmethod
    def of(cls, df: DataFrame, name: str) -> _StagedRows:
        staged_df, metrics = stage_with_metrics(
            df, name, shards=F.collect_set(site_shard())
        )
        return cls(staged_df, set(metrics["shards"]))


class PostTable:
    """Table with one row per post, partitioned by site.

    Changes are detected from keys and crawl timestamps alone. A single write then replaces only the
    sites with changed posts, so reapplying a change is a no-op.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None):
        folder = resolve_output_folder(spark, output_dir, "current_posts")
        self._table = SiteTable(spark, folder, POST_SCHEMA)
        self._merged_runs = RunLog(spark, f"{folder}/merged_runs")
        self._removed = Table.of_job(spark, output_dir, "removed_posts")

    @classmethod
    def started(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> PostTable:
        """Open the table in ``output_dir``, initializing it from the latest snapshots if new."""
        post_table = cls(spark, output_dir)
        if not post_table._table.current():
            post_table._table.rewrite(read_current_posts(spark, data_dir))
        return post_table

    def read(self) -> DataFrame:
        return self._table.read()

    def versions(self) -> list[int]:
        return self._table.versions()

    def changes_between(self, start_version: int, end_version: int) -> DataFrame:
        """Diff two table versions with ``diff_rows``, reading only the rewritten partitions."""
        shards = self._table.rewritten(start_version, end_version)
        before, after = (
            self._table.read(shards, version)
            for version in (start_version, end_version)
        )
        return diff_rows(before, after, POST_KEY, long_texts=["content"])

    def merge(
        self, incoming: DataFrame, responses: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``incoming`` (one row per post) and return all stored posts with their ``action``.

        A deleted post is reinserted only if it was crawled after its deletion. If ``responses`` is
        given, the same write also removes the merged table's posts that they show as deleted.
        """
        return self._apply(self._changes(incoming), responses)

    def merge_runs(
        self, capture: Capture, responses: DataFrame | None = None
    ) -> DataFrame:
        """Upsert the posts from a capture's runs, as ``merge`` does.

        Merging is idempotent, so only new runs and runs whose responses or settings have changed
        are replayed. Response bodies of other runs are not read.
        """
        with self._merged_runs.changes(capture) as pending_capture:
            changes = (
                self._crawled_changes(pending_capture)
                if pending_capture
                else self._nothing()
            )
            return self._apply(changes, responses)

    def remove_deleted(self, snapshots: DataFrame, responses: DataFrame) -> DataFrame:
        """Remove posts that ``responses`` show as deleted since they were last stored or seen.

        Returns the deletion status of every post in the table or in ``snapshots``.
        """
        statuses = stage(self._verdicts(snapshots, responses), "verdicts")
        stored_statuses = statuses.join(self.read(), POST_KEY, "left_semi")
        self._write(self._nothing(), self._log_removals(stored_statuses))
        return statuses

    def _apply(self, changes: _StagedRows, responses: DataFrame | None) -> DataFrame:
        removals = self._nothing()
        if responses is not None:
            removals = self._log_removals(self._verdicts(changes.rows, responses))
        self._write(changes, removals)
        actions = changes.rows.select(*POST_KEY, "action")
        return self.read().join(actions, POST_KEY, "left").fillna("kept", ["action"])

    def _changes(self, incoming: DataFrame) -> _StagedRows:
        candidates = _StagedRows.of(
            incoming.select(*POST_KEY, *POST_VALUE_COLUMNS), "incoming"
        )
        changes = _StagedRows.of(
            self._changing(candidates.rows, candidates.shards), "changes"
        )
        release(candidates.rows)
        return changes

    def _crawled_changes(self, capture: Capture) -> _StagedRows:
        """Stage the capture's new and updated posts, cast to the table's column types.

        A post's key and crawl timestamp come from its listing, so the latest record is selected
        before any detail is parsed, and detail text is shuffled only for posts that get written.
        """
        shards = set(capture.runs.agg(F.collect_set(site_shard())).first()[0])
        latest_crawl = _build_latest_crawl(capture)
        crawl = replace(
            latest_crawl,
            choose=lambda df: self._changing(latest_crawl.choose(df), shards),
        )
        posts = cast_post_fields(crawl.posts())
        return _StagedRows.of(
            posts.select(*POST_KEY, *POST_VALUE_COLUMNS, "action"), "changes"
        )

    def _changing(self, incoming: DataFrame, shards: Set[int]) -> DataFrame:
        """Filter to posts that are new or newer than the stored row, and add their ``action``.

        Every incoming post must belong to one of the partitions in ``shards``.
        """
        if self._removed.current():
            last_deleted_at = F.max("deleted_at").alias("end")
            deletions = self._removed.read().groupBy(*POST_KEY).agg(last_deleted_at)
            is_active = F.col("end").isNull() | (F.col("crawled_at") > F.col("end"))
            incoming = (
                incoming.join(deletions, POST_KEY, "left").filter(is_active).drop("end")
            )
        crawl_time = F.struct("crawled_at")
        existing = self._table.read(shards).select(*POST_KEY, crawl_time.alias("old"))
        return (
            incoming.join(existing, POST_KEY, "left")
            .withColumn("action", merge_action(F.col("old"), crawl_time))
            .filter(F.col("action") != "kept")
            .drop("old")
        )

    def _verdicts(self, observed_posts: DataFrame, responses: DataFrame) -> DataFrame:
        known_posts = union_by_name(
            df.select(*POST_KEY, "crawled_at") for df in (self.read(), observed_posts)
        )
        return detect_deletions(known_posts, responses)

    def _log_removals(self, statuses: DataFrame) -> _StagedRows:
        """Log and return deleted posts. Logging precedes removal so a failure loses no entries."""
        removals = _StagedRows.of(
            statuses.filter("deleted").select(*POST_KEY, "deleted_at"), "removals"
        )
        if removals.shards or not self._removed.current():
            self._removed.append_unseen(removals.rows, *removals.rows.columns)
        return removals

    def _write(self, changes: _StagedRows, removals: _StagedRows) -> None:
        if shards := changes.shards | removals.shards:
            merged = merge_posts(self._table.read(shards), changes.rows).drop("action")
            self._table.rewrite(
                merged.join(removals.rows, POST_KEY, "left_anti"), shards
            )

    def _nothing(self) -> _StagedRows:
        return _StagedRows(
            empty_dataframe(self._table.spark, f"{POST_SCHEMA}, action string"), set()
        )


def _build_latest_crawl(capture: Capture) -> Crawl:
    """Build a crawl that keeps the latest record per post and drops records without a post id."""

    def get_latest_records(records: DataFrame) -> DataFrame:
        sort_key = F.struct("crawled_at", "run_id", *POSITION_COLUMNS)
        return last_per_key(records.filter(has_text("post_id")), POST_KEY, sort_key)

    return Crawl(
        capture.responses,
        with_date_windows(capture.runs),
        capture.feeds,
        choose=get_latest_records,
    )
