"""Run-level audits: checkpoints, date window coverage and changes between runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions.dates import utc_date
from forumflow.functions.text import digest
from forumflow.operators import checkpoints
from forumflow.operators.crawl import POSITION_COLUMNS, RUN_POST_KEY, Crawl
from forumflow.operators.ordered import order_by_time, with_previous
from forumflow.operators.posts import cast_post_fields
from forumflow.operators.runs import (
    join_run_feeds,
    in_window,
    is_valid,
    with_date_windows,
)
from forumflow.sources.storage import stage
from forumflow.sources.tables import read_table


def checkpoint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each checkpoint's usability and record counts, and whether a restart would use it."""
    inspected = checkpoints.inspect(
        read_table(spark, data_dir, "crawl_checkpoints"), ["content_text"]
    )
    finished_records = F.filter(
        "records", lambda record: F.length(record["content_text"]) > 0
    )
    checkpoint_stats = inspected.withColumns(
        {
            "finished": F.array_size(finished_records).cast("bigint"),
            "records": F.array_size("records").cast("bigint"),
        }
    )
    return checkpoints.with_chosen_flag(stage(checkpoint_stats, "checkpoints")).select(
        "checkpoint_id",
        "run_id",
        "stage",
        "usable",
        "last_page",
        "records",
        "finished",
        "chosen",
    )


def run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the posts 'added', 'removed' or 'changed' since the previous run of a forum.

    Only dates covered by both runs are compared. Change detection ignores counters and any content
    that one of the runs failed to fetch.
    """
    crawl = Crawl.load(
        spark, data_dir, fields=["post_id", "url", "date_text", "title", "content"]
    )
    posts = cast_post_fields(crawl.posts()).filter(F.col("post_id").isNotNull())
    comparable_posts = (
        posts.withColumn(
            "version", F.struct("title", digest("content").alias("content"))
        )
        .join(_pair_consecutive_runs(crawl.runs), "run_id")
        .filter(in_window(F.col("post_date")))
    )

    def get_version(run_id_col: str) -> Column:
        return F.min_by(
            "version",
            F.when(F.col("run_id") == F.col(run_id_col), F.struct(*POSITION_COLUMNS)),
        )

    pairs = comparable_posts.groupBy(
        "later_run_id", "previous_run_id", "dataset", "post_id"
    ).agg(
        get_version("previous_run_id").alias("old"),
        get_version("later_run_id").alias("new"),
    )
    old, new = F.col("old"), F.col("new")
    is_changed = ~old["title"].eqNullSafe(new["title"]) | (
        old["content"] != new["content"]
    )
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(is_changed, "changed")
    )
    changes = pairs.withColumnRenamed("later_run_id", "run_id").withColumn(
        "change", change_type
    )
    return changes.filter(F.col("change").isNotNull()).select(
        *RUN_POST_KEY, "previous_run_id", "change"
    )


def _pair_consecutive_runs(runs: DataFrame) -> DataFrame:
    """Pair a forum's consecutive valid runs with their shared window; emit two rows per pair."""
    order = order_by_time(["site", "crawler", "feed_id"], "started_at", "run_id")
    lagged_runs = with_previous(
        runs.filter(is_valid()), order, "run_id", "start_date", "end_date"
    )
    pairs = lagged_runs.filter(F.col("previous").isNotNull()).select(
        F.col("run_id").alias("later_run_id"),
        F.col("previous.run_id").alias("previous_run_id"),
        F.greatest("start_date", "previous.start_date").alias("start_date"),
        F.least("end_date", "previous.end_date").alias("end_date"),
    )
    return pairs.withColumn(
        "run_id", F.explode(F.array("later_run_id", "previous_run_id"))
    )


def window_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's merged date ranges requested by runs, and the gaps between them.

    A run cannot cover dates after it started. A null ``first_day`` means no lower bound.
    """
    runs = with_date_windows(read_table(spark, data_dir, "crawl_runs")).filter(
        is_valid()
    )
    first_day = F.col("first_day")
    last_day = F.col("last_day")
    requested_ranges = (
        runs.withColumn("first_day", F.col("start_date"))
        .withColumn("last_day", F.least("end_date", utc_date("started_at")))
        .filter(first_day.isNull() | (first_day <= last_day))
    )
    # Pre-aggregate by first day to bound each feed's window partition at one row per date.
    feed_ranges = (
        join_run_feeds(requested_ranges, read_table(spark, data_dir, "feeds"))
        .groupBy("feed_id", "first_day")
        .agg(F.max(last_day).alias("last_day"), F.count("*").alias("runs"))
    )
    window = Window.partitionBy("feed_id").orderBy(first_day)
    covered_until = F.max(last_day).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = F.date_diff(first_day, "reached") > 1
    merged_ranges = (
        feed_ranges.withColumn("reached", covered_until)
        .withColumn("stretch", F.count_if(is_after_gap).over(window))
        .groupBy("feed_id", "stretch")
        .agg(
            F.min(F.struct(first_day, "reached")).alias("opening"),
            F.max(last_day).alias("last_day"),
            F.sum("runs").alias("runs"),
        )
        .select("feed_id", "opening.*", "last_day", "runs")
    )

    def build_range(start: Column, end: Column, run_count: Column) -> Column:
        return F.struct(
            start.alias("first_day"),
            end.alias("last_day"),
            (run_count > 0).alias("covered"),
            run_count.alias("runs"),
        )

    gap = build_range(
        F.date_add("reached", 1), F.date_sub(first_day, 1), F.lit(0).cast("bigint")
    )
    gap_and_range = F.array(
        F.when(is_after_gap, gap), build_range(first_day, last_day, F.col("runs"))
    )
    return merged_ranges.select("feed_id", F.inline(F.array_compact(gap_and_range)))
