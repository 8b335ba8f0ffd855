"""Audits of the HTTP request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.datasets import QUESTIONS, SOCIAL_DATASETS, listing_kinds
from forumflow.functions.cases import switch
from forumflow.functions.dates import utc_date
from forumflow.operators import requests
from forumflow.operators.crawl import Crawl
from forumflow.operators.keyed import alias_columns, join_summary, total
from forumflow.operators.ordered import Ordering, with_running_max
from forumflow.sources.storage import stage
from forumflow.sources.tables import read_table

# Rate limit of each crawler, in requests per second. The board crawler has no limit.
RATE_CAPS = {"articles": 8, "social": 6}

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_BLOCK = 10 * _MICROS_PER_SECOND


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts by status class, retries and bytes per site, request kind and UTC day."""
    return count_daily_attempts(read_table(spark, data_dir, "responses"))


def count_daily_attempts(responses: DataFrame) -> DataFrame:
    """Count deduplicated responses by fetch date; the status class counts sum to ``attempts``."""
    status = F.col("status")
    status_classes = {
        "succeeded": status == 200,
        "throttled": status == 429,
        "refused": status.isin(401, 403, 404),
        "server_errors": status.between(500, 599),
        "transport_errors": status.isNull(),
    }
    counts = {name: F.count_if(condition) for name, condition in status_classes.items()}
    return (
        requests.deduplicate_responses(
            responses.withColumn("size", F.octet_length("body"))
        )
        .groupBy("site", "kind", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("attempts"),
            *alias_columns(counts),
            (F.count("*") - sum(counts.values())).alias("other_statuses"),
            F.count_if(F.col("attempt") > 1).alias("retries"),
            total("size").alias("body_bytes"),
        )
    )


def rate_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's request rate over a one-second sliding window with its rate limit."""
    runs = read_table(spark, data_dir, "crawl_runs")
    caps = runs.select(
        "run_id", switch(F.col("crawler"), RATE_CAPS).alias("rate_cap")
    ).dropna()
    responses = read_table(spark, data_dir, "responses").join(caps, "run_id")
    load = F.col("load")
    peak_micros = F.max_by("micros", F.struct(load, -F.col("micros")))
    return (
        compute_sliding_window_load(responses, ["run_id", "rate_cap"])
        .groupBy("run_id", "rate_cap")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.max(load).alias("peak_load"),
            F.timestamp_micros(peak_micros).alias("peak_at"),
            total(F.when(load > F.col("rate_cap"), F.col("attempts"))).alias(
                "over_cap"
            ),
            F.sum("throttled").alias("throttled"),
        )
    )


def compute_sliding_window_load(responses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count attempts per group and timestamp (``micros``), and in the trailing second (``load``).

    Rows are partitioned into time blocks to spread a large group over many tasks. Rows in the last
    second of a block are replicated to the next block, whose first windows overlap them.
    """
    attempt_counts = (
        responses.select(*keys, "fetched_at", "response_id", "status")
        .distinct()
        .groupBy(*keys, F.unix_micros("fetched_at").alias("micros"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(F.col("status") == 429).alias("throttled"),
        )
    )
    source_block = F.floor(F.col("micros") / _MICROS_PER_BLOCK)
    overlap_block = F.floor((F.col("micros") + _MICROS_PER_SECOND) / _MICROS_PER_BLOCK)
    # Subtract two running sums, because Spark would recompute a sliding frame for every row.
    window = Window.partitionBy(*keys, "block").orderBy("micros")
    running_sum, lagged_sum = (
        F.sum("attempts").over(window.rangeBetween(Window.unboundedPreceding, end))
        for end in (0, -_MICROS_PER_SECOND)
    )
    return (
        attempt_counts.withColumn(
            "block", F.explode(F.sequence(source_block, overlap_block))
        )
        .withColumn("load", running_sum - F.coalesce(lagged_sum, F.lit(0)))
        .filter(F.col("block") == source_block)
        .drop("block")
    )


def outage_episodes(
    spark: SparkSession, data_dir: str, min_failures: int = 3
) -> DataFrame:
    """Report each site's streaks of consecutive failed attempts and when it recovered."""
    streaks = find_failure_streaks(read_table(spark, data_dir, "responses"))
    return streaks.filter(F.col("failures") >= min_failures)


def find_failure_streaks(responses: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failures on a site, across all runs and kinds."""
    failed_url = F.when(requests.is_failure(F.col("status")), F.col("url")).alias(
        "failed_url"
    )
    attempts = responses.select("site", "fetched_at", "response_id", failed_url)
    # Scan in reverse time order to tag all failures in a streak with the response that ended it.
    reverse_key = F.struct(-F.unix_micros("fetched_at"), F.bitwise_not("response_id"))
    reverse_order = Ordering(
        ["site"], ["rewind"], -F.floor(F.unix_seconds("fetched_at") / 60)
    )
    recovery = F.when(F.col("failed_url").isNull(), F.struct("rewind", "fetched_at"))
    timeline = attempts.distinct().withColumn("rewind", reverse_key)
    return (
        with_running_max(timeline, reverse_order, "recovery", recovery)
        .filter(F.col("failed_url").isNotNull())
        .groupBy("site", "recovery")
        .agg(
            F.max_by("response_id", "rewind").alias("first_response_id"),
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("failures"),
            F.count_distinct("failed_url").alias("urls"),
        )
        .withColumn("recovered_at", F.col("recovery.fetched_at"))
        .drop("recovery")
    )


def expired_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the progress of social runs whose login expired, leaving their exports incomplete."""
    crawl = Crawl.load(spark, data_dir, SOCIAL_DATASETS)
    outcomes = stage(
        requests.get_request_outcomes(crawl.responses, listing_kinds(SOCIAL_DATASETS)),
        "outcomes",
    )
    outcome = F.col("outcome")
    auth_failure = F.struct(
        F.col("fetched_at").alias("expired_at"), "response_id", "feed_id", "page"
    )
    expiries = (
        outcomes.filter(outcome == "auth_failed")
        .groupBy("run_id")
        .agg(F.min(auth_failure).alias("expiry"))
    )
    is_ok_before_expiry = (outcome == "ok") & (
        F.col("fetched_at") < F.col("expiry.expired_at")
    )
    progress = (
        join_summary(outcomes, expiries, ["run_id"])
        .groupBy("run_id", "expiry")
        .agg(F.count_if(is_ok_before_expiry).alias("pages_before"))
    )
    declared_pages = crawl.page_counts.groupBy("run_id").agg(
        F.sum("page_count").alias("pages")
    )
    social_runs = crawl.runs.filter(F.col("crawler") == QUESTIONS.crawler)
    return (
        progress.join(social_runs, "run_id", "left_semi")
        .join(declared_pages, "run_id", "left")
        .select(
            "run_id",
            "expiry.expired_at",
            "expiry.feed_id",
            "expiry.page",
            "pages_before",
            F.zeroifnull("pages").alias("pages_declared"),
        )
    )
