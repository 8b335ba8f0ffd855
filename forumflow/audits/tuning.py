"""Metrics for tuning crawler settings: streak limits, retries, backoff and run durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import BOARD, detail_kinds, listing_kinds
from forumflow.functions.cases import switch
from forumflow.functions.text import strip
from forumflow.operators import requests
from forumflow.operators.crawl import Crawl
from forumflow.operators.ordered import (
    order_by_number,
    order_by_time,
    find_first_streak,
    with_running_max,
    with_running_sum,
)
from forumflow.operators.paging import RUN_FEED_KEY, empty_page_streak
from forumflow.sources.tables import read_table

# Backoff in seconds before each attempt. Board detail requests use a constant backoff.
BACKOFF_SECONDS = {2: 0.5, 3: 1.0, 4: 2.0}
BOARD_BACKOFF_SECONDS = 0.25


def streak_limit_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend each feed's minimum ``streak_limit`` to collect all reachable in-window posts.

    Only captured posts are considered. ``runs`` counts the runs that captured in-window posts, and
    ``runs_cut_short`` those that the current limit stops too early. Posts after the empty pages
    that end a board crawl are unreachable with any limit; ``runs_out_of_reach`` counts the runs
    with such posts. The recommendation is null if no posts are reachable.
    """
    pages = Crawl.load(spark, data_dir, fields=["date_text"]).listed_pages
    order = order_by_number(RUN_FEED_KEY, "page")
    is_hit = F.col("hits") > 0
    end_pages = find_first_streak(
        pages, order, {"empty": empty_page_streak()}
    ).withColumnRenamed("page", "end")
    running_hits = with_running_sum(pages, order, "hit_pages", is_hit.cast("int"))
    # Group each page that has hits with the consecutive zero-hit pages before it.
    segment_id = (F.col("hit_pages") - is_hit.cast("int")).alias("approach")
    segments = running_hits.groupBy(*RUN_FEED_KEY, "streak_limit", segment_id).agg(
        F.count("*").alias("pages"),
        F.max(F.when(is_hit, F.col("page"))).alias("hit_page"),
    )
    is_unreachable = (F.col("hit_page") > F.col("end")).eqNullSafe(True)
    per_run = (
        segments.dropna(subset="hit_page")
        .join(end_pages, RUN_FEED_KEY, "left")
        .groupBy(*RUN_FEED_KEY, "streak_limit")
        .agg(
            F.max(F.when(~is_unreachable, F.col("pages"))).alias("needed"),
            F.bool_or(is_unreachable).alias("out_of_reach"),
        )
    )
    return per_run.groupBy("feed_id", "streak_limit").agg(
        F.max("needed").alias("needed_limit"),
        F.count("*").alias("runs"),
        F.count_if(F.col("needed") > F.col("streak_limit")).alias("runs_cut_short"),
        F.count_if("out_of_reach").alias("runs_out_of_reach"),
    )


def retry_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by kind and the first attempt that returned a usable body (null if none did).

    A non-retryable failure ends a request, and later attempts are ignored. Rows where
    ``within_budget`` is false show what a higher attempt limit would have recovered.
    """
    attempts = requests.get_request_attempts(read_table(spark, data_dir, "responses"))
    outcome = F.col("outcome")
    terminal_attempt = F.when(
        outcome.isNotNull(), F.struct("attempt", "response_id", outcome)
    )
    successful_attempt = F.when(
        F.col("final.outcome") == "ok", F.col("final.attempt")
    ).alias("attempt")
    counts = (
        attempts.withColumn("outcome", requests.terminal_outcome())
        .groupBy(*requests.REQUEST_KEY)
        .agg(F.min(terminal_attempt).alias("final"))
        .groupBy("kind", successful_attempt)
        .agg(F.count("*").alias("requests"))
    )
    return counts.withColumn("within_budget", requests.is_within_attempt_limit())


def backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the delay before each retry against the crawler's backoff and the site's Retry-After.

    The delay is measured from the previous attempt's latest response fetched at or before the
    retry; if there is none, nothing is checked. After status 429, the Retry-After seconds replace
    the backoff, and the backoff doubles if the header is missing.
    """
    responses, headers = (
        read_table(spark, data_dir, n) for n in ("responses", "retry_headers")
    )
    previous = F.col("previous")
    retry_after_text = F.regexp_extract(
        strip(previous.retry_after), r"\A[0-9]+(\.[0-9]+)?\z", 0
    )
    retry_after = retry_after_text.try_cast("double")
    delay = (F.unix_micros("fetched_at") - previous.at) / 1e6
    base_backoff = switch(F.col("attempt"), BACKOFF_SECONDS)
    throttled_backoff = F.when(
        previous.retry_after.isNull(), 2 * base_backoff
    ).otherwise(F.coalesce(retry_after, base_backoff))
    backoff = (
        F.when(previous.isNull(), None)
        .when(F.col("kind").isin(*BOARD.detail_kinds), BOARD_BACKOFF_SECONDS)
        .when(previous.status == 429, throttled_backoff)
        .otherwise(base_backoff)
    )
    return _match_retries_to_previous(responses, headers).select(
        "response_id",
        "run_id",
        "kind",
        "attempt",
        previous.response_id.alias("previous_id"),
        delay.alias("waited"),
        retry_after.alias("asked"),
        backoff.alias("backoff"),
        (delay < backoff).alias("too_soon"),
        (delay < retry_after).alias("before_asked"),
    )


def _match_retries_to_previous(responses: DataFrame, headers: DataFrame) -> DataFrame:
    """Return each retry within the attempt limit, with the prior response as struct ``previous``.

    Each response is exploded into two partitions (``timeline``): that of its own attempt, and that
    of the next attempt as a candidate predecessor. A running maximum then finds the latest
    predecessor without a self-join.
    """
    attempts = (
        requests.get_request_attempts(
            responses.filter(requests.is_within_attempt_limit())
        )
        .select(*requests.REQUEST_KEY, "response_id", "attempt", "status", "fetched_at")
        .distinct()
        .join(requests.deduplicate_responses(headers), "response_id", "left")
        .withColumn("is_own", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn("timeline", F.col("attempt") + (~F.col("is_own")).cast("int"))
        .filter(F.col("timeline") >= 2)
    )
    predecessor = F.struct(
        F.unix_micros("fetched_at").alias("at"), "response_id", "status", "retry_after"
    )
    order = order_by_time(
        [*requests.REQUEST_KEY, "timeline"], "fetched_at", "is_own", "response_id"
    )
    matched = with_running_max(
        attempts, order, "previous", F.when(~F.col("is_own"), predecessor)
    )
    return matched.filter("is_own")


def run_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's attempt counts and duration in minutes, total and to its last listing."""
    responses = read_table(spark, data_dir, "responses").select(
        "run_id", "response_id", "kind", "fetched_at"
    )
    is_listing = F.col("kind").isin(listing_kinds())
    run_stats = (
        responses.distinct()
        .groupBy("run_id")
        .agg(
            F.count_if(is_listing).alias("listing_attempts"),
            F.count_if(F.col("kind").isin(detail_kinds())).alias("detail_attempts"),
            F.max(F.when(is_listing, F.col("fetched_at"))).alias("listed_at"),
            F.max("fetched_at").alias("finished_at"),
        )
    )
    duration_columns = [
        ((F.unix_micros(end) - F.unix_micros("started_at")) / 60e6).alias(name)
        for name, end in {
            "listing_minutes": "listed_at",
            "elapsed_minutes": "finished_at",
        }.items()
    ]
    return run_stats.join(read_table(spark, data_dir, "crawl_runs"), "run_id").select(
        "run_id",
        "crawler",
        "listing_attempts",
        "detail_attempts",
        "finished_at",
        *duration_columns,
    )
