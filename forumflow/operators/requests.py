"""Resolve logged HTTP attempts to one outcome per request, using each crawler's retry policy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.datasets import ARTICLES, SOCIAL_DATASETS, detail_kinds, listing_kinds
from forumflow.functions.cases import switch
from forumflow.functions.text import WHITE_SPACE, null_if_empty
from forumflow.functions.variants import is_json
from forumflow.operators.keyed import alias_columns
from forumflow.operators.ordered import order_by_number, with_running_max

REQUEST_KEY = ("run_id", "kind", "feed_id", "page", "item_id")

HOME_KIND = "home"
KNOWN_KINDS = (HOME_KIND, *listing_kinds(), *detail_kinds())
JSON_KINDS = ("article_list", "article_json", "question_list", "post_list")

# Maximum number of attempts a crawler makes per request.
MAX_ATTEMPTS_BY_KIND = {"board_list": 1, "board_detail": 3}
DEFAULT_MAX_ATTEMPTS = 4


def is_failure(status: Column) -> Column:
    """Check whether a status indicates a transport error, rate limiting or a server error."""
    return status.isNull() | (status == 429) | status.between(500, 599)


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Parse or drop the bodies first to avoid shuffling them."""
    return responses.dropDuplicates(["response_id"])


def find_late_responses(responses: DataFrame) -> DataFrame:
    """Find responses logged after another from the same run that was fetched over a second later."""
    fetch_times = responses.select(
        "run_id", "response_id", F.unix_micros("fetched_at").alias("at")
    )
    order = order_by_number(["run_id"], "response_id")
    with_latest = with_running_max(fetch_times.distinct(), order, "latest", F.col("at"))
    return with_latest.filter(F.col("latest") - F.col("at") > 1_000_000).select(
        "run_id", "response_id"
    )


def get_run_watermarks(responses: DataFrame) -> DataFrame:
    """Return each run's highest ``response_id`` as ``mark``; it grows with every new response."""
    return responses.groupBy("run_id").agg(F.max("response_id").alias("mark"))


def filter_successful(responses: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Filter to responses of the given kinds that have status 200 and a body."""
    return responses.filter(F.col("kind").isin(*kinds) & is_successful())


def get_request_attempts(responses: DataFrame) -> DataFrame:
    """Return responses with a valid request key, setting key columns their kind omits to null."""
    kind = F.col("kind")
    is_listing = kind.isin(listing_kinds())
    is_detail = kind.isin(detail_kinds())
    attempts = responses.filter(
        (is_listing & F.col("feed_id").isNotNull() & F.col("page").isNotNull())
        | (is_detail & F.col("item_id").isNotNull())
        | (kind == HOME_KIND)
    )
    return attempts.withColumns(
        {
            "feed_id": F.when(is_listing, F.col("feed_id")),
            "page": F.when(is_listing, F.col("page")),
            "item_id": F.when(is_detail, F.col("item_id")),
        }
    )


def is_readable() -> Column:
    """Check whether a body is parseable. For JSON kinds, the entire body must be valid JSON."""
    return ~F.col("kind").isin(*JSON_KINDS) | is_json("body")


def terminal_outcome() -> Column:
    """Return a response's terminal outcome, or null if the crawler would retry."""
    return F.when(is_successful() & is_readable(), "ok").otherwise(
        _non_retryable_outcome()
    )


def classify_attempts(responses: DataFrame) -> DataFrame:
    """Return each request attempt, with the ``final`` struct set if the attempt is terminal."""
    classified = get_request_attempts(responses).withColumn(
        "outcome", F.when(is_within_attempt_limit(), terminal_outcome())
    )
    final = F.struct("attempt", "response_id", "outcome", "status", "fetched_at")
    return classified.select(
        *REQUEST_KEY,
        "response_id",
        F.when(F.col("outcome").isNotNull(), final).alias("final"),
    )


def resolve_requests(classified_attempts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Reduce ``classify_attempts`` output to one row per request, using its first terminal attempt.

    ``response_id``, ``status`` and ``fetched_at`` come from that attempt, and are null if the
    outcome is 'exhausted'. Additional aggregates may be passed as keyword arguments.
    """
    return (
        classified_attempts.groupBy(*REQUEST_KEY)
        .agg(F.min("final").alias("final"), *alias_columns(extra_aggs))
        .select(
            *REQUEST_KEY,
            F.coalesce("final.outcome", F.lit("exhausted")).alias("outcome"),
            "final.response_id",
            "final.status",
            "final.fetched_at",
            *extra_aggs,
        )
    )


def get_request_outcomes(
    responses: DataFrame, kinds: Sequence[str] = KNOWN_KINDS
) -> DataFrame:
    """Return the outcome of each request of the given kinds."""
    return resolve_requests(
        classify_attempts(responses.filter(F.col("kind").isin(*kinds)))
    )


def get_failure_outcomes(responses: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return outcomes without reading bodies. Only valid for requests known not to be 'ok'."""
    return get_request_outcomes(
        responses.withColumn("body", F.lit(None).cast("string")), kinds
    )


def build_outcome_log(responses: DataFrame) -> DataFrame:
    """Return every request with its id, outcome and attempt count. Supports streaming input."""
    attempts = deduplicate_responses(classify_attempts(responses))
    resolved = resolve_requests(
        attempts, request_id=F.min("response_id"), attempts=F.count("*")
    )
    return resolved.select(
        "request_id", *REQUEST_KEY, "outcome", "response_id", "attempts"
    )


def get_candidate_attempts(responses: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return the attempts that could be terminal, keeping the body only for status 200.

    Parse these, add a ``readable`` column and pass them to ``accepted``. Parsing before selecting
    costs a few redundant parses, but avoids shuffling the bodies or reading them twice.
    """
    attempts = get_request_attempts(
        responses.filter(F.col("kind").isin(*kinds) & is_within_attempt_limit())
    )
    candidates = attempts.filter(is_successful() | _non_retryable_outcome().isNotNull())
    return candidates.withColumn("body", F.when(F.col("status") == 200, F.col("body")))


def first_terminal_value(value: Column, condition: Column | bool = True) -> Column:
    """Aggregate parsed candidates to ``value`` of the first terminal one meeting ``condition``."""
    is_terminal = (F.col("status") != 200) | F.col("readable")
    return F.min_by(
        value, F.when(is_terminal & condition, F.struct("attempt", "response_id"))
    )


def accepted(parsed: DataFrame) -> DataFrame:
    """Select the accepted response of each 'ok' request from parsed ``get_candidate_attempts``."""
    value_columns = [
        name
        for name in parsed.columns
        if name not in (*REQUEST_KEY, "attempt", "readable")
    ]
    resolved = (
        parsed.groupBy(*REQUEST_KEY)
        .agg(first_terminal_value(F.struct(*value_columns)).alias("row"))
        .select(*REQUEST_KEY, "row.*")
    )
    return resolved.filter(F.col("status") == 200).drop("status")


def get_home_build_ids(responses: DataFrame) -> DataFrame:
    """Return the first successful response and its build id per run that requested a home page."""
    whitespace = f"[{WHITE_SPACE}]*"
    build_id = null_if_empty(
        F.regexp_extract("body", f'"buildId"{whitespace}:{whitespace}"([^"]+)"', 1)
    )
    candidate = F.struct("attempt", "response_id", build_id.alias("build_id"))
    home_responses = responses.filter(F.col("kind") == HOME_KIND)
    first_successful = home_responses.groupBy("run_id").agg(
        F.min(F.when(is_within_attempt_limit() & is_successful(), candidate)).alias(
            "home"
        )
    )
    return first_successful.select("run_id", "home.response_id", "home.build_id")


def is_successful() -> Column:
    """Check whether a response has status 200 and a body."""
    return (F.col("status") == 200) & F.col("body").isNotNull()


def is_within_attempt_limit() -> Column:
    """Check whether an attempt is within the limit for its kind. Later attempts are replays."""
    max_attempts = switch(F.col("kind"), MAX_ATTEMPTS_BY_KIND).otherwise(
        DEFAULT_MAX_ATTEMPTS
    )
    return F.col("attempt") <= max_attempts


def _non_retryable_outcome() -> Column:
    """Return the outcome for an error status that the kind's crawler does not retry."""
    kind, status = F.col("kind"), F.col("status")
    is_article_request = kind.isin(
        HOME_KIND, ARTICLES.listing_kind, *ARTICLES.detail_kinds
    )
    return F.when(is_article_request & status.isin(403, 404), "missing").when(
        kind.isin(listing_kinds(SOCIAL_DATASETS)) & (status == 401), "auth_failed"
    )
