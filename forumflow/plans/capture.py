"""Jobs that load, bucket and compact the table of captured responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import detail_kinds, listing_kinds
from forumflow.functions.cases import evaluate_once
from forumflow.functions.dates import utc_date
from forumflow.functions.text import digest, strip
from forumflow.operators import requests
from forumflow.operators.keyed import semi_join_keys, union_by_name, total
from forumflow.session import get_shuffle_partitions
from forumflow.sources.capture import MAX_BUCKETS, ResponseTable
from forumflow.sources.storage import Table, save, stage, stage_with_metrics
from forumflow.sources.tables import SCHEMAS, read_raw_table, read_table

STORED = "stored"
UNREADABLE = "unreadable"

# Each task parses one bucket, which is about 500 MB at roughly 10 KB per response body.
RESPONSES_PER_BUCKET = 50_000

_REQUIRED_COLUMNS = (
    "response_id",
    "run_id",
    "site",
    "kind",
    "url",
    "attempt",
    "fetched_at",
)


def load_capture(
    spark: SparkSession, data_dir: str, capture_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON Lines files in ``capture_dir`` into a response table and a quarantine table.

    Responses that fail validation and malformed lines are quarantined with their ``verdict``.
    The load is idempotent. Returns one row per response in either table.
    """
    runs, feeds = (
        read_table(spark, data_dir, name) for name in ("crawl_runs", "feeds")
    )
    table = ResponseTable.of_job(spark, output_dir, "responses")
    quarantine = Table.of_job(spark, output_dir, "response_quarantine")
    new_lines = _select_new_lines(read_capture(spark, capture_dir), [table, quarantine])
    validated_df = stage(with_validation_verdicts(new_lines, runs, feeds), "capture")

    is_stored = F.col("verdict") == STORED
    # Partition by kind, since nearly every job filters on it.
    stored_df = table.append(
        validated_df.filter(is_stored).drop("verdict", "line"), partition_by=["kind"]
    )
    rejected_df = quarantine.append(validated_df.filter(~is_stored))
    all_responses = union_by_name(
        [
            stored_df.withColumn("verdict", F.lit(STORED)),
            rejected_df.filter(F.col("line").isNull()),
        ]
    )
    derived_columns = [
        utc_date("fetched_at").alias("fetch_date"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    ]
    return all_responses.select(
        "response_id",
        "run_id",
        "site",
        "kind",
        "fetched_at",
        *derived_columns,
        "verdict",
    )


def _select_new_lines(lines: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Deduplicate responses and malformed lines, and drop those already in any of the tables.

    One composite key covers both, so the bodies are shuffled once and null IDs cause no skew.
    """
    key_schema = lines.select("response_id", "line").schema
    dedup_key = F.struct(*key_schema.names).alias("identity")
    new_lines = lines.select("*", dedup_key).dropDuplicates(["identity"])
    for table in tables:
        if table.current():
            new_lines = new_lines.join(
                table.read(key_schema).select(dedup_key), "identity", "left_anti"
            )
    return new_lines.drop("identity")


def read_capture(spark: SparkSession, capture_dir: str) -> DataFrame:
    """Read responses from JSON Lines files. Malformed lines keep only their text, in ``line``."""
    options = {"columnNameOfCorruptRecord": "damaged", "timeZone": "UTC"}
    row, raw_line = F.col("row"), F.col("value")
    parsed = evaluate_once(
        F.from_json(raw_line, f"{SCHEMAS['responses']}, damaged string", options)
    )
    lines = (
        spark.read.text(capture_dir)
        .filter(strip(raw_line) != "")
        .select(raw_line, parsed.alias("row"))
    )
    is_well_formed = row["damaged"].isNull()
    for name in _REQUIRED_COLUMNS:
        is_well_formed &= row[name].isNotNull()
    classified_df = lines.select(
        F.when(is_well_formed, row).alias("row"),
        F.when(~is_well_formed, raw_line).alias("line"),
    )
    return classified_df.select("row.*", "line").drop("damaged")


def with_validation_verdicts(
    lines: DataFrame, runs: DataFrame, feeds: DataFrame
) -> DataFrame:
    """Add ``verdict``: 'stored' for a valid response, otherwise the first validation failure."""
    kind = F.col("kind")
    is_listing = kind.isin(listing_kinds())
    verdict = (
        F.when(F.col("line").isNotNull(), UNREADABLE)
        .when(~kind.isin(*requests.KNOWN_KINDS), "unknown_kind")
        .when(F.col("known_run").isNull(), "unknown_run")
        .when(
            is_listing & (F.col("feed_id").isNull() | F.col("page").isNull()), "no_page"
        )
        .when(is_listing & F.col("known_feed").isNull(), "unknown_feed")
        .when(kind.isin(detail_kinds()) & F.col("item_id").isNull(), "no_item")
        .when((F.col("status") == 200) & F.col("body").isNull(), "no_body")
        .otherwise(STORED)
    )
    # Salt null feed IDs to avoid skew: they would otherwise all land in one partition.
    feed_join_key = F.coalesce("feed_id", F.xxhash64("response_id", "line"))
    known_feeds = feeds.select(F.col("feed_id").alias("known_feed"))
    return (
        lines.join(
            runs.select("run_id", F.lit(True).alias("known_run")), "run_id", "left"
        )
        .join(known_feeds, feed_join_key == F.col("known_feed"), "left")
        .select(*lines.columns, verdict.alias("verdict"))
    )


def bucket_capture(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the responses by request, so that exports can join details without shuffling them.

    Set ``output_dir`` to ``data_dir`` to make all later jobs read the bucketed table. As with
    ``load_capture``, a rerun appends only new responses. The table is rebucketed if ``buckets``
    differs from its current bucket count or, when ``buckets`` is omitted, once it needs at least
    four times as many buckets. Returns table statistics per run and kind.
    """
    table = ResponseTable.of_job(spark, output_dir, "responses")
    new_responses = table.unseen(
        read_raw_table(spark, data_dir, "responses"), "response_id"
    )
    all_responses = (
        union_by_name([new_responses, table.read(new_responses.schema)])
        if table.current()
        else new_responses
    )
    if buckets is None:
        target_buckets = min(
            max(all_responses.count() // RESPONSES_PER_BUCKET, 1), MAX_BUCKETS
        )
        has_enough_buckets = 4 * table.buckets() > target_buckets
        buckets = (
            table.buckets()
            if has_enough_buckets
            else max(target_buckets, get_shuffle_partitions(spark))
        )
    if buckets != table.buckets():
        table.lay_out(all_responses, buckets)
    elif not new_responses.isEmpty():
        table.append(new_responses)
    return (
        table.read(new_responses.schema)
        .groupBy("run_id", "kind")
        .agg(
            F.count("*").alias("responses"),
            total(F.octet_length("body")).alias("body_bytes"),
            F.max("response_id").alias("last_response_id"),
        )
    )


def compact_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new response table with only the latest accepted response for each URL.

    Returns, per URL, the retained response and the number of copies and distinct body versions.
    """
    responses = read_table(spark, data_dir, "responses")
    candidates = requests.get_candidate_attempts(responses, requests.KNOWN_KINDS)
    hashed_df = candidates.withColumns(
        {"readable": requests.is_readable(), "body": digest("body")}
    )
    url_stats = (
        requests.accepted(hashed_df)
        .groupBy("url")
        .agg(
            F.max_by("response_id", F.struct("fetched_at", "response_id")).alias(
                "response_id"
            ),
            F.count("*").alias("copies"),
            F.count_distinct("body").alias("versions"),
            F.min("fetched_at").alias("first_fetched_at"),
        )
    )
    latest_per_url, metrics = stage_with_metrics(
        url_stats.drop("url"), "winners", count=F.count("*")
    )
    matched_df = semi_join_keys(
        responses, latest_per_url.select("response_id"), metrics["count"]
    )
    deduplicated_df = requests.deduplicate_responses(matched_df).join(
        latest_per_url, "response_id"
    )
    compacted_df = deduplicated_df.withColumn(
        "body_bytes", F.octet_length("body").cast("bigint")
    )
    return save(compacted_df, output_dir, "compacted_responses").select(
        "url",
        "response_id",
        "kind",
        "fetched_at",
        "body_bytes",
        "copies",
        "versions",
        "first_fetched_at",
    )
