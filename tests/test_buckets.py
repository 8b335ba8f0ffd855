"""Tests for bucketed captures and the three strategies for filtering details before parsing."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from forumflow.operators import bloom
from forumflow.operators.details import get_post_details, filter_details_for_posts
from forumflow.plans.capture import bucket_capture, load_capture
from forumflow.plans.posts import unify_posts
from forumflow.session import using
from forumflow.sources.capture import BUCKET_KEY, Capture, ResponseTable
from forumflow.sources.tables import read_table
from tests.made_up import article_detail_response
from tests.support import (
    add_parquet_file,
    assert_rows,
    get_explain_output,
    get_file_mtimes,
    get_shuffled_columns,
    write_tables,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def make_posts(ids_df):
    """Build synthetic posts, assigning each range of 1,000 IDs to one run."""
    run_id = F.expr("id div 1000").alias("run_id")
    return ids_df.select(run_id, F.col("id").cast("string").alias("item_id"))


def make_detail_responses(item_ids):
    return [
        article_detail_response(item_id, "text", run_id=item_id // 1000)
        for item_id in item_ids
    ]


def test_bloom_filter_drops_most_unmatched_details_for_twenty_million_posts(spark):
    post_count = 20_000_000
    details_df = make_posts(spark.range(0, 2 * post_count, 199)).withColumn(
        "body", F.lit("text")
    )
    filtered_df = filter_details_for_posts(
        details_df, make_posts(spark.range(0, 2 * post_count, 2)), post_count
    )
    assert "body" not in get_shuffled_columns(filtered_df)
    is_matched = F.col("item_id").cast("bigint") % 2 == 0
    before, after = (
        dict(df.groupBy(is_matched).count().collect())
        for df in (details_df, filtered_df)
    )
    assert after[True] == before[True] and after[False] < 0.015 * before[False]


def test_falls_back_to_exact_join_when_bloom_filter_is_too_large(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_KEYS", 10)
    details_df = make_posts(spark.range(9_000))
    posts_df = make_posts(spark.range(0, 9_000, 3))
    assert filter_details_for_posts(details_df, posts_df, 3_000).count() == 3_000
    with pytest.raises(ValueError, match="too large to broadcast"):
        bloom.bloom_prefilter(details_df, posts_df, 3_000)


def test_bucketed_join_is_exact_and_avoids_body_shuffle_and_skew(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, responses=make_detail_responses([*range(900), *range(1000, 1100)])
    )
    bucket_capture(spark, data_dir, data_dir, buckets=5)
    responses_df = Capture.load(spark, data_dir).responses
    post_ids_df = spark.range(0, 10**6, 10)
    with using(spark, NO_BROADCAST_SETTINGS):
        filtered_df = filter_details_for_posts(
            responses_df, make_posts(post_ids_df), post_count=10**12
        )
        details_df = get_post_details(filtered_df, ["content"])
        assert BUCKET_KEY in get_shuffled_columns(
            details_df
        ) and "body" not in get_shuffled_columns(details_df)
        assert not re.search("Broadcast|Sort ", get_explain_output(filtered_df))
        assert len(details_df.collect()) == 100
        partition_sizes = [
            size
            for _, size in filtered_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 5
        and sum(partition_sizes) == 100
        and max(partition_sizes) < 35
    )


def test_bucketing_appends_new_responses_and_drops_duplicates(spark, tmp_path):
    old_responses = make_detail_responses(range(20))
    new_responses = make_detail_responses(range(20, 30))
    data_dir = write_tables(
        tmp_path / "it's", responses=old_responses * 2, crawl_runs=[{"run_id": 0}]
    )
    table = ResponseTable(spark, f"{data_dir}/responses")

    def count_matches():
        with using(spark, NO_BROADCAST_SETTINGS):
            return filter_details_for_posts(
                table.read_buckets(), make_posts(spark.range(99)), 99
            ).count()

    bucket_capture(spark, data_dir, data_dir, buckets=3)
    mtimes_before = get_file_mtimes(table.root)
    bucket_capture(spark, data_dir, data_dir)
    assert get_file_mtimes(table.root) == mtimes_before and count_matches() == 20

    add_parquet_file(data_dir, "responses", old_responses + new_responses)
    bucket_capture(spark, data_dir, data_dir)
    (tmp_path / "line.json").write_text(
        json.dumps(make_detail_responses([30])[0], default=str)
    )
    load_capture(spark, data_dir, f"{tmp_path}/line.json", data_dir)
    parquet_mtimes = {
        path: mtime
        for path, mtime in mtimes_before.items()
        if path.suffix == ".parquet"
    }
    assert parquet_mtimes.items() < get_file_mtimes(table.root).items() and (
        table.buckets(),
        count_matches(),
    ) == (3, 31)

    bucket_capture(spark, data_dir, data_dir, buckets=4)
    assert (table.buckets(), count_matches()) == (4, 31)
    assert read_table(spark, data_dir, "responses").count() == 31
    assert not any(
        "responses" in catalog_table.name
        for catalog_table in spark.catalog.listTables()
    )


def test_bucketing_does_not_change_unified_posts(spark, messy, tmp_path):
    tables = {name: messy.table(name) for name in ("responses", "crawl_runs", "feeds")}
    data_dir = write_tables(tmp_path, **tables)
    bucket_capture(spark, data_dir, data_dir)
    assert BUCKET_KEY in Capture.load(spark, data_dir).responses.columns
    assert_rows(unify_posts(spark, data_dir), messy.unify_posts)
