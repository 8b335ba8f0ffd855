"""Tests for the row ID bitmap semi-join and its use in selecting detail responses."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from forumflow.operators import bitmaps, bloom, details
from forumflow.operators.bitmaps import semi_join_in_passes
from forumflow.operators.keyed import union_by_name
from forumflow.plans.posts import unify_posts
from forumflow.session import using
from forumflow.sources.tables import read_table
from tests.support import (
    add_parquet_file,
    assert_rows,
    get_explain_output,
    get_shuffled_columns,
)

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def write_response_log(spark, data_dir, *files):
    """Write and read back synthetic responses with the given IDs, spread over seven posts."""
    for response_ids in files:
        rows = [
            {"response_id": n, "item_id": str(n % 7), "body": "text"}
            for n in response_ids
        ]
        add_parquet_file(data_dir, "responses", rows)
    return read_table(spark, str(data_dir), "responses").select(
        "response_id", "item_id", "body"
    )


def run_semi_join_passes(log_df, *post_ids):
    keys_df = log_df.sparkSession.range(7).filter(F.col("id").isin(*post_ids))
    return semi_join_in_passes(
        log_df, keys_df.selectExpr("string(id) AS item_id"), "response_id"
    )


def collect_response_ids(passes):
    return sorted(row.response_id for row in union_by_name(passes).collect())


def test_semi_join_is_exact_across_id_range_and_preserves_duplicates(spark, tmp_path):
    response_ids = [-(2**63), *range(-600, 600), 7, 7, 2**40, 2**63 - 1]
    log_df = write_response_log(spark, tmp_path, response_ids)
    (result_df,) = run_semi_join_passes(log_df, 0, 2, 6)
    assert result_df.columns == log_df.columns
    assert collect_response_ids([result_df]) == sorted(
        n for n in response_ids if n % 7 in (0, 2, 6)
    )
    assert collect_response_ids(run_semi_join_passes(log_df, 99)) == []


def test_sorted_log_uses_range_pushdown_without_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bitmaps, "BLOCKS_PER_PASS", 3)
    log_df = write_response_log(
        spark, tmp_path, *(range(n, n + 1000) for n in range(0, 6000, 1000))
    )
    with using(spark, NO_BROADCAST_SETTINGS):
        passes = run_semi_join_passes(log_df, 1, 5)
        assert not get_shuffled_columns(union_by_name(passes))
        pushdown_pattern = r"PushedFilters: .*GreaterThanOrEqual\(response_id,1536\).*response_id,3071\)"
        assert len(passes) == 4 and re.search(
            pushdown_pattern, get_explain_output(passes[1], "formatted")
        )
        assert collect_response_ids(passes) == [
            n for n in range(6000) if n % 7 in (1, 5)
        ]


@pytest.mark.parametrize(
    "files",
    [[range(n, 6000, 6) for n in range(6)], [range(0, 10**9, 10**6)]],
    ids=["mixed up", "sparse"],
)
def test_returns_no_passes_when_shuffle_is_cheaper(spark, tmp_path, monkeypatch, files):
    monkeypatch.setattr(bitmaps, "BLOCKS_PER_PASS", 2)
    assert run_semi_join_passes(write_response_log(spark, tmp_path, *files), 1, 5) == []


def test_unify_posts_matches_model_when_details_are_parsed_in_passes(
    spark, messy, monkeypatch
):
    recorded_passes = []

    def record_passes(*args):
        recorded_passes.extend(semi_join_in_passes(*args))
        return recorded_passes

    block_ids = {row["response_id"] // 512 for row in messy.table("responses")}
    monkeypatch.setattr(bloom, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(bitmaps, "BLOCKS_PER_PASS", -(-len(block_ids) // 3))
    monkeypatch.setattr(details, "semi_join_in_passes", record_passes)
    assert_rows(unify_posts(spark, messy.data_dir), messy.unify_posts)
    assert len(recorded_passes) > 1
