"""Tests for the query plan properties that keep jobs fast on large, skewed inputs."""

from __future__ import annotations

import re
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from forumflow.analytics.authors import profile_authors
from forumflow.analytics.engagement import most_viewed
from forumflow.datasets import ARTICLES, BOARD
from forumflow.jobs import JOBS
from forumflow.operators import keyed, ordered
from forumflow.operators.crawl import Crawl
from forumflow.operators.details import get_post_details
from forumflow.operators.keyed import semi_join_keys, make_id_filter, join_summary
from forumflow.operators.listings import ListingParser
from forumflow.operators.posts import read_current_posts
from forumflow.session import using
from forumflow.sources.tables import read_table
from tests.support import get_explain_output, get_shuffled_columns


def final_plan(df):
    df.collect()
    return get_explain_output(df)


def test_bodies_are_parsed_once_and_never_shuffled(spark, messy):
    responses_df = read_table(spark, messy.data_dir, "responses")
    pages_df = ListingParser().accepted_pages(responses_df)
    details_df = get_post_details(responses_df, ["content"])
    with using(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        for df, json_parses, html_parses in ((pages_df, 5, 1), (details_df, 1, 2)):
            assert "run_id" in get_shuffled_columns(
                df
            ) and "body" not in get_shuffled_columns(df)
            plan = final_plan(df)
            assert (plan.count("parseJson("), plan.count("read_html(")) == (
                json_parses,
                html_parses,
            )
            assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["article_records", "question_records", "resolve_responses"]
)
def test_json_parsing_uses_no_python_udfs(spark, messy, name):
    plan = final_plan(JOBS[name](spark, messy.data_dir))
    assert not re.search("ArrowEval|BatchEval|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name", ["rate_cap_audit", "outage_episodes", "top_posts", "counter_growth"]
)
def test_unused_text_columns_are_pruned(spark, messy, name):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", final_plan(JOBS[name](spark, messy.data_dir))
    )
    assert scans and not re.search("body#|content#", " ".join(scans))


def test_row_numbering_reuses_exchange_or_staged_records(spark, messy):
    crawl = Crawl.load(spark, messy.data_dir, fields=["post_id", "url", "date_text"])
    assert "ReusedExchange" in final_plan(
        replace(crawl, read_details=False).posts(numbered=True)
    )
    staged_tables = re.findall(
        r"/forumflow/(\w+)-", " ".join(crawl.posts(numbered=True).inputFiles())
    )
    assert set(staged_tables) == {"records"}


def test_content_presence_check_does_not_shuffle_text(spark, messy):
    outcomes_df = Crawl.load(
        spark, messy.data_dir, [ARTICLES], ["post_id", "date_text"]
    ).detail_outcomes()
    assert outcomes_df.schema["detail"].dataType.names == [
        "kind",
        "status",
        "fetched_at",
        "filled",
    ]
    assert not {"body", "content"} & get_shuffled_columns(outcomes_df)


def test_details_are_not_scanned_when_disabled(spark, messy):
    crawl = replace(Crawl.load(spark, messy.data_dir, [BOARD]), read_details=False)
    assert not any("responses" in path for path in crawl.posts().inputFiles())


def test_semi_join_filters_rows_for_small_and_large_key_counts(spark):
    df = spark.range(10_000)
    keys_df = spark.range(0, 10_000, 10)
    assert (
        semi_join_keys(df, keys_df, 1_000).count()
        == semi_join_keys(df, keys_df, 10**9).count()
        == 1_000
    )


@pytest.mark.parametrize(
    ("limit", "pushed"),
    [(9, "In(id, [-3,20,7])"), (2, "GreaterThanOrEqual(id,-3), LessThanOr")],
)
def test_id_filter_is_pushed_down_as_list_or_range(
    spark, tmp_path, monkeypatch, limit, pushed
):
    monkeypatch.setattr(keyed, "MAX_LISTED_IDS", limit)
    spark.range(-50, 50).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    filtered_df = make_id_filter(
        spark.range(-9, 30).where("id * 2 IN (-6, 14, 40)"), 3
    )(df)
    assert sorted(filtered_df.collect()) == [(-3,), (7,), (20,)]
    assert pushed in get_explain_output(filtered_df, "formatted")
    assert make_id_filter(spark.range(0), 3)(df).isEmpty()


def test_top_posts_applies_group_limit_before_shuffle(spark, messy):
    assert re.search(
        "WindowGroupLimit .*Partial",
        final_plan(JOBS["top_posts"](spark, messy.data_dir)),
    )


@pytest.mark.parametrize("summarize", [partial(most_viewed, places=3), profile_authors])
def test_share_of_total_is_computed_in_a_single_pass(spark, messy, summarize):
    posts_df = read_current_posts(spark, messy.data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert summarize(posts_df.mapInArrow(count_rows, posts_df.schema)).collect()
    assert rows_read.value == posts_df.count()


def test_join_summary_uses_skew_join_when_broadcast_is_disabled(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 300_000, 1, 8).withColumns(
        {"key": skewed_key, "load": F.sha1(F.col("id").cast("string"))}
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with using(spark, skew_join_conf):
        joined_df = join_summary(
            df, df.groupBy("key").agg(F.count("*").alias("size")), ["key"]
        )
        assert "skew=true" in final_plan(joined_df.groupBy("size").agg(F.max("load")))


@pytest.mark.parametrize("operator", ["previous", "number", "sorting"])
def test_large_group_is_distributed_across_partitions(spark, operator):
    df = spark.range(400_000).withColumn("key", F.col("id") < 0)
    order = ordered.order_by_number(["key"], "id")
    with using(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        if operator == "sorting":
            df, order = ordered.order_by_global_sort(df, ["key"], "id")
        if operator == "previous":
            result_df, is_correct = (
                ordered.with_previous(df, order, "id"),
                "nvl(previous.id, -1) = id - 1",
            )
        else:
            result_df, is_correct = (
                ordered.with_row_number(df, order, "number"),
                "number = id + 1",
            )
        partition_sizes = [
            size
            for _, size in result_df.where(is_correct)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 400_000 and max(partition_sizes) < 100_000
