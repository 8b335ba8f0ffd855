"""Sketch estimates match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from forumflow.analytics import sketches
from forumflow.operators import bloom
from forumflow.sources.storage import Table
from tests.model.crawl import DATASET_BY_DETAIL_KIND, by, group_rows
from tests.model.links import current_posts
from tests.model.payloads import tokenize_post
from tests.support import collect_rows

POST_KEY = ("site", "dataset", "post_id")


def test_approx_distinct_posts_and_authors(spark, capture, model):
    posts = defaultdict(set)
    authors = defaultdict(set)
    for row in model.table("post_snapshots"):
        author = (row["author"] or "").strip()
        dataset = row["dataset"]
        for group in (
            (2, dataset, f"{row['crawled_at']:%Y-%m}"),
            (1, dataset, "*"),
            (0, "*", "*"),
        ):
            posts[group].add(by(*POST_KEY)(row))
            authors[group] |= {(row["site"], author)} if author else set()
    estimates = {
        row[:3]: row[3:]
        for row in sketches.approx_distinct_posts(spark, capture).collect()
    }
    assert estimates == {
        group: pytest.approx((len(posts[group]), len(authors[group])), rel=0.05, abs=2)
        for group in posts
    }


def test_approx_view_quantiles(spark, capture, model):
    groups = group_rows(
        [post for post in current_posts(model) if post["views"] is not None],
        "site",
        "dataset",
    )
    estimates = sketches.approx_view_quantiles(spark, capture).collect()
    assert {row[:2]: row.posts for row in estimates} == {
        key: len(posts) for key, posts in groups.items()
    }
    for row in estimates:
        views = sorted(post["views"] for post in groups[row[:2]])
        for column, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(views, row[column]) + 1,
                bisect_right(views, row[column]) + 1,
            )
            assert (
                min(abs(rank - quantile * row.posts) for rank in ranks)
                <= 0.005 * row.posts + 1
            )


@pytest.mark.parametrize("min_share", [0.001, 0.02])
def test_approx_frequent_terms(spark, capture, model, min_share):
    estimates = group_rows(
        collect_rows(sketches.approx_frequent_terms(spark, capture, min_share)),
        "dataset",
    )
    for dataset, posts in group_rows(current_posts(model), "dataset").items():
        exact_counts = Counter(word for post in posts for word in tokenize_post(post))
        threshold = min_share * exact_counts.total()
        assert {word for word in exact_counts if exact_counts[word] >= threshold} <= {
            row["word"] for row in estimates[dataset]
        }
        for row in estimates[dataset]:
            assert row["total_words"] == exact_counts.total()
            assert exact_counts[row["word"]] >= 0.8 * threshold
            assert (
                0 <= row["occurrences"] - exact_counts[row["word"]] <= 0.2 * threshold
            )


def test_approx_seen_posts(spark, capture, model, tmp_path):
    stored_keys = set(map(by(*POST_KEY), model.table("post_snapshots")))
    requested_keys = {
        (row["site"], DATASET_BY_DETAIL_KIND[row["kind"]], row["item_id"])
        for row in model.responses.values()
        if row["kind"] in DATASET_BY_DETAIL_KIND and row["item_id"] is not None
    }
    results = sketches.approx_seen_posts(spark, capture, str(tmp_path)).collect()
    flagged_keys = {row[:3] for row in results if row.maybe_seen}
    assert sorted(row[:3] for row in results) == sorted(requested_keys)
    assert requested_keys & stored_keys <= flagged_keys
    assert (
        len(flagged_keys - stored_keys) <= 0.01 * len(requested_keys - stored_keys) + 5
    )
    assert Table(spark, f"{tmp_path}/seen_posts_filter").read().columns == [
        "word",
        "bits",
        "word_count",
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = bloom.build_bloom_filter(spark.range(100_000), ["id"])
    members_df = bloom.with_membership(
        spark.range(300_000), ["id"], bloom_filter, "member"
    ).filter("member")
    assert members_df.filter("id < 100000").count() == 100_000
    assert members_df.filter("id >= 100000").count() < 0.004 * 200_000
