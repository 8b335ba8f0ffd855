"""Tests that the ML models beat simple baselines on held-out posts and can be reloaded."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from statistics import fmean

import pytest
from pyspark.ml import PipelineModel

from forumflow.learning.labeller import Labeller
from forumflow.learning.labels import predict_category, suggest_tags
from forumflow.learning.reception import predict_answered, predict_views
from forumflow.learning.topics import post_topics
from tests.model.crawl import CrawlModel, by, group_rows
from tests.model.links import current_posts
from tests.model.payloads import tokenize_post
from tests.support import at, collect_rows, write_tables

post_key = by("site", "dataset", "post_id")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def posts(data_dir):
    return current_posts(CrawlModel(data_dir))


def category(post):
    return (post["category"] or "").strip() or None


def tags(post):
    return {tag.strip().lower() for tag in post["tags"] or () if tag and tag.strip()}


def split(posts, has_label):
    """Return the training posts and a dict of the held-out posts by post key."""
    training = [
        p
        for p in posts
        if has_label(p) and (p["post_date"] or date.max) < date(2026, 1, 1)
    ]
    training_keys = set(map(post_key, training))
    return training, {
        post_key(post): post for post in posts if post_key(post) not in training_keys
    }


def read_report(spark, output_dir, job):
    return spark.read.parquet(f"{output_dir}/{job.__name__}/v00000001/report").first()


def model_path(output_dir, job):
    return f"{output_dir}/{job.__name__}/v00000001/model"


def test_predict_category_beats_majority_class_baseline(
    spark, data_dir, posts, tmp_path
):
    training, holdout = split(posts, category)
    label_counts = Counter(map(category, training))
    rows = collect_rows(predict_category(spark, data_dir, str(tmp_path)))
    assert sorted((*post_key(row), row["category"]) for row in rows) == sorted(
        (*k, category(p)) for k, p in holdout.items()
    )
    assert all(
        row["predicted"] in label_counts and 0 <= row["confidence"] <= 1 for row in rows
    )

    eval_rows = [row for row in rows if row["category"]]
    accuracy = fmean(row["predicted"] == row["category"] for row in eval_rows)
    assert (
        accuracy
        > fmean(
            row["category"] == max(label_counts, key=label_counts.get)
            for row in eval_rows
        )
        + 0.5
    )
    assert read_report(spark, tmp_path, predict_category) == pytest.approx(
        (len(eval_rows), accuracy)
    )
    assert Labeller.load(
        spark, model_path(tmp_path, predict_category)
    ).priors.count() == len(label_counts)


def test_suggest_tags_beats_most_frequent_tags_baseline(
    spark, data_dir, posts, tmp_path
):
    training, holdout = split(
        [post for post in posts if post["dataset"] in ("articles", "board")], tags
    )
    tag_counts = Counter(tag for post in training for tag in tags(post))
    rows = collect_rows(suggest_tags(spark, data_dir, str(tmp_path)))
    assert sorted((*post_key(row), row["tagged"]) for row in rows) == sorted(
        (*k, bool(tags(p))) for k, p in holdout.items()
    )
    assert all(
        len(row["suggested"]) == len(tag_counts.keys() & row["suggested"]) == 3
        for row in rows
    )

    eval_pairs = [
        (tags(holdout[post_key(row)]), set(row["suggested"]))
        for row in rows
        if row["tagged"]
    ]
    top_tags = {tag for tag, _ in tag_counts.most_common(3)}
    hit_rate = fmean(bool(actual & suggested) for actual, suggested in eval_pairs)
    assert hit_rate > fmean(bool(actual & top_tags) for actual, _ in eval_pairs) + 0.2
    assert read_report(spark, tmp_path, suggest_tags) == pytest.approx(
        (len(eval_pairs), hit_rate)
    )


def test_predict_views_beats_mean_baseline(spark, data_dir, posts, tmp_path):
    training, holdout = split(posts, lambda post: post["views"] is not None)
    rows = collect_rows(predict_views(spark, data_dir, str(tmp_path)))
    assert sorted((*post_key(row), row["views"]) for row in rows) == sorted(
        (*k, p["views"]) for k, p in holdout.items()
    )
    assert all(0 <= row["expected_views"] < math.inf for row in rows)

    mean_log_views = fmean(math.log1p(post["views"]) for post in training)
    eval_pairs = [
        (math.log1p(r["views"]), math.log1p(r["expected_views"]))
        for r in rows
        if r["views"] is not None
    ]
    rmsle = math.sqrt(
        fmean((actual - predicted) ** 2 for actual, predicted in eval_pairs)
    )
    assert rmsle < 0.8 * math.sqrt(
        fmean((actual - mean_log_views) ** 2 for actual, _ in eval_pairs)
    )
    assert read_report(spark, tmp_path, predict_views) == pytest.approx(
        (len(eval_pairs), rmsle)
    )


def test_predict_answered_exceeds_auc_threshold(spark, data_dir, posts, tmp_path):
    questions = [post for post in posts if post["dataset"] == "questions"]
    _, holdout = split(questions, lambda post: post["comments"] is not None)
    rows = predict_answered(spark, data_dir, str(tmp_path)).collect()
    expected_labels = [
        (p["site"], p["post_id"], p["comments"] and p["comments"] > 0)
        for p in holdout.values()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected_labels)
    assert all(0 <= row.probability <= 1 for row in rows)

    positive_scores, negative_scores = (
        [row.probability for row in rows if row.answered is label]
        for label in (True, False)
    )
    auc = fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc > 0.62
    assert read_report(
        spark, tmp_path, predict_answered
    ).ordered_pairs == pytest.approx(auc)


def test_post_topics_align_with_categories(spark, data_dir, posts, tmp_path):
    posts_with_tokens = {post_key(post): post for post in posts if tokenize_post(post)}
    rows = [
        posts_with_tokens[post_key(row)] | row
        for row in collect_rows(post_topics(spark, data_dir, str(tmp_path)))
    ]
    assert sorted(map(post_key, rows)) == sorted(posts_with_tokens)
    assert all(
        len(group_rows(duplicates, "topic")) == 1
        for duplicates in group_rows(rows, "title", "content").values()
    )

    majority_category_count = 0
    for (topic,), topic_posts in group_rows(rows, "topic").items():
        (topic_words,) = {tuple(row["topic_words"]) for row in topic_posts}
        vocabulary = {word for row in topic_posts for word in tokenize_post(row)}
        assert (
            topic in range(12)
            and 1 <= len(topic_words) == len(vocabulary.intersection(topic_words)) <= 10
        )
        majority_category_count += max(
            Counter(filter(None, map(category, topic_posts))).values(), default=0
        )
    assert majority_category_count > 3 * max(
        Counter(filter(None, map(category, rows))).values()
    )
    assert PipelineModel.load(model_path(tmp_path, post_topics)).stages


@pytest.mark.parametrize("copies", [1, 400])
def test_models_handle_identical_training_posts(spark, tmp_path, copies):
    post = {
        "site": "s",
        "title": "같은 글",
        "category": "c",
        "tags": ["t"],
        "views": 9,
        "comments": 1,
    }
    snapshots = [
        post
        | {"dataset": dataset, "post_date": post_date, "crawled_at": at("2026-02-01")}
        for dataset in ("board", "questions")
        for post_date in [date(2025, 12, 1)] * copies + [None]
    ]
    snapshots_with_ids = [
        row | {"snapshot_id": n, "post_id": str(n)} for n, row in enumerate(snapshots)
    ]
    data_dir = write_tables(tmp_path, post_snapshots=snapshots_with_ids)
    assert {row[-2:] for row in predict_category(spark, data_dir).collect()} == {
        ("c", 1.0)
    }
    assert suggest_tags(spark, data_dir).first().suggested == ["t"]
    assert predict_views(spark, data_dir).first().expected_views == pytest.approx(9)
    assert predict_answered(spark, data_dir).first().probability == 1
    assert post_topics(spark, data_dir).select(
        "topic", "topic_words"
    ).distinct().collect() == [(0, ["같은", "글"])]


def test_predictions_are_null_or_empty_without_training_data(spark, messy):
    early_cutoff = date(2000, 1, 1)
    for job, expected in (
        (predict_category, None),
        (predict_views, None),
        (predict_answered, None),
        (suggest_tags, []),
    ):
        predictions = [
            row[-1] for row in job(spark, messy.data_dir, cutoff=early_cutoff).collect()
        ]
        assert predictions and all(prediction == expected for prediction in predictions)
