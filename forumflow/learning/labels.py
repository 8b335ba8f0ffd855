"""Category and tag prediction for unlabelled posts, trained on the text of labelled posts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import DETAIL_DATASETS, names
from forumflow.functions.text import clean_tags, null_if_empty, strip
from forumflow.learning.labeller import Labeller
from forumflow.learning.training import (
    DEFAULT_CUTOFF,
    is_training,
    extract_words,
    publish_results,
)
from forumflow.operators.posts import POST_KEY, current_posts
from forumflow.sources.storage import stage
from forumflow.sources.tables import read_table

NUM_SUGGESTIONS = 3


def predict_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict a category for every new, undated or uncategorized post, and report the accuracy."""
    snapshots = read_table(spark, data_dir, "post_snapshots")
    category = F.array_compact(F.array(null_if_empty(strip("category"))))
    with publish_results(spark, output_dir, "predict_category") as results:
        scored = _train_and_suggest(snapshots, category, cutoff, results.model_path)
        label_cols = [
            F.get("labels", 0).alias("category"),
            F.get("suggested", 0).alias("predicted"),
        ]
        predictions = results.save_predictions(
            scored.select(*POST_KEY, *label_cols, "confidence")
        )
        is_correct = (F.col("category") == F.col("predicted")).cast("int")
        results.save_report(
            predictions.agg(
                F.count(is_correct).alias("tested"), F.avg(is_correct).alias("accuracy")
            )
        )
    return predictions


def suggest_tags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Suggest three tags for articles and for new or untagged board posts.

    Reports the hit rate: the fraction of tagged test posts with at least one correct suggestion.
    """
    snapshots = read_table(spark, data_dir, "post_snapshots").filter(
        F.col("dataset").isin(names(DETAIL_DATASETS))
    )
    with publish_results(spark, output_dir, "suggest_tags") as results:
        scored = _train_and_suggest(
            snapshots, clean_tags("tags"), cutoff, results.model_path
        )
        eval_cols = [
            (F.array_size("labels") > 0).alias("tagged"),
            F.arrays_overlap("labels", "suggested").alias("hit"),
        ]
        predictions = results.save_predictions(
            scored.select(*POST_KEY, *eval_cols, "suggested")
        )
        hit_rate = F.avg(F.col("hit").cast("int"))
        results.save_report(
            predictions.filter("tagged").agg(
                F.count("*").alias("tested"), hit_rate.alias("hit_share")
            )
        )
    return predictions.drop("hit")


def _train_and_suggest(
    snapshots: DataFrame, labels: Column, cutoff: date, model_path: str
) -> DataFrame:
    """Train on the labelled posts before the cutoff, and suggest labels for all other posts."""
    latest = current_posts(
        snapshots, ["title", "content", "post_date", labels.alias("labels")]
    )
    training_flag = is_training(F.array_size("labels") > 0, cutoff)
    posts = stage(
        latest.select(
            *POST_KEY, extract_words().alias("words"), "labels", training_flag
        ),
        "posts",
    )
    model = Labeller.train(posts.filter("is_training"), model_path)
    return model.suggest(posts.filter(~F.col("is_training")), NUM_SUGGESTIONS)
