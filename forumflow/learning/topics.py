"""Unsupervised topic clustering of posts based on their text."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forumflow.functions.cases import let
from forumflow.functions.text import words
from forumflow.learning.training import (
    DEFAULT_FEATURES,
    log_convergence,
    extract_words,
    publish_results,
)
from forumflow.operators.keyed import top_per_key
from forumflow.operators.posts import POST_KEY, read_current_posts
from forumflow.sources.storage import stage, stage_with_metrics

WORDS_PER_TOPIC = 10

# Document frequency bounds for words used in clustering: minimum post count and maximum fraction.
MIN_WORD_POSTS = 5
MAX_WORD_SHARE = 0.15

# Added to every post with a tiny weight, since cosine distance is undefined for zero vectors.
_FILLER, _FILLER_WEIGHT = "", 1e-3


def post_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: int = 12,
    features: int = DEFAULT_FEATURES,
    max_iterations: int = 20,
) -> DataFrame:
    """Assign each post that contains words to a topic, described by its most representative words.

    Topics are clusters of TF-IDF vectors by cosine distance (spherical k-means). Words are hashed
    into ``features`` buckets. Logs whether the fit converged within ``max_iterations``.
    """
    # For posts that contain only links, fall back to the words in the URLs.
    terms = let(
        extract_words(), lambda tokens: F.when(F.array_size(tokens) > 0, tokens)
    )
    terms = F.coalesce(terms, F.array_distinct(words("title", "content"))).alias(
        "words"
    )
    latest = read_current_posts(spark, data_dir, "title", "content")
    tokenized = latest.select(*POST_KEY, terms).filter(F.array_size("words") > 0)
    posts, metrics = stage_with_metrics(tokenized, "posts", count=F.count("*"))
    with publish_results(spark, output_dir, "post_topics") as results:
        assignments = posts.withColumn("topic", F.lit(0))
        if metrics["count"]:
            model = _fit_topics(posts, topics, features, max_iterations)
            model.save(results.model_path)
            assignments = stage(
                model.transform(with_tokens(posts)).select(assignments.columns),
                "topics",
            )
        # Broadcast the topic words, which are only one small row per topic.
        enriched = assignments.join(
            F.broadcast(get_top_topic_words(assignments)), "topic"
        )
        return results.save_predictions(
            enriched.select(*POST_KEY, "topic", "topic_words")
        )


def _fit_topics(
    posts: DataFrame, topics: int, features: int, max_iterations: int
) -> PipelineModel:
    """Fit a pipeline that predicts ``topic`` from the ``tokens`` column added by ``with_tokens``."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="counts", numFeatures=features, binary=True
    )
    idf_model = IDF(inputCol="counts").fit(hashing_tf.transform(with_tokens(posts)))
    doc_freq = np.array(idf_model.docFreq)
    is_informative = (doc_freq >= MIN_WORD_POSTS) & (
        doc_freq <= MAX_WORD_SHARE * idf_model.numDocs
    )
    weights = idf_model.idf.toArray() * is_informative
    weights[hashing_tf.indexOf(_FILLER)] = _FILLER_WEIGHT
    stages = [
        hashing_tf,
        ElementwiseProduct(scalingVec=weights, inputCol="counts", outputCol="features"),
        KMeans(
            k=topics,
            predictionCol="topic",
            distanceMeasure="cosine",
            initMode="random",
            maxIter=max_iterations,
            seed=1,
        ),
    ]
    model = Pipeline(stages=stages).fit(with_tokens(posts))
    log_convergence(model.stages[-1].summary.numIter, max_iterations)
    return model


def with_tokens(posts: DataFrame) -> DataFrame:
    """Add the topic model's ``tokens`` column: the distinct ``words`` plus the filler token."""
    return posts.withColumn("tokens", F.array_append("words", _FILLER))


def get_top_topic_words(assignments: DataFrame) -> DataFrame:
    """Return each topic's top words as ``topic_words``, ranked by frequency and exclusivity."""
    posts = F.col("posts")
    word_counts = (
        assignments.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .agg(F.count("*").alias("posts"))
        .withColumn(
            "typicality",
            posts * (posts / F.sum(posts).over(Window.partitionBy("word"))),
        )
    )
    top_words = top_per_key(
        word_counts, ["topic"], [F.desc("typicality"), "word"], WORDS_PER_TOPIC
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))
    return top_words.groupBy("topic").agg(ranked_words["word"].alias("topic_words"))
