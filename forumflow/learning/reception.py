"""Linear models of post engagement: view counts, and whether a question gets answered.

Words and feature tokens are hashed into ``features`` buckets, which fixes the model size. Each fit
logs whether it converged within ``max_iterations``.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import QUESTIONS
from forumflow.functions.dates import utc_date
from forumflow.functions.text import strip
from forumflow.learning.training import (
    DEFAULT_CUTOFF,
    DEFAULT_FEATURES,
    is_training,
    is_feature_token,
    log_convergence,
    log_bucket,
    extract_words,
    publish_results,
    feature_token,
)
from forumflow.operators.posts import POST_KEY, read_current_posts
from forumflow.sources.storage import stage_with_metrics

DEFAULT_ITERATIONS = 30

# Words that occur in more than this fraction of the training posts only add noise.
MAX_WORD_SHARE = 0.1

# ln(1 + views) for the largest view count that fits in a bigint column.
_MAX_LOG_VIEWS = 43.7


def view_tokens() -> Column:
    """Build the ``tokens`` input column for the view count model."""
    return F.array(
        feature_token("site", "site"),
        feature_token("dataset", "dataset"),
        feature_token("category", strip("category")),
        feature_token(
            "age", log_bucket(F.date_diff(utc_date("crawled_at"), "post_date"), 2)
        ),
        feature_token("length", log_bucket(F.length("content"))),
    )


def question_tokens() -> Column:
    """Build the ``tokens`` input column for the answer probability model."""
    # Encode length as cumulative log2 buckets, so that similar lengths share most of their tokens.
    buckets = F.sequence(F.lit(0), F.zeroifnull(log_bucket(F.length("content"))))
    length_tokens = F.transform(buckets, lambda bucket: feature_token("length", bucket))
    return F.concat(
        extract_words(),
        length_tokens,
        F.array(feature_token("asks", F.col("title").contains("?"))),
    )


def predict_views(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    features: int = DEFAULT_FEATURES,
    max_iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Predict a post's view count from its site, dataset, category, length and age.

    Use it to impute missing counts and to find unusually popular posts. Reports the RMSE of
    ln(1 + views).
    """
    views = F.col("views")
    input_cols = [view_tokens().alias("tokens"), F.log1p(views).alias("label")]
    posts = read_current_posts(
        spark, data_dir, views, *input_cols, is_training(views >= 0, cutoff)
    )
    estimator = LinearRegression(regParam=0.05, maxIter=max_iterations, tol=1e-3)
    expected_views = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_VIEWS))
    )
    with publish_results(spark, output_dir, "predict_views") as results:
        scored = _fit_and_predict(
            posts, estimator, features, expected_views, results.model_path
        )
        predictions = results.save_predictions(
            scored.select(*POST_KEY, views, F.col("estimate").alias("expected_views"))
        )
        error = F.log1p("expected_views") - F.log1p(views)
        rmsle = F.sqrt(F.avg(error * error)).alias("log_error")
        results.save_report(predictions.agg(F.count(error).alias("tested"), rmsle))
    return predictions


def predict_answered(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    features: int = DEFAULT_FEATURES,
    max_iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Predict the probability that each new question is answered, from its text and length.

    Reports ROC AUC: the fraction of (answered, unanswered) pairs that are ranked correctly.
    """
    answered = F.col("comments") > 0
    input_cols = [
        answered.alias("answered"),
        question_tokens().alias("tokens"),
        answered.cast("double").alias("label"),
    ]
    posts = read_current_posts(
        spark, data_dir, *input_cols, is_training(answered.isNotNull(), cutoff)
    )
    questions = posts.filter(F.col("dataset") == QUESTIONS.name)
    # Without standardization, regularization penalizes rare words most, which limits overfitting.
    estimator = LogisticRegression(
        family="binomial",
        regParam=0.02,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    with publish_results(spark, output_dir, "predict_answered") as results:
        scored = _fit_and_predict(
            questions,
            estimator,
            features,
            vector_to_array("probability")[1],
            results.model_path,
        )
        probability = F.col("estimate").alias("probability")
        predictions = results.save_predictions(
            scored.select("site", "post_id", "answered", probability)
        )
        results.save_report(_build_auc_report(predictions.dropna()))
    return predictions


def _fit_and_predict(
    posts: DataFrame,
    estimator: Estimator,
    features: int,
    estimate: Column,
    model_path: str,
) -> DataFrame:
    """Fit ``label`` on the training posts' ``tokens``, and add an ``estimate`` to the other posts.

    If the training set is empty, no model is fitted and the estimate is null.
    """
    posts, metrics = stage_with_metrics(
        posts, "posts", examples=F.count_if("is_training")
    )
    inference_df = posts.filter(~F.col("is_training"))
    if not metrics["examples"]:
        return inference_df.withColumn("estimate", F.lit(None).cast("double"))
    train_df = posts.filter("is_training")
    stages = [
        *_build_feature_stages(train_df, metrics["examples"], features),
        estimator,
    ]
    model = Pipeline(stages=stages).fit(train_df)
    log_convergence(model.stages[-1].summary.totalIterations, estimator.getMaxIter())
    model.save(model_path)
    # Reload to drop the training summary, which references the session and is not serializable.
    return (
        PipelineModel.load(model_path)
        .transform(inference_df)
        .withColumn("estimate", estimate)
    )


def _build_feature_stages(
    train_df: DataFrame, post_count: int, features: int
) -> list[Transformer]:
    """Build the stages that hash ``tokens`` into ``features`` and mask high-frequency words."""
    hashing_tf = HashingTF(inputCol="tokens", outputCol="hashed", numFeatures=features)
    stop_words = (
        train_df.select(F.explode("tokens").alias("token"))
        .filter(~is_feature_token(F.col("token")))
        .groupBy("token")
        .count()
        .filter(F.col("count") > MAX_WORD_SHARE * post_count)
        .select(F.array("token").alias("tokens"))
    )
    # Collect only the summed vector, not the words. The empty row keeps the sum defined.
    padded = stop_words.union(train_df.sparkSession.range(1).select(F.array()))
    bucket_counts = (
        hashing_tf.transform(padded).agg(Summarizer.sum(F.col("hashed"))).first()[0]
    )
    mask = (bucket_counts.toArray() == 0).astype(float)
    return [
        hashing_tf,
        ElementwiseProduct(scalingVec=mask, inputCol="hashed", outputCol="features"),
    ]


def _build_auc_report(predictions: DataFrame) -> DataFrame:
    """Build a one-row report with the test set size and the ROC AUC as ``ordered_pairs``."""
    answered_count, total_count = predictions.agg(
        F.count_if("answered"), F.count("*")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    labelled = predictions.withColumn("label", F.col("answered").cast("double"))
    auc = evaluator.evaluate(labelled) if 0 < answered_count < total_count else None
    metric_cols = [
        F.lit(total_count).cast("bigint").alias("tested"),
        F.lit(auc).cast("double").alias("ordered_pairs"),
    ]
    return predictions.sparkSession.range(0, 1, 1, 1).select(*metric_cols)
