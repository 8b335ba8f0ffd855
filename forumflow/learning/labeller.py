"""A naive-Bayes-style multi-label classifier whose model is stored as two tables.

Sites define their own categories and tags, so label cardinality is unbounded and a post may have
several labels. MLlib's classifiers hold a dense label-by-feature matrix in a single process. This
model keeps only the words significantly associated with a label, and scores posts with a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.operators.keyed import join_summary, union_by_name, top_per_key
from forumflow.operators.posts import POST_KEY

# Keep a (word, label) pair if its co-occurrence count exceeds the expected count by at least
# MIN_SIGNIFICANCE standard deviations and by at least MIN_SURPLUS_SHARE of the word's document
# frequency. The second threshold does not loosen as the data grows, so each word maps to only a few
# labels and scoring stays linear in the text size.
MIN_SIGNIFICANCE = 2.0
MIN_SURPLUS_SHARE = 0.1


@dataclass(frozen=True)
class Labeller:
    """``priors`` holds each label's share of posts; ``evidence`` the log lift per (word, label)."""

    priors: DataFrame
    evidence: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Labeller:
        schema = "word string, label string, weight double"
        evidence = spark.read.schema(schema).parquet(f"{path}/evidence")
        return cls(_read_priors(spark, path), evidence)

    @classmethod
    def train(cls, posts: DataFrame, path: str) -> Labeller:
        """Train on posts with arrays of distinct ``words`` and ``labels``, and save the model."""
        spark = posts.sparkSession
        labelled = posts.select("words", F.explode("labels").alias("label"))
        priors = labelled.groupBy("label").agg(
            (F.count("*") / posts.count()).alias("prior")
        )
        priors.write.parquet(f"{path}/priors")

        word = F.explode("words").alias("word")
        pair_counts = (
            labelled.select("label", word)
            .groupBy("word", "label")
            .agg(F.count("*").alias("shared"))
        )
        doc_freq = (
            posts.select(word).groupBy("word").agg(F.count("*").alias("word_posts"))
        )
        observed = F.col("shared")
        expected = F.col("word_posts") * F.col("prior")
        lift = (observed + 1) / (expected + 1)
        min_surplus = F.greatest(
            MIN_SIGNIFICANCE * F.sqrt(expected + 1),
            MIN_SURPLUS_SHARE * F.col("word_posts"),
        )
        evidence = (
            join_summary(
                pair_counts.filter(observed > MIN_SIGNIFICANCE), doc_freq, ["word"]
            )
            .join(_read_priors(spark, path), "label")
            .filter(observed - expected >= min_surplus)
            .select("word", "label", F.log(lift).alias("weight"))
        )
        evidence.write.parquet(f"{path}/evidence")
        return cls.load(spark, path)

    def suggest(self, posts: DataFrame, top_k: int) -> DataFrame:
        """Add each post's ``top_k`` labels as ``suggested``, along with a ``confidence`` column.

        Confidence is the top label's softmax probability over the suggested labels.
        """
        matches = posts.select(*POST_KEY, F.explode("words").alias("word")).join(
            self.evidence, "word"
        )
        # Weights are positive, so a label without evidence can only rank if it has a top-k prior.
        top_priors = self.priors.orderBy(F.desc("prior"), "label").take(top_k)
        defaults = F.lit([row.label for row in top_priors]).cast("array<string>")
        candidates = union_by_name(
            [matches, posts.select(*POST_KEY, F.explode(defaults).alias("label"))]
        )
        label_weights = candidates.groupBy(*POST_KEY, "label").agg(
            F.sum("weight").alias("weight")
        )
        scored = label_weights.join(self.priors, "label").withColumn(
            "score", F.log("prior") + F.zeroifnull("weight")
        )

        top_labels = top_per_key(scored, POST_KEY, [F.desc("score"), "label"], top_k)
        ranked = top_labels.groupBy(*POST_KEY).agg(
            F.sort_array(F.collect_list(F.struct("place", "label", "score"))).alias(
                "best"
            )
        )
        top_score = F.col("best")[0]["score"]
        sum_exp = F.aggregate(
            "best.score", F.lit(0.0), lambda acc, score: acc + F.exp(score - top_score)
        )
        suggestions = ranked.select(
            *POST_KEY,
            F.col("best.label").alias("suggested"),
            (1 / sum_exp).alias("confidence"),
        )
        return posts.join(suggestions, POST_KEY, "left").withColumn(
            "suggested", F.coalesce("suggested", F.array())
        )


def _read_priors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("label string, prior double").parquet(f"{path}/priors")
