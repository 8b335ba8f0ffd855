"""Shared utilities for the ML jobs: date-based train/test split, text features and publishing.

Each job publishes one folder with its ``model``, its ``predictions`` and a one-row ``report`` of
metrics evaluated on held-out posts.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forumflow.functions.text import words
from forumflow.sources.storage import VersionedFolder, resolve_output_folder

log = logging.getLogger(__name__)

# Models are trained on posts published before this date.
DEFAULT_CUTOFF = date(2026, 1, 1)

# Number of hashed features for words and feature tokens; raise it as sites and vocabulary grow.
DEFAULT_FEATURES = 2**16


def log_convergence(iterations: int, max_iterations: int) -> None:
    if iterations < max_iterations:
        log.info("converged after %d iterations", iterations)
    else:
        log.warning(
            "stopped at %d iterations; raise max_iterations to converge", iterations
        )


def is_training(has_label: Column, cutoff: date) -> Column:
    """Flag posts in the training set. All others, including undated posts, get a prediction."""
    return F.coalesce(has_label & (F.col("post_date") < cutoff), F.lit(False)).alias(
        "is_training"
    )


def extract_words() -> Column:
    """Return the distinct words in a post's title and content, excluding URLs."""
    text = F.regexp_replace(
        F.concat_ws(" ", "title", "content"), r"(?U)\bhttps?://\S+", " "
    )
    return F.array_distinct(words(text))


def feature_token(name: str, value: Column | str) -> Column:
    """Encode a post attribute as a ``name=value`` token, which cannot collide with a word."""
    return F.concat_ws("", F.lit(f"{name}="), value)


def is_feature_token(token: Column) -> Column:
    return token.contains("=")


def log_bucket(value: Column, steps_per_doubling: int = 1) -> Column:
    """Bucket a value's magnitude on a logarithmic scale, preserving nulls."""
    return F.floor(steps_per_doubling * F.log2(F.abs(value) + 1))


@dataclass(frozen=True)
class TrainingOutput:
    """The output folder of a training run."""

    folder: str

    @property
    def model_path(self) -> str:
        return f"{self.folder}/model"

    def save_predictions(self, predictions: DataFrame) -> DataFrame:
        path = f"{self.folder}/predictions"
        predictions.write.parquet(path)
        return predictions.sparkSession.read.schema(predictions.schema).parquet(path)

    def save_report(self, report: DataFrame) -> None:
        metrics = Observation()
        observed = report.observe(
            metrics, *[F.max(name).alias(name) for name in report.columns]
        )
        observed.write.parquet(f"{self.folder}/report")
        log.info("%s: %s", self.folder, metrics.get)


@contextmanager
def publish_results(
    spark: SparkSession, output_dir: str | None, name: str
) -> Iterator[TrainingOutput]:
    with VersionedFolder(
        spark, resolve_output_folder(spark, output_dir, name)
    ).publish() as folder:
        yield TrainingOutput(folder)
