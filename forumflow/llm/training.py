"""Shared training utilities: bounded sampling of whole texts and an optimizer."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.llm.tables import select_texts_with_id, deduplicate_texts_by_id
from forumflow.operators.keyed import first_per_key
from forumflow.sources.storage import stage

Parameters = dict[str, np.ndarray]


@dataclass(frozen=True)
class SampleLimit:
    """Upper bounds on the number of ``rows`` and total ``text_bytes`` in a training sample."""

    rows: int
    text_bytes: int
    seed: int = 0

    def draw(self, docs: DataFrame, eligible_df: DataFrame) -> DataFrame:
        """Return a seeded sample of ``eligible_df``, one row per ``doc_id``, with its ``text``.

        Ids are sampled first so that only the sampled texts are shuffled. Texts are never
        truncated; any text larger than a quarter of the byte limit is excluded. Identical texts
        are deduplicated, since a model would otherwise overfit to their incidental features.
        """
        sample_key = F.xxhash64(F.lit(self.seed), "doc_id")
        candidates_df = eligible_df.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ).orderBy(sample_key)
        texts_df = select_texts_with_id(docs).filter(
            F.octet_length("text") <= self.text_bytes // 4
        )
        selected_df = deduplicate_texts_by_id(
            texts_df.join(F.broadcast(candidates_df.limit(self.rows)), "doc_id")
        )
        sample_df = stage(
            first_per_key(selected_df, ["text"], F.col("doc_id")), "sample"
        )
        keys, sizes = (
            sample_df.select(sample_key, F.octet_length("text")).toArrow().columns
        )
        order = np.argsort(keys)
        over_limit = order[np.cumsum(sizes.to_numpy()[order]) > self.text_bytes]
        return (
            sample_df.filter(sample_key < keys[over_limit[0]].as_py())
            if len(over_limit)
            else sample_df
        )


def binary_targets(labels: DataFrame) -> DataFrame:
    """Return the mean ``label`` per ``doc_id`` as ``target``, ignoring labels other than 0 or 1."""
    label = F.col("label").cast("double")
    return (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(label).alias("target"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    parameters: Parameters,
    gradient_func: Callable[[int], Parameters],
    steps: int,
    rate: float,
    non_negative: Collection[str] = (),
) -> None:
    """Optimize parameters in place with Adam (Kingma and Ba, 2015), decaying ``rate`` to 0."""
    first_moments = {name: np.zeros_like(values) for name, values in parameters.items()}
    second_moments = {
        name: np.zeros_like(values) for name, values in parameters.items()
    }
    for step in range(steps):
        bias_correction = (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        step_size = rate * (1 - step / steps) * bias_correction
        for name, grad in gradient_func(step).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            parameters[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
            if name in non_negative:
                np.maximum(parameters[name], 0, out=parameters[name])
