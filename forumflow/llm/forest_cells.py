"""The lower levels of a projection forest, built within a task from all the vectors in one cell."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from forumflow.llm.arrays import from_lists, lengths_to_offsets, concat_ranges
from forumflow.llm.projection_forest import ProjectionForest


@dataclass(frozen=True)
class ForestConfig:
    """Per-cell forest settings, including the number of ``trees`` and approximate ``leaf_size``."""

    dimension: int
    radius: float
    trees: int
    leaf_size: int
    seed: int


class ForestCell:
    """One cell's vectors, indexed by a local forest. The same vectors always give the same trees."""

    def __init__(self, rows: pa.Table, config: ForestConfig):
        rows = rows.sort_by("vec_id")
        self.ids = rows["vec_id"].to_numpy()
        self._vectors = to_embedding_matrix(rows, config.dimension)
        depth = max_tree_depth(len(rows) // config.leaf_size)
        self._forest = ProjectionForest.fit(
            self._vectors, config.radius, config.trees, depth, config.seed
        )
        self._homes = self._forest.leaves_of(self._vectors)
        self._members = (
            np.argsort(self._homes, axis=None, kind="stable") // config.trees
        )
        self.leaf_sizes = np.bincount(
            self._homes.ravel(), minlength=config.trees << depth
        )
        self._firsts = lengths_to_offsets(self.leaf_sizes)

    def nearest(self, queries: pa.Table, k: int, num_probes: int) -> pa.Table:
        """Return each query's top ``k`` neighbors from its most promising leaves.

        Candidates are scored exactly, and those below the query's ``floor`` are dropped.
        """
        query_ids = queries["vec_id"].to_numpy()
        neighbor_ids = []
        scores = []
        query_vectors = to_embedding_matrix(queries, self._vectors.shape[1])
        min_scores = queries["floor"].to_numpy()
        for query_id, query, min_score in zip(query_ids, query_vectors, min_scores):
            probed = self._forest.probe(query, num_probes, self.leaf_sizes, k + 1)
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[
                self._members[
                    concat_ranges(self._firsts[probed], self.leaf_sizes[probed])
                ]
            ] = 1
            candidates = np.flatnonzero(is_candidate & (self.ids != query_id))
            # Unlike matmul, einsum sums every row in the same order, so equal vectors tie exactly.
            exact_scores = np.einsum(
                "nd,d->n", self._vectors.take(candidates, axis=0), query
            )
            top_indices = top_k_indices(exact_scores, k)
            top_indices = top_indices[exact_scores[top_indices] >= min_score]
            neighbor_ids.append(self.ids[candidates[top_indices]])
            scores.append(exact_scores[top_indices])
        return pa.table(
            {
                "query_id": np.repeat(
                    query_ids, np.fromiter(map(len, neighbor_ids), np.int64)
                ),
                "vec_id": np.concatenate([self.ids[:0], *neighbor_ids]),
                "score": np.concatenate([[], *scores]),
            }
        )

    def leaves_needed(self, query: np.ndarray, vec_ids: np.ndarray) -> np.ndarray:
        """Return the number of leaves a query must probe to find each of ``vec_ids``."""
        target_leaves = self._homes[np.searchsorted(self.ids, vec_ids)]
        return count_leaves_until_hit(self._forest.search(query), target_leaves)


def count_leaves_until_hit(
    probe_order: Iterable[int], target_leaves: np.ndarray
) -> np.ndarray:
    """For each row of ``target_leaves``, count the probes up to and including its first match."""
    steps = np.zeros(len(target_leaves), np.int64)
    for step, leaf in enumerate(probe_order, 1):
        steps[(steps == 0) & (target_leaves == leaf).any(axis=1)] = step
        if steps.all():
            break
    return steps


def max_tree_depth(max_leaves: int) -> int:
    """Return the depth of the largest perfect binary tree with at most ``max_leaves``, or 0."""
    return max(max_leaves, 1).bit_length() - 1


def top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:k]]


def to_embedding_matrix(rows: pa.Table | pa.RecordBatch, dimension: int) -> np.ndarray:
    """Stack the embeddings into a matrix, zero-padded or truncated to ``dimension``.

    Resizing to the stored vectors' dimension does not affect dot products with them.
    """
    values, offsets = from_lists(rows["embedding"])
    lengths = np.minimum(np.diff(offsets), dimension)
    matrix = np.zeros((len(lengths), dimension))
    matrix[np.arange(dimension) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix
