"""Random projection forest for maximum inner product search (MIPS).

Indexed vectors are scaled and augmented with an extra dimension so that all have unit norm, and
queries are padded with 0. This reduces MIPS to nearest-neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class ProjectionForest:
    """Complete binary trees in which a hyperplane splits node ``n`` into ``2n`` and ``2n + 1``.

    The root is node 1, and leaf ids are unique across trees. ``radius`` is the maximum norm of the
    indexed vectors.
    """

    normals: np.ndarray  # shape: (trees, nodes, dimensions)
    thresholds: np.ndarray  # shape: (trees, nodes)
    radius: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, radius: float, num_trees: int, depth: int, seed: int
    ) -> ProjectionForest:
        """Split each node's vectors at the median along the direction between two random subsets."""
        rng = np.random.default_rng(seed)
        points = _augment_vectors(sample, radius)
        normals = np.zeros((num_trees, 2**depth, points.shape[1]), np.float32)
        thresholds = np.zeros((num_trees, 2**depth), np.float32)
        for tree in range(num_trees):
            point_indices = rng.permutation(len(points))[len(points) % 2**depth :]
            for level in range(depth):
                point_indices = rng.permuted(
                    point_indices.reshape(2**level, -1), axis=1
                )
                node_points = points[point_indices]
                half = point_indices.shape[1] // 2
                signs = np.resize(np.float32([1, -1]), min(2 * half, 8))
                normal = signs @ node_points[:, : len(signs)]
                normal += rng.normal(0, 1e-6, normal.shape)
                normal /= np.linalg.norm(normal, axis=1, keepdims=True)
                projections = np.einsum("nmd,nd->nm", node_points, normal)
                order = projections.argsort(axis=1)
                median_pair = np.take_along_axis(
                    projections, order[:, half - 1 : half + 1], axis=1
                )
                nodes = slice(2**level, 2 ** (level + 1))
                normals[tree, nodes], thresholds[tree, nodes] = (
                    normal,
                    median_pair.mean(axis=1),
                )
                point_indices = np.take_along_axis(point_indices, order, axis=1)
        return cls(normals, thresholds, radius)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each indexed vector in each tree."""
        points, (num_trees, leaves_per_tree) = (
            _augment_vectors(vectors, self.radius),
            self.thresholds.shape,
        )
        leaves = np.empty((len(points), num_trees), np.int32)
        for tree in range(num_trees):
            nodes = np.ones(len(points), np.int64)
            for _ in range(leaves_per_tree.bit_length() - 1):
                projections = np.einsum("nd,nd->n", points, self.normals[tree, nodes])
                nodes = 2 * nodes + (projections > self.thresholds[tree, nodes])
            leaves[:, tree] = tree * leaves_per_tree + nodes - leaves_per_tree
        return leaves

    def search(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-first order.

        A single priority queue holds the unexplored branches of all trees. A branch's cost is the
        sum of squared distances to the hyperplanes that must be crossed to reach it.
        """
        point = np.append(query / np.linalg.norm(query), 0).astype(np.float32)
        num_trees, leaves_per_tree = self.thresholds.shape
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < leaves_per_tree:
                projection = float(point.dot(self.normals[tree, node]))
                margin = projection - self.thresholds.item(tree, node)
                node = 2 * node + (margin > 0)
                heapq.heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield tree * leaves_per_tree + node - leaves_per_tree

    def probe(
        self,
        query: np.ndarray,
        min_leaves: int,
        leaf_sizes: np.ndarray,
        min_candidates: int,
    ) -> np.ndarray:
        """Return the best ``min_leaves`` leaves, plus more to guarantee ``min_candidates`` vectors."""
        leaves = []
        remaining = len(self.thresholds) * min_candidates
        for leaf in self.search(query):
            leaves.append(leaf)
            remaining -= leaf_sizes.item(leaf)
            if len(leaves) >= min_leaves and remaining <= 0:
                break
        return np.array(leaves, np.int32)


def _augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.column_stack([scaled, extra_component]).astype(np.float32)
