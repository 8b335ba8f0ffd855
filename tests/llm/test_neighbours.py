"""Test nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from forumflow.llm import queries
from forumflow.llm.arrays import rows_to_lists
from forumflow.llm.forest_cells import ForestCell, ForestConfig
from forumflow.llm.neighbours import SearchBudget, build_index, find_nearest_neighbours
from forumflow.llm.tables import SCHEMAS
from tests.llm import brute_force
from tests.model.crawl import by, group_rows
from tests.support import assert_rows, collect_rows


def assert_recall(result_df, vectors, k):
    expected = brute_force.nearest(
        vectors, [key for key in vectors if key % 20 == 0], len(vectors)
    )
    results = group_rows(sorted(collect_rows(result_df), key=by("rank")), "query_id")
    hits = 0
    assert len(results) == len(expected)
    for (query_id,), rows in results.items():
        ids = [row["vec_id"] for row in rows]
        exact = {key: score for key, score in expected[query_id] if key in ids}
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and ids == list(
            exact
        )
        assert [row["score"] for row in rows] == pytest.approx(
            list(exact.values()), rel=1e-12
        )
        hits += len(exact.keys() & dict(expected[query_id][:k]))
    assert hits / (k * len(expected)) >= 0.9


def to_embedding_table(matrix):
    return pa.table(
        {"vec_id": np.arange(len(matrix)), "embedding": rows_to_lists(matrix)}
    )


def make_clustered_vectors(size):
    """Generate `size` unit vectors in dense clusters of about 100 vectors each."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(size // 100, 24))
    matrix = rng.choice(centroids, size) + rng.normal(0, 0.1, (size, 24))
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def test_shuffle_size_scales_near_linearly_with_table_size(spark):
    shuffle_sizes = []
    for size in (4_000, 16_000):
        df = spark.createDataFrame(to_embedding_table(make_clustered_vectors(size)))
        index = build_index(df, cell_size=250, tile_rows=2_000, leaf_size=16)
        budget = index.effort_for(df, 10, 0.96, 100)
        assert budget.recall >= 0.96
        shuffle_sizes.append(
            sum(side.count() for side in index.tiles(index.route(df, 10, budget)))
        )
    assert shuffle_sizes[1] < 6 * shuffle_sizes[0]


def test_tile_size_is_bounded_with_duplicate_vectors_and_queries(spark):
    matrix = make_clustered_vectors(3_000)
    matrix[::3] = matrix[0]
    df = spark.createDataFrame(to_embedding_table(matrix))
    index = build_index(df, tile_rows=200)
    for side in index.tiles(index.route(df, 10, SearchBudget(2, 1, 1.0))):
        tile_sizes = side.groupBy("cell", "part", "block").count().toArrow()
        assert max(tile_sizes["count"].to_pylist()) < 300
        assert side.select("vec_id").distinct().count() == len(matrix)


def test_score_pruning_preserves_neighbours_and_ties_in_exhaustive_search(spark):
    matrix = np.random.default_rng(2).integers(1, 5, (400, 6)) - 2.5
    df = spark.createDataFrame(to_embedding_table(matrix))
    index = build_index(df, trees=2, cell_size=50)
    result_df = index.search(
        df.filter("vec_id < 40"), 7, SearchBudget(cells=16, leaves=99, recall=1.0)
    )
    expected = brute_force.nearest(dict(enumerate(matrix)), range(40), 7)
    assert_rows(
        result_df,
        [(q, rank, *hit) for q in expected for rank, hit in enumerate(expected[q], 1)],
    )


def test_leaf_size_is_bounded_regardless_of_cell_size():
    config = ForestConfig(dimension=24, radius=1.0, trees=2, leaf_size=16, seed=0)
    for size in (300, 30_000):
        assert (
            ForestCell(
                to_embedding_table(make_clustered_vectors(size)), config
            ).leaf_sizes.max()
            <= 4 * config.leaf_size
        )


def test_recall_on_sample_table(spark, corpus_dir, table):
    vectors = {row["vec_id"]: row["embedding"] for row in table("embeddings")}
    assert_recall(queries.embedding_neighbours(spark, corpus_dir), vectors, 20)


def test_recall_generalizes_beyond_sample_with_varying_norms_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(3_000, 16)) * rng.lognormal(0, 0.3, (3_000, 1))).astype(
        np.float32
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = spark.createDataFrame(list(vectors.items()), SCHEMAS["embeddings"])
    limits = {"sample_rows": 1_000, "trial_queries": 60, "tile_rows": 140}
    assert_recall(
        find_nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 10, **limits),
        vectors,
        10,
    )


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (2, [3.0, 0.0]),
        (2, [3.0, 0.0]),
        (1, [3.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])]
    df = spark.createDataFrame(rows, SCHEMAS["embeddings"]).selectExpr(
        "*", "1 score", "2 leaves"
    )
    result_df = find_nearest_neighbours(df, df.filter("vec_id = 0 OR vec_id >= 10"), 20)
    assert_rows(result_df, [(0, 1, 1, 3.0), (0, 2, 2, 3.0), (0, 3, 3, -1.0)])
    for subset_df in (df.filter("vec_id = 0"), df.filter("false")):
        assert find_nearest_neighbours(subset_df, subset_df, 20).collect() == []
    assert find_nearest_neighbours(df, df.filter("false"), 20).collect() == []
