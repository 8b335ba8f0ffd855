"""Approximate nearest neighbours by inner product: a random-projection forest and exact reranking.

Several trees share their upper levels, a top-level tree (``crowns``). These are fitted on a bounded
sample and broadcast, and their leaves are the *cells* that partition the vectors. Within a cell, a
task builds the subtrees on all of its vectors, so the leaves stay small regardless of table size.

A priority queue over all top-level trees selects a query's cells, and the query is shuffled only to
those. Within a cell, a queue over all subtrees selects the leaves whose vectors are scored. To
handle skew, a cell's vectors are salted into *parts* and its queries into *blocks*. Each
(cell, part, block) group is a *tile*.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from forumflow.llm.arrays import rows_to_lists
from forumflow.llm.forest_cells import (
    ForestCell,
    ForestConfig,
    max_tree_depth,
    top_k_indices,
    to_embedding_matrix,
    count_leaves_until_hit,
)
from forumflow.llm.projection_forest import ProjectionForest
from forumflow.llm.sharing import broadcast_by_value
from forumflow.operators.keyed import semi_join_keys, top_per_key
from forumflow.session import get_shuffle_partitions
from forumflow.sources.storage import (
    empty_dataframe,
    release,
    stage,
    stage_with_metrics,
)

log = logging.getLogger(__name__)

# Maximum number of values in the training sample and in the broadcast top-level trees.
MAX_MODEL_VALUES = 2**24

# Each search wave multiplies the total number of cells probed per query by this factor.
_WAVE_GROWTH = 4

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_HITS_SCHEMA = "query_id long, vec_id long, score double"
_TILE_KEY = ("cell", "part", "block")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    target_recall: float = 0.96,
    trial_queries: int = 200,
    **index_options: int,
) -> DataFrame:
    """Find the approximate top ``count`` vectors by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches the row with its own
    id. Exact neighbours are computed by brute force for a sample of ``trial_queries`` queries; all
    queries then search as many cells and leaves as the sample needed to reach ``target_recall``.
    ``index_options`` are passed to ``build_index``.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact double-precision ``score``.
    Ties are broken by the smaller id. A query has fewer rows only if there are fewer candidates.
    Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are
    ignored. Duplicate ids keep the minimum embedding. Shorter vectors are zero-padded. The result
    is empty if there are no valid vectors or no valid queries.
    """
    index = build_index(vectors, **index_options)
    if index is None:
        return empty_dataframe(vectors.sparkSession, _RESULT_SCHEMA)
    valid_queries = stage(filter_valid_vectors(queries), "queries")
    budget = index.effort_for(valid_queries, count, target_recall, trial_queries)
    log.info("searching with %s", budget)
    neighbours = index.search(valid_queries, count, budget)
    release(valid_queries)
    return neighbours


@dataclass(frozen=True)
class SearchBudget:
    """Number of ``cells`` per query and ``leaves`` per cell to search, and the measured ``recall``."""

    cells: int
    leaves: int
    recall: float


@dataclass(frozen=True)
class ForestIndex:
    """The top-level trees (``crowns``), the vectors with their ``cells``, and each cell's size."""

    crowns: Broadcast
    vectors: DataFrame
    cell_sizes: np.ndarray
    growth: ForestConfig
    tile_rows: int

    def search(self, queries: DataFrame, count: int, budget: SearchBudget) -> DataFrame:
        """Return the ranked neighbours of ``queries``, an output of ``filter_valid_vectors``.

        Cells are probed in waves of increasing size. Each query carries its current k-th best score
        as ``floor``. Lower scores cannot enter the top k, so most later cells return no rows.
        """
        routes, metrics = stage_with_metrics(
            self.route(queries, count, budget), "routes", longest=F.max(F.size("cells"))
        )
        top_k = empty_dataframe(queries.sparkSession, f"{_HITS_SCHEMA}, place int")
        num_probed = 0
        while num_probed < (metrics["longest"] or 0):
            wave_end = max(_WAVE_GROWTH * num_probed, 1)
            kth_scores = top_k.filter(F.col("place") == count).select(
                "query_id", "score"
            )
            wave = (
                routes.withColumn(
                    "cells", F.slice("cells", num_probed + 1, wave_end - num_probed)
                )
                .join(kth_scores.toDF("vec_id", "floor"), "vec_id", "left")
                .fillna(-np.inf, ["floor"])
            )
            candidates = top_k.drop("place").union(
                self._visit(wave, count, budget.leaves)
            )
            deduped = candidates.repartition("query_id").dropDuplicates(
                ["query_id", "vec_id"]
            )
            top_k = stage(_top_k_per_query(deduped, count), "neighbours")
            num_probed = wave_end
        release(routes)
        return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")

    def route(self, queries: DataFrame, count: int, budget: SearchBudget) -> DataFrame:
        """Add the ``cells`` to probe for each query, in priority order."""
        top_trees = self.crowns
        cell_sizes = self.cell_sizes
        dimension = self.growth.dimension

        def probe(batch: pa.RecordBatch) -> pa.Array:
            cells = [
                top_trees.value.probe(query, budget.cells, cell_sizes, count + 1)
                for query in to_embedding_matrix(batch, dimension)
            ]
            return pa.array(cells, pa.list_(pa.int32()))

        return _with_cells(
            queries.repartition(get_shuffle_partitions(queries.sparkSession)), probe
        )

    def tiles(self, routes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the queries and the vectors to shuffle, each replicated once per tile it is in."""
        probes = _explode_cells(routes)
        blocks = probes.groupBy("cell").agg(
            F.ceil(F.count("*") / self.tile_rows).alias("blocks")
        )
        bucket_counts = F.broadcast(blocks.join(self._parts(), "cell"))
        return tuple(
            df.join(bucket_counts, "cell")
            .withColumns(
                {
                    salt_col: _hash_bucket(f"{salt_col}s"),
                    replica_col: _explode_buckets(f"{replica_col}s"),
                }
            )
            .drop("blocks", "parts")
            for df, salt_col, replica_col in (
                (probes, "block", "part"),
                (_explode_cells(self.vectors), "part", "block"),
            )
        )

    def effort_for(
        self, queries: DataFrame, count: int, target_recall: float, sample_size: int
    ) -> SearchBudget:
        """Return the cheapest search budget that reaches ``target_recall`` on a query sample."""
        sample = _sample(queries, sample_size, self.growth.seed)
        query_vectors = dict(
            zip(
                sample["vec_id"].to_pylist(),
                to_embedding_matrix(sample, self.growth.dimension),
            )
        )
        ground_truth = (
            _brute_force_search(self.vectors, query_vectors, count).toArrow()
            if query_vectors
            else ()
        )
        if not len(ground_truth):
            return SearchBudget(1, 1, 1.0)
        costs = self._ways_to(ground_truth, query_vectors).toArrow()
        pairs, cell_ids, leaves_needed = (
            costs[name].to_numpy() for name in ("pair", "cell", "leaves")
        )
        query_ids = ground_truth["query_id"].to_numpy()[pairs]
        cells_needed = np.zeros(len(pairs), np.int64)
        for query_id, vector in query_vectors.items():
            mask = query_ids == query_id
            cells_needed[mask] = count_leaves_until_hit(
                self.crowns.value.search(vector), cell_ids[mask, None]
            )
        return _find_cheapest_budget(
            pairs, cells_needed, leaves_needed, target_recall, self.growth.trees
        )

    def _visit(self, routes: DataFrame, count: int, num_leaves: int) -> DataFrame:
        config = self.growth
        num_partitions = get_shuffle_partitions(routes.sparkSession)
        query_groups, vector_groups = (
            side.repartition(num_partitions, *_TILE_KEY).groupBy(*_TILE_KEY)
            for side in self.tiles(routes)
        )
        return query_groups.cogroup(vector_groups).applyInArrow(
            lambda block, part: ForestCell(part, config).nearest(
                block, count, num_leaves
            ),
            _HITS_SCHEMA,
        )

    def _ways_to(
        self, ground_truth: pa.Table, query_vectors: dict[int, np.ndarray]
    ) -> DataFrame:
        """Count the ``leaves`` needed to find each ground-truth ``pair`` in each ``cell`` it is in."""
        query_ids = ground_truth["query_id"].to_numpy()
        neighbour_ids = ground_truth["vec_id"].to_numpy()
        config = self.growth

        def count_leaves(rows: pa.Table) -> pa.Table:
            cell = ForestCell(rows, config)
            pairs = np.flatnonzero(np.isin(neighbour_ids, cell.ids))
            leaves = np.zeros(len(pairs), np.int64)
            for query_id in np.unique(query_ids[pairs]):
                mask = query_ids[pairs] == query_id
                leaves[mask] = cell.leaves_needed(
                    query_vectors[query_id], neighbour_ids[pairs[mask]]
                )
            return pa.table(
                {"pair": pairs, "cell": rows["cell"].take(0 * pairs), "leaves": leaves}
            )

        salted = _explode_cells(self.vectors).join(F.broadcast(self._parts()), "cell")
        salted = salted.select(
            "cell", _hash_bucket("parts").alias("part"), "vec_id", "embedding"
        )
        neighbour_keys = self.vectors.sparkSession.createDataFrame(
            ground_truth.select(["vec_id"])
        )
        part_keys = semi_join_keys(salted, neighbour_keys, len(ground_truth)).select(
            "cell", "part"
        )
        parts = semi_join_keys(
            salted, part_keys, len(ground_truth) * len(self.crowns.value.thresholds)
        )
        return parts.groupBy("cell", "part").applyInArrow(
            count_leaves, "pair long, cell int, leaves long"
        )

    def _parts(self) -> DataFrame:
        """Return the number of ``parts`` per ``cell``; the top-level trees bound the row count."""
        cells = np.flatnonzero(self.cell_sizes).astype(np.int32)
        parts = pa.table(
            {"cell": cells, "parts": -(-self.cell_sizes[cells] // self.tile_rows)}
        )
        return self.vectors.sparkSession.createDataFrame(parts)


def build_index(
    vectors: DataFrame,
    trees: int = 32,
    crowns: int = 2,
    leaf_size: int = 64,
    cell_size: int = 2_048,
    tile_rows: int = 65_536,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> ForestIndex | None:
    """Assign each valid vector to one cell per top-level tree; return None if none is valid.

    The ``trees`` are divided among ``crowns`` top-level trees. These are fitted on at most
    ``sample_rows`` vectors, down to cells of about ``cell_size`` or as deep as the sample allows. A
    task holds at most about ``tile_rows`` vectors and as many queries.
    """
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)
    )
    valid_vectors, metrics = stage_with_metrics(
        filter_valid_vectors(vectors),
        "vectors",
        size=F.count("*"),
        dimension=F.max(F.size("embedding")),
        radius=F.sqrt(F.max(squared_norm)),
    )
    num_vectors = metrics["size"]
    dimension = metrics["dimension"]
    radius = metrics["radius"]
    if not num_vectors:
        return None
    sample_rows = min(sample_rows, MAX_MODEL_VALUES // dimension)
    sample = to_embedding_matrix(_sample(valid_vectors, sample_rows, seed), dimension)
    max_cells = min(
        num_vectors // min(cell_size, tile_rows),
        len(sample) // 4,
        MAX_MODEL_VALUES // (crowns * (dimension + 1)),
    )
    forest = ProjectionForest.fit(
        sample, radius, crowns, max_tree_depth(max_cells), seed
    )
    broadcast_forest = broadcast_by_value(vectors.sparkSession, forest)

    def assign_cells(batch: pa.RecordBatch) -> pa.Array:
        return rows_to_lists(
            broadcast_forest.value.leaves_of(to_embedding_matrix(batch, dimension))
        )

    indexed = stage(_with_cells(valid_vectors, assign_cells), "index")
    release(valid_vectors)
    counts = _explode_cells(indexed).groupBy("cell").count().toArrow()
    cell_sizes = np.bincount(
        counts["cell"], counts["count"], forest.thresholds.size
    ).astype(np.int64)
    config = ForestConfig(dimension, radius, max(trees // crowns, 1), leaf_size, seed)
    return ForestIndex(broadcast_forest, indexed, cell_sizes, config, tile_rows)


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep finite, non-zero embeddings with a non-null ``vec_id``, deduplicated by that id."""
    values = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(values, lambda value: F.abs(value) < float("inf"))
        & F.exists(values, lambda value: value != 0)
    )
    by_id = vectors.filter(is_valid).groupBy(
        F.col("vec_id").cast("long").alias("vec_id")
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def _find_cheapest_budget(
    pairs: np.ndarray,
    cells_needed: np.ndarray,
    leaves_needed: np.ndarray,
    target_recall: float,
    trees: int,
) -> SearchBudget:
    """Return the cheapest budget that reaches ``target_recall``, given each pair's search costs.

    Sending a query to a cell is assumed to cost as much as one descent through all of its trees.
    """
    budgets = []
    min_leaves = np.full(pairs.max() + 1, np.inf)
    for num_cells in np.unique(cells_needed):
        np.minimum.at(
            min_leaves,
            pairs[cells_needed == num_cells],
            leaves_needed[cells_needed == num_cells],
        )
        if np.isfinite(
            num_leaves := np.quantile(min_leaves, target_recall, method="higher")
        ):
            budgets.append(
                SearchBudget(
                    int(num_cells),
                    int(num_leaves),
                    float((min_leaves <= num_leaves).mean()),
                )
            )
    return min(budgets, key=lambda budget: budget.cells * (budget.leaves + trees))


def _brute_force_search(
    vectors: DataFrame, query_vectors: dict[int, np.ndarray], count: int
) -> DataFrame:
    """Return the exact nearest neighbours of a small set of queries."""
    queries = np.array(list(query_vectors.values()))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("vec_id")
            vec_ids = batch["vec_id"].to_numpy()
            for query_id, scores in zip(
                query_vectors, queries @ to_embedding_matrix(batch, queries.shape[1]).T
            ):
                candidates = np.flatnonzero(vec_ids != query_id)
                top_k = candidates[top_k_indices(scores[candidates], count)]
                columns = [np.full(len(top_k), query_id), vec_ids[top_k], scores[top_k]]
                yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    return _top_k_per_query(
        vectors.select("vec_id", "embedding").mapInArrow(score_batches, _HITS_SCHEMA),
        count,
    )


def _top_k_per_query(hits: DataFrame, count: int) -> DataFrame:
    return top_per_key(hits, ["query_id"], [F.desc("score"), "vec_id"], count)


def _sample(df: DataFrame, max_rows: int, seed: int) -> pa.Table:
    sampled_ids = (
        df.select("vec_id").orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(max_rows)
    )
    return df.join(F.broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _with_cells(
    df: DataFrame, assign_cells: Callable[[pa.RecordBatch], pa.Array]
) -> DataFrame:
    schema = StructType(list(df.schema)).add("cells", ArrayType(IntegerType()))
    return df.mapInArrow(
        lambda batches: (
            batch.append_column("cells", assign_cells(batch)) for batch in batches
        ),
        schema,
    )


def _explode_cells(df: DataFrame) -> DataFrame:
    return df.withColumn("cell", F.explode("cells")).drop("cells")


def _hash_bucket(num_buckets_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.col(num_buckets_col))


def _explode_buckets(num_buckets_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(num_buckets_col) - 1))
