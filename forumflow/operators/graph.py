"""Graph algorithms over a table of nodes (``node``) and a table of edges (``src``, ``dst``).

Every iteration is a join and a partial aggregation on staged tables, so lineage stays short, a lost
executor costs one iteration, and a node's neighbours are never collected in a single task. Long
chains take a logarithmic number of iterations.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.operators.keyed import join_summary, union_by_name, total
from forumflow.sources.storage import release, stage, stage_with_metrics

Combine = Callable[[Column, Column], Column]

_PATH = ("src", "dst", "weight")

# Path doubling is limited to a budget of this many paths per original edge.
_PATHS_PER_EDGE = 2


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return the ``in_degree`` and ``out_degree`` of every node that has an edge."""
    endpoints = edges.select(
        F.posexplode(F.array("dst", "src")).alias("is_source", "node")
    )
    return endpoints.groupBy("node").agg(
        F.sum(1 - F.col("is_source")).alias("in_degree"),
        F.sum("is_source").alias("out_degree"),
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 2e-4
) -> DataFrame:
    """Return each node's degrees and PageRank ``score``, accurate to a relative ``tolerance``.

    Dangling nodes distribute their score evenly over all nodes. That only scales the solution, so
    it is enough to start each node with unit mass, sum the mass propagated along paths of every
    length, and normalize. Once no node's residual exceeds the tolerance, the remaining error is at
    most that fraction of any node's score.
    """
    degrees = stage(compute_degrees(edges), "degrees")
    out_degrees = degrees.select(F.col("node").alias("src"), "out_degree")
    weighted_edges = edges.join(out_degrees, "src").withColumn(
        "weight", damping / F.col("out_degree")
    )
    paths = _WeightedPaths(weighted_edges, extend=operator.mul, merge=F.sum)

    state = stage(
        nodes.select("node", F.lit(0.0).alias("mass"), F.lit(1.0).alias("due")), "ranks"
    )
    metrics = {"largest": 1.0}
    while (metrics["largest"] or 0) > tolerance:
        propagated, received = paths.advance(
            state.filter(F.col("due") > 0).select("node", "due")
        )
        contributions = [
            state.drop("due"),
            propagated.toDF("node", "mass"),
            received.toDF("node", "due"),
        ]
        next_state = (
            union_by_name(contributions)
            .groupBy("node")
            .agg(*[total(n).alias(n) for n in ("mass", "due")])
        )
        previous_state = state
        state, metrics = stage_with_metrics(
            next_state, "ranks", largest=F.max("due"), total=F.sum("mass")
        )
        release(previous_state)

    scores = state.select(
        "node", (F.col("mass") / F.lit(metrics["total"])).alias("score")
    )
    return scores.join(degrees, "node", "left").fillna(0, ["in_degree", "out_degree"])


def shortest_hops(source_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable node with its minimum ``hops`` and nearest source node, ``origin``.

    Ties go to the smallest origin. The state table holds each node's best route so far (``way``),
    and only newly improved routes are propagated.
    """
    weighted_edges = edges.withColumn("weight", F.lit(1).cast("bigint"))
    paths = _WeightedPaths(weighted_edges, extend=F.try_add, merge=F.min)

    def extend_route(route: Column, hops: Column) -> Column:
        # Walks around a cycle keep doubling, but a shortest path never exceeds the edge count.
        return F.when(
            hops <= paths.edge_count, route.withField("hops", route.hops + hops)
        )

    initial_route = F.struct(
        F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("origin")
    )
    state = stage(
        source_nodes.select(
            "node", initial_route.alias("way"), F.lit(True).alias("new")
        ),
        "ways",
    )
    metrics = {"new": 1}
    while metrics["new"]:
        propagated, received = paths.advance(
            state.filter("new").select("node", "way"), extend_route
        )
        candidates = [
            state.drop("new"),
            propagated.toDF("node", "way"),
            received.toDF("node", "offer"),
        ]
        current_route = F.min("way")
        best_route = F.least(F.min("way"), F.min("offer"))
        is_improved = ~best_route.eqNullSafe(current_route)
        next_state = (
            union_by_name(candidates)
            .groupBy("node")
            .agg(best_route.alias("best"), is_improved.alias("new"))
        )
        previous_state = state
        state, metrics = stage_with_metrics(
            next_state.toDF(*state.columns), "ways", new=F.count_if("new")
        )
        release(previous_state)
    return state.select("node", F.col("way.hops").cast("int"), "way.origin")


class _WeightedPaths:
    """Weighted paths that replace a graph's edges and lengthen each iteration (path doubling).

    *Bypassing* a node replaces its outgoing paths with shortcuts from its predecessors. That
    doubles the path length along a chain, but would multiply the path count at a high-degree node.
    Nodes are therefore bypassed selectively, cheapest first, so a high-degree node slows only the
    values that propagate through it.

    ``extend`` combines the weights of consecutive paths; ``merge`` aggregates parallel paths.
    """

    def __init__(
        self, edges: DataFrame, extend: Combine, merge: Callable[[Column], Column]
    ):
        self._extend, self._merge = extend, merge
        self._paths, self.edge_count = _stage_and_count(edges.select(*_PATH), "paths")
        self._spent: list[DataFrame] = []
        self._may_bypass = True

    def advance(
        self, values: DataFrame, apply_weight: Combine | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Propagate (node, value) rows by one step. The results are valid until the next call.

        Returns the fully propagated values and the newly received values.
        """
        release(*self._spent)
        self._spent, apply_weight = [], apply_weight or self._extend

        def propagate(paths: DataFrame, node_values: DataFrame) -> DataFrame:
            messages = paths.join(node_values.toDF("src", "value"), "src")
            return messages.groupBy("dst").agg(
                self._merge(apply_weight(F.col("value"), F.col("weight")))
            )

        if self._may_bypass and (replaced_paths := self._bypass()) is not None:
            values = values.union(propagate(replaced_paths, values))
        return values, propagate(self._paths, values)

    def _bypass(self) -> DataFrame | None:
        """Bypass the nodes that fit the path budget and return their former outgoing paths."""
        path_growth = (F.col("in_degree") - 1.0) * F.col("out_degree")
        cost = F.ceil(F.log2(F.greatest(path_growth, F.lit(0)) + 1))
        node_costs = (
            compute_degrees(self._paths)
            .filter(F.col("out_degree") > 0)
            .withColumn("price", cost)
        )
        # A cost is the bit length of a count, so there are only a few dozen buckets to collect.
        cost_buckets = (
            node_costs.groupBy("price")
            .agg(F.sum(path_growth), F.sum("out_degree"))
            .collect()
        )
        remaining_budget = _PATHS_PER_EDGE * self.edge_count - sum(
            path_count for *_, path_count in cost_buckets
        )
        max_cost = None
        for cost, added_paths, _ in sorted(cost_buckets):
            remaining_budget -= added_paths
            if remaining_budget >= 0:
                max_cost = cost
        if max_cost is None:
            self._may_bypass = False
            return None

        old_paths = self._paths
        bypassed_nodes = (
            node_costs.filter(F.col("price") <= max_cost).select("node").toDF("src")
        )
        replaced_paths = old_paths.join(bypassed_nodes, "src", "left_semi")
        joined = old_paths.toDF("src", "via", "first").join(
            replaced_paths.toDF("via", "dst", "second"), "via"
        )
        shortcuts = joined.select(
            "src", "dst", self._extend(F.col("first"), F.col("second"))
        )
        paths = (
            old_paths.join(bypassed_nodes, "src", "left_anti")
            .union(shortcuts)
            .groupBy("src", "dst")
        )
        self._paths = stage(
            paths.agg(self._merge(F.col("weight")).alias("weight")), "paths"
        )
        self._spent.append(old_paths)
        return replaced_paths


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``component``, identified by its smallest node, and its ``size``.

    Nodes merge into nearby nodes with a smaller hash until no edges remain (randomized contraction;
    Bögeholz, Brand and Todor, 2020). The hash is reseeded on each iteration, so the ordering of
    node ids cannot slow convergence.
    """
    root_mappings, edge_count = [], None
    while edge_count != 0:
        roots = stage(_find_roots(edges, seed=len(root_mappings)), "merges")
        edges, edge_count = _stage_and_count(_contract_edges(edges, roots), "edges")
        root_mappings.append(roots)

    labels = stage(_resolve_final_roots(root_mappings), "labels")
    components = labels.groupBy("root", "step").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return nodes.join(
        join_summary(labels, components, ["root", "step"]), "node", "left"
    ).select(
        "node",
        F.coalesce("component", "node").alias("component"),
        F.coalesce("size", F.lit(1)).alias("size"),
    )


def _find_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` that has an edge to the ``root`` that it merges into.

    Each node selects its minimum-hash neighbour. The root is that neighbour or the neighbour's own
    selection, whichever has the smaller hash, so a hub and all its leaves merge in one iteration.
    """
    edge_directions = [
        F.struct(F.col(node_col).alias("node"), F.col(neighbour_col).alias("neighbour"))
        for node_col, neighbour_col in (("src", "dst"), ("dst", "src"))
    ]
    hashed_neighbour = F.struct(
        F.xxhash64(F.lit(seed), "neighbour").alias("rank"), "neighbour"
    )
    min_neighbours = (
        edges.select(F.inline(F.array(*edge_directions)))
        .groupBy("node")
        .agg(F.min(hashed_neighbour).alias("pick"))
    )
    two_hop_neighbours = join_summary(
        min_neighbours.select("*", "pick.neighbour"),
        min_neighbours.toDF("neighbour", "next"),
        ["neighbour"],
    )
    return two_hop_neighbours.select(
        "node", F.least("pick", "next")["neighbour"].alias("root")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace edge endpoints with their roots, dropping self-loops and duplicate edges."""
    src_root = F.col("src_root")
    dst_root = F.col("dst_root")
    return (
        edges.join(roots.toDF("src", "src_root"), "src")
        .join(roots.toDF("dst", "dst_root"), "dst")
        .filter(src_root != dst_root)
        .select(
            F.least(src_root, dst_root).alias("src"),
            F.greatest(src_root, dst_root).alias("dst"),
        )
        .distinct()
    )


def _resolve_final_roots(root_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final root by composing the mappings from the last (smallest) backwards.

    A ``root`` identifies a component only together with the ``step`` that completed the component.
    """
    labels = root_mappings[-1].withColumn("step", F.lit(len(root_mappings) - 1))
    for step in reversed(range(len(root_mappings) - 1)):
        final_roots = labels.toDF("root", "final_root", "step")
        labels = (
            root_mappings[step]
            .join(final_roots, "root", "left")
            .select(
                "node",
                F.coalesce("final_root", "root").alias("root"),
                F.coalesce("step", F.lit(step)).alias("step"),
            )
        )
    return labels


def _stage_and_count(df: DataFrame, name: str) -> tuple[DataFrame, int]:
    staged, metrics = stage_with_metrics(df, name, rows_seen=F.count("*"))
    return staged, metrics["rows_seen"]
