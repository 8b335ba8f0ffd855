"""Tests for graph operators on difficult topologies: long chains, cycles, hubs and no edges."""

from __future__ import annotations

import random
from itertools import pairwise

import pytest

from forumflow.operators import graph
from tests.model import links
from tests.support import assert_rows


def make_chain_edges(prefix, length):
    node_ids = random.Random(3).sample(range(length), length)
    return set(pairwise(["start", *(f"{prefix}{node_id}" for node_id in node_ids)]))


def make_hub_edges(spoke_count):
    """Build a hub with so many paths through it that path doubling would be too expensive."""
    inbound_edges = {
        edge
        for n in range(spoke_count)
        for edge in pairwise(["start", f"in{n}", "hub"])
    }
    return inbound_edges | {("hub", f"out{n}") for n in range(spoke_count)}


GRAPH_SHAPES = {
    "no edges": set(),
    "long chain": make_chain_edges("n", 600),
    "cycles": {
        *pairwise(["start", "a", "b", "c", "a"]),
        ("x", "y"),
        ("y", "x"),
        ("also", "a"),
    },
    "hub with a tail": make_hub_edges(30)
    | set(pairwise(["out0", *(f"t{n}" for n in range(12)), "out1"])),
}


@pytest.fixture(params=GRAPH_SHAPES)
def shape(request, spark):
    edges = GRAPH_SHAPES[request.param]
    nodes = {"start", "also", "alone"} | {node for edge in edges for node in edge}
    nodes_df = spark.createDataFrame([(node,) for node in nodes], "node string")
    return (
        nodes,
        edges,
        nodes_df,
        spark.createDataFrame(list(edges), "src string, dst string"),
    )


def test_page_rank(shape):
    nodes, edges, nodes_df, edges_df = shape
    ranks_df = graph.page_rank(nodes_df, edges_df).select(
        "node", "in_degree", "out_degree", "score"
    )
    assert_rows(ranks_df, links.ranks(nodes, edges), tolerance=1e-3)


def test_connected_components(shape):
    nodes, edges, nodes_df, edges_df = shape
    assert_rows(
        graph.connected_components(nodes_df, edges_df),
        links.connected_components(nodes, edges),
    )


def test_shortest_hops(shape):
    _, edges, nodes_df, edges_df = shape
    source_nodes = ["start", "also"]
    hops_df = graph.shortest_hops(
        nodes_df.filter(nodes_df.node.isin(source_nodes)), edges_df
    )
    assert_rows(hops_df, links.hops(source_nodes, edges))


@pytest.fixture
def steps(monkeypatch):
    calls = []
    original_advance = graph._WeightedPaths.advance
    monkeypatch.setattr(
        graph._WeightedPaths,
        "advance",
        lambda *args: calls.append(1) or original_advance(*args),
    )
    return calls


def test_shortest_hops_converges_quickly_on_chain_with_hub(spark, steps):
    edges = make_chain_edges("n", 250) | make_hub_edges(40)
    edges_df = spark.createDataFrame(list(edges), "src string, dst string")
    hops_df = graph.shortest_hops(
        spark.createDataFrame([("start",)], "node string"), edges_df
    )
    assert_rows(hops_df, links.hops(["start"], edges))
    assert len(steps) <= 9


def test_page_rank_converges_quickly_on_bidirectional_hub(spark, steps):
    edges = {edge for n in range(30) for edge in pairwise(["hub", f"leaf{n}", "hub"])}
    nodes = {node for node, _ in edges}
    edges_df = spark.createDataFrame(list(edges), "src string, dst string")
    ranks_df = graph.page_rank(
        edges_df.select(edges_df.src.alias("node")).distinct(), edges_df
    )
    columns = ("node", "in_degree", "out_degree", "score")
    assert_rows(ranks_df.select(*columns), links.ranks(nodes, edges), tolerance=1e-3)
    assert len(steps) <= 8
