"""Expected rows for the link graph jobs, computed with textbook algorithms."""

from __future__ import annotations

from collections import Counter
from datetime import date

from tests.model.crawl import by, deduplicate


def current_posts(model):
    latest_first = sorted(
        model.table("post_snapshots"), key=by("crawled_at", "snapshot_id"), reverse=True
    )
    return deduplicate(latest_first, "site", "dataset", "post_id")


def build_link_graph(model):
    posts = [post for post in current_posts(model) if post["url"] is not None]
    nodes = {post["url"] for post in posts}
    candidate_edges = {
        (post["url"], token)
        for post in posts
        for token in (post["content"] or "").split()
    }
    return nodes, {
        (src, dst) for src, dst in candidate_edges if dst in nodes and src != dst
    }


def ranks(nodes, edges):
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(150):
        dangling_mass = sum(
            score for node, score in scores.items() if not out_degree[node]
        )
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for src, dst in edges:
            next_scores[dst] += 0.85 * scores[src] / out_degree[src]
        scores = next_scores
    return [(node, in_degree[node], out_degree[node], scores[node]) for node in nodes]


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted((components[src], components[dst]), key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    return [
        (node, min(component), len(component)) for node, component in components.items()
    ]


def hops(starts, edges):
    visited = {node: (0, node) for node in starts}
    while frontier := [
        (visited[s][0] + 1, visited[s][1], d)
        for s, d in edges
        if s in visited and d not in visited
    ]:
        visited |= {
            node: (depth, origin)
            for depth, origin, node in sorted(frontier, reverse=True)
        }
    return [(node, *depth_and_origin) for node, depth_and_origin in visited.items()]


def post_link_rank(model):
    return ranks(*build_link_graph(model))


def discussion_clusters(model):
    return connected_components(*build_link_graph(model))


def linked_post_reach(model):
    dated_posts = [
        post
        for post in current_posts(model)
        if post["url"] is not None and post["post_date"]
    ]
    starts = {
        post["url"]
        for post in dated_posts
        if date(2026, 1, 1) <= post["post_date"] <= date(2026, 1, 31)
    }
    return hops(starts, build_link_graph(model)[1])
