"""Near-duplicate detection: a Jaccard self-join on word shingles using a MinHash LSH forest.

Document pairs are never materialized as rows. Texts that share a trie are hash-partitioned into
*blocks* of bounded size. Two blocks whose texts share a prefix form a *tile*, which a single task
verifies with a matrix product and reduces to one row per linked text.

A group that spans several blocks is first compared with its centroid. Texts close enough to the
centroid provably form a *clique*, so their links are counted without pairwise comparisons. Only the
remaining texts need tiles, because there is no other way to get their exact link counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.llm.arrays import rows_to_lists
from forumflow.llm.shingles import (
    LSHForest,
    jaccard_matrix,
    is_near_centroid,
    hash_words,
    hash_shingles,
)
from forumflow.llm.tables import select_texts_with_id, deduplicate_texts_by_id
from forumflow.llm.texts import Columns, map_texts
from forumflow.operators.bloom import MAX_BROADCAST_KEYS, bloom_prefilter
from forumflow.operators.graph import connected_components
from forumflow.operators.keyed import (
    first_per_key,
    join_summary,
    union_by_name,
    top_per_key,
)
from forumflow.session import get_shuffle_partitions
from forumflow.sources.storage import release, stage, stage_with_metrics

# A text's weight is its size in bytes. This minimum bounds the number of texts per block.
_MIN_TEXT_WEIGHT = 2048

# Number of texts sampled from each group to determine its centroid by majority vote.
_NUM_MODELS = 5


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    target_recall: float = 0.9999,
    trees: int = 40,
    block_bytes: int = 2**20,
    seed: int = 0,
) -> DataFrame:
    """Link rows of ``docs`` (``doc_id``, ``text``) with Jaccard similarity of at least ``threshold``.

    The LSH prefix length is reduced until a pair exactly at the threshold is found with probability
    ``target_recall``; recall is higher for more similar pairs. Whether two texts are a candidate
    pair is independent of all other texts. Every link is verified exactly, which takes about twenty
    times the size of two blocks in task memory. Longer texts are processed in full, in slices.

    Returns one row per document with ``doc_id``, ``class_id`` (the smallest id in its connected
    component), ``class_size`` and ``n_links`` (the number of other documents linked to it, including
    exact duplicates). Words are compared without normalization. A text with fewer than ``width``
    words is linked only to texts with the same words, and null is treated as empty. Rows with a null
    id are dropped, and duplicate ids keep the text with the smallest hash. Empty input produces an
    empty result.
    """
    forest = LSHForest.reaching(threshold, target_recall, trees, seed)
    signatures = stage(
        deduplicate_texts_by_id(_place(select_texts_with_id(docs), forest, width)),
        "paths",
    )
    members = stage(signatures.select("doc_id", "digest"), "members")
    distinct_texts = stage(
        first_per_key(signatures, ["digest"], F.col("doc_id"), copies=F.count("*")),
        "texts",
    )
    release(signatures)

    leaves = stage(_get_shared_trie_leaves(distinct_texts), "leaves")
    groups = stage(_home_groups(leaves), "groups")
    copy_counts = distinct_texts.select("doc_id", "copies")
    is_large_group = (F.col("blocks") > 1) & (F.col("texts") > 2 * _NUM_MODELS)
    initial_assignments, metrics = stage_with_metrics(
        _assign_blocks(groups, ["group"], block_bytes).join(copy_counts, "doc_id"),
        "dealt",
        texts=F.count("*"),
        crowded=F.count_if(is_large_group),
    )
    texts = select_texts_with_id(docs)
    if metrics["texts"] <= MAX_BROADCAST_KEYS:
        texts = bloom_prefilter(
            texts, initial_assignments.select("doc_id"), metrics["texts"]
        )
    blocks = stage(
        deduplicate_texts_by_id(texts).join(initial_assignments, "doc_id"), "blocks"
    )
    intermediates = [
        members,
        distinct_texts,
        leaves,
        groups,
        initial_assignments,
        blocks,
    ]

    assignments = initial_assignments.withColumn("clique", F.lit(None).cast("long"))
    if metrics["crowded"]:
        cliques = stage(
            _find_cliques(blocks.filter(is_large_group), threshold, width), "cliques"
        )
        with_cliques = initial_assignments.select(
            "doc_id", "weight", "copies", "group"
        ).join(cliques, "doc_id", "left")
        assignments = stage(
            _assign_blocks(with_cliques, ["group", "clique"], block_bytes), "homes"
        )
        blocks = blocks.select("doc_id", "text").join(assignments, "doc_id")
        intermediates += [cliques, assignments]

    tries = stage(_build_block_tries(leaves, assignments), "tries")
    tiles = stage(_find_candidate_block_pairs(tries), "tiles")
    verified_links = _verify(
        tiles, blocks.select("block", "doc_id", "copies", "text"), threshold, width
    )
    links = stage(
        union_by_name([verified_links, _summarize_clique_links(assignments)]), "links"
    )
    clusters = stage(_assign_clusters(members, distinct_texts, links), "classes")
    release(*intermediates, tries, tiles, links)
    return clusters


def _place(texts: DataFrame, forest: LSHForest, width: int) -> DataFrame:
    """Compute each text's word ``digest``, ``weight``, and ``root`` and ``path`` in every tree."""

    def compute_signatures(chunk: pa.Array) -> Columns:
        word_hashes, word_counts, digests = hash_words(chunk)
        roots, paths = forest.place(*hash_shingles(word_hashes, word_counts, width))
        sizes = pc.binary_length(chunk).to_numpy().astype(np.int64) + 1
        weights = np.maximum(sizes, _MIN_TEXT_WEIGHT)
        return [digests, weights, rows_to_lists(roots), rows_to_lists(paths)]

    return map_texts(
        texts,
        compute_signatures,
        "digest binary, weight long, root array<long>, path array<int>",
    )


def _get_shared_trie_leaves(distinct_texts: DataFrame) -> DataFrame:
    """Return one row per text and trie, with the trie size in ``texts``. Drop single-text tries."""
    leaves = distinct_texts.select(
        "doc_id", "weight", F.inline(F.arrays_zip("root", "path"))
    )
    trie_sizes = leaves.groupBy("root").agg(F.count("*").alias("texts"))
    return join_summary(leaves, trie_sizes.filter(F.col("texts") > 1), ["root"])


def _home_groups(leaves: DataFrame) -> DataFrame:
    """Assign each text a ``group``: the root of the largest trie containing it or a neighbour.

    Neighbours are texts that share a trie. Any block assignment covers all candidate pairs, but a
    block is shuffled once for every block it is paired with. Including neighbours prevents the
    outliers of a large group from each forming a separate group.
    """
    largest_trie = F.max("trie").alias("trie")
    largest_by_doc = (
        leaves.withColumn("trie", F.struct("texts", "root"))
        .groupBy("doc_id")
        .agg(largest_trie)
    )
    largest_by_root = (
        join_summary(leaves, largest_by_doc, ["doc_id"])
        .groupBy("root")
        .agg(largest_trie)
    )
    groups = (
        join_summary(leaves, largest_by_root, ["root"])
        .groupBy("doc_id", "weight")
        .agg(largest_trie)
    )
    return groups.select("doc_id", "weight", F.col("trie.root").alias("group"))


def _assign_blocks(texts: DataFrame, keys: list[str], block_bytes: int) -> DataFrame:
    """Hash-partition each key's texts, adding ``block`` and per-key ``texts``/``blocks`` counts."""
    keyed = texts.withColumn("key", F.struct(*keys))
    key_stats = keyed.groupBy("key").agg(
        F.count("*").alias("texts"),
        F.ceil(F.sum("weight") / block_bytes).alias("blocks"),
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    return (
        join_summary(keyed, key_stats, ["key"])
        .withColumn("block", F.xxhash64("key", salt))
        .drop("key")
    )


def _find_cliques(large_groups: DataFrame, threshold: float, width: int) -> DataFrame:
    """Return the ``doc_id`` of each text near its group's centroid, with the group as ``clique``."""

    def find_members(block: pa.Table) -> pa.Table:
        is_sample = block["is_model"].to_numpy()
        is_member = (
            is_near_centroid(block["text"], is_sample, threshold, width) & ~is_sample
        )
        return pa.table({"doc_id": block["doc_id"], "clique": block["group"]}).filter(
            is_member
        )

    texts = large_groups.select("group", "block", "doc_id", "text")
    samples = top_per_key(
        texts.drop("block"), ["group"], [F.xxhash64("doc_id"), "doc_id"], _NUM_MODELS
    )
    replicated_samples = samples.drop("place").join(
        texts.select("group", "block").distinct(), "group"
    )
    return (
        union_by_name([replicated_samples.withColumn("is_model", F.lit(True)), texts])
        .fillna(False)
        .repartition(get_shuffle_partitions(large_groups.sparkSession), "block")
        .groupBy("block")
        .applyInArrow(find_members, "doc_id long, clique long")
    )


def _summarize_clique_links(assignments: DataFrame) -> DataFrame:
    """Return each clique member's count of ``links`` in its clique and the min id as ``leader``."""
    members = assignments.filter(F.col("clique").isNotNull())
    clique_stats = members.groupBy("clique").agg(
        F.sum("copies").alias("size"), F.min("doc_id").alias("leader")
    )
    link_count = (F.col("size") - F.col("copies")).alias("links")
    return join_summary(members, clique_stats, ["clique"]).select(
        "doc_id", link_count, "leader"
    )


def _build_block_tries(leaves: DataFrame, assignments: DataFrame) -> DataFrame:
    paths = F.sort_array(F.collect_list("path")).alias("paths")
    assigned_leaves = leaves.join(
        assignments.select("doc_id", "clique", "block"), "doc_id"
    )
    return assigned_leaves.groupBy("root", "clique", "block").agg(paths)


def _find_candidate_block_pairs(tries: DataFrame) -> DataFrame:
    """Return the (``left``, ``right``) block pairs in which two texts share a full trie path.

    Blocks from the same clique are never paired, even in intermediate join results.
    """
    left, right = (
        tries.toDF("root", f"{n}_clique", n, f"{n}_paths") for n in ("left", "right")
    )
    left_clique = F.col("left_clique")
    right_clique = F.col("right_clique")
    is_canonical_order = right_clique.isNotNull() | (F.col("left") <= F.col("right"))
    non_clique_pairs = (
        left.filter(left_clique.isNull()).join(right, "root").filter(is_canonical_order)
    )
    cliques = right.select("root", "right_clique").distinct()
    cross_clique_pairs = (
        left.join(cliques, "root")
        .filter(left_clique < right_clique)
        .join(right, cliques.columns)
    )
    return (
        union_by_name([non_clique_pairs, cross_clique_pairs])
        .filter(_min_path_xor() == 0)
        .select("left", "right")
        .distinct()
    )


def _min_path_xor() -> Column:
    """Return the minimum path XOR of two texts, one per block, or null if there is only one text.

    In a sorted trie, the longest common prefix always occurs between adjacent paths. The two blocks'
    tries are therefore merged, with each path's side in its lowest bit, and only adjacent paths are
    compared.
    """

    def xor_adjacent(paths: Column) -> Column:
        return F.zip_with(
            paths, F.slice(paths, 2, F.size(paths)), lambda a, b: a.bitwiseXOR(b)
        )

    merged_paths = F.sort_array(
        F.concat(
            F.transform("left_paths", lambda path: 2 * path),
            F.transform("right_paths", lambda path: 2 * path + 1),
        )
    )
    cross_block_min = F.shiftright(
        F.array_min(F.filter(xor_adjacent(merged_paths), lambda xor: xor % 2 == 1)), 1
    )
    same_block_min = F.array_min(xor_adjacent(F.col("left_paths")))
    return F.when(F.col("left") == F.col("right"), same_block_min).otherwise(
        cross_block_min
    )


def _verify(
    tiles: DataFrame, blocks: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return each linked text per tile, with its count of ``links`` and its component ``leader``."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        doc_ids, copies, block_ids = (
            tile[name].to_numpy() for name in ("doc_id", "copies", "block")
        )
        left, right = (
            np.flatnonzero(block_ids == tile[side][0].as_py())
            for side in ("left", "right")
        )
        is_link = jaccard_matrix(tile["text"], left, right, width) >= threshold
        if left[0] == right[0]:
            is_link = np.triu(is_link, 1)
        rows, columns = np.nonzero(is_link)
        src = np.r_[left[rows], right[columns]]
        dst = np.r_[right[columns], left[rows]]
        link_counts = np.bincount(src, copies[dst], len(doc_ids)).astype(np.int64)
        linked_indices = np.flatnonzero(link_counts)
        return pa.table(
            {
                "doc_id": doc_ids[linked_indices],
                "links": link_counts[linked_indices],
                "leader": doc_ids[
                    _connected_components(len(doc_ids), src, dst)[linked_indices]
                ],
            }
        )

    tile_blocks = tiles.select(
        "left", "right", F.explode(F.array_distinct(F.array("left", "right")))
    )
    return (
        tile_blocks.toDF("left", "right", "block")
        .join(blocks, "block")
        .repartition(get_shuffle_partitions(tiles.sparkSession), "left", "right")
        .groupBy("left", "right")
        .applyInArrow(verify_tile, "doc_id long, links long, leader long")
    )


def _connected_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node of a small undirected graph with the smallest node in its component."""
    labels = np.arange(count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        labels = labels[labels]
    return labels


def _assign_clusters(
    members: DataFrame, distinct_texts: DataFrame, links: DataFrame
) -> DataFrame:
    """Cluster the links into connected components and join the result back to exact duplicates."""
    edges = (
        links.select("doc_id", "leader")
        .toDF("src", "dst")
        .filter(F.col("src") != F.col("dst"))
    )
    components = connected_components(
        distinct_texts.select(F.col("doc_id").alias("node")), edges
    )
    clustered_texts = (
        distinct_texts.join(
            components.select("node", "component").toDF("doc_id", "class_id"), "doc_id"
        )
        .join(
            links.groupBy("doc_id").agg(F.sum("links").alias("links")), "doc_id", "left"
        )
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
        .select("digest", "class_id", "copies", "n_links")
    )
    cluster_sizes = clustered_texts.groupBy("class_id").agg(
        F.sum("copies").alias("class_size")
    )
    return members.join(
        join_summary(clustered_texts, cluster_sizes, ["class_id"]), "digest"
    ).select("doc_id", "class_id", "class_size", "n_links")
