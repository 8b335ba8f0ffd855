"""Test exact, near-duplicate and repeated-span deduplication against brute-force references."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumflow.llm import burrows_wheeler, near_duplicates, queries
from forumflow.llm.arrays import from_binary
from forumflow.llm.exact_duplicates import find_exact_duplicates, grow_directory
from forumflow.llm.near_duplicates import find_near_duplicates
from forumflow.llm.repeated_spans import remove_repeated_spans
from forumflow.llm.shingles import LSHForest, hash_words, hash_shingles
from tests.llm import brute_force
from tests.support import assert_rows


@pytest.mark.parametrize(
    "operator", [find_exact_duplicates, find_near_duplicates, remove_repeated_spans]
)
def test_empty_input_returns_no_rows(documents, operator):
    assert operator(documents([])).collect() == []


def test_exact_duplicate_groups_match_sql(spark, corpus_dir, by_sql):
    expected = by_sql(queries.exact_duplicate_groups)
    assert_rows(queries.exact_duplicate_groups(spark, corpus_dir), expected)


def test_hash_collisions_are_resolved_by_byte_comparison(documents, odd_texts):
    rows = [*enumerate(odd_texts), (10, "ab"), (12, "a b"), (11, "a\vb"), (13, "a b")]
    rows += [(10, "ab"), (None, "a  b"), (14, odd_texts[-1] + "\r")]
    result_df = find_exact_duplicates(documents(rows), bucket_capacity=1, hash_bits=1)
    groups = {(2, 3): [0, 1, 2], (11, 4): [10, 11, 12], (14, 2): [7, 14]}
    groups |= {(doc_id, 1): [doc_id] for doc_id in (3, 4, 5, 6, 13)}
    expected = [
        (doc, keep_id, size, doc == keep_id)
        for (keep_id, size), ids in groups.items()
        for doc in ids
    ]
    assert_rows(result_df.drop("text_sha256"), expected)


def test_exact_duplicates_match_brute_force_with_skewed_group_sizes(documents):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab \n", k=rng.randint(0, 9))) for _ in range(600)]
    rows = list(enumerate([*texts, *["the same"] * 300]))
    result_df = find_exact_duplicates(documents(rows), bucket_capacity=16, hash_bits=6)
    assert_rows(result_df.drop("text_sha256"), brute_force.exact_duplicates(rows))


def test_directory_doubling_splits_only_overflowing_buckets(spark):
    hashes_df = spark.createDataFrame(
        [(value,) for value in (0, 1, 2, 3, 9)], "key_hash long"
    )
    directory = grow_directory(hashes_df, bucket_capacity=2, hash_bits=4)
    upper_half = [(slot, 8, 1) for slot in range(4, 8)]
    assert_rows(
        directory.slots, [(0, 0, 3), (1, 2, 3), (2, 4, 2), (3, 4, 2), *upper_half]
    )


def test_near_duplicate_classes_match_brute_force(spark, corpus_dir, corpus):
    assert_rows(
        queries.near_duplicate_classes(spark, corpus_dir),
        brute_force.near_duplicates(corpus),
    )


def test_near_duplicates_match_brute_force_across_blocks_chains_and_edge_cases(
    documents, odd_texts
):
    def make_text(prefix, start, end):
        return " ".join(f"{prefix}{i}" for i in range(start, end))

    cluster = [
        f"{make_text('c', 0, 60)} {make_text(f'own{n}x', 0, n % 12)}" for n in range(60)
    ]
    chain = [make_text("k", 8 * step, 8 * step + 100) for step in range(12)]
    threshold_texts = [make_text("t", 0, end) for end in (11, 12, 14)]
    texts = [
        *odd_texts,
        odd_texts[-1] + " more",
        "a\n",
        *cluster,
        *chain,
        *threshold_texts,
    ]
    rows = list(enumerate(texts, -3))
    result_df = find_near_duplicates(
        documents([*rows, *rows[:5], (None, "a")]), block_bytes=2**14
    )
    assert_rows(result_df, brute_force.near_duplicates(rows))


def make_near_duplicates(words, count, prefix):
    """Return `count` variants of a text, each with one word replaced by a unique token."""
    positions = (i % len(words) for i in range(count))
    return [
        " ".join([*words[:i], f"{prefix}{n}", *words[i + 1 :]])
        for n, i in enumerate(positions)
    ]


def test_tile_count_scales_linearly_with_dense_cluster_size(documents, monkeypatch):
    words = [f"w{i}" for i in range(150)]
    tile_counts = []
    verify = near_duplicates._verify
    monkeypatch.setattr(
        near_duplicates,
        "_verify",
        lambda *args: tile_counts.append(args[0].count()) or verify(*args),
    )
    for size in (200, 800):
        rows = list(
            enumerate(
                [*make_near_duplicates(words, size, "own"), " ".join(words[:115])]
            )
        )
        result_df = find_near_duplicates(documents(rows), block_bytes=2**15)
        assert_rows(
            result_df,
            [*((n, 0, size, size - 1) for n in range(size)), (size, size, 1, 0)],
        )
    assert tile_counts[1] <= 4 * tile_counts[0] <= 60


def test_links_between_two_cliques_are_verified(documents, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    home_groups = near_duplicates._home_groups
    texts = [
        *make_near_duplicates(words[:95], 40, "a"),
        *make_near_duplicates(words[4:], 40, "b"),
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_home_groups",
        lambda leaves: home_groups(leaves).withColumn("group", F.expr("doc_id div 40")),
    )
    rows = list(enumerate([*texts, texts[7]]))
    expected = brute_force.near_duplicates(rows)
    assert len({link_count for *_, link_count in expected}) > 4
    assert_rows(find_near_duplicates(documents(rows), block_bytes=2**15), expected)


def test_pair_at_threshold_is_found_alongside_more_similar_pair(documents):
    threshold_pair = [" ".join(f"p17w{i}" for i in range(size)) for size in (84, 104)]
    long_text = " ".join(f"c{i}" for i in range(500))
    rows = list(enumerate([*threshold_pair, long_text, f"{long_text} x"]))
    expected = [(0, 0, 2, 1), (1, 0, 2, 1), (2, 2, 2, 1), (3, 2, 2, 1)]
    assert_rows(find_near_duplicates(documents(rows)), expected)


@pytest.mark.parametrize(
    ("similarity", "recall"), [(0.8, 0.9999), (0.8, 0.9), (0.5, 0.99)]
)
def test_lsh_prefix_shortening_stops_at_target_recall(similarity, recall):
    forest = LSHForest.reaching(similarity, recall, trees=40)
    deeper_forest = LSHForest((*forest.depths[:-1], forest.depths[-1] + 1))
    assert deeper_forest.recall(similarity) < recall <= forest.recall(similarity)


def test_lsh_prefix_collision_rate_follows_jaccard_similarity():
    texts = [
        " ".join(f"p{pair}w{n}" for n in range(size))
        for pair in range(300)
        for size in (84, 104)
    ]
    hashes, word_counts, _ = hash_words(pa.array(texts))
    forest = LSHForest.reaching(0.8, 0.9999, trees=40)
    roots, paths = forest.place(*hash_shingles(hashes, word_counts, 5))
    same_root = roots[::2] == roots[1::2]
    assert same_root.mean() == pytest.approx(0.8**forest.root_depth, abs=0.015)
    assert (same_root & (paths[::2] == paths[1::2])).any(axis=1).all()


def test_span_removal_matches_brute_force(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force.without_repeats(corpus)
    ]
    assert_rows(queries.repeated_span_removal(spark, corpus_dir), expected)


@pytest.mark.parametrize("length", [12, 100])
def test_span_removal_handles_overlaps_skew_and_edge_cases(
    documents, odd_texts, length
):
    rng = random.Random(length)
    noise = ["".join(rng.choices("ab가", k=size)) for size in range(0, 600, 20)]
    spliced = [
        f"{text[:30]}{noise[-1][: length - 3 + n]}{text[30:]}"
        for n, text in enumerate(noise)
    ]
    texts = [
        *odd_texts,
        *noise,
        *spliced,
        noise[9],
        "abcd" * 28,
        "y" * length,
        "y" * (length - 1),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    docs_df = documents([*rows, *rows[5:9], (None, noise[-1])])
    result_df = remove_repeated_spans(docs_df, length, bucket_bytes=2**14, crowd=8)
    assert_rows(result_df, brute_force.without_repeats(rows, length))


def test_span_removal_handles_hot_anchors_of_every_length(documents):
    rng = random.Random(0)

    def make_noise(size):
        return "".join(rng.choices("ab", k=size))

    passage = make_noise(400)
    variants = [f"{passage[:pos]}c{passage[pos:]}" for pos in range(0, 400, 7)]
    padded = [
        make_noise(30) + passage[:size] + make_noise(30)
        for size in (80, 96, 99, 100) * 40
    ]
    periodic = [
        f"{make_noise(9)}{unit * (90 + n)}"
        for unit in ("x", "xy")
        for n in range(0, 150, 5)
    ]
    texts = [*variants, *padded, *periodic]
    rows = list(zip(rng.sample(range(1_000), len(texts)), texts))
    result_df = remove_repeated_spans(documents(rows), bucket_bytes=2**14, crowd=2)
    assert_rows(result_df, brute_force.without_repeats(rows))


def test_span_removal_scales_to_long_single_character_runs(documents):
    result_df = remove_repeated_spans(documents([(1, "a" * 5_000_000)]))
    assert_rows(result_df, [(1, 5_000_000, [{"start": 1, "end": 5_000_000}], b"a")])


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab", max_size=40), min_size=1, max_size=4),
        min_size=1,
        max_size=4,
    ),
    st.integers(1, 45),
)
def test_bwt_merge_sorts_repeats_and_bounds_common_prefix_lengths(shards, depth):
    transforms = [
        burrows_wheeler.BurrowsWheelerTransform.of(*from_binary(pa.array(shard)))
        for shard in shards
    ]
    repeats = burrows_wheeler.merge(transforms, depth)
    prefixes = [
        prefix
        for shard in shards
        for prefix in sorted(
            text[i:][:depth] for text in shard for i in range(len(text) + 1)
        )
    ]
    repeated = sorted(p for p in prefixes if len(p) == depth and prefixes.count(p) > 1)
    assert [prefixes[row] for row in repeats.rows] == repeated
    assert list(repeats.intervals) == sorted(set(map(repeated.index, repeated)))
    prefix_counts = Counter(p[:end] for p in prefixes for end in range(1, len(p) + 1))
    lcp_lengths = [
        sum(prefix_counts[p[: end + 1]] > 1 for end in range(len(p))) for p in prefixes
    ]
    assert all(
        bound <= exact <= 2 * bound for bound, exact in zip(repeats.common, lcp_lengths)
    )
    assert np.array_equal(repeats.common == depth, np.equal(lcp_lengths, depth))
