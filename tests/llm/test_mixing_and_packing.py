"""Invariant and round-trip tests for source mixing and sequence packing."""

from __future__ import annotations

import json
import os
import zlib
from collections import Counter
from itertools import accumulate, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forumflow.llm import packing_plan, queries
from forumflow.llm.mixing import (
    weights_from_table,
    mix_sources,
    repeat_documents,
    round_robin_weights,
)
from forumflow.llm.packing import assemble_sequences, tokenize_and_chunk, pack_pieces
from forumflow.llm.tokens import CachingEncoder
from tests.llm import brute_force
from tests.model.crawl import group_rows
from tests.support import assert_rows, collect_rows


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


def test_sampled_size_per_source_is_close_to_target(spark, corpus_dir, corpus):
    rows = collect_rows(queries.source_mix(spark, corpus_dir))
    sizes = {doc_id: len(brute_force.split_words(text)) for doc_id, text in corpus}
    assert {row["doc_id"]: row["size"] for row in rows} == sizes
    sources = group_rows(rows, "source", "target")
    assert sum(target for _, target in sources) == pytest.approx(sum(sizes.values()))
    for (_, target), group in sources.items():
        assert (
            abs(sum(row["taken"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )
        assert all(row["taken"] <= 3 * row["size"] for row in group)


def test_excess_weight_is_redistributed_until_no_source_exceeds_cap(documents):
    # In code point order, the weights are B 5, a 2, z 1, é 5, null 2. Capping B pushes a over its cap.
    sizes = {"B": 2, "a": 15, "z": 100, None: 84}
    rows = [
        (n, "word", None, source) for source, size in sizes.items() for n in range(size)
    ]
    docs_df = documents([*rows, (None, None, None, "é"), (None, " ", None, "é")])
    mix_df = mix_sources(docs_df, round_robin_weights([5, 2, 1]))
    totals_df = mix_df.groupBy("source", "target").sum("taken")
    assert_rows(
        totals_df,
        [
            ("B", 6.0, 6),
            ("a", 45.0, 45),
            ("z", 50.0, 50),
            ("é", 0.0, 0),
            (None, 100.0, 100),
        ],
    )
    assert_rows(
        mix_sources(docs_df.repartition(3), round_robin_weights([5, 2, 1])),
        collect_rows(mix_df),
    )


def test_targets_match_reference_water_filling(documents):
    sizes = {f"s{i:02d}": 1 + i**3 % 97 * (i % 3) for i in range(20)}
    docs_df = documents(
        [(0, "word " * size, None, source) for source, size in sizes.items()]
    )
    expected = brute_force.source_targets(sizes, dict(zip(sizes, cycle([5, 2, 1]))))
    mix_df = mix_sources(docs_df, round_robin_weights([5, 2, 1]))
    assert dict(mix_df.select("source", "target").collect()) == pytest.approx(expected)


def test_upsampling_repeats_entire_rows(spark, documents, odd_texts):
    rows = [(1, "a b", None, "small")] * 2 + [
        (1, "c", None, "small"),
        (None, "d", None, None),
    ]
    docs_df = documents([*rows, (2, odd_texts[-1], None, "unlisted")])
    weights_df = spark.createDataFrame(
        [("small", 1.0), (None, 1.0)], "source string, weight double"
    )
    mixed_df = repeat_documents(
        docs_df, mix_sources(docs_df, weights_from_table(weights_df))
    )
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df.select("doc_id", "text", "lang", "source"), rows * 3)


def test_mixing_and_packing_return_no_rows_for_empty_input(documents):
    assert mix_sources(documents([]), round_robin_weights([1])).collect() == []
    assert (
        pack_pieces(queries.tokenize_into_pieces(documents([])), 1024).collect() == []
    )


def assert_gapless(rows, capacity):
    sequences = group_rows(sorted(rows, key=lambda row: row["offset"]), "sequence_id")
    for pieces in sequences.values():
        *offsets, end = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and end <= capacity
    return sequences


def test_packing_preserves_token_ids_and_is_near_optimal(
    spark, corpus_dir, corpus, tokenizer
):
    packed_df = queries.packed_sequences(spark, corpus_dir)
    pieces = brute_force.chunk_tokens(corpus, tokenizer, 1024, 2)
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in pieces]
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    min_sequences = sum(piece[3] for piece in pieces) / 1024
    assert len(assert_gapless(collect_rows(packed_df), 1024)) <= 1.01 * min_sequences


@pytest.mark.parametrize("capacity", [64, 3000])
def test_sequences_preserve_token_ids_for_edge_case_rows(
    documents, odd_texts, tokenizer_file, tokenizer, capacity
):
    boundary_texts = [
        " the" * (count - 1) for count in (capacity, capacity + 1, 2 * capacity)
    ]
    rows = [
        *enumerate(odd_texts + boundary_texts),
        (3, "a"),
        (None, "no id <|endoftext|>"),
    ]
    packed_df = pack_pieces(
        tokenize_and_chunk(documents(rows), tokenizer_file, capacity, 2), capacity
    )
    expected = brute_force.chunk_tokens(rows, tokenizer, capacity, 2)
    assert_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequences = assert_gapless(collect_rows(packed_df), capacity)
    concatenated = [
        (*key, b"".join(piece["ids"] for piece in pieces))
        for key, pieces in sequences.items()
    ]
    assert_rows(assemble_sequences(packed_df).drop("lengths"), concatenated)


@pytest.fixture(scope="module", params=[None, {"type": "Lowercase"}])
def encoders(request, tokenizer_file):
    config_json = json.dumps(
        json.loads(tokenizer_file.read_text()) | {"normalizer": request.param}
    )
    return CachingEncoder(config_json), Tokenizer.from_str(config_json)


FRAGMENTS = [*" \n\t\r.,'a1é가!  　\x85\x1c\x00", "the", "'s", "  ", "<|endoftext|>"]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=24))
def test_packing_plan_assigns_each_item_exactly_once(counts):
    assigned_counts = Counter()
    for pattern, repeats in packing_plan.plan_packing(np.array([0, *counts])).items():
        assert 0 < sum(pattern) <= len(counts)
        for length in pattern:
            assigned_counts[length] += repeats
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))


@settings(deadline=None, max_examples=50, derandomize=True)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=8))
def test_packing_plan_is_within_one_sequence_of_optimal(lengths):
    num_sequences = packing_plan.plan_packing(
        np.bincount(lengths, minlength=13)
    ).total()
    assert 0 <= num_sequences - brute_force.min_sequence_count(lengths, 12) <= 1


def test_packing_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    histogram = np.bincount([51, 27, 22] * 600 + [40, 30, 30] * 300, minlength=101)
    assert packing_plan.plan_packing(histogram).total() == 900
    assert packing_plan.best_fit_decreasing(histogram).total() > 900
