"""Test that processing long texts in slices preserves results and bounds peak memory."""

from __future__ import annotations

import random
import re
import tracemalloc
from collections import Counter
from dataclasses import astuple

import numpy as np
import pyarrow as pa
import pytest

from forumflow.llm import (
    anchors,
    lexical_search,
    personal_data,
    phrase_counts,
    quality,
    shingles,
    skip_chain,
    texts,
)
from forumflow.llm.arrays import from_binary
from forumflow.llm.language import CharNgramHasher
from forumflow.llm.personal_tokens import Tokens, word_uses
from forumflow.llm.terms import Vocabulary, get_word_terms

WORDS = ["a", "The", "가나다", "😀", "é,", "stemming", "stems", "x" * 40, "\n"]
# Synthetic PII: an email address, a phone number and partial mentions of them.
WORDS += ["quillon@example.org", "Quillon", "+1 (316) 555-2121", "555-2121", "(at)"]

EMPTY_WORD_HASHES = np.zeros(0, np.uint64)


def signatures(given):
    word_hashes, word_counts, digests = shingles.hash_words(given)
    return *shingles.hash_shingles(word_hashes, word_counts, 3), digests


def similarities(given):
    indices = np.arange(len(given))
    is_near = shingles.is_near_centroid(given, indices == indices[-1] // 4, 0.5, 2)
    return shingles.jaccard_matrix(given, indices, indices, 2), is_near


def postings(given):
    batch = pa.record_batch({"doc_id": np.arange(len(given)), "text": given})
    return [
        pa.array(column)
        for part in lexical_search._index_shard(batch)
        for column in part
    ]


STEPS = {
    "postings": postings,
    "language": CharNgramHasher().counts,
    "quality": quality.passage_features,
    "toxicity": lambda given: astuple(Vocabulary(get_word_terms(WORDS)).count(given)),
    "spans": lambda given: anchors.find_anchor_runs(*from_binary(given), 30, 10),
    "signatures": signatures,
    "similarities": similarities,
    "word uses": word_uses,
    "token graph": lambda given: astuple(Tokens(given).graph(EMPTY_WORD_HASHES)),
}


def make_random_text(num_words):
    return " ".join(random.Random(num_words).choices(WORDS, k=num_words))


@pytest.mark.parametrize("size", [1, 7])
@pytest.mark.parametrize("name", STEPS)
def test_results_are_independent_of_slice_size(monkeypatch, name, size):
    text_array = pa.array(
        ["", make_random_text(300), " ", "b", make_random_text(120), ""]
    )
    baseline = STEPS[name](text_array)
    monkeypatch.setattr(texts, "SLICE_BYTES", size)
    monkeypatch.setattr(quality, "_PASSAGES_PER_SLICE", size)
    monkeypatch.setattr(anchors, "_WINDOWS_PER_SLICE", size)
    monkeypatch.setattr(shingles, "_SHINGLES_PER_PART", size)
    for actual, expected in zip(STEPS[name](text_array), baseline, strict=True):
        assert np.array_equal(actual, expected)


def measure_peak_memory(func, *args):
    """Call `func` and return its result and peak memory in bytes, excluding Arrow allocations."""
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def large_text():
    return " ".join(f"w{i}" for i in range(10_000)) * 340


@pytest.mark.parametrize("name", STEPS)
def test_peak_memory_is_under_300mb_for_20mb_text(name):
    text_array = pa.array([large_text()])
    assert (
        measure_peak_memory(STEPS[name], text_array)[1] < 300e6
        and text_array.nbytes > 20e6
    )


@pytest.mark.parametrize(("segment_bytes", "max_words"), [(1, 4), (90, 3), (30, 1)])
def test_phrase_spanning_segment_boundary_is_counted_once(
    spark, segment_bytes, max_words
):
    blanks = " \t" * 40
    rows = [
        ("a", make_random_text(150)),
        ("b", "a a"),
        ("a", f"x{blanks}y z.{blanks}z y;;x"),
        ("c", blanks),
    ]
    expected, word_counts = Counter(), Counter()
    for lang, text in rows:
        for words in map(str.split, re.split("[.,;\n]", text.lower())):
            word_counts.update([lang] * len(words))
            for length in range(1, max_words + 1):
                starts = range(len(words) - length + 1)
                expected.update((lang, " ".join(words[i : i + length])) for i in starts)

    docs_df = spark.createDataFrame(rows, "lang string, text string").coalesce(1)
    result = phrase_counts.count_phrases(docs_df, 1, max_words, segment_bytes)
    assert {
        (lang, phrase): count for lang, phrase, count in result.phrases.collect()
    } == expected
    assert dict(result.words.collect()) == word_counts


def test_20mb_text_is_split_into_bounded_segments():
    batch = pa.record_batch({"lang": ["a"], "text": [large_text()], "borrowed": [0]})

    def count_words_excluding_overlap():
        parts = phrase_counts._split_long_texts(batch, size=2**21, overlap=3)
        segments = (
            row for part in parts for row in phrase_counts._encode_segment(part)
        )
        return [
            len(words[0]) // 4 - overlap[0].as_py() for *_, words, overlap in segments
        ]

    word_counts, peak_bytes = measure_peak_memory(count_words_excluding_overlap)
    assert sum(word_counts) == large_text().count(" ") + 1
    assert max(word_counts) < 400_000 and peak_bytes < 60e6


@pytest.mark.parametrize("size", [1, 4, 25])
def test_blockwise_marginals_match_full_graph(monkeypatch, size):
    rng = np.random.default_rng(size)
    chain, skip = rng.uniform(0, 1, (2, 3, 3)) * (1 - np.eye(3))
    weights = {"token": rng.normal(size=(60, 3)), "chain": chain, "skip": skip}
    known_labels = 2 * (np.arange(60) == 41)
    chain_ends = np.array([11, 24])
    edges = np.array([[2, 2, 2, 41, 41, 30], [3, 20, 58, 7, 50, 45]])
    graph = skip_chain.TokenGraph(np.arange(60)[None], known_labels, chain_ends, *edges)
    monkeypatch.setattr(skip_chain, "BLOCK_TOKENS", size)
    actual = np.zeros((3, 60))
    for block, marginals in skip_chain.block_marginals(weights, graph):
        actual[:, block] = marginals
    assert actual == pytest.approx(
        skip_chain.BeliefPropagation(weights, graph, 1e-9).marginals, abs=2e-3
    )


def test_detects_pii_mention_20mb_before_full_value():
    # The email address is synthetic.
    email_text = "write to quillon@example.org today or on any other day of the week"
    model = personal_data._fit(
        [email_text.encode()], EMPTY_WORD_HASHES, 1_000, random.Random(0)
    )
    text = f"we met Quillon in town {large_text()} {email_text}"
    (_, (spans,)), peak_bytes = measure_peak_memory(
        personal_data.spans_of, pa.array([text]), model.weights, EMPTY_WORD_HASHES, 0.8
    )
    detected = [text[start:end] for _, start, end in spans]
    assert detected == ["Quillon", "quillon@example.org"] and peak_bytes < 300e6
