"""Test phrase counts and collocations against brute-force n-gram enumeration."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forumflow.llm import phrase_counts, queries
from forumflow.llm.collocations import mine_collocations, rank_collocations
from forumflow.llm.phrase_counts import PhraseCounts, PolynomialHasher, count_phrases
from tests.llm import brute_force
from tests.support import assert_rows


@pytest.fixture(scope="module")
def rows(odd_texts):
    rng = random.Random(0)
    parts = [*"aAbcdÉé가😀", "～", "new york", "b\x00", "x\xa0y", *".,;:!?\n\v\f\r\t"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 90))) for _ in range(250)]
    texts += [*odd_texts, "la " * 40, *["one whole fixed phrase here"] * 60]
    langs = ["en", "ko", "und", "", None]
    return [(n % 300, text, rng.choice(langs)) for n, text in enumerate(texts)]


def test_corpus_collocations_match_reference_sql(spark, corpus_dir, by_sql):
    expected = by_sql(queries.phrase_collocations)
    assert expected
    assert_rows(queries.phrase_collocations(spark, corpus_dir), expected)


@pytest.mark.parametrize("fingerprint_bits", [32, 3])
def test_counts_are_exact_across_segments_despite_fingerprint_collisions(
    documents, rows, fingerprint_bits
):
    counts = count_phrases(documents(rows), 3, 5, 2**11, 2**14, fingerprint_bits)
    reference = brute_force.phrase_counts([row[1:] for row in rows], 5)
    expected = [
        (lang, " ".join(words), n) for (lang, words), n in reference.items() if n >= 3
    ]
    assert_rows(counts.phrases, expected)


@pytest.mark.parametrize("places", [5, 2000])
def test_rankings_are_exact_with_ties_nested_phrases_and_edge_cases(
    documents, rows, places
):
    actual = mine_collocations(documents(rows), min_count=3, places=places)
    assert_rows(
        actual, brute_force.collocations([row[1:] for row in rows], 3, places=places)
    )


@pytest.mark.parametrize("texts", [[], [None, "", "..."], ["lone. words"] * 40])
def test_returns_no_rows_without_frequent_phrases(documents, texts):
    assert mine_collocations(documents(list(enumerate(texts)))).collect() == []


def test_stores_one_segment_per_row_group_to_bound_task_memory(documents, monkeypatch):
    released = []
    monkeypatch.setattr(
        phrase_counts, "release", lambda *tables: released.extend(tables)
    )
    docs = documents([(n, "to and fro " * 20) for n in range(40)]).coalesce(1)
    counts = count_phrases(docs, 800, 1, segment_bytes=2**10)
    assert_rows(
        counts.phrases.select("phrase", "count"),
        [("to", 800), ("and", 800), ("fro", 800)],
    )
    (metadata,) = (pq.read_metadata(path) for path in released[0].inputFiles())
    assert metadata.num_row_groups == metadata.num_rows > 5


def test_decodes_frequent_phrases_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(phrase_counts, "SPELLED_AT_ONCE", 2)

    def pack_uint32(*values):
        return np.array(values, "<u4").tobytes()

    def make_segment(*vocabulary):
        base_row = {
            "langs": ["en"],
            "sizes": [3],
            "words": pack_uint32(0, 2, 4),
            "borrowed": 0,
        }
        return base_row | {"vocabulary": vocabulary, "pointers": None, "counts": None}

    def make_counts(*pointers):
        return {
            "pointers": pack_uint32(*pointers),
            "counts": pack_uint32(*[1] * len(pointers)),
        }

    rows = [
        make_segment(*"xyz"),
        make_segment(*"abc"),
        make_counts(0, 1, 2),
        make_counts(3),
        make_segment(*"def"),
        make_counts(1),
    ]
    decoded = phrase_counts._decode_phrase_batches(
        pa.Table.from_pylist(rows).to_batches(3), max_words=2
    )
    phrases = [batch["phrase"].to_pylist() for batch in decoded]
    assert phrases == [["a", "a b"], ["b"], ["b c"], ["d e"]]


def test_products_beyond_64_bits_are_exact(spark):
    large_count = 2**62
    counts = {
        "a": large_count + 1,
        "b": large_count + 2,
        "c": large_count,
        "a b": large_count,
        "b c": large_count * 4 // 5 + 1,
    }
    counts["a b c"] = large_count * 4 // 5
    phrases = [("en", phrase, count) for phrase, count in counts.items()]
    tables = PhraseCounts(
        spark.createDataFrame(phrases, "lang string, phrase string, count long"),
        spark.createDataFrame([("en", 1)], "lang string, n long"),
    )
    actual = rank_collocations(tables, nested_percent=80, places=9).select(
        "phrase", "score"
    )
    assert_rows(actual, [("a b", 999_999), ("a b c", 799_999)])


def test_fingerprint_depends_on_words_not_offset():
    values = np.array([7, 8, 9, 8, 7, 8, 9], np.uint64)
    hashes = PolynomialHasher(values).of(np.arange(5), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 4
