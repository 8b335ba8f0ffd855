"""Test BM25 search against exhaustive scoring, and check pruning with presence masks."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from forumflow.llm import queries
from forumflow.llm.lexical_search import (
    add_to_lexical_index,
    build_lexical_index,
    read_lexical_index,
)
from forumflow.llm.presence_masks import (
    ItemBlock,
    TopKDocuments,
    BM25Scorer,
    IndexShard,
    group_by_mask,
)
from tests.llm import brute_force
from tests.support import assert_rows, get_file_mtimes


def make_skewed_texts(seed, count, max_words):
    rng = random.Random(seed)
    words = [f"t{i}" for i in range(150)]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def items(documents):
    return lambda rows: documents(rows).withColumnRenamed("doc_id", "item_id")


@pytest.fixture(scope="module")
def one_shard(documents):
    texts = make_skewed_texts(1, 3_000, 30)
    index = build_lexical_index(documents(list(enumerate(texts))).coalesce(1))
    rows = index.postings.orderBy("term").toArrow()
    return texts, IndexShard(
        rows[:1], rows[1:], BM25Scorer(index.documents, index.length, 8, 75)
    )


def test_benchmark_query_matches_sql(spark, corpus_dir, by_sql):
    assert_rows(
        queries.benchmark_matches(spark, corpus_dir), by_sql(queries.benchmark_matches)
    )


@pytest.mark.parametrize(
    "settings", [{}, {"count": 3, "saturation": 20, "length_share": 100}]
)
def test_rankings_match_brute_force_across_shards_blocks_ties_and_edge_cases(
    documents, items, odd_texts, settings
):
    texts = [
        *odd_texts,
        *make_skewed_texts(0, 400, 60),
        *["Copy, of ÉTÉ_t3"] * 200,
        "copy été",
    ]
    rows = list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))
    rows.append(rows[-1])
    all_terms = " ".join(f"t{i}" for i in range(150))
    query_texts = [
        *odd_texts,
        *make_skewed_texts(2, 12, 20),
        all_terms,
        "COPY copy",
        "été",
        "nowhere",
    ]
    searches = list(zip(range(-5_000, 10**6, 700), query_texts))

    index = build_lexical_index(
        documents([*rows, (None, "t1 nowhere")]), shard_bytes=2**13
    )
    result_df = index.search(
        items([*searches, searches[-2], (None, "t1")]), block_terms=2**15, **settings
    )
    assert_rows(result_df, brute_force.bm25_top_matches(rows, searches, **settings))


def test_incremental_index_matches_brute_force_without_rewriting_files(
    spark, documents, items, tmp_path
):
    rows = list(
        enumerate(
            [*make_skewed_texts(3, 100, 10), *make_skewed_texts(4, 100, 80), None]
        )
    )
    searches = list(enumerate(make_skewed_texts(5, 8, 12)))
    assert add_to_lexical_index(str(tmp_path), documents([])).documents == 0
    add_to_lexical_index(str(tmp_path), documents(rows[:100]))
    mtimes_before = {
        path: mtime
        for path, mtime in get_file_mtimes(tmp_path).items()
        if path.suffix == ".parquet"
    }
    add_to_lexical_index(str(tmp_path), documents(rows[100:]))

    result_df = read_lexical_index(spark, str(tmp_path)).search(items(searches))
    assert_rows(result_df, brute_force.bm25_top_matches(rows, searches))
    assert mtimes_before and mtimes_before.items() < get_file_mtimes(tmp_path).items()


def test_very_common_term_has_zero_weight(documents, items):
    index = build_lexical_index(
        documents([(n, "all" + " one" * (n == 7)) for n in range(600)])
    )
    result_df = index.search(items([(1, "all"), (2, "all one")]))
    assert_rows(result_df.drop("score"), [(2, 1, 7)])


@pytest.mark.parametrize(("rows", "searches"), [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_documents_or_items_return_no_rows(documents, items, rows, searches):
    result_df = build_lexical_index(documents(rows)).search(items(searches))
    assert (result_df.columns, result_df.collect()) == (
        ["item_id", "rank", "doc_id", "score"],
        [],
    )


def test_bitmaps_group_documents_by_term_presence(one_shard):
    texts, shard = one_shard
    term_ids = np.arange(0, 60, 6)
    terms = shard.terms.take(term_ids).to_pylist()
    max_impacts = 2 ** np.arange(len(term_ids))
    expected = defaultdict(set)
    actual = defaultdict(set)
    for doc_id, text in enumerate(texts):
        if (mask := max_impacts @ np.isin(terms, text.split())) >= 5:
            expected[mask].add(doc_id)

    bounds, words, bitmaps = group_by_mask(shard, term_ids, max_impacts, needed=5)
    for bound, word, bitmap in zip(bounds, words, bitmaps.tolist()):
        actual[bound] |= {
            shard.doc_ids[64 * word + bit] for bit in range(64) if bitmap >> bit & 1
        }
    assert actual == expected and list(bounds) == sorted(bounds, reverse=True)


def test_max_impacts_bound_scores_and_prune_most_documents(one_shard):
    texts, shard = one_shard
    all_docs = np.arange(len(texts))
    ones = np.ones(1, np.int64)
    for term, max_impact in enumerate(shard.maxima):
        assert shard.scores(term * ones, ones, all_docs).max() <= max_impact

    weights = {"t0": 200, "t1": 500, "t40": 3_000, "t90": 4_000}
    terms = [{"term": term, "weight": weight} for term, weight in weights.items()]
    top_k = TopKDocuments(
        ItemBlock.of(pa.table({"item_id": [1], "terms": [terms]})), count=10
    )
    top_k.consider(shard)
    assert 10 <= top_k.evaluated < len(texts) / 8
