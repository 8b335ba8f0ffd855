"""Tests for post search: Korean suffix matching, BM25 scoring and the persisted index."""

from __future__ import annotations

import math
import unicodedata

import pyarrow.parquet as pq
import pytest

from forumflow import cli
from forumflow.analytics import search
from forumflow.analytics.search import PostIndex, search_posts
from tests.made_up import snapshot
from tests.support import (
    add_parquet_file,
    assert_rows,
    get_explain_output,
    write_tables,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a data directory with an index of five posts containing ten tokens in total."""
    posts = [
        snapshot("1", title="AI는", content="ai, air"),
        snapshot("2", content=unicodedata.normalize("NFD", "개발자가 Café")),
        snapshot("3", title="개발", content="개발x 앱개발 ai2 ai를"),
        snapshot("4", -5, title="AI in an older sighting"),
        snapshot("4", title="?"),
        snapshot("5"),
    ]
    data_dir = write_tables(tmp_path_factory.mktemp("search"), post_snapshots=posts * 2)
    search_posts(spark, data_dir, data_dir)
    return data_dir


def score(doc_freq, term_freq, doc_length):
    idf = math.log(1 + (5 - doc_freq + 0.5) / (doc_freq + 0.5))
    return idf * 2.2 * term_freq / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / 2))


def test_terms_match_with_optional_korean_suffix(spark, folder):
    queries = ["ai AI", "ai AI", "개발 CAFÉ", "개", "...", "", "nowhere"]
    result_df = search_posts(spark, folder, folder, queries)
    expected = [
        ("ai AI", "1", 1, score(2, 2, 3)),
        ("ai AI", "3", 1, score(2, 1, 5)),
        ("개발 CAFÉ", "2", 2, score(2, 1, 2) + score(1, 1, 2)),
        ("개발 CAFÉ", "3", 1, score(2, 1, 5)),
        ("개", "2", 1, score(2, 1, 2)),
        ("개", "3", 1, score(2, 1, 5)),
    ]
    assert_rows(
        result_df.select("search", "post_id", "terms_matched", "score"), expected
    )
    assert search_posts(spark, folder, folder, ["!"]).collect() == []


def test_term_filter_is_pushed_down_and_supports_many_terms(spark, folder):
    index = PostIndex(spark, f"{folder}/post_index")
    assert "StringStartsWith(word,ai)" in get_explain_output(
        index.hits(["ai"]), "formatted"
    )
    hits_df = index.hits([f"ai{number}" for number in range(3_000)])
    assert_rows(hits_df.select("term", "count"), [("ai2", 1)])


def test_index_partition_count_scales_with_token_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(search, "WORDS_PER_TASK", 100)
    posts = [snapshot(str(n), title=f"common a{n} b{n} c{n}") for n in range(1_000)]
    data_dir = write_tables(tmp_path / "in", post_snapshots=posts)
    assert search_posts(spark, data_dir, str(tmp_path), ["common"]).count() == 1_000
    part_files = tmp_path.glob("post_index/*/postings/*.parquet")
    row_counts = [pq.read_metadata(path).num_rows for path in part_files]
    assert sum(row_counts) == 4_000 and max(row_counts) <= 200


def test_cli_returns_ranked_results_from_persisted_index(spark, tmp_path, capsys):
    posts = [
        snapshot("long", title="sql and much else"),
        snapshot("short", title="SQL"),
    ]
    data_dir = write_tables(tmp_path / "in", post_snapshots=posts)

    def run_search(*options):
        cli.main(
            ["search_posts", data_dir, str(tmp_path), *options, "--searches", "sql"]
        )
        return [line.split("\t")[3] for line in capsys.readouterr().out.splitlines()]

    assert run_search() == ["post_id", "short", "long"]
    add_parquet_file(data_dir, "post_snapshots", [snapshot("new", title="sql sql")])
    assert run_search() == ["post_id", "short", "long"]
    assert run_search("--reindex") == ["post_id", "new", "short", "long"]
