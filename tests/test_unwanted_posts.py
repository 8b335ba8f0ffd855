"""Posts outside a run's date window are filtered out during page parsing."""

from __future__ import annotations

import json
from dataclasses import replace

from forumflow.datasets import ARTICLES
from forumflow.operators import crawl as crawl_module
from forumflow.operators.crawl import Crawl
from tests.made_up import feed, response, run
from tests.support import assert_rows, write_tables


def make_single_page_crawl(spark, directory, *runs):
    """Build a crawl of one synthetic page with a February, a January and an undated post."""
    dates = ("2026-02-05", "2026-01-05", "")
    items = [
        {"id": post_id, "dateCreated": date} for post_id, date in enumerate(dates, 1)
    ]
    body = json.dumps({"totalPages": 1, "content": items})
    page = response("article_list", feed_id=1, page=0, body=body)
    data_dir = write_tables(
        directory, responses=[page], crawl_runs=runs, feeds=[feed("articles", 0)]
    )
    return Crawl.load(spark, data_dir, [ARTICLES], ["post_id", "date_text"])


def test_out_of_window_posts_are_counted_but_dropped_by_default(spark, tmp_path):
    crawl = make_single_page_crawl(spark, tmp_path, run("articles"))
    columns = ["items.post_id", "raw_rows", "hits"]
    assert_rows(crawl.pages.select(columns), [([None, "2", None], 3, 1)])
    assert_rows(
        replace(crawl, keep_unwanted=True).pages.select(columns),
        [(["1", "2", "3"], 3, 1)],
    )


def test_date_windows_are_applied_above_broadcast_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(crawl_module, "MAX_BROADCAST_ROWS", 0)
    crawl = make_single_page_crawl(spark, tmp_path, run("articles"))
    assert_rows(crawl.records.select("post_id", "pos"), [("2", 1)])


def test_run_with_two_date_windows_keeps_posts_from_both(spark, tmp_path):
    february_run = run("articles", start_text="2026-02-01", end_text="2026-02-28")
    crawl = make_single_page_crawl(spark, tmp_path, run("articles"), february_run)
    assert_rows(crawl.unique_records.select("post_id"), [("1",), ("2",)])
