"""Streaming matches batch results despite batch boundaries, late data, duplicates and restarts."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from forumflow.jobs import JOBS
from forumflow.operators import keyed
from forumflow.streaming import sinks
from forumflow.streaming.deliveries import stream_exports
from forumflow.streaming.monitors import stream_feed_progress
from forumflow.streaming.records import (
    open_listing_records_table,
    stream_listing_records,
)
from forumflow.streaming.sightings import open_new_posts_table, stream_new_posts
from tests.made_up import (
    article_list_response,
    feed,
    question_list_response,
    run,
    snapshot,
)
from tests.model import expected_results
from tests.model.crawl import by
from tests.support import (
    add_parquet_file,
    assert_rows,
    get_file_mtimes,
    read_csv_file,
    collect_rows,
    write_tables,
)

SOURCE_TABLE_BY_JOB = {
    "stream_listing_records": "responses",
    "stream_board_enrichment": "responses",
    "stream_request_outcomes": "responses",
    "stream_error_rates": "responses",
    "stream_feed_progress": "responses",
    "stream_upsert_posts": "post_snapshots",
}


@pytest.fixture
def data_dir(messy, tmp_path):
    """Create a data directory with the static tables, ready for streaming input files."""
    return write_tables(
        tmp_path / "in",
        crawl_runs=messy.table("crawl_runs"),
        feeds=messy.table("feeds"),
    )


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_JOB)
def test_restarts_and_late_rows_do_not_change_the_result(
    spark, messy, data_dir, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(sinks, "BATCHES_PER_COMPACTION", 2)
    rows = messy.table(SOURCE_TABLE_BY_JOB[name])
    for batch in (rows[0::3], rows[1::3], rows[2::3] + rows[:50]):
        add_parquet_file(data_dir, SOURCE_TABLE_BY_JOB[name], batch)
        result_df = JOBS[name](spark, data_dir, str(tmp_path))
    for expected in expected_results(name, messy):
        assert_rows(result_df, expected)


@pytest.mark.parametrize(
    "name", ["stream_error_rates", "stream_upsert_posts", "stream_listing_records"]
)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, messy, tmp_path, monkeypatch, name
):
    sink_class = (
        sinks.DeduplicatedTable
        if name == "stream_listing_records"
        else sinks.MergeOnReadTable
    )
    original_add = sink_class.add

    def add_then_fail(table, changes, batch_id):
        original_add(table, changes, batch_id)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(sink_class, "add", add_then_fail)
        JOBS[name](spark, messy.data_dir, str(tmp_path))
    for expected in expected_results(name, messy):
        assert_rows(JOBS[name](spark, messy.data_dir, str(tmp_path)), expected)


@pytest.mark.parametrize("name", ["stream_board_enrichment"])
def test_stream_static_join_handles_tables_too_large_to_broadcast(
    spark, messy, monkeypatch, name
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", 0)
    for expected in expected_results(name, messy):
        assert_rows(JOBS[name](spark, messy.data_dir), expected)


def test_each_post_is_emitted_once_and_never_updated(spark, messy, data_dir, tmp_path):
    get_post_key = by("site", "dataset", "post_id")
    get_snapshot = by("snapshot_id", "post_id", "title", "crawled_at")
    rows = messy.table("post_snapshots")
    emitted = set()
    for batch in (rows[:100], rows[50:]):
        add_parquet_file(data_dir, "post_snapshots", batch)
        result = collect_rows(stream_new_posts(spark, data_dir, str(tmp_path)))
        assert (
            emitted
            <= set(map(get_snapshot, result))
            <= emitted | set(map(get_snapshot, batch))
        )
        emitted = set(map(get_snapshot, result))
    assert sorted(map(get_post_key, result)) == sorted(set(map(get_post_key, rows)))


def test_late_pages_fill_gaps_in_feed_progress(spark, data_dir, tmp_path):
    base_response = {
        "run_id": 1,
        "feed_id": 1,
        "kind": "article_list",
        "status": 200,
        "body": "",
    }
    batches = [
        ([*range(64), *range(128, 192), 500], (129, 500, 63)),
        (range(64, 127), (192, 500, 126)),
        ([127, 127], (193, 500, 191)),
    ]
    for pages, expected in batches:
        add_parquet_file(
            data_dir,
            "responses",
            [base_response | {"page": number} for number in pages],
        )
        assert_rows(
            stream_feed_progress(spark, data_dir, str(tmp_path)), [(1, 1, *expected)]
        )


@contextmanager
def running(spark, stream, data_dir, output_dir):
    """Run a stream for the duration of a with block, yielding a function that polls a condition."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(stream, spark, data_dir, str(output_dir), every_seconds=1)

        def get_active_queries():
            return [
                query for query in spark.streams.active if str(output_dir) in query.name
            ]

        def wait_until(condition):
            deadline = time.monotonic() + 120
            while not condition():
                assert (
                    time.monotonic() < deadline and not future.done()
                ), future.exception(0)
                time.sleep(0.2)

        try:
            yield wait_until
            wait_until(
                lambda: not any(
                    query.status["isDataAvailable"] for query in get_active_queries()
                )
            )
        finally:
            for query in get_active_queries():
                query.stop()
        future.result()


def test_running_stream_picks_up_new_files_and_runs(spark, tmp_path):
    first_run_page = article_list_response(0, 10)
    second_run_page = article_list_response(0, 20, run_id=2)
    data_dir = write_tables(
        tmp_path / "in",
        responses=[first_run_page],
        crawl_runs=[run("articles")],
        feeds=[feed("articles")],
    )
    table = open_listing_records_table(spark, f"{tmp_path}/stream_listing_records")

    def read_titles():
        return sorted(row.title for row in table.read().collect())

    with running(spark, stream_listing_records, data_dir, tmp_path) as wait_until:
        wait_until(lambda: read_titles() == ["t10"])
        add_parquet_file(data_dir, "crawl_runs", [run("articles", run_id=2)])
        add_parquet_file(
            data_dir,
            "responses",
            [first_run_page, second_run_page, article_list_response(1) | {"body": "{"}],
        )
        wait_until(lambda: read_titles() == ["t10", "t20"])

    add_parquet_file(
        data_dir, "responses", [second_run_page, article_list_response(1, 11)]
    )
    stream_listing_records(spark, data_dir, str(tmp_path))
    assert read_titles() == ["t10", "t11", "t20"]


def test_late_posts_are_deduplicated_without_a_state_store(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", post_snapshots=[snapshot("1", title="first")]
    )
    table = open_new_posts_table(spark, f"{tmp_path}/stream_new_posts")
    late_offset_seconds = -(10**8)
    late_snapshots = [
        snapshot(post_id, late_offset_seconds, title="late") for post_id in "122"
    ]
    with running(spark, stream_new_posts, data_dir, tmp_path) as wait_until:
        wait_until(lambda: table.read().count() == 1)
        add_parquet_file(
            data_dir, "post_snapshots", [*late_snapshots, snapshot("1", site="other")]
        )
        wait_until(lambda: table.read().count() > 2)

    expected = [("s", "1", "first"), ("s", "2", "late"), ("other", "1", None)]
    assert_rows(table.read().select("site", "post_id", "title"), expected)
    assert not (tmp_path / "stream_new_posts/progress/state").exists()


def test_streaming_export_rewrites_only_runs_with_new_responses(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in",
        responses=[
            question_list_response("done"),
            question_list_response(run_id=2, status=500),
        ],
        crawl_runs=[run("social"), run("social", run_id=2)],
        feeds=[feed("questions")],
    )
    csv_dir = tmp_path / "stream_exports/csv"

    def read_titles():
        return sorted(read_csv_file(path)[1][1] for path in csv_dir.rglob("*.csv"))

    with running(spark, stream_exports, data_dir, tmp_path) as wait_until:
        wait_until(lambda: read_titles() == ["done"])
        mtimes_before = get_file_mtimes(csv_dir)
        add_parquet_file(
            data_dir,
            "responses",
            [question_list_response("retried", run_id=2, attempt=2)],
        )
        wait_until(lambda: read_titles() == ["done", "retried"])
    assert mtimes_before.items() < get_file_mtimes(csv_dir).items()

    mtimes_before = get_file_mtimes(tmp_path / "stream_exports/batches")
    manifest_df = stream_exports(spark, data_dir, str(tmp_path)).filter(
        "dataset = 'questions'"
    )
    assert_rows(manifest_df.select("run_id", "records"), [(1, 1), (2, 1)])
    assert get_file_mtimes(tmp_path / "stream_exports/batches") == mtimes_before
