"""Job tests with small inputs and hand-computed results. All sites and posts are synthetic."""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from forumflow import cli
from forumflow.jobs import JOBS
from forumflow.sources.export_folder import ExportFolder
from forumflow.sources.storage import Table
from tests.made_up import (
    JANUARY,
    NOON,
    article_list_response,
    feed,
    after_noon,
    response,
    run,
    snapshot,
)
from tests.support import (
    add_parquet_file,
    assert_rows,
    at,
    get_file_mtimes,
    write_tables,
)


@pytest.fixture
def job(spark, tmp_path):
    return lambda name, **tables: JOBS[name](
        spark, write_tables(tmp_path / "in", **tables)
    )


def test_whole_windows_include_pages_after_failed_first_page_or_beyond_total(job):
    pages = [article_list_response(0, status=503), article_list_response(1, 11)]
    pages += [
        article_list_response(0, 20, run_id=2),
        article_list_response(7, 21, run_id=2),
    ]
    runs = [run("articles"), run("articles", run_id=2)]
    result_df = job(
        "export_whole_windows",
        responses=pages,
        crawl_runs=runs,
        feeds=[feed("articles", 0)],
    )
    assert_rows(
        result_df.select("run_id", "outcome", "records"),
        [(1, "written", 1), (2, "written", 2)],
    )


def test_page_count_audit_reports_overflow_and_excluded_pages(job):
    totals = {1: 2, 2: 2**31, 3: 2**31 + 1, 4: 10**30, 5: None}
    pages = [
        article_list_response(0, 1, total=total, run_id=run_id)
        for run_id, total in totals.items()
    ]
    pages += [article_list_response(2, 2, 3, run_id=run_id) for run_id in totals] + [
        article_list_response(3)
    ]
    runs = [run("articles", run_id=run_id) for run_id in totals]
    runs += [
        run("board", run_id=6, feed_id=2),
        run("board", run_id=7, feed_id=2, max_pages=4),
    ]
    feeds = [feed("articles", 0), feed("board") | {"feed_id": 2}]
    result_df = job(
        "page_count_audit", responses=pages * 2, crawl_runs=runs, feeds=feeds
    )
    expected = [
        (1, "declared", 2.0, 2, 1, 2),
        (2, "declared", 2.0**31, 2**31, 0, 0),
        (3, "overflow", 2.0**31 + 1, 2**31 + 1, 0, 0),
        (4, "overflow", 1e30, 0, 2, 3),
        (5, "undeclared", None, 0, 2, 3),
        (6, "default", None, 1100, 0, 0),
        (7, "limit", None, 4, 0, 0),
    ]
    assert_rows(result_df.drop("feed_id", "dataset"), expected)


def test_no_streak_limit_reaches_post_after_three_empty_pages(job):
    row_html = '<tr><td class="title"><a href="?document_srl=1">ab</a></td>'
    row_html += '<td class="time">2026.01.05</td>'
    pages = [
        response(
            "board_list",
            feed_id=1,
            page=page,
            body=f"<table><tbody>{row_html * post_count}</table>",
        )
        for page, post_count in enumerate([1, 0, 1, 0, 0, 0, 1], 1)
    ]
    result_df = job(
        "streak_limit_advice",
        responses=pages,
        crawl_runs=[run("board")],
        feeds=[feed("board")],
    )
    assert_rows(result_df, [(1, 5, 2, 1, 0, 1)])


def test_retry_succeeds_only_with_valid_body_and_never_after_non_retryable_status(job):
    attempts_by_item = {
        "bad then good": [(200, "{"), (200, "{}")],
        "no body then good": [(200, None), (200, "{}")],
        "refused": [(404, None), (200, "{}")],
        "always bad": [(200, "{")] * 4,
        "beyond the budget": [(503, None)] * 4 + [(200, "{}")],
        "at once": [(200, "{}"), (200, "{}")],
    }
    responses = [
        response(
            "article_json", item_id=item_id, attempt=attempt, status=status, body=body
        )
        for item_id, attempts in attempts_by_item.items()
        for attempt, (status, body) in enumerate(attempts, 1)
    ]
    expected = [(1, 1, True), (2, 2, True), (5, 1, False), (None, 2, None)]
    assert_rows(job("retry_yield", responses=responses * 2).drop("kind"), expected)


def test_backoff_is_measured_from_latest_previous_attempt(job):
    def make_attempt(response_id, attempt, seconds, status=429):
        return response(
            "home", seconds, response_id=response_id, attempt=attempt, status=status
        )

    responses = [
        make_attempt(1, 1, 0),
        make_attempt(2, 1, 1),
        make_attempt(3, 1, 9),
        make_attempt(4, 2, 3),
    ]
    responses += [make_attempt(5, 3, 3), make_attempt(6, 4, 2), make_attempt(7, 5, 20)]
    headers = [{"response_id": 2, "retry_after": " 2.5 "}] * 2
    result_df = job("backoff_audit", responses=responses * 2, retry_headers=headers)
    expected = [
        (4, 2, 2.0, 2.5, 2.5, True, True),
        (5, 4, 0.0, None, 2.0, True, None),
        (6, *[None] * 6),
    ]
    assert_rows(result_df.drop("run_id", "kind", "attempt"), expected)


def test_checkpoint_exceeding_variant_size_limit_is_used(spark, tmp_path):
    record = F.format_string(
        '{"url": "%d", "content_html": "%s"}', "id", F.repeat(F.lit("x"), 10**6)
    )
    payload = F.format_string(
        '{"last_page": 3, "records": [%s]}', F.array_join(F.collect_list(record), ",")
    )
    data_dir = write_tables(tmp_path, crawl_runs=[run("board")], feeds=[feed("board")])
    spark.range(140).agg(payload.alias("payload")).selectExpr(
        "1L AS checkpoint_id",
        "1L AS run_id",
        "'list' AS stage",
        "now() AS saved_at",
        "payload",
    ).write.mode("append").parquet(f"{data_dir}/crawl_checkpoints.parquet")
    assert_rows(
        JOBS["checkpoint_audit"](spark, data_dir),
        [(1, 1, "list", True, 3, 140, 0, True)],
    )
    assert JOBS["board_resumed_export"](spark, data_dir).count() == 140


def test_refreshing_one_run_leaves_others_unchanged_and_reports_staleness(
    spark, tmp_path
):
    runs = [run("articles", run_id=run_id) for run_id in (1, 2, 3)]
    pages = [
        article_list_response(0, 10, total=2, run_id=run_id, seconds=5)
        for run_id in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path / "in", responses=pages, crawl_runs=runs, feeds=[feed("articles", 0)]
    )
    output_dir = str(tmp_path / "out")
    JOBS["export_all_runs"](spark, data_dir, output_dir)
    mtimes_before = get_file_mtimes(output_dir)

    fetch_seconds_by_run = {1: 0, 2: 0, 3: 4}
    late_pages = [
        article_list_response(1, 11, run_id=n, seconds=seconds)
        for n, seconds in fetch_seconds_by_run.items()
    ]
    add_parquet_file(data_dir, "responses", late_pages)
    cli.main(["refresh_exports", data_dir, output_dir, "--run-id", "1"])
    ((rewritten_path, _),) = mtimes_before.items() - get_file_mtimes(output_dir).items()
    manifest_df = ExportFolder(spark, f"{output_dir}/export_all_runs").manifest()
    assert Path(manifest_df.filter("run_id = 1").first().path) == rewritten_path
    assert len(rewritten_path.read_text(encoding="utf-8").splitlines()) == 3

    rerun_df = JOBS["refresh_exports"](spark, data_dir, output_dir, run_id=1)
    expected = [(1, 2, 1, "refreshed"), (2, 1, 1, "stale"), (3, 1, 1, "current")]
    assert_rows(
        rerun_df.select("run_id", "records", "records_before", "state"), expected
    )
    mtimes_before = get_file_mtimes(output_dir)
    JOBS["refresh_exports"](spark, data_dir, output_dir, site="elsewhere")
    assert get_file_mtimes(output_dir) == mtimes_before


def test_publish_includes_new_posts_and_excludes_deleted_posts(spark, tmp_path):
    responses = [article_list_response(0, 1, 2, 3, seconds=10)]
    for item_id, seconds in {"2": 11, "3": 10, "4": 1}.items():
        responses.append(response("article_html", seconds, item_id=item_id, status=404))
    snapshots = [
        snapshot("4", dataset="articles", title="deleted"),
        snapshot("5", dataset="articles", title="stored"),
        snapshot("6", dataset="articles", title="undated", post_date=None),
    ]
    tables = {"crawl_runs": [run("articles")], "feeds": [feed("articles", 0)]}
    data_dir = write_tables(
        tmp_path / "in", responses=responses, post_snapshots=snapshots, **tables
    )
    for _ in range(2):
        published_df = JOBS["publish_current_posts"](spark, data_dir, str(tmp_path))
        assert_rows(published_df.select("title"), [("t1",), ("t3",), ("stored",)])
        removed_df = (
            Table(spark, f"{tmp_path}/removed_posts")
            .read()
            .select("post_id", "deleted_at")
        )
        assert_rows(removed_df, [("2", after_noon(11)), ("4", after_noon(1))])


def test_csv_migration_merges_exports_without_overwriting_newer_posts(spark, tmp_path):
    header = "title,url,date,assent,tags,content_text,crawled_at\n"
    csv_bodies = {
        "board_20251101_0900.csv": 'old,?document_srl=1,2025.10.01,3,"a, b",text,\n'
        "no id,?x,,,,,\ncut",
        "renamed.csv": "new,?document_srl=1&p=2,,x,,,2025-11-02T00:00:00.5\n"
        "stale,?document_srl=2,,,,,2025-11-02T00:00:00\n"
        "undated,?document_srl=3,,7,,,2025-02-30T00:00:00",
    }
    files = [
        {"file_id": file_id, "site": "s", "file_name": name, "file_text": header + body}
        for file_id, (name, body) in enumerate(csv_bodies.items(), 1)
    ]
    snapshots = [snapshot(post_id, dataset="board", title="stored") for post_id in "24"]
    data_dir = write_tables(
        tmp_path / "in", csv_exports=files, post_snapshots=snapshots
    )
    columns = (
        "post_id",
        "title",
        "likes",
        "tags",
        "content",
        "crawled_at",
        "action",
        "file_id",
    )
    for action in ("inserted", "kept"):
        expected = [
            (
                "1",
                "new",
                None,
                ["a", "b"],
                "text",
                at("2025-11-02T00:00:00.5"),
                action,
                2,
            ),
            ("2", "stored", None, None, None, NOON, "kept", 2),
            ("3", "undated", 7, None, None, None, action, 2),
            ("4", "stored", None, None, None, NOON, "kept", None),
        ]
        assert_rows(
            JOBS["migrate_csv_history"](spark, data_dir, str(tmp_path)).select(
                *columns
            ),
            expected,
        )
        quarantine_df = (
            Table(spark, f"{tmp_path}/migration_quarantine").read().drop("record")
        )
        assert_rows(quarantine_df, [(1, 2, "no_id"), (1, 3, "field_count")])


def test_latest_snapshot_is_selected_by_timestamp_then_id(job):
    rows = [
        snapshot("1", 5, title="tied"),
        snapshot("1", 5),
        snapshot("1", 0, title="late"),
    ]
    result_df = job("latest_posts", post_snapshots=rows * 2)
    expected = (None, rows[1]["snapshot_id"], NOON, 3)
    assert_rows(
        result_df.select("title", "snapshot_id", "first_seen", "sightings"), [expected]
    )


def test_late_arriving_snapshot_only_backfills_missing_content(job):
    rows = [
        snapshot("1", 9, content="", views=9),
        snapshot("1", 1, content="kept", views=1, title="t"),
    ]
    result_df = job(
        "stream_upsert_posts", post_snapshots=[*rows * 2, snapshot("2", content="")]
    )
    expected = [("1", None, "kept", 9), ("2", None, None, None)]
    assert_rows(result_df.select("post_id", "title", "content", "views"), expected)


def test_post_is_deleted_only_by_html_404_after_it_was_last_seen(job):
    fetches_by_item = {
        "gone": [
            ("article_html", 404, 1),
            ("article_json", 200, 2),
            ("article_html", 404, 3),
        ],
        "back": [("article_html", 404, 1), ("article_html", 200, 2)],
        "same instant": [("article_html", 404, 0)],
        "stale build": [("article_json", 404, 1), ("article_html", 403, 1)],
    }
    responses = [
        response(kind, seconds, item_id=item_id, status=status)
        for item_id, fetches in fetches_by_item.items()
        for kind, status, seconds in fetches
    ]
    snapshots = [snapshot(item_id, dataset="articles") for item_id in fetches_by_item]
    result_df = job("apply_deletions", responses=responses, post_snapshots=snapshots)
    expected = [
        ("gone", after_noon(2), after_noon(3), True),
        ("back", after_noon(2), None, False),
    ]
    expected += [
        (item_id, NOON, None, False) for item_id in ("same instant", "stale build")
    ]
    assert_rows(result_df.drop("site", "dataset"), expected)


def test_attempts_are_deduplicated_and_counted_by_status_and_utc_day(job):
    statuses = (200, 429, 401, 404, 500, 599, None, 600)
    rows = [
        response("home", status=status, attempt=n)
        for n, status in enumerate(statuses, 1)
    ]
    rows.append(response("home", 12 * 3600, body="가a"))
    expected = [
        (date(2026, 2, 1), 8, 1, 1, 2, 2, 1, 1, 7, 0),
        (date(2026, 2, 2), 1, 1, 0, 0, 0, 0, 0, 0, 4),
    ]
    assert_rows(job("fetch_health", responses=rows * 2).drop("site", "kind"), expected)


def test_run_duration_ends_at_last_response_of_any_kind(job):
    rows = [
        response("board_list", 30),
        response("board_detail", 60),
        response("robots", 90),
    ]
    runs = [run("board", run_id=run_id) for run_id in (1, 2, 3)]
    result_df = job(
        "run_timings",
        responses=[*rows * 2, response("home", run_id=2)],
        crawl_runs=runs,
    )
    assert_rows(
        result_df,
        [
            (1, "board", 1, 1, after_noon(90), 0.5, 1.5),
            (2, "board", 0, 0, NOON, None, 0.0),
        ],
    )


def test_alert_requires_ten_attempts_and_25_percent_error_rate(job):
    windows = {299.999999: [429, None, 503] + [404] * 9, 300: [500] * 9}
    rows = [
        response("home", seconds, status=s)
        for seconds in windows
        for s in windows[seconds]
    ]
    expected = [("s", NOON, 12, 3, 1, True), ("s", after_noon(300), 9, 9, 0, False)]
    assert_rows(job("stream_error_rates", responses=rows * 2), expected)


def test_streams_use_rocksdb_state_store_regardless_of_session_config(spark, tmp_path):
    default_session = spark.newSession()
    config_key = "spark.sql.streaming.stateStore.providerClass"
    data_dir = write_tables(tmp_path / "in", responses=[response("home")])
    JOBS["stream_error_rates"](default_session, data_dir, str(tmp_path))
    offset_log = (tmp_path / "stream_error_rates/progress/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offset_log
    assert "HDFSBacked" in default_session.conf.get(config_key)


def test_reverted_edit_creates_new_version_but_failed_fetch_does_not(job):
    rows = [
        snapshot("1", n, content=text)
        for n, text in enumerate(["a", "", "a", "b", None, "a"])
    ]
    result_df = job(
        "post_edit_history",
        post_snapshots=[*rows * 2, snapshot("1", 5, content="a", title="")],
    )
    expected = [
        (1, None, "a", NOON, after_noon(3), 2),
        (2, None, "b", after_noon(3), after_noon(5), 1),
        (3, None, "a", after_noon(5), after_noon(5), 1),
        (4, "", "a", after_noon(5), None, 1),
    ]
    assert_rows(result_df.drop("site", "dataset", "post_id"), expected)


def test_counter_growth_deduplicates_tied_timestamps_and_preserves_nulls(job):
    rows = [snapshot("1", views=10, likes=2), snapshot("1", 43_200, views=99)]
    rows += [snapshot("1", 43_200, views=15, likes=1), snapshot("1", 86_400, likes=1)]
    result_df = job("counter_growth", post_snapshots=rows * 2).drop(
        "site", "dataset", "post_id"
    )
    expected = [
        (after_noon(43_200), NOON, 5, -1, None, 10.0, True),
        (after_noon(86_400), after_noon(43_200), None, 0, None, None, False),
    ]
    assert_rows(result_df, expected)


def test_top_posts_break_view_ties_by_likes_then_lexicographic_id(job):
    rows = [
        snapshot(str(n), views=1, likes=1 if n == 9 else None) for n in range(1, 13)
    ]
    rows += [snapshot("uncounted"), snapshot("unseen", views=0, site="other")]
    result_df = job("top_posts", post_snapshots=rows * 2).select(
        "place", "post_id", "view_share"
    )
    expected_order = ["9", "1", "10", "11", "12", "2", "3", "4", "5", "6"]
    assert_rows(
        result_df,
        [
            (1, "unseen", None),
            *(
                (rank, post_id, 1 / 12)
                for rank, post_id in enumerate(expected_order, 1)
            ),
        ],
    )


def test_unanswered_questions_must_be_at_least_seven_days_old(job):
    rows = [
        snapshot("seven", comments=0, post_date=date(2026, 1, 25), views=0),
        snapshot("six", comments=0, post_date=date(2026, 1, 26)),
        snapshot("unseen", comments=0),
        snapshot("unknown"),
        snapshot("answered", comments=0),
        snapshot("answered", 1, comments=1),
    ]
    result_df = job("unanswered_questions", post_snapshots=rows * 2)
    assert_rows(
        result_df.select("post_id", "days_open", "priority"),
        [("seven", 7, 1), ("unseen", 31, 2)],
    )


@pytest.fixture
def signed_posts():
    return 2 * [
        snapshot("1", author="kim", views=3, post_date=date(2025, 12, 31)),
        snapshot("2", author="　kim ", likes=2),
        snapshot("3", author="Kim", post_date=date(2025, 12, 1)),
        snapshot("4", author="lee", post_date=None),
        snapshot("5", author=" "),
    ]


def test_author_names_are_trimmed_and_case_sensitive(job, signed_posts):
    expected = [
        ("kim", 2, 3, 2, 0, date(2025, 12, 31), JANUARY, 2, 0.5),
        ("Kim", 1, 0, 0, 0, date(2025, 12, 1), date(2025, 12, 1), 1, 0.25),
        ("lee", 1, 0, 0, 0, None, None, 0, 0.25),
    ]
    assert_rows(
        job("author_profiles", post_snapshots=signed_posts).drop("site"), expected
    )


def test_retention_cohorts_use_calendar_months(job, signed_posts):
    expected = [(date(2025, 12, 1), 0, 2, 2, 1.0), (date(2025, 12, 1), 1, 1, 2, 0.5)]
    assert_rows(
        job("author_retention", post_snapshots=signed_posts).drop("dataset"), expected
    )


def test_rare_terms_distinguish_topics_despite_large_vocabulary(job):
    common_text = " ".join(f"common{n}" for n in range(9_000))
    rows = [snapshot(f"common {n}", content=common_text) for n in range(6)]
    rows += [snapshot(f"rare {n}", content=f"rare{n % 7}") for n in range(35)]
    result_df = job("post_topics", post_snapshots=rows).filter("post_id LIKE 'rare%'")
    assert result_df.select("topic").distinct().count() >= 4
