"""Tests for checkpoint parsing on restart and run selection in incremental exports."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from forumflow import cli
from forumflow.operators import checkpoints
from forumflow.plans import exports
from forumflow.sources import export_folder
from forumflow.sources.capture import Capture
from tests.made_up import (
    article_list_response,
    article_detail_response,
    checkpoint,
    feed,
    response,
    run,
)
from tests.support import (
    add_parquet_file,
    assert_rows,
    get_explain_output,
    get_file_mtimes,
    read_csv_file,
    write_tables,
)


@pytest.fixture
def parsed(monkeypatch):
    """Count how many times each checkpoint's payload is passed to the parser."""
    counts = Counter()
    original_inspect = checkpoints.inspect

    def count_and_inspect(df, columns):
        counts.update(row.checkpoint_id for row in df.select("checkpoint_id").collect())
        return original_inspect(df, columns)

    monkeypatch.setattr(checkpoints, "inspect", count_and_inspect)
    return counts


def count_checkpoint_ids(*checkpoint_rows):
    return Counter(row["checkpoint_id"] for row in checkpoint_rows)


def build_restarts(spark, data_dir, checkpoint_rows, run_count):
    checkpoints_df = Capture.load(
        spark, write_tables(data_dir, crawl_checkpoints=checkpoint_rows), True
    ).checkpoints
    runs_df = spark.range(1, run_count + 1).toDF("run_id")
    restarts = checkpoints.find_restarts(checkpoints_df, runs_df, run_count)
    return restarts, restarts.with_points(runs_df).select(
        "run_id", "stage", "last_page"
    )


def test_older_checkpoints_are_parsed_only_as_fallback_for_corrupt_ones(
    spark, tmp_path, parsed
):
    required = [
        checkpoint(1, 3, {"title": "newest"}),
        checkpoint(2, 3, cut=True),
        checkpoint(2, 2, {"title": "older"}, "no record"),
        checkpoint(3, 1, stage="detail"),
        checkpoint(4, 2, stage="detail", cut=True),
        checkpoint(4, 1),
        checkpoint(5, 1) | {"payload": None},
    ]
    skipped = [checkpoint(1, 2), checkpoint(1, 1), checkpoint(2, 1), checkpoint(3, 9)]
    skipped += [checkpoint(7, 1), checkpoint(6, 1, stage="other")]
    restarts, restart_points_df = build_restarts(
        spark, tmp_path, required + skipped, run_count=6
    )

    expected_points = [(1, "list", 3), (2, "list", 2), (3, "detail", 1), (4, "list", 1)]
    assert_rows(restart_points_df, [*expected_points, (5, None, None), (6, None, None)])
    assert_rows(restarts.records().select("title"), [("newest",), ("older",)])
    assert parsed == count_checkpoint_ids(*required)


def test_consecutive_corrupt_checkpoints_are_searched_in_few_steps(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(checkpoints, "_SINGLE_STEPS", 1)
    checkpoint_rows = [
        checkpoint(1, seconds, cut=seconds > 30) for seconds in range(1, 41)
    ]
    restarts, restart_points_df = build_restarts(
        spark, tmp_path, checkpoint_rows, run_count=1
    )
    assert_rows(restart_points_df, [(1, "list", 30)])
    step_dirs = {path.rsplit("/", 1)[0] for path in restarts.opened.inputFiles()}
    assert (len(step_dirs), restarts.opened.count()) == (5, 16)


def test_incremental_export_reads_and_writes_only_runs_with_new_responses(
    spark, tmp_path, monkeypatch, parsed
):
    checkpoint_rows = [checkpoint(run_id, 1, {"title": "saved"}) for run_id in (5, 6)]
    runs = [run("articles" if n < 5 else "board", run_id=n) for n in range(1, 7)]
    pages = [
        article_list_response(0, 10, run_id=run_id, attempt=2) for run_id in (1, 2, 3)
    ]
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    tables = {
        "crawl_runs": runs,
        "feeds": [feed("articles", 0)],
        "crawl_checkpoints": checkpoint_rows,
    }
    cli.main(
        [
            "export_changes",
            write_tables(data_dir, responses=pages, **tables),
            output_dir,
        ]
    )
    folder = exports.ALL_RUNS.folder(spark, output_dir)
    mtimes_before = get_file_mtimes(f"{folder.root}/csv")
    assert len(mtimes_before) == 5

    # Run 2 gets article content, run 3's first attempt arrives late as a 404, and run 7 is new.
    late_responses = [
        article_detail_response(10, "text", run_id=2),
        article_list_response(0, run_id=3, status=404),
        response("robots", run_id=6),
        article_list_response(0, 70, run_id=7),
    ]
    add_parquet_file(data_dir, "responses", [pages[0], *late_responses])
    add_parquet_file(data_dir, "crawl_runs", [run("articles", run_id=7)])
    parsed.clear()
    batches = []
    original_export = exports.ExportJob._export

    def export_spy(job, batch, *args):
        batches.append(batch)
        original_export(job, batch, *args)

    monkeypatch.setattr(exports.ExportJob, "_export", export_spy)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(export_folder, "publish_files", None)
        exports.export_changes(spark, data_dir, output_dir)
    old_ids, new_ids = (
        [row["response_id"] for row in rows] for rows in (pages, late_responses)
    )
    assert {row.mark for row in folder.manifest().collect()} == {*old_ids, None}

    report_df = exports.export_changes(spark, data_dir, output_dir)
    columns = ("run_id", "action", "mark_before", "mark", "records_before", "records")
    expected = [
        (1, "skipped", old_ids[0], old_ids[0], 1, 1),
        (2, "redone", old_ids[1], new_ids[0], 1, 1),
        (3, "redone", old_ids[2], new_ids[1], 1, 0),
        (4, "skipped", None, None, 0, 0),
        (5, "skipped", None, None, 1, 1),
        (6, "redone", None, new_ids[2], 1, 1),
        (7, "added", None, new_ids[3], None, 1),
    ]
    assert_rows(report_df.select(*columns), expected)
    files = {
        path.parent.name[-1]: path for path in get_file_mtimes(f"{folder.root}/csv")
    }
    assert sorted(files) == list("12567") and read_csv_file(files["2"])[1][-2] == "text"
    assert all(
        files[run_id].stat().st_mtime_ns == mtimes_before[files[run_id]]
        for run_id in "156"
    )

    (batch,) = batches
    for source_df in (batch.responses, batch.checkpoints):
        (pushed_filters,) = re.findall(
            "PushedFilters: (.*)", get_explain_output(source_df, "formatted")
        )
        assert pushed_filters == "[In(run_id, [2,3,6,7])]"
    assert parsed == count_checkpoint_ids(checkpoint_rows[1])

    mtimes_before = get_file_mtimes(output_dir)
    report_df = exports.export_changes(spark, data_dir, output_dir)
    assert {row.action for row in report_df.collect()} == {"skipped"}
    assert get_file_mtimes(output_dir) == mtimes_before
