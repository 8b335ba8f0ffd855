"""Tests for export job output files, including rerun and restart behavior."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pytest

from forumflow import cli
from forumflow.datasets import QUESTIONS
from forumflow.plans import exports
from forumflow.plans.posts import common_csv_export
from forumflow.sources import export_folder, named_files
from forumflow.sources.export_folder import ExportFolder
from tests.made_up import EDGE_CASE_TEXTS
from tests.model.deliveries import csv_records
from tests.support import assert_rows, at, get_file_mtimes, read_csv_file, write_tables


def assert_files_match(folder, expected_manifest):
    paths = {(row.run_id, row.dataset): row.path for row in folder.manifest().collect()}
    for entry in expected_manifest:
        path = paths[entry["run_id"], entry["dataset"]]
        if not entry["rows"]:
            assert path is None
            continue
        assert path.endswith(f"/run_id={entry['run_id']}/{entry['export_name']}.csv")
        assert read_csv_file(path) == csv_records(entry["dataset"], entry["rows"])
    assert set(map(str, Path(folder.root).rglob("*.csv"))) == set(
        filter(None, paths.values())
    )


def get_question_exports(model):
    return [entry for entry in model.export_all_runs if entry["dataset"] == "questions"]


def test_cli_writes_all_exports_in_row_order(spark, capture, model, tmp_path):
    cli.main(["export_all_runs", capture, str(tmp_path)])
    assert_files_match(
        ExportFolder(spark, f"{tmp_path}/export_all_runs"), model.export_all_runs
    )
    expected_file_count = sum(
        entry["outcome"] == "written" for entry in model.export_all_runs
    )
    assert len(list(tmp_path.rglob("*.csv"))) == expected_file_count

    mtimes_before = get_file_mtimes(tmp_path)
    cli.main(["export_all_runs", capture, str(tmp_path)])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_multipart_export_produces_identical_files(spark, messy, tmp_path, monkeypatch):
    exports.questions_export(spark, messy.data_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    monkeypatch.setattr(named_files, "LINES_PER_PART", 2)
    assert_rows(
        exports.questions_export(spark, messy.data_dir, str(tmp_path)),
        messy.questions_export,
    )

    folder = ExportFolder(spark, f"{tmp_path}/questions_export")
    assert_files_match(folder, get_question_exports(messy))
    assert {row.batch for row in folder.manifest().collect()} == {"v00000002"}
    assert mtimes_before.items() < get_file_mtimes(tmp_path).items()


def fail_after_publishing(monkeypatch, batch):
    """Fail a job once, after a batch's files are published but before the manifest is updated."""
    published = []

    def publish_and_fail(*args, **kwargs):
        published.append(named_files.publish_files(*args, **kwargs))
        if len(published) == batch:
            raise InterruptedError

    monkeypatch.setattr(export_folder, "publish_files", publish_and_fail)
    return pytest.raises(InterruptedError)


def test_rerun_after_failure_keeps_committed_exports_and_retries_the_rest(
    spark, messy, tmp_path, monkeypatch
):
    job = exports.ExportJob("questions", [QUESTIONS], runs_per_batch=9)
    with fail_after_publishing(monkeypatch, batch=2):
        job.run(spark, messy.data_dir, str(tmp_path), resume=False)
    committed = set(ExportFolder(spark, f"{tmp_path}/questions").manifest().collect())
    assert 0 < len(committed) < len(get_question_exports(messy))

    folder = job.run(spark, messy.data_dir, str(tmp_path), resume=False)
    assert committed < set(folder.manifest().collect())
    assert_files_match(folder, get_question_exports(messy))
    assert folder.rows().count() == len(messy.questions_export)


@pytest.mark.parametrize("job", [exports.export_all_runs, exports.board_export])
def test_restart_reuses_saved_rows_and_published_files(
    spark, messy, tmp_path, monkeypatch, job
):
    with fail_after_publishing(monkeypatch, batch=1):
        job(spark, messy.data_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    monkeypatch.setattr(exports, "Crawl", None)
    assert_rows(job(spark, messy.data_dir, str(tmp_path)), getattr(messy, job.__name__))
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()
    assert not any(
        ".csv" in path.name for path in mtimes_after.keys() - mtimes_before.keys()
    )


@pytest.mark.parametrize(
    "job", [exports.board_resumed_export, exports.board_resumed_details]
)
def test_resumed_export_is_idempotent(spark, messy, tmp_path, job):
    job(spark, messy.data_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows(job(spark, messy.data_dir, str(tmp_path)), getattr(messy, job.__name__))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_export_folder_is_relocatable(spark, messy, tmp_path):
    exports.questions_export(spark, messy.data_dir, str(tmp_path))
    copy_dir = shutil.copytree(tmp_path / "questions_export", tmp_path / "copy")
    folder = ExportFolder(spark, str(copy_dir))
    assert_files_match(folder, get_question_exports(messy))
    paths = [row.path for row in folder.manifest().collect() if row.path]
    assert all(str(copy_dir) in path for path in paths + folder.rows().inputFiles())


def test_schema_mismatch_fails_export_before_writing(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    spark.range(1).toDF("page").write.parquet(f"{data_dir}/responses.parquet")
    with pytest.raises(
        SystemExit, match="run_id should be bigint but is missing.*page should be int"
    ):
        cli.main(["export_all_runs", str(data_dir), str(output_dir)])
    assert not output_dir.exists()


def test_common_csv_export_round_trips_edge_case_text(spark, tmp_path):
    post = {
        "site": "s",
        "dataset": "board",
        "post_date": date(2026, 1, 31),
        "crawled_at": at("2026-02-01"),
    }
    snapshots = [
        post
        | {"snapshot_id": n, "post_id": str(n)}
        | dict.fromkeys(("title", "url", "content"), text)
        for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    data_dir = write_tables(tmp_path / "in", post_snapshots=snapshots)
    expected = [[text, "", "2026-01-31", text, text] for text in EDGE_CASE_TEXTS * 2]
    for version in ("v00000001", "v00000002"):
        result_df = common_csv_export(spark, data_dir, str(tmp_path))
        assert_rows(result_df, [("board", *record) for record in expected])
        (folder,) = (tmp_path / "common_csv_export" / version).glob("dataset=*")
        files = [read_csv_file(path) for path in folder.glob("*.csv")]
        assert {",".join(header) for header, *_ in files} == {
            "title,author,date,url,content"
        }
        assert sorted(record for _, *records in files for record in records) == sorted(
            expected
        )
