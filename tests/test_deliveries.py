"""Tests for publishing named files and updating the output directory when the input changes."""

from __future__ import annotations

import re
from datetime import date
from urllib.parse import unquote

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from forumflow import cli
from forumflow.plans.exports import deliver_csv_files
from forumflow.plans.site_exports import export_site_dates
from forumflow.sources import named_files
from forumflow.sources.named_files import publish_files
from forumflow.sources.storage import Table
from tests.made_up import EDGE_CASE_TEXTS, checkpoint, feed, question_list_response, run
from tests.model import deliveries
from tests.model.crawl import group_rows
from tests.support import assert_rows, get_file_mtimes, read_csv_file, write_tables


def make_numbered_lines(spark, **line_counts):
    """Build a DataFrame of file lines, each containing its own line number."""
    rows = [(path, count) for path, count in line_counts.items()]
    line_no = F.explode(F.sequence("count", F.lit(1))).alias("line_no")
    lines_df = spark.createDataFrame(rows, "path string, count long").select(
        "path", line_no
    )
    return lines_df.withColumn("line", F.concat("line_no", F.lit("\n")))


def read_file_contents(folder):
    return {path.name: path.read_text() for path in folder.iterdir() if path.is_file()}


def test_publish_archives_replaced_and_withdrawn_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(named_files, "LINES_PER_PART", 2)
    root = tmp_path / "odd 이름%20"
    publish_files(str(root), make_numbered_lines(spark, same=3, grows=1, goes=2))
    (root / "notes").write_text("not ours")
    original_mtime = get_file_mtimes(root)[root / "same"]

    previous_df = make_numbered_lines(spark, same=1, grows=1, goes=1, never=1)
    publish_files(
        str(root), make_numbered_lines(spark, same=3, grows=25), withdrawn=previous_df
    )
    expected_text = "".join(f"{line_no}\n" for line_no in range(1, 26))
    assert read_file_contents(root) == {
        "same": "1\n2\n3\n",
        "grows": expected_text,
        "notes": "not ours",
    }
    assert get_file_mtimes(root)[root / "same"] == original_mtime
    (archive_dir,) = (root / "retired").iterdir()
    archived = {
        re.sub(r"\.\w+\.", " ", name): text
        for name, text in read_file_contents(archive_dir).items()
    }
    assert archived == {"grows replaced": "1\n", "goes withdrawn": "1\n2\n"}


def test_failed_publish_keeps_existing_files_and_removes_staged_files(spark, tmp_path):
    publish_files(str(tmp_path), make_numbered_lines(spark, file=2))
    mtimes_before = get_file_mtimes(tmp_path)
    failing_line = F.when(F.col("line_no") < 9, F.col("line")).otherwise(
        F.raise_error("lost")
    )
    path_traversal_df = make_numbered_lines(spark, file=1).withColumn(
        "path", F.lit("../outside")
    )
    for lines_df in (
        make_numbered_lines(spark, file=9).withColumn("line", failing_line),
        path_traversal_df,
    ):
        with pytest.raises(PySparkException):
            publish_files(str(tmp_path), lines_df)
    assert (
        get_file_mtimes(tmp_path) == mtimes_before
        and not (tmp_path.parent / "outside").exists()
    )


def test_task_retry_is_idempotent(tmp_path):
    (tmp_path / "drafts").mkdir()
    (tmp_path / "file").write_text("old")
    (tmp_path / "drafts/one").write_text("new")
    folder = named_files._OutputFolder(tmp_path.as_uri(), "drafts", "retired")
    assert [folder._settle("file", ["drafts/one"]) for _ in range(2)] == [
        "replaced",
        "unchanged",
    ]
    assert read_file_contents(tmp_path) == {"file": "new"}


def test_delivery_keeps_one_file_per_current_export_after_input_changes(
    spark, tmp_path
):
    # A synthetic hostname with characters that must be escaped in a path.
    site = "../a b+c*=%41/가"
    root = tmp_path / "deliver_csv_files"
    checkpoint_rows = [
        {"url": str(n), "title": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]

    def run_delivery(name, runs, titles_by_run):
        data_dir = write_tables(
            tmp_path / name,
            responses=[
                question_list_response(*titles, run_id=run_id)
                for run_id, titles in titles_by_run.items()
            ],
            crawl_runs=[*runs, run("board", run_id=9, site=site, feed_id=2)],
            feeds=[feed("questions")],
            crawl_checkpoints=[checkpoint(9, 1, *checkpoint_rows)],
        )
        return deliver_csv_files(spark, data_dir, str(tmp_path)).collect()

    def read_question_titles():
        files = root.rglob("questions*.csv")
        return {
            f"{p.parent.name}/{p.stem}": [r[1] for r in read_csv_file(p)[1:]]
            for p in files
        }

    runs = [run("social", run_id=run_id) for run_id in range(1, 6)]
    records = run_delivery("first", runs, dict.fromkeys(range(1, 6), "a"))
    board_records = sorted(
        (r.record_no, r.site, r.fields[0]) for r in records if r.run_id == 9
    )
    assert board_records == [
        (n, site, text) for n, text in enumerate(("title", *EDGE_CASE_TEXTS))
    ]
    (board_file,) = root.rglob("board*.csv")
    assert unquote(board_file.parts[-3]) == f"site={site}"
    assert [record[0] for record in read_csv_file(board_file)] == [
        "title",
        *EDGE_CASE_TEXTS,
    ]
    assert len(read_question_titles()) == 5
    original_mtime = get_file_mtimes(root)[board_file]

    # Run 2 gains a row, run 3 becomes empty, run 4's export is renamed, and run 5 is removed.
    renamed_run = runs[3] | {"started_at": runs[3]["started_at"].replace(hour=13)}
    records = run_delivery(
        "second", [*runs[:3], renamed_run], {1: "a", 2: "ab", 3: "", 4: "a"}
    )
    assert read_question_titles() == {
        "run_id=1/questions_20260201_1200": ["a"],
        "run_id=2/questions_20260201_1200": ["a", "b"],
        "run_id=4/questions_20260201_1300": ["a"],
    }
    assert {record.run_id for record in records} == {1, 2, 4, 9}
    assert get_file_mtimes(root)[board_file] == original_mtime
    assert len(list(root.glob("retired/*/csv/*/*/*"))) == 4

    header, *lines = (root / "delivered.txt").read_text().splitlines()
    reported_counts = {root / path: int(count) for path, count in map(str.split, lines)}
    assert reported_counts == {
        path: len(read_csv_file(path)) - 1 for path in root.rglob("*.csv")
    }
    assert header == "path\trecords"


def test_cli_exports_site_for_date_range(spark, messy, tmp_path):
    posts = deliveries.export_site_dates(messy, date(2026, 1, 1), date(2026, 1, 20))
    (site,), rows = max(
        group_rows(posts, "site").items(), key=lambda item: len(item[1])
    )
    options = ["--site", site, "--start", "2026.01.01", "--end", " 2026/01/20 "]
    cli.main(["export_site_dates", messy.data_dir, str(tmp_path), *options])

    expected = group_rows(rows, "dataset")
    for (dataset,), dataset_rows in expected.items():
        (path,) = tmp_path.rglob(f"{dataset}_*.csv")
        date_window = "2026-01-01_to_2026-01-20_" * (dataset in ("articles", "board"))
        assert re.fullmatch(rf"{dataset}_{date_window}\d{{8}}_\d{{4}}", path.stem)
        assert unquote(path.parent.name) == f"site={site}"
        assert read_csv_file(path) == deliveries.csv_records(dataset, dataset_rows)
    assert len(list(tmp_path.rglob("*.csv"))) == len(expected)
    report_df = Table(spark, f"{tmp_path}/export_site_dates/exports").read()
    assert_rows(
        report_df.select("dataset", "records"),
        [(*k, len(v)) for k, v in expected.items()],
    )


def test_rejects_dates_that_a_site_crawler_cannot_parse(spark, messy, tmp_path):
    for start in ("2026-02-30", "20260101", ""):
        with pytest.raises(SystemExit, match="no range of days"):
            cli.main(
                [
                    "export_site_dates",
                    messy.data_dir,
                    f"{tmp_path}/out",
                    "--start",
                    start,
                ]
            )
    assert not (tmp_path / "out").exists()

    tables = {
        "crawl_runs": [run("social", start_text="?")],
        "feeds": [feed("questions")],
    }
    data_dir = write_tables(
        tmp_path / "in", responses=[question_list_response("a")], **tables
    )
    result_df = export_site_dates(spark, data_dir, start="20260101", end="")
    assert_rows(
        result_df.select("post_id", "title", "url", "crawled_at"),
        [("1", "a", None, None)],
    )
