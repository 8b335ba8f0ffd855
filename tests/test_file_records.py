"""Tests for listing export files and splitting them into records on executors, not the driver."""

from __future__ import annotations

import codecs
from unittest.mock import Mock

from forumflow.sources import file_records
from forumflow.sources.export_files import compute_file_checksums, read_export_files
from forumflow.sources.file_records import list_files, read_records
from tests.support import assert_rows


def write_files(root, contents):
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def run_and_count_tasks(spark, job_group, action):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return result, sum(stage.numCompletedTasks for stage in stages if stage)


def test_checksums_for_many_sites_use_few_tasks(spark, tmp_path):
    paths = [f"csv/site={n}/run_id={n}/board_1.csv" for n in range(300)]
    root = write_files(tmp_path, dict.fromkeys(paths, b"title\none\n"))
    rows, task_count = run_and_count_tasks(
        spark, root, lambda: compute_file_checksums(spark, root).collect()
    )
    assert sorted(row[:3] for row in rows) == sorted((path, 1, 10) for path in paths)
    assert task_count < 100


def test_reading_exports_for_many_sites_uses_few_tasks(spark, tmp_path):
    content = codecs.BOM_UTF8 + b'title,url\n"a,""b""\n",\n'
    root = write_files(
        tmp_path, {f"csv/site={n}%2B/board_1.csv": content for n in range(300)}
    )

    def collect_records():
        records_df = read_export_files(spark, root, "site")
        return records_df.selectExpr(
            "site", "record_no", "fields[0]", "fields[1]"
        ).collect()

    rows, task_count = run_and_count_tasks(spark, root, collect_records)
    records = [(0, "title", "url"), (1, 'a,"b"\n', "")]
    assert sorted(rows) == sorted(
        (f"{n}+", *record) for n in range(300) for record in records
    )
    assert task_count < 100


def test_list_files_recurses_and_skips_hidden_paths(spark, tmp_path):
    included = ["top/a", "top/b/c", "top/_k=v/d", "top/e f/%41+/g/h/가"]
    excluded = ["top/.a", "top/_b/c", "top/e/f/.g/h", "other/a"]
    root = write_files(
        tmp_path / "odd 이름%20", dict.fromkeys(included + excluded, b"12")
    )
    assert_rows(list_files(spark, root, "top", 2), [(path, 2) for path in included])
    assert list_files(spark, root, "absent", 2).collect() == []


def test_records_split_only_on_unquoted_newlines(spark, tmp_path):
    # The last two records are synthetic examples of malformed input.
    records = [
        b'"a\n",b\n',
        b'"\n\n""\n","\r\n"\n',
        b'"""",\\\n',
        b'5" disk\n',
        b'x,"\xff\ny',
    ]
    content = codecs.BOM_UTF8 + b"\n".join(records)
    root = write_files(tmp_path, {"top/full": content, "top/empty": b""})
    expected = [
        ("top/full", len(content), *indexed_record)
        for indexed_record in enumerate(records)
    ]
    assert_rows(read_records(root, list_files(spark, root, "top", 0)), expected)


def test_large_file_is_split_into_record_batches(monkeypatch):
    monkeypatch.setattr(file_records, "BATCH_BYTES", 3_000)
    batches = file_records._batch_records(
        ("file", 7_000, n, b"x" * 1_000) for n in range(7)
    )
    assert [batch["record_no"].to_pylist() for batch in batches] == [
        [0, 1, 2],
        [3, 4, 5],
        [6],
    ]


def test_only_lines_with_quotes_are_checked_for_unclosed_fields(monkeypatch):
    pattern_spy = Mock(wraps=file_records._CLOSED_LINE)
    monkeypatch.setattr(file_records, "_CLOSED_LINE", pattern_spy)
    multiline_record = [b'1,"first\n', *[b"more, text\n", b"\n"] * 50, b'last",x\n']
    records = file_records._join_multiline_records(
        [b"a,b,c\n", b"\n", *multiline_record, b"2,plain,y"]
    )
    assert list(records) == [b"a,b,c\n", b"".join(multiline_record), b"2,plain,y"]
    assert pattern_spy.fullmatch.call_count == 2
