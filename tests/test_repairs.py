"""Repair detects and restores corrupted or missing export files without modifying other files."""

from __future__ import annotations

import codecs

from forumflow.plans.exports import repair_exports
from tests.made_up import EDGE_CASE_TEXTS, checkpoint, feed, question_list_response, run
from tests.support import assert_rows, get_file_mtimes, write_tables


def with_records_swapped(content):
    header, first, second = content.splitlines(keepends=True)
    return header + second + first


# Synthetic corruptions, keyed by the run ID of the file they are applied to.
CORRUPTIONS = {
    3: lambda content: b"",
    4: lambda content: content[:-9],
    5: lambda content: content.replace(b"alpha", b"omega"),
    6: with_records_swapped,
    7: lambda content: content.removeprefix(codecs.BOM_UTF8),
    8: lambda content: content.replace(b"title", b"tutle", 1),
    9: lambda content: content + b'"\xff\x00',
}


def test_detects_and_repairs_all_corruption_types(spark, tmp_path):
    run_ids = range(1, 10)
    checkpoint_records = [
        {"url": str(n), "title": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    board_run = run("board", run_id=10, site="../a b+c*=%41/가", feed_id=2)
    data_dir = write_tables(
        tmp_path / "in",
        responses=[
            question_list_response("alpha", "beta", run_id=run_id) for run_id in run_ids
        ],
        crawl_runs=[*(run("social", run_id=run_id) for run_id in run_ids), board_run],
        feeds=[feed("questions")],
        crawl_checkpoints=[checkpoint(10, 1, *checkpoint_records)],
    )
    output_dir = tmp_path / "out put+이름"
    export_dir = output_dir / "export_all_runs"

    def repair_and_assert_states(expected_states, **options):
        report_df = repair_exports(spark, data_dir, str(output_dir), **options)
        assert_rows(report_df.select("run_id", "state"), expected_states.items())
        return {row.run_id: export_dir / row.path for row in report_df.collect()}

    intact_states = dict.fromkeys([*run_ids, 10], "intact")
    paths = repair_and_assert_states(intact_states)
    original_contents = {run_id: path.read_bytes() for run_id, path in paths.items()}

    orphan_path = export_dir / "csv/questions_copy.csv"
    paths[2].rename(orphan_path)
    for run_id, corrupt in CORRUPTIONS.items():
        paths[run_id].write_bytes(corrupt(original_contents[run_id]))
    states = (
        intact_states
        | dict.fromkeys(CORRUPTIONS, "changed")
        | {2: "missing", 3: "missing", None: "stray"}
    )
    mtimes_before = get_file_mtimes(export_dir / "csv")
    assert repair_and_assert_states(states, restore=False)[None] == orphan_path
    assert get_file_mtimes(export_dir / "csv") == mtimes_before

    repair_and_assert_states(states)
    assert {
        run_id: path.read_bytes() for run_id, path in paths.items()
    } == original_contents
    unchanged_files = dict(
        mtimes_before.items() & get_file_mtimes(export_dir / "csv").items()
    )
    assert set(unchanged_files) == {paths[1], paths[10], orphan_path}
    retired_contents = {
        path.read_bytes() for path in get_file_mtimes(export_dir / "retired")
    }
    assert retired_contents == {
        corrupt(original_contents[run_id]) for run_id, corrupt in CORRUPTIONS.items()
    }
