"""The change feed keeps a replica in sync with the posts table and reads only changed sites."""

from __future__ import annotations

import pytest

from forumflow.operators import keyed
from forumflow.operators.changes import apply_changes, diff_rows
from forumflow.operators.posts import POST_KEY, POST_SCHEMA, POST_VALUE_COLUMNS
from forumflow.plans.post_changes import deliver_post_changes
from forumflow.plans.post_table import PostTable
from forumflow.sources import site_table
from forumflow.sources.storage import Table
from forumflow.sources.tables import InputError
from tests.made_up import snapshot
from tests.model.crawl import by
from tests.support import assert_rows, get_file_mtimes, collect_rows, write_tables


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_diff_is_null_safe_and_distinguishes_null_from_empty(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_ROWS", broadcast_rows)
    old_rows = [
        (1, None, [None]),
        (2, None, None),
        (3, "a", ["x", "y"]),
        (4, None, None),
    ]
    new_rows = [(1, None, [None]), (2, "", []), (3, "a", ["y", "x"]), (5, None, None)]
    schema = "id int, text string, tags array<string>"
    before_df, after_df = (
        spark.createDataFrame(rows, schema) for rows in (old_rows, new_rows)
    )
    changes_df = diff_rows(before_df, after_df, ["id"], ["text"])
    expected = [
        (2, "updated", ["text", "tags"], "", []),
        (3, "updated", ["tags"], "a", ["y", "x"]),
        (4, "removed", [], None, None),
        (5, "inserted", [], None, None),
    ]
    assert_rows(changes_df, expected)
    assert_rows(
        apply_changes(apply_changes(before_df, changes_df, ["id"]), changes_df, ["id"]),
        new_rows,
    )


def test_delivered_changes_match_diff_between_versions(spark, messy, tmp_path):
    table = PostTable.started(spark, messy.data_dir, str(tmp_path))
    get_key = by(*POST_KEY)
    replica_df = table.read()
    changes_df = deliver_post_changes(spark, messy.data_dir, str(tmp_path))
    old, new = (
        {get_key(row): row for row in collect_rows(df)}
        for df in (replica_df, table.read())
    )

    def build_expected_change(key):
        change_type = (
            "removed" if key not in new else "updated" if key in old else "inserted"
        )
        changed_columns = [
            c
            for c in POST_VALUE_COLUMNS
            if change_type == "updated" and old[key][c] != new[key][c]
        ]
        return (
            *key,
            change_type,
            changed_columns,
            *map(new.get(key, {}).get, POST_VALUE_COLUMNS),
        )

    expected = [
        build_expected_change(key) for key in old | new if old.get(key) != new.get(key)
    ]
    assert {row[3] for row in expected} == {"inserted", "updated", "removed"}
    assert_rows(changes_df, expected)
    assert_rows(apply_changes(replica_df, changes_df, POST_KEY), new.values())


def test_unchanged_sites_in_a_shared_file_are_not_delivered(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(site_table, "SHARDS_PER_BUNDLE", site_table.NUM_SHARDS)
    snapshots = [snapshot("1", site=site, title="old") for site in "abcde"]
    data_dir = write_tables(tmp_path / "in", post_snapshots=snapshots)
    table = PostTable.started(spark, data_dir, str(tmp_path))
    updates = [snapshot("1", 5, site=site, title="new") for site in "ace"]
    table.merge(spark.createDataFrame(updates, POST_SCHEMA))
    assert len(table.read().inputFiles()) == 2
    changes_df = table.changes_between(1, 2).select("site", "change", "title")
    assert_rows(changes_df, [(site, "updated", "new") for site in "ace"])


def test_changes_are_delivered_once_per_consumer_after_failure(
    spark, tmp_path, monkeypatch
):
    snapshots = [snapshot("1", site=site, title="first") for site in "ab"]
    data_dir = write_tables(tmp_path / "in", post_snapshots=snapshots)
    output_dir = str(tmp_path)
    table = PostTable.started(spark, data_dir, output_dir)

    def upsert_post(seconds, site, title):
        rows = [snapshot("1", seconds, site=site, title=title)]
        table.merge(spark.createDataFrame(rows, POST_SCHEMA))

    def deliver_changes(**options):
        changes_df = deliver_post_changes(spark, data_dir, output_dir, **options)
        return sorted(
            map(tuple, changes_df.select("site", "change", "title").collect())
        )

    def simulate_failure(*_):
        raise OSError("stopped")

    upsert_post(1, "a", "second")
    scanned_files = [
        path
        for path in table.changes_between(1, 2).inputFiles()
        if "current_posts" in path
    ]
    assert len(scanned_files) == 1 and "v00000002" in scanned_files[0]
    assert deliver_changes() == [("a", "updated", "second")]
    mtimes_before = get_file_mtimes(tmp_path)
    assert deliver_changes() == [] and get_file_mtimes(tmp_path) == mtimes_before

    upsert_post(2, "b", "third")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "mark", simulate_failure)
        deliver_changes()
    assert (tmp_path / "post_changes/default/v00000002").exists()
    assert deliver_changes() == [("b", "updated", "third")]
    full_load = [("a", "inserted", "second"), ("b", "inserted", "third")]
    assert deliver_changes(consumer="search", since=0) == full_load


@pytest.mark.parametrize(
    "options", [{"consumer": "../other"}, {"since": 7}, {"since": -1}]
)
def test_invalid_options_are_rejected_before_writing(spark, messy, tmp_path, options):
    with pytest.raises(InputError):
        deliver_post_changes(spark, messy.data_dir, str(tmp_path), **options)
    assert not get_file_mtimes(tmp_path)
