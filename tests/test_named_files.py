"""Tests that file writer tasks buffer only a few megabytes of lines at a time."""

from __future__ import annotations

from forumflow.sources import named_files


def test_large_file_is_written_in_small_batches(spark, tmp_path, monkeypatch):
    oversized_batch_count = spark.sparkContext.accumulator(0)
    original_joined = named_files._joined

    def track_batch_size(lines):
        oversized_batch_count.add(int(lines.nbytes > 3e6))
        return original_joined(lines)

    monkeypatch.setattr(named_files, "_joined", track_batch_size)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    columns = [
        "'a.csv' AS path",
        "id AS line_no",
        "rpad(string(id), 40000, 'x') AS line",
    ]
    named_files.publish_files(str(tmp_path), spark.range(1, 301).selectExpr(columns))
    expected = "".join(str(line_no).ljust(40_000, "x") for line_no in range(1, 301))
    assert (tmp_path / "a.csv").read_text() == expected
    assert oversized_batch_count.value == 0
