"""A streaming job that keeps exports up to date while crawls are running."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from forumflow.plans.exports import ALL_RUNS, MANIFEST_COLUMNS
from forumflow.sources.capture import Capture
from forumflow.sources.tables import read_stream
from forumflow.streaming.sinks import for_each_batch


def stream_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every_seconds: int = 0,
) -> DataFrame:
    """Update each run's CSV files as responses arrive, matching the output of ``export_all_runs``.

    Handling retries and early stops requires the whole run, so new responses only identify which
    runs to replay. Unlike ``export_changes``, this does not scan other runs for their high-water
    marks. Runs with no export yet are included in the next micro-batch. The stream is stateless, and
    a redelivered batch exports nothing because its runs' marks are current. Returns the manifest.
    """
    job = replace(ALL_RUNS, name="stream_exports")
    folder = job.folder(spark, output_dir)

    def export_batch(batch_df: DataFrame, _batch_id: int) -> None:
        capture = Capture.load(spark, data_dir, with_checkpoints=True)
        unexported_ids = capture.runs.select("run_id").join(
            folder.manifest(), "run_id", "left_anti"
        )
        runs_to_export = capture.runs.join(
            unexported_ids.union(batch_df.distinct()), "run_id", "left_semi"
        )
        job.run_on(capture.of_runs(runs_to_export), folder, resume=True)

    run_ids = read_stream(spark, data_dir, "responses").select("run_id")
    for_each_batch(run_ids, folder.root, export_batch, every_seconds)
    return folder.manifest().select(*MANIFEST_COLUMNS)
