"""End-to-end jobs that turn captured responses into one deduplicated CSV per run and dataset.

Runs are exported in batches, and an interrupted job always continues where it left off. With
``resume``, runs exported by an earlier job are also skipped unless they have new responses; without
it, all exports are regenerated. See ``sources.export_folder`` for the on-disk layout.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import (
    ARTICLES,
    BOARD,
    DATASETS,
    FEED_POSTS,
    QUESTIONS,
    Dataset,
    select_export_columns,
)
from forumflow.operators.checkpoints import (
    DETAIL_STAGE,
    LIST_STAGE,
    STAGES,
    find_restarts,
)
from forumflow.operators.crawl import Crawl
from forumflow.operators.ordered import (
    Ordering,
    order_by_number,
    number_block,
    with_row_number,
)
from forumflow.operators.requests import find_late_responses, get_run_watermarks
from forumflow.operators.runs import is_valid, with_date_windows
from forumflow.sources.capture import Capture
from forumflow.sources.export_files import read_export_files
from forumflow.sources.export_folder import EXPORT_KEY, PARTITION_COLUMNS, ExportFolder
from forumflow.sources.named_files import publish_files
from forumflow.sources.storage import (
    resolve_output_folder,
    save,
    stage,
    stage_with_metrics,
)
from forumflow.sources.tables import check_schema, read_table

log = logging.getLogger(__name__)

# Smaller batches lose less work on interruption, but each scans the responses in its run ID range.
RUNS_PER_BATCH = 100_000

DELIVERY_REPORT = "delivered.txt"

_BOARD_COLUMNS = ("run_id", "document_srl", "row_no", *BOARD.csv_columns)
MANIFEST_COLUMNS = (
    *EXPORT_KEY,
    "site",
    "outcome",
    "export_name",
    "records",
    "with_content",
)


@dataclass(frozen=True)
class ExportJob:
    """An export job over a selection of runs and datasets.

    ``condition`` is a filter on run columns. ``stages`` lists the checkpoint stages that
    interrupted runs may restart from; with ``restarts_only``, only those runs are exported. If
    ``goes_on`` is false, even runs completed by an interrupted job are re-exported. The remaining
    flags are passed to ``Crawl``.
    """

    name: str
    datasets: Sequence[Dataset]
    condition: Column | str = "true"
    stages: Sequence[str] = ()
    restarts_only: bool = False
    goes_on: bool = True
    stop_early: bool = True
    read_listings: bool = True
    read_details: bool = True
    runs_per_batch: int = RUNS_PER_BATCH

    def folder(self, spark: SparkSession, output_dir: str | None) -> ExportFolder:
        return ExportFolder(spark, resolve_output_folder(spark, output_dir, self.name))

    def run(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, resume: bool
    ) -> ExportFolder:
        capture = Capture.load(spark, data_dir, with_checkpoints=bool(self.stages))
        return self.run_on(capture, self.folder(spark, output_dir), resume)

    def run_on(
        self, capture: Capture, folder: ExportFolder, resume: bool
    ) -> ExportFolder:
        """Export a capture's pending runs, without reading the bodies or payloads of other runs."""
        folder.deliver(self.datasets)
        runs = self.covered_runs(capture).join(
            get_run_watermarks(capture.responses), "run_id", "left"
        )
        if self.goes_on:
            runs = folder.outdated(runs, redo=not resume)
        pending_runs, metrics = stage_with_metrics(
            with_date_windows(runs),
            "runs",
            runs=F.count("*"),
            invalid=F.count_if(~is_valid()),
        )
        log.info(
            "%s: %d runs due, %d with invalid settings", self.name, *metrics.values()
        )
        if metrics["runs"] or not folder.exists():
            for batch, size in self._batches(pending_runs, metrics["runs"]):
                self._export(capture.of_runs(batch, size), size, folder)
        folder.close()
        return folder

    def covered_runs(self, capture: Capture) -> DataFrame:
        crawlers = [dataset.crawler for dataset in self.datasets]
        runs = capture.runs.filter(F.col("crawler").isin(crawlers)).filter(
            self.condition
        )
        if not self.restarts_only:
            return runs
        return runs.join(
            self._checkpoints(capture).select("run_id").distinct(), "run_id"
        )

    def _batches(self, runs: DataFrame, count: int) -> Iterator[tuple[DataFrame, int]]:
        """Yield each batch of runs with an upper bound on its size.

        Batches cover consecutive run IDs, which enables Parquet data skipping.
        """
        if count <= self.runs_per_batch:
            yield runs, count
            return
        numbered_runs = stage(
            with_row_number(runs, order_by_number([], "run_id"), "place"), "runs"
        )
        for batch_start in range(1, count + 1, self.runs_per_batch):
            in_batch = F.col("place").between(
                batch_start, batch_start + self.runs_per_batch - 1
            )
            yield numbered_runs.filter(in_batch).drop("place"), self.runs_per_batch

    def _export(self, batch: Capture, size: int, folder: ExportFolder) -> None:
        runs, checkpoint_records = batch.runs, None
        if self.stages:
            board_runs = runs.filter((F.col("crawler") == BOARD.crawler) & is_valid())
            restarts = find_restarts(self._checkpoints(batch), board_runs, size)
            if self.restarts_only and not restarts.usable and folder.exists():
                return
            runs = restarts.with_points(runs)
            checkpoint_records = restarts.records()
        if self.restarts_only:
            runs = runs.filter(F.col("stage").isNotNull())
        crawl = Crawl(
            batch.responses,
            runs,
            batch.feeds,
            self.datasets,
            saved=checkpoint_records,
            stop_early=self.stop_early,
            read_listings=self.read_listings,
            read_details=self.read_details,
        )
        manifest_runs = runs if self.restarts_only else batch.runs
        folder.add(manifest_runs, crawl.posts(numbered=True), self.datasets)

    def _checkpoints(self, capture: Capture) -> DataFrame:
        return capture.checkpoints.filter(F.col("stage").isin(*self.stages))


ALL_RUNS = ExportJob("export_all_runs", DATASETS, stages=STAGES)


def export_all_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
    runs_per_batch: int = RUNS_PER_BATCH,
) -> DataFrame:
    """Export every run in one pass over the responses, and return the manifest.

    Interrupted board runs resume from their checkpoints. Each run and dataset gets the outcome
    'written', 'empty' or 'invalid', with counts of all records and of records with content.
    """
    job = replace(ALL_RUNS, runs_per_batch=runs_per_batch)
    return _export_with_validation(job, spark, data_dir, output_dir, resume)


def export_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export runs that are new or have new responses, and report the action taken per export.

    Handles both the initial export and later incremental passes, in the output folder of
    ``export_all_runs``. See ``update_exports`` for the result.
    """
    return update_exports(
        _load_validated_capture(spark, data_dir), ALL_RUNS.folder(spark, output_dir)
    )


def update_exports(capture: Capture, folder: ExportFolder) -> DataFrame:
    """Incrementally update a folder's exports from a capture, using the manifest's watermarks.

    Returns the manifest with each export's watermark (``mark``), its previous values, and the
    ``action`` taken in this pass: 'added', 'redone' or 'skipped'.
    """
    previous_columns = [
        f"{name}_before" for name in ("mark", "records", "with_content", "batch")
    ]
    previous_manifest = folder.manifest().select(
        *EXPORT_KEY, "mark", "records", "with_content", "batch"
    )
    updated_manifest = ALL_RUNS.run_on(capture, folder, resume=True).manifest()
    action = (
        F.when(F.col("batch_before").isNull(), "added")
        .when(F.col("batch_before") != F.col("batch"), "redone")
        .otherwise("skipped")
    )
    return updated_manifest.join(
        previous_manifest.toDF(*EXPORT_KEY, *previous_columns), EXPORT_KEY, "left"
    ).select(*MANIFEST_COLUMNS, action.alias("action"), "mark", *previous_columns[:-1])


def repair_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restore: bool = True,
) -> DataFrame:
    """Find CSV files that were deleted, truncated or modified after export, and restore them.

    A normal rerun only compares watermarks, so it cannot detect these. This job first updates the
    output folder of ``export_all_runs``, then verifies every file. With ``restore``, damaged files
    are rewritten from their saved rows without reading any responses, and their old contents are
    retired. Unexpected files are only reported. The findings (see ``ExportFolder.inspect``) are
    written to ``export_findings``.
    """
    folder = ALL_RUNS.folder(spark, output_dir)
    ALL_RUNS.run_on(_load_validated_capture(spark, data_dir), folder, resume=True)
    findings = save(folder.inspect(), output_dir, "export_findings")
    damaged_files = findings.filter(F.col("state").isin("missing", "changed"))
    if damaged_count := damaged_files.count():
        log.warning("%d files in %s are missing or changed", damaged_count, folder.root)
        if restore:
            folder.restore(damaged_files)
    return findings


def deliver_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Publish each current export as one CSV file with a readable name, plus a text file listing.

    The folder is synced with the input: the file of an export that was renamed, became empty or
    no longer has a run is removed. With ``resume``, only runs with new responses are processed.
    Returns the records as read back from the files, including headers.
    """
    job = replace(ALL_RUNS, name="deliver_csv_files", goes_on=resume)
    capture = _load_validated_capture(spark, data_dir)
    folder = job.run_on(capture, job.folder(spark, output_dir), resume)
    folder.keep_only(job.covered_runs(capture))
    publish_files(folder.root, _build_report_lines(folder))
    return read_export_files(spark, folder.root, *PARTITION_COLUMNS).select(
        F.col("run_id").cast("bigint"),
        "dataset",
        "record_no",
        "site",
        "file_name",
        "fields",
    )


def _build_report_lines(folder: ExportFolder) -> DataFrame:
    """Build the delivery report: a header, then each file's relative path and record count."""
    files = folder.manifest().filter(F.col("path").isNotNull())
    numbered_files = with_row_number(
        files, Ordering([], EXPORT_KEY, number_block("run_id")), "place"
    )
    relative_path = F.substr("path", F.lit(len(folder.root) + 2))
    lines = numbered_files.select(
        F.col("place") + 1, F.format_string("%s\t%s\n", relative_path, "records")
    )
    header = folder.spark.range(1, 2, numPartitions=1).select(
        "id", F.lit("path\trecords\n")
    )
    return (
        header.union(lines)
        .toDF("line_no", "line")
        .withColumn("path", F.lit(DELIVERY_REPORT))
    )


def refresh_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    site: str | None = None,
    run_id: int | None = None,
) -> DataFrame:
    """Re-export one site or one run of ``export_all_runs``, leaving all others unchanged.

    Returns the manifest with each export's initial counts and a ``state``: 'refreshed' for the
    selected runs, 'stale' for other runs with late-arriving responses, and 'current' otherwise.
    """
    is_selected = F.col("site").eqNullSafe(site) | F.col("run_id").eqNullSafe(run_id)
    job = replace(ALL_RUNS, condition=is_selected, goes_on=False)
    folder = job.run(spark, data_dir, output_dir, resume=False)
    count_renames = {name: f"{name}_before" for name in ("records", "with_content")}
    initial_counts = (
        folder.first_entries()
        .select(*EXPORT_KEY, *count_renames)
        .withColumnsRenamed(count_renames)
    )
    late_counts = (
        find_late_responses(read_table(spark, data_dir, "responses"))
        .groupBy("run_id")
        .count()
    )
    state = (
        F.when(is_selected, "refreshed")
        .when(F.col("count") > 0, "stale")
        .otherwise("current")
    )
    manifest = (
        folder.manifest()
        .join(initial_counts, EXPORT_KEY)
        .join(late_counts, "run_id", "left")
    )
    return manifest.select(
        *MANIFEST_COLUMNS, *count_renames.values(), state.alias("state")
    )


def export_whole_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Like ``export_all_runs``, but read every captured page instead of stopping early.

    Stopping early saves no downloads once pages are stored, and it misses in-window posts that
    follow several pages of newer ones. The feed's page count is also ignored, since it is 0 if the
    first page failed.
    """
    job = ExportJob("export_whole_windows", DATASETS, stages=STAGES, stop_early=False)
    return _export_with_validation(job, spark, data_dir, output_dir, resume)


def _export_with_validation(
    job: ExportJob,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    resume: bool,
) -> DataFrame:
    folder = job.run_on(
        _load_validated_capture(spark, data_dir), job.folder(spark, output_dir), resume
    )
    return folder.manifest().select(*MANIFEST_COLUMNS)


def _load_validated_capture(spark: SparkSession, data_dir: str) -> Capture:
    for table_name in ("responses", "crawl_runs", "feeds", "crawl_checkpoints"):
        check_schema(spark, data_dir, table_name)
    return Capture.load(spark, data_dir, with_checkpoints=True)


def articles_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Export the articles in each run's date window, deduplicated across all site categories.

    Content comes from the article's JSON detail, falling back to the JSON embedded in its HTML page.
    """
    rows = (
        ExportJob("articles_export", [ARTICLES])
        .run(spark, data_dir, output_dir, resume)
        .rows()
    )
    return rows.select(
        select_export_columns(["run_id", "article_id", "row_no", *ARTICLES.csv_columns])
    )


def board_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
    runs_per_batch: int = RUNS_PER_BATCH,
) -> DataFrame:
    """Export the board posts in each run's date range or year, with content, votes and tags."""
    job = ExportJob(
        "board_export", [BOARD], "fetch_detail", runs_per_batch=runs_per_batch
    )
    return (
        job.run(spark, data_dir, output_dir, resume)
        .rows()
        .select(select_export_columns(_BOARD_COLUMNS))
    )


def board_listing_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Export the board runs that fetch no details: listing rows only, deduplicated by URL."""
    job = ExportJob(
        "board_listing_export", [BOARD], "NOT fetch_detail", read_details=False
    )
    return (
        job.run(spark, data_dir, output_dir, resume)
        .rows()
        .select(select_export_columns(_BOARD_COLUMNS))
    )


def board_resumed_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Resume and export the board runs that were interrupted during pagination.

    Checkpointed records come first and take precedence over refetched ones. Reading resumes after
    the checkpointed page, with the early-stop streak counters reset.
    """
    job = ExportJob(
        "board_resumed_export", [BOARD], stages=[LIST_STAGE], restarts_only=True
    )
    return (
        job.run(spark, data_dir, output_dir, resume)
        .rows()
        .select(select_export_columns(_BOARD_COLUMNS))
    )


def board_resumed_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = True,
) -> DataFrame:
    """Resume and export the board runs that were interrupted while merging details.

    ``origin`` is 'checkpoint' for a record checkpointed with its content, 'detail' for one
    completed from a later response, and 'pending' for one exported unchanged from the checkpoint.
    """
    job = ExportJob(
        "board_resumed_details",
        [BOARD],
        stages=[DETAIL_STAGE],
        restarts_only=True,
        read_listings=False,
    )
    rows = job.run(spark, data_dir, output_dir, resume).rows()
    return rows.select(*select_export_columns(_BOARD_COLUMNS), "origin")


def questions_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Export the dated questions in each social run's date window, deduplicated by ID."""
    rows = (
        ExportJob("questions_export", [QUESTIONS])
        .run(spark, data_dir, output_dir, resume)
        .rows()
    )
    return rows.select(
        select_export_columns(["run_id", "row_no", *QUESTIONS.csv_columns])
    )


def feed_posts_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Export the dated feed posts in each social run's window as plain text, deduplicated by ID."""
    rows = (
        ExportJob("feed_posts_export", [FEED_POSTS])
        .run(spark, data_dir, output_dir, resume)
        .rows()
    )
    return rows.select(
        select_export_columns(["run_id", "row_no", *FEED_POSTS.csv_columns])
    )
