"""The export folder for crawl runs, and its manifest.

    csv/site=.../run_id=.../<name>.csv  each current export, as a single file at a stable path
    retired/<job>/...                   archived files that were replaced or withdrawn
    manifest/v00000001/                 one row per run and dataset: outcome, counts, mark and path
    batches/v00000001/rows/             the exported rows of a batch of runs, as Parquet
    batches/v00000001/entries/          the batch's manifest entries

A batch is saved, its files are published, and then it is committed to the manifest, so an
interrupted job loses at most the step in progress. A run's ``mark`` is its high-water mark: the
highest ``response_id`` that its export saw. It is committed with the manifest, so it advances only
once the run's files are complete. Stored paths are relative, so the folder can be moved.
"""

from __future__ import annotations

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from forumflow.datasets import RECORD_FIELDS, Dataset
from forumflow.functions.text import has_text
from forumflow.operators.keyed import first_per_key, total
from forumflow.operators.runs import is_valid
from forumflow.sources.export_files import (
    to_export_lines,
    export_name,
    export_path,
    compute_file_checksums,
    compute_line_checksums,
)
from forumflow.sources.named_files import publish_files
from forumflow.sources.storage import Table, VersionedFolder, empty_dataframe

log = logging.getLogger(__name__)

EXPORT_KEY = ["run_id", "dataset"]
PARTITION_COLUMNS = ("site", "run_id")

_ROW_TYPES = {
    "run_id": "bigint",
    "row_no": "bigint",
    **dict.fromkeys(RECORD_FIELDS, "string"),
    "crawled_at": "timestamp",
    "origin": "string",
    "batch": "string",
    "dataset": "string",
}
_ROW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in _ROW_TYPES.items())
_MANIFEST_SCHEMA = """
    run_id bigint, dataset string, site string, outcome string, export_name string,
    records bigint, with_content bigint, mark bigint, batch string, path string"""

# Batch marker files: committed to the manifest, and final batch of a completed job.
_LISTED, _LAST = "_LISTED", "_LAST"


class ExportFolder:
    """Manages the export files and manifest of one job."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._manifest = Table(spark, f"{root}/manifest")
        self._batches = VersionedFolder(spark, f"{root}/batches")

    def exists(self) -> bool:
        return self._manifest.current() is not None

    def manifest(self) -> DataFrame:
        """Return one row per completed export; ``path`` is null if the export has no rows."""
        return self._entries().withColumn(
            "path", F.concat(F.lit(f"{self.root}/"), "path")
        )

    def rows(self) -> DataFrame:
        """Return the rows of all exports in the manifest."""
        return self._rows_of(self._entries())

    def inspect(self) -> DataFrame:
        """Validate the files against the saved rows and return a ``state`` for each ``path``.

        A file in the manifest is 'intact', 'changed', or 'missing' if it is absent or empty. A file
        named like an export but not in the manifest is 'stray'. ``records`` and ``bytes`` are the
        expected values; ``records_found`` and ``bytes_found`` are the actual values.
        """
        metric_cols = ("records", "bytes", "checksum")
        actual_cols = [f"{name}_found" for name in metric_cols]
        entries = self._entries().filter(F.col("path").isNotNull())
        expected = compute_line_checksums(self._lines_of(entries))
        actual = compute_file_checksums(self.spark, self.root).toDF(
            "path", *actual_cols
        )
        state = (
            F.when(F.col("run_id").isNull(), "stray")
            .when(F.col("bytes_found").isNull(), "missing")
            .when(F.array(*metric_cols) == F.array(*actual_cols), "intact")
            .otherwise("changed")
        )
        files = entries.select("path", *EXPORT_KEY, "site").join(
            expected, "path", "left"
        )
        compared = files.join(actual, "path", "full").withColumn("state", state)
        return compared.drop("checksum", "checksum_found")

    def restore(self, exports: DataFrame) -> None:
        """Rebuild the files of the given committed exports from their saved rows."""
        entries = self._entries().join(exports, EXPORT_KEY, "left_semi")
        publish_files(self.root, self._lines_of(entries))

    def first_entries(self) -> DataFrame:
        """Return each export's earliest entry, with its original counts and outcome."""
        entries = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._batches.root}/*/entries"
        )
        return first_per_key(entries, EXPORT_KEY, F.col("batch"))

    def outdated(self, runs: DataFrame, redo: bool = False) -> DataFrame:
        """Return the runs that have no manifest entry with their current ``mark``.

        With ``redo``, consider only entries committed since the last completed job.
        """
        entries = self._entries().select(F.col("run_id").alias("id"), "batch", "mark")
        if redo and (last_completed := self._batches.current(_LAST)):
            entries = entries.filter(
                F.col("batch") > posixpath.basename(last_completed)
            )
        is_current = (runs["run_id"] == entries["id"]) & runs["mark"].eqNullSafe(
            entries["mark"]
        )
        return runs.join(entries, is_current, "left_anti")

    def add(
        self, runs: DataFrame, rows: DataFrame, datasets: Sequence[Dataset]
    ) -> None:
        """Save the rows of a batch of runs, then publish and commit its exports."""
        with self._batches.publish() as folder:
            batch = posixpath.basename(folder)
            batch_rows = rows.withColumn("batch", F.lit(batch)).select(*_ROW_TYPES)
            batch_rows.write.parquet(f"{folder}/rows")
            exports = _build_export_names(runs, datasets)
            entries = _build_manifest_entries(exports, self._read_rows(batch), batch)
            entries.write.parquet(f"{folder}/entries")
        self.deliver(datasets)

    def deliver(self, datasets: Sequence[Dataset]) -> None:
        """Publish the latest saved batch and commit it to the manifest, unless already committed.

        If an export is now empty or was renamed, its previous file is withdrawn.
        """
        folder = self._batches.current()
        if folder == self._batches.current(_LISTED):
            return
        entries = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/entries")
        rows = self._read_rows(posixpath.basename(folder)).join(entries, EXPORT_KEY)
        existing = self._entries()
        superseded = existing.join(entries, "run_id", "left_semi")
        publish_files(self.root, to_export_lines(rows, datasets), withdrawn=superseded)

        observation = Observation()
        totals = [
            F.count("path").alias("exports"),
            total("records").alias("rows"),
            total("with_content").alias("filled"),
        ]
        unchanged = existing.join(entries, "run_id", "left_anti")
        self._manifest.replace(
            entries.observe(observation, *totals).unionByName(unchanged)
        )
        self._batches.mark(folder, _LISTED)
        log.info(
            "%(exports)d exports: %(rows)d rows, %(filled)d with content",
            observation.get,
        )

    def keep_only(self, runs: DataFrame) -> None:
        """Withdraw the files and remove the manifest entries of runs not in ``runs``."""
        entries = self._entries()
        obsolete = entries.join(runs, "run_id", "left_anti")
        if not obsolete.isEmpty():
            no_lines = empty_dataframe(
                self.spark, "path string, line_no bigint, line string"
            )
            publish_files(self.root, no_lines, withdrawn=obsolete)
            self._manifest.replace(entries.join(runs, "run_id", "left_semi"))

    def close(self) -> None:
        """Mark the job as complete so that the next one is not treated as a restart."""
        self._batches.mark(self._batches.current(), _LAST)

    def _entries(self) -> DataFrame:
        if not self.exists():
            return empty_dataframe(self.spark, _MANIFEST_SCHEMA)
        return self._manifest.read(_MANIFEST_SCHEMA)

    def _rows_of(self, entries: DataFrame) -> DataFrame:
        batches = [row.batch for row in entries.select("batch").distinct().collect()]
        if not batches:
            return empty_dataframe(self.spark, _ROW_SCHEMA)
        return self._read_rows(*batches).join(
            entries, [*EXPORT_KEY, "batch"], "left_semi"
        )

    def _lines_of(self, entries: DataFrame) -> DataFrame:
        return to_export_lines(
            self._rows_of(entries).join(entries.select(*EXPORT_KEY, "path"), EXPORT_KEY)
        )

    def _read_rows(self, *batches: str) -> DataFrame:
        folders = [f"{self._batches.root}/{batch}/rows" for batch in batches]
        return self.spark.read.schema(_ROW_SCHEMA).parquet(*folders)


def _build_export_names(runs: DataFrame, datasets: Sequence[Dataset]) -> DataFrame:
    """Return one row with the export name for each run and each dataset of its crawler."""
    dataset_names = [
        F.when(F.col("crawler") == dataset.crawler, dataset.name)
        for dataset in datasets
    ]
    return runs.withColumn(
        "dataset", F.explode(F.array_compact(F.array(*dataset_names)))
    ).select(*EXPORT_KEY, "site", "mode", "mark", export_name().alias("export_name"))


def _build_manifest_entries(
    exports: DataFrame, rows: DataFrame, batch: str
) -> DataFrame:
    counts = rows.groupBy(*EXPORT_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(has_text("content")).alias("with_content"),
    )
    is_written = F.col("records").isNotNull()
    outcome = (
        F.when(is_written, "written").when(is_valid(), "empty").otherwise("invalid")
    )
    entries = exports.join(counts, EXPORT_KEY, "left").select(
        *EXPORT_KEY,
        "site",
        outcome.alias("outcome"),
        F.when(is_written, F.col("export_name")).alias("export_name"),
        F.zeroifnull("records").alias("records"),
        F.zeroifnull("with_content").alias("with_content"),
        "mark",
        F.lit(batch).alias("batch"),
    )
    return entries.withColumn("path", export_path(*PARTITION_COLUMNS))
