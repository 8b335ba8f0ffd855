"""Storage for intermediate results and published job outputs.

All access goes through Hadoop paths, so it works on any file system that Spark supports. Outputs
are never overwritten or deleted: each write creates a new version folder, which becomes current
once its marker file exists. An interrupted job therefore leaves the previous version current.
"""

from __future__ import annotations

import logging
import posixpath
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import quote
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumflow.session import STAGING_SETTINGS, using

log = logging.getLogger(__name__)

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_PATTERN = "v" + "[0-9]" * 8

# Parquet buffers whole pages and row groups, and checks their size only after 100 rows. It also
# holds each row group's min/max statistics in memory until the file is closed.
_LARGE_ROW_OPTIONS = {
    "parquet.block.row.count.limit": "1",
    "parquet.column.statistics.enabled": "false",
    "parquet.enable.dictionary": "false",
}

# Maps each DataFrame returned by ``stage`` to its staging folder.
_STAGED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process may leave it unset; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", context.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="forumflow-"))
    return context.getCheckpointDir()


def new_shared_path(spark: SparkSession, name: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_dir(spark)}/forumflow/{name}-{uuid.uuid4().hex}"


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, name: str
) -> str:
    """Return the named output's folder under ``output_dir``, or a new shared path if it is unset."""
    return f"{output_dir}/{name}" if output_dir else new_shared_path(spark, name)


def stage(rows: DataFrame, name: str, large_rows: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike with a cache, later steps
    read only the columns that they need, and Spark knows the actual size when it plans a join. The
    files are deleted by ``release`` or when the session ends. Set ``large_rows`` for megabyte-sized
    rows, so that tasks write and read them one at a time.
    """
    spark = rows.sparkSession
    folder = new_shared_path(spark, name)
    with using(spark, STAGING_SETTINGS):
        rows.write.options(**(_LARGE_ROW_OPTIONS if large_rows else {})).parquet(folder)
    file_system, path = _hadoop_path(spark, folder)
    file_system.deleteOnExit(path)
    staged = spark.read.schema(rows.schema).parquet(folder)
    _STAGED_FOLDERS[staged] = folder
    return staged


def release(*tables: DataFrame) -> None:
    """Delete the files of DataFrames returned by ``stage``. They must not be read afterwards."""
    for table in tables:
        file_system, path = _hadoop_path(table.sparkSession, _STAGED_FOLDERS.pop(table))
        file_system.cancelDeleteOnExit(path)
        file_system.delete(path, True)


def stage_with_metrics(
    rows: DataFrame, name: str, large_rows: bool = False, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Stage a DataFrame and compute named aggregate metrics in the same pass."""
    observation = Observation()
    observed = rows.observe(
        observation, *[value.alias(key) for key, value in metrics.items()]
    )
    return stage(observed, name, large_rows), observation.get


class VersionedFolder:
    """Numbered version folders under one root. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def current(self, marker: str = _PUBLISHED_MARKER) -> str | None:
        """Return the latest version folder with ``marker`` (by default, the latest published)."""
        markers = self._glob(f"{_VERSION_PATTERN}/{marker}")
        latest = max((path.getParent().getName() for path in markers), default=None)
        return f"{self.root}/{latest}" if latest else None

    def published(self) -> dict[int, str]:
        """Return all published folders, keyed by version number."""
        names = [
            path.getParent().getName()
            for path in self._glob(f"{_VERSION_PATTERN}/{_PUBLISHED_MARKER}")
        ]
        return {int(name[1:]): f"{self.root}/{name}" for name in names}

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version folder to write to, and publish it if the block succeeds."""
        versions = [
            int(folder.getName()[1:]) for folder in self._glob(_VERSION_PATTERN)
        ]
        folder = f"{self.root}/v{max(versions, default=0) + 1:08d}"
        yield folder
        self.mark(folder, _PUBLISHED_MARKER)
        log.info("published %s", folder)

    def mark(self, folder: str, marker: str) -> None:
        file_system, path = _hadoop_path(self.spark, f"{folder}/{marker}")
        file_system.createNewFile(path)

    def marker_suffix(self, prefix: str) -> str | None:
        """Return the suffix of the current version's marker that starts with ``prefix``, if any."""
        folder = self.current()
        markers = (
            self._glob(f"{posixpath.basename(folder)}/{prefix}*") if folder else []
        )
        return markers[0].getName().removeprefix(prefix) if markers else None

    def _glob(self, pattern: str) -> list:
        file_system, path = _hadoop_path(self.spark, f"{self.root}/{pattern}")
        return [status.getPath() for status in file_system.globStatus(path) or ()]


class Table(VersionedFolder):
    """A Parquet table whose contents can be replaced atomically."""

    @classmethod
    def of_job(cls, spark: SparkSession, output_dir: str | None, name: str) -> Table:
        return cls(spark, resolve_output_folder(spark, output_dir, name))

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        folder = self.current()
        if folder is None:
            raise FileNotFoundError(f"Nothing has been published in {self.root}.")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            folder
        )

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace the contents with ``rows``, which may derive from this table, and read them back."""
        with self.publish() as folder:
            rows.write.partitionBy(*partition_by).parquet(folder)
        return self.read(rows.schema).select(rows.columns)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Append rows and return the whole table."""
        folder = self.current()
        if folder is None:
            return self.replace(rows, partition_by)
        rows.write.mode("append").partitionBy(*partition_by).parquet(folder)
        return self.read(rows.schema).select(rows.columns)

    def unseen(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        if self.current() is None:
            return rows
        existing_keys = self.read(rows.select(*keys).schema).select(*keys)
        return rows.join(existing_keys, list(keys), "left_anti").select(rows.columns)

    def append_unseen(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Append only rows with new keys, so that reloading the same input is idempotent."""
        return self.append(self.unseen(rows, *keys))


def save(rows: DataFrame, output_dir: str | None, name: str) -> DataFrame:
    """Publish a job's result as a table and read it back."""
    return Table.of_job(rows.sparkSession, output_dir, name).replace(rows)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so it can prune joins and unions with it."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    nulls = [F.lit(None).cast(field.dataType).alias(field.name) for field in fields]
    return spark.range(1).select(nulls).limit(0)


@contextmanager
def scratch_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a hidden temporary folder under ``parent`` and delete it when the block exits."""
    folder = f"{parent}/_scratch_{uuid.uuid4().hex}"
    file_system, path = _hadoop_path(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def to_qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a fully qualified URI that resolves to the same location on every node."""
    file_system, path = _hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return f"{uri.getScheme()}://{uri.getRawAuthority() or ''}{quote(uri.getPath())}"


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _hadoop_path(spark, location)
    return file_system.isFile(path)


def _hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
