"""List and read large numbers of CSV files on the executors.

Spark's built-in reader first collects the name, size and blocks of every file on the driver, with
one task per folder, and does not expose a row's record number within its file. Here the listing
stays in a DataFrame. Tasks only split the bytes into records; parsing is left to Spark expressions.
"""

from __future__ import annotations

import codecs
import io
import posixpath
import re
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.session import get_shuffle_partitions
from forumflow.sources.named_files import resolve_filesystem
from forumflow.sources.storage import to_qualified_uri

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A task emits a batch once its records reach this size, even in the middle of a file.
BATCH_BYTES = 2**22

# ``file_bytes`` is null for a folder.
_FILE_SCHEMA = "path string, file_bytes bigint"
_RECORD_SCHEMA = f"{_FILE_SCHEMA}, record_no bigint, record binary"

# Paths that Spark and Hadoop treat as hidden.
_HIDDEN_PATH_PATTERN = r"(\A|/)(\.|_[^/=]*(/|\z))"

_COMPLETE_FIELD_PATTERN = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_LINE = re.compile(
    rb"%s(?:,%s)*+" % (_COMPLETE_FIELD_PATTERN, _COMPLETE_FIELD_PATTERN)
)


def list_files(spark: SparkSession, root: str, folder: str, levels: int) -> DataFrame:
    """List non-hidden files under ``folder`` as ``path`` (relative to ``root``) and ``file_bytes``.

    The listing is repartitioned after each of the first ``levels`` directory levels, so a skewed
    subtree is also spread across tasks. ``root`` can be on any file system ``publish_files`` supports.
    """
    root_uri = to_qualified_uri(spark, root)

    def expand_entries(entries: DataFrame, recursive: bool) -> DataFrame:
        expanded = entries.mapInArrow(
            lambda batches: _expand_folders(root_uri, batches, recursive), _FILE_SCHEMA
        )
        return expanded.filter(~F.col("path").rlike(_HIDDEN_PATH_PATTERN))

    seed_cols = [
        F.lit(folder).alias("path"),
        F.lit(None).cast("bigint").alias("file_bytes"),
    ]
    entries = spark.range(1, numPartitions=1).select(seed_cols)
    for _ in range(levels):
        entries = expand_entries(entries, recursive=False).repartition(
            get_shuffle_partitions(spark), "path"
        )
    return expand_entries(entries, recursive=True).filter(
        F.col("file_bytes").isNotNull()
    )


def read_records(root: str, files: DataFrame) -> DataFrame:
    """Read the files from ``list_files`` as raw ``record`` bytes, including line terminators.

    ``record_no`` starts at 0 in each file. The byte order mark and empty lines are skipped, and an
    unterminated quote consumes the rest of the file.
    """
    root_uri = to_qualified_uri(files.sparkSession, root)
    return files.mapInArrow(
        lambda batches: _batch_records(_iter_records(root_uri, batches)), _RECORD_SCHEMA
    )


def _entries(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, int | None]]:
    for batch in batches:
        yield from zip(batch["path"].to_pylist(), batch["file_bytes"].to_pylist())


def _expand_folders(
    root_uri: str, batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, passing file entries through."""
    file_system, root = resolve_filesystem(root_uri)

    def list_folder(folder: str) -> Iterator[tuple[str, int | None]]:
        selector = fs.FileSelector(
            f"{root}/{folder}", allow_not_found=True, recursive=recursive
        )
        for info in file_system.get_file_info(selector):
            yield posixpath.relpath(info.path, root), (
                info.size if info.is_file else None
            )

    for batch in batches:
        expanded = []
        for path, size in _entries([batch]):
            expanded += list_folder(path) if size is None else [(path, size)]
        if expanded:
            yield pa.record_batch(list(zip(*expanded)), schema=batch.schema)


def _iter_records(root_uri: str, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    file_system, root = resolve_filesystem(root_uri)
    for path, size in _entries(batches):
        stream = file_system.open_input_stream(f"{root}/{path}", compression=None)
        with io.BufferedReader(stream) as lines:
            for record_no, record in enumerate(_join_multiline_records(lines)):
                yield path, size, record_no, record


def _join_multiline_records(lines: Iterable[bytes]) -> Iterator[bytes]:
    """Yield CSV records, joining any line that ends inside a quoted field to the next."""
    pending = []
    for line_no, line in enumerate(lines):
        line = line if line_no else line.removeprefix(codecs.BOM_UTF8)
        # Only a quote can open or close a field, and most lines of a long text have none.
        in_quotes = bool(pending)
        if b'"' in line:
            in_quotes = not _CLOSED_LINE.fullmatch(b'"' + line if pending else line)
        if in_quotes:
            pending.append(line)
        elif pending or line.strip(b"\n"):
            yield b"".join([*pending, line])
            pending = []
    if pending:
        yield b"".join(pending)


def _batch_records(records: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    names = [column.split()[0] for column in _RECORD_SCHEMA.split(",")]
    for first in records:
        rows, remaining_bytes = [first], BATCH_BYTES - len(first[-1])
        while remaining_bytes > 0 and (row := next(records, None)):
            rows.append(row)
            # A fixed per-row overhead also bounds the row count when records are short.
            remaining_bytes -= len(row[-1]) + 256
        yield pa.record_batch([pa.array(column) for column in zip(*rows)], names=names)
