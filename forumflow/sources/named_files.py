"""Write plain text files with caller-specified names from the executors.

Spark's built-in writers produce folders of part files. Here tasks also write parts of bounded
length, but then concatenate each file's parts and move the result into place. A file at its final
path is therefore always complete, and the only single-task work for a very large file is a byte copy.

Nothing is deleted or overwritten. Replaced and withdrawn files are archived under ``retired``, and
files with unchanged content are left untouched, so task retries and job reruns are idempotent.
"""

from __future__ import annotations

import logging
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from itertools import groupby, pairwise, zip_longest

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.operators.keyed import union_by_name
from forumflow.session import (
    TEXT_BATCH_SETTINGS,
    get_shuffle_partitions,
    get_unset_defaults,
    using,
)
from forumflow.sources.storage import to_qualified_uri, scratch_folder

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

LINES_PER_PART = 100_000
RETIRED_FOLDER = "retired"

_COPY_BUFFER_BYTES = 2**22


def publish_files(
    root: str, lines: DataFrame, withdrawn: DataFrame | None = None
) -> None:
    """Write the ``line`` values of each ``path`` to that file under ``root``, ordered by ``line_no``.

    Each ``path`` in ``withdrawn`` that has no lines is archived. ``root`` can be on any file system
    that both Spark and pyarrow can access: a shared disk, HDFS, S3, GCS or Azure.
    """
    spark = lines.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    batch_settings = get_unset_defaults(spark, TEXT_BATCH_SETTINGS)
    with using(spark, batch_settings), scratch_folder(spark, root) as scratch:
        job_id = f"{datetime.now(UTC):%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        folder = _OutputFolder(
            to_qualified_uri(spark, root),
            posixpath.basename(scratch),
            f"{RETIRED_FOLDER}/{job_id}",
        )
        part = F.floor((F.col("line_no") - 1) / LINES_PER_PART)
        parts = (
            lines.select("path", part.alias("part"), "line_no", "line")
            .repartition(num_partitions, "path", "part")
            .sortWithinPartitions("path", "line_no")
            .mapInArrow(folder.write_parts, "path string, part bigint, draft string")
        )
        sorted_parts = F.sort_array(F.collect_list(F.struct("part", "draft")))
        changes = (
            union_by_name(
                [parts]
                if withdrawn is None
                else [parts, withdrawn.select("path").dropna()]
            )
            .repartition(num_partitions, "path")
            .groupBy("path")
            .agg(F.array_compact(sorted_parts["draft"]).alias("drafts"))
            .mapInArrow(folder.settle_files, "change string")
        )
        log.info(
            "files in %s: %s", root, dict(changes.groupBy("change").count().collect())
        )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI from ``to_qualified_uri`` to a pyarrow file system and path for use in a task."""
    scheme, rest = uri.split(":", 1)
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


@dataclass(frozen=True)
class _OutputFolder:
    """Executor-side view of an output folder, with one job's temporary and archive subfolders."""

    address: str
    drafts: str
    retired: str

    def write_parts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (path, part), slices in groupby(
            _iter_file_parts(batches), key=lambda item: item[:2]
        ):
            temp_path = self._draft(_joined(lines) for *_, lines in slices)
            yield pa.record_batch(
                {"path": [path], "part": [part], "draft": [temp_path]}
            )

    def settle_files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            changes = [self._settle(**file) for file in batch.to_pylist()]
            yield pa.record_batch({"change": pa.array(changes, pa.string())})

    def _settle(self, path: str, drafts: list[str]) -> str:
        target_exists = self._exists(path)
        if not drafts:
            return self._retire(path, "withdrawn") if target_exists else "absent"
        temp_path = drafts[0] if len(drafts) == 1 else self._draft(self._read(*drafts))
        # An earlier attempt of this task may already have moved the temporary file.
        if target_exists and (
            not self._exists(temp_path) or self._are_equal(temp_path, path)
        ):
            return "unchanged"
        change = self._retire(path, "replaced") if target_exists else "added"
        self._move(temp_path, path)
        return change

    def _retire(self, path: str, change: str) -> str:
        self._move(path, f"{self.retired}/{path}.{uuid.uuid4().hex[:8]}.{change}")
        return change

    def _draft(self, chunks: Iterable[bytes | pa.Buffer]) -> str:
        temp_path = f"{self.drafts}/{uuid.uuid4().hex}"
        with self._system.open_output_stream(
            self._full(temp_path), compression=None
        ) as file:
            for chunk in chunks:
                file.write(chunk)
        return temp_path

    def _read(self, *paths: str) -> Iterator[bytes]:
        for path in paths:
            with self._system.open_input_stream(
                self._full(path), compression=None
            ) as file:
                while chunk := file.read(_COPY_BUFFER_BYTES):
                    yield chunk

    def _are_equal(self, left_path: str, right_path: str) -> bool:
        return all(
            a == b
            for a, b in zip_longest(self._read(left_path), self._read(right_path))
        )

    def _move(self, source: str, target: str) -> None:
        self._system.create_dir(posixpath.dirname(self._full(target)))
        self._system.move(self._full(source), self._full(target))

    def _exists(self, path: str) -> bool:
        return self._system.get_file_info(self._full(path)).is_file

    def _full(self, path: str) -> str:
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} names no file inside {self.address}.")
        return f"{self._opened[1]}/{path}"

    @property
    def _system(self) -> fs.FileSystem:
        return self._opened[0]

    @cached_property
    def _opened(self) -> tuple[fs.FileSystem, str]:
        return resolve_filesystem(self.address)


def _iter_file_parts(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, pa.Array]]:
    """Yield ``(path, part, lines)`` for each slice of a sorted batch with the same path and part."""
    for batch in batches:
        paths, parts = batch["path"], batch["part"]
        key_changed = pc.or_(
            pc.not_equal(paths[1:], paths[:-1]), pc.not_equal(parts[1:], parts[:-1])
        )
        boundaries = [
            index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()
        ]
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield paths[start].as_py(), parts[start].as_py(), batch["line"][start:end]


def _joined(lines: pa.Array) -> pa.Buffer:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")[
        0
    ].as_buffer()
