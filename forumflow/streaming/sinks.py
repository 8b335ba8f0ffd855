"""Idempotent streaming sinks that tolerate restarts and replayed batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from forumflow.operators.keyed import semi_join_keys, last_per_key
from forumflow.session import STATE_SETTINGS, get_unset_defaults, using
from forumflow.sources.storage import (
    Table,
    empty_dataframe,
    release,
    stage_with_metrics,
)

BATCHES_PER_COMPACTION = 50
NUM_BUCKETS = 1024


class MergeOnReadTable:
    """A table with one row per key that is updated without a full rewrite for every batch.

    Each batch appends its changes, and reads merge the rows by key. ``merge`` must return the same
    result however its input is split or duplicated, which makes batch replays idempotent. Periodic
    compaction publishes the merged rows as a new version to keep reads cheap. Filtering on keys
    in ``partition_by`` enables partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        self._table = Table(spark, root)
        self._schema = schema
        self._merge = merge
        self._partition_by = partition_by

    def add(self, changes: DataFrame, batch_id: int) -> None:
        self._table.append(changes, self._partition_by)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            self._table.replace(self._merged(), self._partition_by)

    def read(self) -> DataFrame:
        return self._merged()

    def _merged(self) -> DataFrame:
        if self._table.current() is None:
            return self._table.spark.createDataFrame([], self._schema)
        return self._merge(self._table.read(self._schema))


class UpsertTable(MergeOnReadTable):
    """A merge-on-read table that keeps the row from the latest batch for each key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ):
        versioned_schema = StructType(list(schema)).add("batch_id", "long")
        super().__init__(
            spark,
            root,
            versioned_schema,
            lambda rows: last_per_key(rows, keys, F.col("batch_id")),
        )
        self._columns = schema.names

    def add(self, changes: DataFrame, batch_id: int) -> None:
        super().add(
            changes.withColumn("batch_id", F.lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return super().read().select(self._columns)


class DeduplicatedTable:
    """An append-only table that deduplicates incoming rows against its stored keys.

    Streams writing to it need no state store, and duplicates are detected however late they arrive.
    A replayed batch adds only the missing rows, even after a partial write. Rows are partitioned
    into a bounded number of buckets (``shelf``), and a batch reads keys only from its own buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        shelf: Column,
    ):
        self._table = Table(spark, root)
        self._schema = f"{schema}, shelf bigint"
        self._keys = list(keys)
        self._shelf = F.pmod(shelf, F.lit(NUM_BUCKETS))

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows whose keys are not yet stored. Keys must be unique within ``rows``."""
        rows = rows.withColumn("shelf", self._shelf)
        if self._table.current() is None:
            self._table.replace(rows, ["shelf"])
            return
        staged, metrics = stage_with_metrics(
            rows, "arrivals", count=F.count("*"), shelves=F.collect_set("shelf")
        )
        candidates = self._stored().filter(
            F.col("shelf").isin(list(metrics["shelves"]))
        )
        existing_keys = semi_join_keys(
            candidates.select(self._keys), staged.select(self._keys), metrics["count"]
        )
        self._table.append(
            staged.join(existing_keys, self._keys, "left_anti"), ["shelf"]
        )
        release(staged)
        # Compact small files at doubling batch intervals to amortize the cost.
        if batch_id >= BATCHES_PER_COMPACTION and batch_id.bit_count() == 1:
            self._table.replace(self._stored().hint("rebalance", "shelf"), ["shelf"])

    def read(self) -> DataFrame:
        return self._stored().drop("shelf")

    def _stored(self) -> DataFrame:
        if self._table.current() is None:
            return empty_dataframe(self._table.spark, self._schema)
        return self._table.read(self._schema)


def append_stream(rows: DataFrame, folder: str, every_seconds: int = 0) -> DataFrame:
    """Append a stream's rows to a table exactly once, and return the table."""
    writer = rows.writeStream.format("parquet").option("path", f"{folder}/table")
    _run_stream(rows.sparkSession, writer, folder, every_seconds)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/table")


def upsert_stream(
    aggregates: DataFrame, folder: str, keys: Sequence[str], every_seconds: int = 0
) -> DataFrame:
    """Upsert each batch of a streaming aggregation into a table, and return the table."""
    table = UpsertTable(
        aggregates.sparkSession, f"{folder}/table", aggregates.schema, keys
    )
    for_each_batch(aggregates, folder, table.add, every_seconds)
    return table.read()


def for_each_batch(
    rows: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    every_seconds: int = 0,
) -> None:
    """Call ``process_batch`` on each batch's new or updated rows, with at-least-once semantics."""
    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    _run_stream(rows.sparkSession, writer, folder, every_seconds)


def _run_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, every_seconds: int
) -> None:
    """Run a streaming query over the available data or, with ``every_seconds``, until stopped.

    Both triggers share a checkpoint, so a stream can switch between catch-up and live processing.
    """
    writer = writer.queryName(folder).option("checkpointLocation", f"{folder}/progress")
    if every_seconds:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    # A streaming query retains the session config it was started with.
    with using(spark, get_unset_defaults(spark, STATE_SETTINGS)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
