"""Captures: the responses from a set of crawl runs, plus the tables that describe those runs.

Responses can be bucketed by request key. A job can then look up the details of any number of posts
with an equi-join that shuffles only the post keys, never the response bodies. The bucket key is
finer-grained than the run id, so buckets stay balanced even if one run has most of the responses.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.operators.keyed import make_id_filter
from forumflow.session import configure_for_pages
from forumflow.sources.storage import Table, stage_with_metrics
from forumflow.sources.tables import SCHEMAS, read_table

BUCKET_KEY = "request_key"

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000

# Sort order within bucket files, which enables Parquet data skipping on kind and run.
_SORT_COLUMNS = "kind, run_id"
_BUCKETS_MARKER = "_BUCKETS_"


@dataclass(frozen=True)
class Capture:
    """Input tables for an export. ``responses`` has a ``BUCKET_KEY`` column only if bucketed."""

    responses: DataFrame
    runs: DataFrame
    feeds: DataFrame
    checkpoints: DataFrame | None = None

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, with_checkpoints: bool = False
    ) -> Capture:
        table = ResponseTable(spark, f"{data_dir}/responses")
        return cls(
            (
                table.read_buckets()
                if table.buckets()
                else read_table(spark, data_dir, "responses")
            ),
            read_table(spark, data_dir, "crawl_runs"),
            read_table(spark, data_dir, "feeds"),
            (
                read_table(spark, data_dir, "crawl_checkpoints")
                if with_checkpoints
                else None
            ),
        )

    def of_runs(self, runs: DataFrame, max_runs: int | None = None) -> Capture:
        """Filter the capture to the given runs, pushing their ids down to the scans.

        ``max_runs`` is an upper bound on the run count. If omitted, ``runs`` is staged and counted.
        """
        if max_runs is None:
            runs, metrics = stage_with_metrics(runs, "runs", count=F.count("*"))
            max_runs = metrics["count"]
        filter_by_run = make_id_filter(runs.select("run_id"), max_runs)
        checkpoints = (
            None if self.checkpoints is None else filter_by_run(self.checkpoints)
        )
        return Capture(filter_by_run(self.responses), runs, self.feeds, checkpoints)


def detail_key() -> Column:
    """Build the ``BUCKET_KEY`` of a detail response from ``run_id`` and ``item_id``."""
    return F.concat("run_id", F.lit(":"), "item_id")


class ResponseTable(Table):
    """Responses table that, once bucketed, preserves its bucketing on append."""

    def buckets(self) -> int:
        """Return the number of buckets, or 0 if the table is missing or not bucketed."""
        return int(self.marker_suffix(_BUCKETS_MARKER) or 0)

    def read_buckets(self) -> DataFrame:
        with self._declared(self.current(), self.buckets()) as table_name:
            return configure_for_pages(self.spark).table(table_name)

    def lay_out(self, responses: DataFrame, num_buckets: int) -> None:
        """Overwrite the table with the deduplicated responses in ``num_buckets`` buckets."""
        with self.publish() as folder:
            self._insert(responses, folder, num_buckets)
            self.mark(folder, f"{_BUCKETS_MARKER}{num_buckets}")

    def append(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        if not self.buckets():
            return super().append(df, partition_by)
        self._insert(df, self.current(), self.buckets())
        return self.read(df.schema)

    def _insert(self, responses: DataFrame, folder: str, num_buckets: int) -> None:
        """Deduplicate the responses and write one file per bucket, using a single shuffle."""
        bucket_key = F.coalesce(detail_key(), F.col("response_id").cast("string"))
        repartitioned = responses.withColumn(BUCKET_KEY, bucket_key).repartition(
            num_buckets, BUCKET_KEY
        )
        deduplicated = repartitioned.dropDuplicates([BUCKET_KEY, "response_id"])
        with self._declared(folder, num_buckets) as table_name:
            deduplicated.select(self.spark.table(table_name).columns).write.insertInto(
                table_name
            )

    @contextmanager
    def _declared(self, folder: str, num_buckets: int) -> Iterator[str]:
        """Temporarily register a folder as an external table, as bucketing needs the catalog."""
        table_name = f"forumflow_responses_{uuid.uuid4().hex}"
        location = folder.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE EXTERNAL TABLE {table_name} ({SCHEMAS["responses"]}, {BUCKET_KEY} string)
            USING parquet CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({_SORT_COLUMNS}) INTO {num_buckets} BUCKETS
            LOCATION '{location}'"""
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
