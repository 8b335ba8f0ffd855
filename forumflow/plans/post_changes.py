"""Change data feed of the current posts table for downstream consumers that replicate it."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from forumflow.plans.post_table import PostTable
from forumflow.sources.capture import Capture
from forumflow.sources.storage import Table, new_shared_path
from forumflow.sources.tables import InputError

# Marker file prefix. The suffix is the last posts table version included in the delivery.
_UNTIL_MARKER = "_UNTIL_"


def deliver_post_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    consumer: str = "default",
    since: int | None = None,
) -> DataFrame:
    """Update the current posts table and deliver the inserted, updated and deleted posts.

    Each ``consumer`` gets one numbered folder per delivery, holding the net changes since its
    previous delivery, regardless of which jobs made them. Only sites rewritten in between are read.
    The first delivery starts from the table's initial version (the latest snapshots). Pass
    ``since`` to start from another version, or 0 to deliver the full table.

    The changes and the consumer's offset are published atomically, so an interrupted job never
    skips or duplicates a change. If the table version is unchanged, nothing is written and the
    result is empty.
    """
    if not re.fullmatch(r"[A-Za-z0-9][\w-]*", consumer):
        raise InputError(
            "A consumer's name must consist of letters, digits, '-' and '_'."
        )
    output_dir = output_dir or new_shared_path(spark, "delivery")
    if since and since not in PostTable(spark, output_dir).versions():
        raise InputError(f"The table of current posts has no version {since}.")

    post_table = PostTable.started(spark, data_dir, output_dir)
    capture = Capture.load(spark, data_dir)
    post_table.merge_runs(capture, capture.responses)
    versions = post_table.versions()

    delivery_table = Table.of_job(spark, output_dir, f"post_changes/{consumer}")
    last_delivered_version = int(delivery_table.marker_suffix(_UNTIL_MARKER) or 0)
    if since is None and last_delivered_version == versions[-1]:
        return delivery_table.read().limit(0)
    start_version = (last_delivered_version or versions[0]) if since is None else since
    changes = post_table.changes_between(start_version, versions[-1])
    with delivery_table.publish() as folder:
        changes.write.parquet(folder)
        delivery_table.mark(folder, f"{_UNTIL_MARKER}{versions[-1]}")
    return delivery_table.read(changes.schema)
