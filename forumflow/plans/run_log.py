"""Track the state of processed runs so that reruns handle only new or changed runs."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumflow.operators.runs import join_run_feeds
from forumflow.sources.capture import Capture
from forumflow.sources.storage import Table, stage_with_metrics

log = logging.getLogger(__name__)


class RunLog:
    """Log of processed runs for idempotent operations, such as merging into the posts table."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = Table(spark, root)

    @contextmanager
    def changes(self, capture: Capture) -> Iterator[Capture | None]:
        """Yield the capture filtered to new or changed runs, or None if there are none.

        The runs are logged only if the block succeeds, so the next job retries after a failure.
        """
        states = get_run_states(capture)
        pending_states, metrics = stage_with_metrics(
            self._table.unseen(states, *states.columns), "run_states", runs=F.count("*")
        )
        log.info("%d runs are new or have changed", metrics["runs"])
        if not metrics["runs"]:
            yield None
            return
        yield capture.of_runs(
            capture.runs.join(pending_states, "run_id", "left_semi"), metrics["runs"]
        )
        self._table.append(pending_states)


def get_run_states(capture: Capture) -> DataFrame:
    """Fingerprint the inputs of each run that has feeds and responses, without reading bodies.

    ``mark`` is the high-water mark of ``response_id``, ``responses`` is the response count (which
    also detects out-of-order arrivals), and ``settings`` is a hash of the run and feed settings.
    """
    response_stats = capture.responses.groupBy("run_id").agg(
        F.max("response_id").alias("mark"), F.count("*").alias("responses")
    )
    settings_hash = F.bit_xor(F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})))
    run_feeds = join_run_feeds(capture.runs, capture.feeds)
    return (
        run_feeds.groupBy("run_id")
        .agg(settings_hash.alias("settings"))
        .join(response_stats, "run_id")
    )
