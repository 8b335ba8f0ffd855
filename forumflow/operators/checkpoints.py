"""Validate the checkpoints of interrupted board runs and extract their saved records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.datasets import BOARD, RECORD_FIELDS, field_of
from forumflow.functions import variants as V
from forumflow.functions.dates import parse_iso_timestamp
from forumflow.operators.keyed import (
    semi_join_keys,
    make_id_filter,
    join_summary,
    union_by_name,
    top_per_key,
)
from forumflow.sources.storage import stage_with_metrics

LIST_STAGE = "list"
DETAIL_STAGE = "detail"
STAGES = (LIST_STAGE, DETAIL_STAGE)

# After this many consecutive corrupt checkpoints, each iteration doubles the search depth.
_SINGLE_STEPS = 4


def inspect(checkpoints: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Parse each payload into a ``usable`` flag, ``last_page`` and a ``records`` array.

    ``last_page`` and ``records`` are null for unusable checkpoints. Each record has the given
    columns as fields of type ``variants.STRING``.
    """
    record_schema = ", ".join(f"{column} {V.STRING}" for column in columns)
    state = V.parse_large_object(
        "payload", f"last_page {V.ANY}, records array<{V.ANY}>"
    )
    records = F.transform(
        "state.records", lambda value: V.as_struct(value, record_schema)
    )
    parsed = checkpoints.withColumn("state", state).withColumns(
        {
            "last_page": V.integer_text(F.col("state.last_page")).try_cast("bigint"),
            "records": F.array_compact(records),
        }
    )
    is_usable = F.coalesce(
        (F.col("last_page") >= 0) & F.col("records").isNotNull(), F.lit(False)
    )
    masked_columns = {
        name: F.when(is_usable, F.col(name)) for name in ("last_page", "records")
    }
    return parsed.withColumns({"usable": is_usable, **masked_columns}).drop(
        "payload", "state"
    )


def with_chosen_flag(parsed_checkpoints: DataFrame) -> DataFrame:
    """Add a ``chosen`` flag that marks the latest usable checkpoint of each run and stage."""
    latest = parsed_checkpoints.groupBy("run_id", "stage").agg(
        F.max(_sort_key_if_usable()).alias("latest")
    )
    is_chosen = F.col("checkpoint_id").eqNullSafe(F.col("latest.checkpoint_id"))
    return (
        join_summary(parsed_checkpoints, latest, ["run_id", "stage"])
        .withColumn("chosen", is_chosen)
        .drop("latest")
    )


@dataclass(frozen=True)
class RestartSearchResult:
    """The checkpoints parsed during a restart search, and the number that were ``usable``.

    ``opened`` has one row per saved record, plus one row for each checkpoint without records.
    """

    opened: DataFrame
    usable: int

    def with_points(self, runs: DataFrame) -> DataFrame:
        """Add each run's restart ``stage``, ``checkpoint_id`` and ``last_page``; null if none."""
        restart_point = F.struct("stage", "checkpoint_id", "last_page")
        best_point = F.max_by(
            restart_point, _sort_key_if_usable(F.col("stage") == DETAIL_STAGE)
        ).alias("point")
        restart_points = (
            self.opened.filter(_is_first_row()).groupBy("run_id").agg(best_point)
        )
        return runs.join(restart_points.select("run_id", "point.*"), "run_id", "left")

    def records(self) -> DataFrame:
        """Return the saved records with ``checkpoint_id``, index ``pos``, fields and crawl time."""
        saved_records = self.opened.filter(F.col("pos").isNotNull())
        return saved_records.select(
            "checkpoint_id", "pos", *RECORD_FIELDS, "crawled_at"
        )


def find_restarts(
    checkpoints: DataFrame, runs: DataFrame, run_count: int
) -> RestartSearchResult:
    """Find the latest usable checkpoint of each run's most advanced stage.

    ``run_count`` is an upper bound on the number of runs.

    Checkpoints are cumulative, so a run's full history is far larger than its latest checkpoint.
    Only the latest is parsed, and only once. Older checkpoints are scanned only for the runs whose
    latest checkpoint is corrupt.
    """
    sort_order = [
        *map(F.desc, (F.col("stage") == DETAIL_STAGE, "saved_at", "checkpoint_id"))
    ]
    checkpoints = checkpoints.filter(F.col("stage").isin(*STAGES))
    pending_runs = runs.select("run_id")
    parsed_batches = []
    usable_count = 0
    depth = 0
    while True:
        batch_size = 1 if depth < _SINGLE_STEPS else depth
        candidates = semi_join_keys(
            checkpoints.drop("payload"), pending_runs, run_count
        )
        batch = top_per_key(
            candidates, ["run_id"], sort_order, depth + batch_size
        ).filter(f"place > {depth}")
        parsed, metrics = stage_with_metrics(
            _parse_checkpoints(
                semi_join_keys(
                    checkpoints, batch.select("checkpoint_id"), run_count * batch_size
                )
            ),
            "states",
            usable=F.count_if(F.col("usable") & _is_first_row()),
            damaged=F.count_if(~F.col("usable")),
        )
        parsed_batches.append(parsed)
        usable_count += metrics["usable"]
        outcomes = (
            parsed.filter(_is_first_row())
            .groupBy("run_id")
            .agg(F.bool_or("usable").alias("done"))
        )
        pending_runs = outcomes.filter("NOT done").select("run_id")
        run_count = metrics["damaged"] if batch_size == 1 else pending_runs.count()
        if not run_count:
            return RestartSearchResult(union_by_name(parsed_batches), usable_count)
        checkpoints = make_id_filter(pending_runs, run_count)(checkpoints)
        depth = depth + batch_size


def _parse_checkpoints(checkpoints: DataFrame) -> DataFrame:
    columns = ["document_srl", *BOARD.csv_columns]
    metadata_columns = [
        "run_id",
        "stage",
        "saved_at",
        "checkpoint_id",
        "usable",
        "last_page",
    ]
    exploded = inspect(checkpoints, columns).select(
        *metadata_columns, F.posexplode_outer("records").alias("pos", "record")
    )
    raw_values = {
        field_of(column): V.raw_string(F.col("record")[column]) for column in columns
    }
    fields = [raw_values.get(field, F.lit("")).alias(field) for field in RECORD_FIELDS]
    crawled_at = parse_iso_timestamp(raw_values["crawled_at"]).alias("crawled_at")
    return exploded.select(*metadata_columns, "pos", *fields, crawled_at)


def _is_first_row() -> Column:
    """True for exactly one row of each parsed checkpoint."""
    return F.zeroifnull("pos") == 0


def _sort_key_if_usable(*leading_keys: Column) -> Column:
    return F.when(F.col("usable"), F.struct(*leading_keys, "saved_at", "checkpoint_id"))
