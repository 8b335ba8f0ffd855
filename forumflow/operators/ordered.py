"""Skew-resistant window operators for groups that are too large for a single task.

A window function sends a whole group to one task, and a single run, site or post may account for a
third of all rows. These operators split each group into blocks of consecutive rows, compute within
each block, and combine only a few rows per block to propagate results across block boundaries.
The results are identical to those of a plain window function.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumflow.sources.storage import stage

BLOCK_WIDTH = 1024


@dataclass(frozen=True)
class Ordering:
    """Partition columns (``keys``) and ascending sort columns (``by``), which must have no ties.

    ``block`` must be non-null and non-decreasing in that sort order.
    """

    keys: Sequence[str]
    by: Sequence[str]
    block: Column

    @property
    def inside_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, "_block").orderBy(*self.by)

    def with_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_block", self.block)


def number_block(number_col: str) -> Column:
    """Bucket an integer column, such as a page number, into blocks of consecutive values."""
    return F.floor(F.col(number_col) / BLOCK_WIDTH)


def order_by_number(keys: Sequence[str], number_col: str) -> Ordering:
    """Order by an integer column that is unique within each group."""
    return Ordering(keys, [number_col], number_block(number_col))


def order_by_time(
    keys: Sequence[str], timestamp_col: str, *tie_breakers: str
) -> Ordering:
    """Order by a timestamp column, with one block per group and hour."""
    return Ordering(
        keys,
        [timestamp_col, *tie_breakers],
        F.floor(F.unix_seconds(timestamp_col) / 3600),
    )


def order_by_global_sort(
    df: DataFrame, keys: Sequence[str], *sort_cols: Column | str
) -> tuple[DataFrame, Ordering]:
    """Order by arbitrary columns, using a distributed sort to assign increasing row ids.

    The result is staged because recomputing it could change the partitioning, and hence the ids.
    """
    sorted_df = df.orderBy(*keys, *sort_cols).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    return stage(sorted_df, "sorted"), order_by_number(keys, "_place")


def with_previous(df: DataFrame, order: Ordering, *columns: str) -> DataFrame:
    """Add a ``previous`` struct with columns of the group's preceding row; null on the first."""
    values = F.struct(*columns)
    lagged = order.with_blocks(df).withColumns(
        {
            "previous": F.lag(values).over(order.inside_block),
            "_ends_block": F.lead("_block").over(order.inside_block).isNull(),
        }
    )
    # The first and last rows of all blocks in a group share one window partition; interior rows
    # stay partitioned by block.
    is_interior = F.col("previous").isNotNull() & ~F.col("_ends_block")
    boundary_window = Window.partitionBy(
        *order.keys, F.when(is_interior, F.col("_block"))
    ).orderBy(*order.by)
    previous = F.coalesce("previous", F.lag(values).over(boundary_window))
    return lagged.withColumn("previous", previous).drop("_block", "_ends_block")


def with_running_sum(
    df: DataFrame, order: Ordering, name: str, value: Column
) -> DataFrame:
    """Add the running sum of a non-null value within each group, including the current row."""
    return _with_running_aggregate(
        df,
        order,
        name,
        value,
        F.sum,
        lambda block_sum, prior_sum: block_sum + F.zeroifnull(prior_sum),
    )


def with_running_max(
    df: DataFrame, order: Ordering, name: str, value: Column
) -> DataFrame:
    """Add the running maximum of a value within each group, including the current row."""
    return _with_running_aggregate(df, order, name, value, F.max, F.greatest)


def with_row_number(df: DataFrame, order: Ordering, name: str) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_running_sum(df, order, name, F.lit(1))


def _with_running_aggregate(
    df: DataFrame,
    order: Ordering,
    name: str,
    value: Column,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Combine a running aggregate within each block with the aggregate of all preceding blocks."""
    # A struct join key is never null, so null group keys match and Spark adds no null filter to one
    # side of the join. Such a filter would prevent it from computing ``df`` once for both sides.
    block_key = F.struct(
        F.struct(*order.keys).alias("group"), order.block.alias("number")
    )
    blocked_df = df.withColumn("_block", block_key)
    prior_blocks_window = _cumulative_window(
        Window.partitionBy("_block.group").orderBy("_block.number"), -1
    )
    prefix_aggregates = (
        blocked_df.groupBy("_block")
        .agg(aggregate(value).alias("_whole"))
        .select(
            "_block", aggregate("_whole").over(prior_blocks_window).alias("_carried")
        )
        .filter(F.col("_carried").isNotNull())
    )
    running_window = _cumulative_window(
        Window.partitionBy("_block").orderBy(*order.by), 0
    )
    return (
        blocked_df.withColumn(name, aggregate(value).over(running_window))
        .join(prefix_aggregates, "_block", "left")
        .withColumn(name, combine(F.col(name), F.col("_carried")))
        .select(*df.columns, name)
    )


@dataclass(frozen=True)
class Streak:
    """``length`` consecutive rows that meet ``condition``. ``length`` is constant per group."""

    condition: Column
    length: Column


def find_first_streak(
    df: DataFrame, order: Ordering, streaks: Mapping[str, Streak]
) -> DataFrame:
    """Find the first row that completes a streak in each group, omitting groups without one.

    Returns the keys, the sort columns and the ``streak`` name. If the row completes several
    streaks, the name that sorts first is used.
    """
    rules = [
        F.struct(
            F.lit(name).alias("streak"),
            streak.condition.alias("_met"),
            streak.length.alias("_length"),
        )
        for name, streak in streaks.items()
    ]
    evaluated = (
        order.with_blocks(df)
        .select(*order.keys, *order.by, "_block", F.inline(F.array(*rules)))
        .filter(F.col("_length").isNotNull())
    )
    group_window = Window.partitionBy(*order.keys, "streak").orderBy(*order.by)
    block_offset = F.sum(F.when(F.col("_ends_block"), F.col("_number"))).over(
        _cumulative_window(group_window, -1)
    )
    last_failure = F.max(F.col("_offset") + F.col("_failure")).over(
        _cumulative_window(group_window, 0)
    )
    streak_length = (
        F.col("_offset") + F.col("_number") - F.coalesce(last_failure, F.lit(0))
    )
    return (
        _select_streak_candidates(evaluated, order)
        .repartition(*order.keys)
        .withColumn("_offset", F.coalesce(block_offset, F.lit(0)))
        .withColumn("_reach", streak_length)
        .filter(F.col("_met") & (F.col("_reach") >= F.col("_length")))
        .groupBy(*order.keys)
        .agg(F.min(F.struct(*order.by, "streak")).alias("_row"))
        .select(*order.keys, "_row.*")
    )


def _select_streak_candidates(evaluated: DataFrame, order: Ordering) -> DataFrame:
    """Filter each block to the rows needed to locate its group's first completed streak.

    Keeps the leading rows, which may complete a streak from an earlier block, the first row that
    completes a streak within the block, and the last row. ``_number`` is the row number within the
    block, and ``_failure`` is the number of the latest row that did not meet the condition.
    """
    block_window = Window.partitionBy(*order.keys, "streak", "_block")
    ordered_window = block_window.orderBy(*order.by)
    sort_key = F.struct(*order.by)
    row_number = F.col("_number")
    length = F.col("_length")
    completes_streak = F.col("_met") & (row_number - F.zeroifnull("_failure") >= length)
    return (
        evaluated.withColumn("_number", F.row_number().over(ordered_window))
        .withColumn(
            "_failure",
            F.max(F.when(~F.col("_met"), row_number)).over(
                _cumulative_window(ordered_window, 0)
            ),
        )
        .withColumn("_ends_block", F.lead(row_number).over(ordered_window).isNull())
        .withColumn(
            "_first", F.min(F.when(completes_streak, sort_key)).over(block_window)
        )
        .filter(
            (row_number < length) | (sort_key == F.col("_first")) | F.col("_ends_block")
        )
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)
