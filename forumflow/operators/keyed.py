"""Per-key aggregations and joins that tolerate data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maximum row count for broadcasting a narrow table, which amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of ids to inline as literals in a query plan.
MAX_LISTED_IDS = 10_000

# Number of salt buckets per key, for cases where Spark cannot handle skew automatically.
SALT_BUCKETS = 32


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key, plus any named aggregates.

    Uses an aggregation rather than a window, so each task shuffles at most one row per key.
    """
    return _select_one_per_key(rows, keys, F.min_by, order, extra_aggs)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Column, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the largest ``order`` for each key; see ``first_per_key``."""
    return _select_one_per_key(rows, keys, F.max_by, order, extra_aggs)


def _select_one_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    choose: Callable[[Column, Column], Column],
    order: Column,
    extra_aggs: dict[str, Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in rows.columns if name not in keys])
    aggregated = rows.groupBy(*keys).agg(
        choose(non_key_struct, order).alias("_row"), *alias_columns(extra_aggs)
    )
    return aggregated.select(*keys, "_row.*", *extra_aggs)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows for each key, with their 1-based rank in ``place``.

    Spark also applies limits of up to 1,000 before the shuffle, so each task emits only its own
    top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= places)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null."""
    return F.coalesce(F.sum(values), F.lit(0))


def with_rollup_levels(rows: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Repeat each row for every ``depth`` of a rollup, with '*' in the levels below that depth."""
    depth = F.col("depth")
    exploded = rows.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.lit(len(levels))))
    )
    return exploded.withColumns(
        {
            level: F.when(depth > index, F.col(level)).otherwise("*")
            for index, level in enumerate(levels)
        }
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to a summary grouped by the same, possibly skewed, keys.

    Spark broadcasts the summary if its runtime size is small enough. Otherwise it splits skewed
    partitions across tasks, but only if both sides of the join come directly from a shuffle. The
    rebalance hint keeps the summary from being joined in the stage that aggregates it.
    """
    return rows.join(summary.hint("rebalance"), list(keys), how)


def semi_join_keys(rows: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Semi join rows to a narrow table of keys, which is broadcast if ``key_count`` is small."""
    right_df = F.broadcast(keys) if key_count <= MAX_BROADCAST_ROWS else keys
    return rows.join(right_df, keys.columns, "left_semi").select(rows.columns)


def make_id_filter(
    ids: DataFrame, max_id_count: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a filter on the given integer ids that supports Parquet predicate pushdown.

    ``max_id_count`` is an upper bound on the number of ids. Small sets are pushed down as an IN
    list, and larger ones as a min/max range followed by a semi join.
    """
    (id_column,) = ids.columns
    if max_id_count <= MAX_LISTED_IDS:
        id_literals = ", ".join(f"{id_value}L" for (id_value,) in ids.collect())
        return lambda rows: rows.filter(f"{id_column} IN ({id_literals or 'NULL'})")
    min_id, max_id = ids.agg(F.min(id_column), F.max(id_column)).first()
    return lambda rows: semi_join_keys(
        rows.filter(F.col(id_column).between(min_id, max_id)), ids, max_id_count
    )


def join_static(
    rows: DataFrame, static_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join batch or streaming rows to a narrow static table on a possibly skewed key.

    Adaptive query execution handles batch joins, but not streaming ones. For a stream, the table is
    broadcast if it is small enough, and otherwise replicated per salt bucket so that each key's
    rows can be spread across tasks.
    """
    if not rows.isStreaming:
        return rows.join(static_df, key, how)
    if static_df.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(static_df), key, how)
    salted_df = static_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1)))
    )
    return (
        rows.withColumn("_salt", salt())
        .join(salted_df, [key, "_salt"], how)
        .drop("_salt")
    )


def salt() -> Column:
    """Return a salt below ``SALT_BUCKETS`` that spreads even exact duplicates by partition id."""
    return F.spark_partition_id() % SALT_BUCKETS


def union_by_name(parts: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), parts)
