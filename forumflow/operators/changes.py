"""Change data capture: diff two snapshots of a keyed table and apply the changes to a replica."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumflow.functions.text import digest
from forumflow.operators.keyed import semi_join_keys, union_by_name
from forumflow.sources.storage import stage_with_metrics

INSERTED = "inserted"
UPDATED = "updated"
REMOVED = "removed"


def diff_rows(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    long_texts: Collection[str] = (),
) -> DataFrame:
    """Return the rows that differ between two tables with one schema and unique, non-null keys.

    The result has the keys, the ``change`` type, the ``changed_columns`` of updated rows, and the
    new values, which are null for removed rows. Comparisons are null-safe.

    The ``long_texts`` columns are compared by digest. Changed rows are then filtered at the scan,
    so the text of unchanged rows is not shuffled unless the number of changes is very large.
    """
    keys, value_cols = list(keys), [
        name for name in after_df.columns if name not in keys
    ]
    old = F.col("_old")
    new = F.col("_new")
    change = F.col("change")
    comparison_struct = F.struct(
        *[
            digest(name).alias(name) if name in long_texts else name
            for name in value_cols
        ]
    )
    column_diffs = [
        F.when(~old[name].eqNullSafe(new[name]), F.lit(name)) for name in value_cols
    ]
    changed_columns = F.when(
        change == UPDATED, F.array_compact(F.array(*column_diffs))
    ).otherwise(F.array())
    change_type = (
        F.when(old.isNull(), INSERTED).when(new.isNull(), REMOVED).otherwise(UPDATED)
    )
    changed_keys_df, metrics = stage_with_metrics(
        before_df.select(*keys, comparison_struct.alias("_old"))
        .join(after_df.select(*keys, comparison_struct.alias("_new")), keys, "full")
        .filter(~old.eqNullSafe(new))
        .withColumn("change", change_type)
        .select(*keys, "change", changed_columns.alias("changed_columns")),
        "changed_keys",
        count=F.count("*"),
    )
    upserts_df = semi_join_keys(
        after_df, changed_keys_df.select(keys), metrics["count"]
    )
    return changed_keys_df.join(upserts_df, keys, "left")


def apply_changes(
    df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the upserts and deletes from one ``diff_rows`` result to ``df``. This is idempotent."""
    unchanged_df = df.join(changes_df.select(*keys), list(keys), "left_anti")
    return union_by_name(
        [unchanged_df, changes_df.filter(F.col("change") != REMOVED)]
    ).select(df.columns)
