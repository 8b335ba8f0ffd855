"""Bitmap semi-join for wide rows and very large key sets that avoids shuffling the wide rows.

The keys are first joined to a narrow projection to find the ids of the matching rows. Row ids in a
log are dense, so a bitmap is their most compact representation. The bitmap is then broadcast to a
second scan, split over as many passes as the broadcast limit requires.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.operators.bloom import bit_mask
from forumflow.operators.keyed import MAX_BROADCAST_ROWS
from forumflow.sources.storage import release, stage_with_metrics

# Each bitmap row is a block of eight 64-bit words, covering 512 consecutive ids.
_WORD_BITS, _BLOCK_BITS = 6, 9
_WORDS_PER_BLOCK = 2 ** (_BLOCK_BITS - _WORD_BITS)

# A pass covers at least 460 million ids. The margin allows for approximate quantile error.
BLOCKS_PER_PASS = MAX_BROADCAST_ROWS * 9 // 10

# Limit the number of passes because each one opens every file, even those it then skips.
MAX_PASSES = 64

# Reading a row this many times costs about as much as shuffling it.
MAX_MEAN_READS = 3


def semi_join_in_passes(
    rows: DataFrame, keys_df: DataFrame, id_col: str
) -> list[DataFrame]:
    """Return exactly the rows matching ``keys_df``, as disjoint parts to compute sequentially.

    ``id_col`` must be non-null and unique except among duplicate rows. Each part is an id range
    that is pushed down to the scan, so a log sorted by id is read about once in total. If the ids
    are too sparse or too poorly clustered, the result is empty and the caller should fall back to a
    shuffle join. Otherwise there is at least one part, even if no rows match.
    """
    matched_df = rows.select(id_col, *keys_df.columns).join(
        keys_df, keys_df.columns, "left_semi"
    )
    bitmap_df, metrics = stage_with_metrics(
        _build_bitmap(matched_df, id_col), "bitmap", blocks=F.count("*")
    )
    num_passes = math.ceil(metrics["blocks"] / BLOCKS_PER_PASS)
    if num_passes <= 1:
        return [_filter_by_bitmap(rows, id_col, bitmap_df)]
    if num_passes <= MAX_PASSES:
        quantiles = [index / num_passes for index in range(1, num_passes)]
        last_blocks = bitmap_df.agg(F.percentile_approx("_block", quantiles)).first()[0]
        boundaries = sorted({(block + 1) << _BLOCK_BITS for block in last_blocks})
        if _estimate_mean_reads(rows, id_col, boundaries) <= MAX_MEAN_READS:
            return [
                _filter_by_bitmap(
                    rows.filter(F.col(id_col).between(start, end - 1)),
                    id_col,
                    bitmap_df.filter(
                        F.shiftleft("_block", _BLOCK_BITS).between(start, end - 1)
                    ),
                )
                for start, end in pairwise([-(2**63), *boundaries, 2**63])
            ]
    release(bitmap_df)
    return []


def _place(id_col: str) -> tuple[Column, Column, Column]:
    """Return an id's block index, its word index within the block and its bit mask."""
    row_id = F.col(id_col).cast("bigint")
    return (
        F.shiftright(row_id, _BLOCK_BITS),
        F.shiftright(row_id, _WORD_BITS).bitwiseAND(_WORDS_PER_BLOCK - 1).cast("int"),
        bit_mask(row_id.bitwiseAND(2**_WORD_BITS - 1)),
    )


def _build_bitmap(rows: DataFrame, id_col: str) -> DataFrame:
    block, word, mask = _place(id_col)
    words = [
        F.bit_or(F.when(word == index, mask).otherwise(0))
        for index in range(_WORDS_PER_BLOCK)
    ]
    return rows.groupBy(block.alias("_block")).agg(F.array(*words).alias("_words"))


def _filter_by_bitmap(rows: DataFrame, id_col: str, bitmap_df: DataFrame) -> DataFrame:
    block, word, mask = _place(id_col)
    is_set = F.get("_words", word).bitwiseAND(mask) != 0
    return rows.join(
        F.broadcast(bitmap_df), (block == F.col("_block")) & is_set, "left_semi"
    )


def _estimate_mean_reads(rows: DataFrame, id_col: str, boundaries: list[int]) -> float:
    """Estimate the mean reads per row: one for each pass that overlaps its input split's ids."""
    split_stats_df = rows.groupBy(F.spark_partition_id()).agg(
        F.min(id_col).alias("least"),
        F.max(id_col).alias("greatest"),
        F.count("*").alias("size"),
    )
    inner_bounds = F.filter(
        F.lit(boundaries),
        lambda bound: (F.col("least") < bound) & (bound <= F.col("greatest")),
    )
    return (
        1
        + split_stats_df.agg(
            F.sum(F.size(inner_bounds) * F.col("size")) / F.sum("size")
        ).first()[0]
    )
