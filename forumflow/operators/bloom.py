"""Bloom filters represented as DataFrames, so that both building and probing are distributed.

Each key sets a few bits within one block (a blocked Bloom filter; Putze, Sanders and Singler,
2007). The table has one row per non-empty block, and a probe is a join on the block index. Stored
filters use blocks of one 64-bit word. Broadcast filters use wider blocks, and so have fewer rows.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumflow.operators.keyed import MAX_BROADCAST_ROWS

# Together these give about 0.15% false positives at 21 bits per key.
KEYS_PER_WORD = 3
BITS_PER_KEY = 7

# With one bit in each word of a block, these give about 0.8% false positives at 11 bits per key.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 48

# A filter with this many keys takes about 100 MB when broadcast.
MAX_BROADCAST_KEYS = KEYS_PER_BLOCK * MAX_BROADCAST_ROWS


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Keep all rows that match ``keys_df`` and drop about 99% of the rest, without shuffling them.

    The filter size grows with ``key_count``, which must not exceed ``MAX_BROADCAST_KEYS``.
    """
    if key_count > MAX_BROADCAST_KEYS:
        raise ValueError(f"The filter of {key_count} keys is too large to broadcast.")
    block = _word(keys_df.columns, key_count // KEYS_PER_BLOCK + 1)
    masks = {
        f"_word{n}": mask
        for n, mask in enumerate(_hash_bit_masks(keys_df.columns, WORDS_PER_BLOCK))
    }
    words = [F.bit_or(mask).alias(word) for word, mask in masks.items()]
    bloom_df = keys_df.groupBy(block.alias("_block")).agg(*words)
    is_set = reduce(
        operator.and_,
        [F.col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()],
    )
    return rows.join(
        F.broadcast(bloom_df), (block == F.col("_block")) & is_set, "left_semi"
    )


def build_bloom_filter(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a Bloom filter on ``keys``, with columns ``word``, ``bits`` and ``word_count``."""
    approx_key_count = rows.agg(F.approx_count_distinct(F.xxhash64(*keys))).first()[0]
    word_count = approx_key_count // KEYS_PER_WORD + 1
    words_df = rows.groupBy(_word(keys, word_count).alias("word")).agg(
        F.bit_or(_bits(keys)).alias("bits")
    )
    return words_df.withColumn("word_count", F.lit(word_count).cast("bigint"))


def with_membership(
    rows: DataFrame, keys: Sequence[str], bloom_df: DataFrame, name: str
) -> DataFrame:
    """Add column ``name``: whether the row's key may be in the filter, with no false negatives."""
    first_row = bloom_df.select("word_count").first()
    probe_df = rows.withColumn("word", _word(keys, first_row[0] if first_row else 1))
    key_mask = _bits(keys)
    is_member = F.col("bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probe_df.join(bloom_df, "word", "left").select(
        *rows.columns, is_member.alias(name)
    )


def _word(keys: Sequence[str], word_count: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(word_count))


def _bits(keys: Sequence[str]) -> Column:
    return reduce(
        lambda left, right: left.bitwiseOR(right), _hash_bit_masks(keys, BITS_PER_KEY)
    )


def _hash_bit_masks(keys: Sequence[str], count: int) -> list[Column]:
    """Return ``count`` single-bit masks, selected by successive 6-bit groups of a second hash."""
    second_hash = F.xxhash64(F.lit("bits"), *keys)
    return [
        bit_mask(F.shiftright(second_hash, 6 * index).bitwiseAND(63))
        for index in range(count)
    ]


def bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
