"""Build Burrows-Wheeler transforms (BWTs) of short string sets and merge them without re-sorting.

Every string ends in a unique terminator that sorts before all bytes, so common prefixes never cross
string boundaries. A *position* indexes the concatenated strings, including their terminators;
a *row* indexes their suffixes in sorted order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from forumflow.llm.arrays import changes, lengths_to_offsets


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The byte preceding each row's suffix; ``heads`` holds the rows where the strings start."""

    preceding: np.ndarray
    heads: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
        """Build one shard's BWT by sorting its suffixes on progressively longer prefixes."""
        lengths = np.diff(offsets)
        terminated = np.insert(data, offsets[1:], 0)
        ranks = _initial_symbol_ranks(terminated, lengths)
        suffixes = np.arange(len(terminated))
        depth, is_sorted = 1, False
        while not is_sorted:
            is_first_pass = depth == 1
            keys, depth = _extend_prefixes(ranks, depth, lengths.max() + 1)
            keys = _take_unchecked(keys, suffixes)
            # After the first pass the keys are nearly sorted, which a merge sort exploits.
            order = np.argsort(keys, kind="quicksort" if is_first_pass else "stable")
            suffixes = _take_unchecked(suffixes, order)
            is_boundary = changes(_take_unchecked(keys, order))
            ranks[suffixes] = np.cumsum(is_boundary) - 1
            is_sorted = is_boundary.all()
        return cls(
            terminated[suffixes - 1],
            ranks[lengths_to_offsets(lengths + 1)[:-1]],
            lengths,
        )

    def symbols(self) -> np.ndarray:
        """Return each row's preceding byte plus 1, or 0 for head rows, which have none."""
        symbols = self.preceding.astype(np.uint16) + 1
        symbols[self.heads] = 0
        return symbols

    @cached_property
    def shorter_rows(self) -> np.ndarray:
        """The inverse LF mapping (psi), from each row to the row of the next shorter suffix.

        Terminator rows map to an arbitrary head row. This relies on equal bytes having the same
        relative order in the first and last columns.
        """
        return np.argsort(self.symbols(), kind="stable")

    def positions(self) -> np.ndarray:
        """Recover the suffix array (each row's position) by traversing the strings from ``heads``."""
        next_rows = self.shorter_rows
        paths = np.empty((self.lengths.max() + 1, len(self.heads)), np.int64)
        paths[0] = self.heads
        for step in range(1, len(paths)):
            paths[step] = next_rows[paths[step - 1]]
        return _invert_permutation(
            paths.T[np.arange(len(paths)) <= self.lengths[:, None]]
        )


@dataclass(frozen=True)
class RepeatIntervals:
    """The merged ``rows`` whose full-depth prefix is repeated, grouped by that prefix.

    Rows are numbered across all shards, and ``intervals`` holds each group's start offset in
    ``rows``. For every row, ``common`` is the depth of the last pass after which it still shared
    its prefix with another row.
    """

    rows: np.ndarray
    intervals: np.ndarray
    common: np.ndarray


def merge(shards: Sequence[BurrowsWheelerTransform], depth: int) -> RepeatIntervals:
    """Refine the interleave of the shards' rows until they are sorted by the first ``depth`` bytes.

    Following Holt and McMillan (2014), each pass stably partitions the interleaved rows by their BWT
    symbol and applies the LF mapping, which extends the sorted prefix by one symbol. The text is
    never reconstructed, and suffixes are never compared directly.

    Rows with equal prefixes so far form a block. Following Egidi and Manzini (2017), the pass that
    leaves a row in a singleton block determines its common prefix length, and later passes skip it.
    The block ids of the LF-mapped rows also serve as the symbols of a wider transform, which allows
    prefix doubling.
    """
    starts = lengths_to_offsets([len(shard.preceding) for shard in shards])
    lf_mapping = [
        _invert_permutation(shard.shorter_rows) + start
        for shard, start in zip(shards, starts)
    ]
    symbols = np.concatenate([shard.symbols() for shard in shards])
    transforms = {1: (_downcast(symbols), np.concatenate(lf_mapping, dtype=np.int32))}

    rows = np.arange(starts[-1], dtype=np.int32)
    blocks = np.ones(starts[-1], np.uint8)
    lcp, sorted_depth = np.zeros(len(rows), np.min_scalar_type(depth)), 0
    while sorted_depth < depth:
        width = max(width for width in transforms if sorted_depth + width <= depth)
        symbols, lf_mapping = transforms[width]
        order, blocks = _partition_by_symbol(_take_unchecked(symbols, rows), blocks)
        rows, sorted_depth = (
            _take_unchecked(lf_mapping, _take_unchecked(rows, order)),
            sorted_depth + width,
        )
        block_of_row = np.zeros(len(lcp), blocks.dtype)
        block_of_row[rows.astype(np.intp)] = blocks
        lcp += (block_of_row > 0) * lcp.dtype.type(width)
        if sorted_depth == 2 * width and 2 * sorted_depth <= depth:
            lf_mapping = _take_unchecked(lf_mapping, lf_mapping)
            transforms[sorted_depth] = (
                _take_unchecked(block_of_row, lf_mapping),
                lf_mapping,
            )
    return RepeatIntervals(rows, np.flatnonzero(changes(blocks)), lcp)


def _partition_by_symbol(
    symbols: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Partition rows by symbol; return indices of non-singleton rows and their 1-based block ids."""
    # For symbols of up to 16 bits, NumPy uses a radix sort, which needs no comparisons.
    order = np.argsort(symbols, kind="stable")[
        len(symbols) - np.count_nonzero(symbols) :
    ]
    is_boundary = changes(_take_unchecked(symbols, order)) | changes(
        _take_unchecked(blocks, order)
    )
    is_shared = ~(is_boundary & np.append(is_boundary[1:], True))
    is_block_start = is_boundary[is_shared]
    return order[is_shared], np.cumsum(
        is_block_start, dtype=np.min_scalar_type(np.count_nonzero(is_block_start))
    )


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Gather values at indices known to be in bounds; faster than regular indexing."""
    return values.take(places, mode="wrap")


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def find_later_occurrences(
    shards: Sequence[BurrowsWheelerTransform], depth: int, order_keys: np.ndarray
) -> np.ndarray:
    """Flag positions whose next ``depth`` bytes also occur at a position with a smaller order key.

    All occurrences of a repeated substring form one interval of merged rows.
    """
    repeats = merge(shards, depth)
    starts = lengths_to_offsets([len(shard.preceding) for shard in shards])
    positions = np.concatenate(
        [shard.positions() + start for shard, start in zip(shards, starts)]
    )[repeats.rows]
    repeat_keys = order_keys[positions]
    sizes = np.diff(repeats.intervals, append=len(positions))
    is_later = np.zeros(len(order_keys), bool)
    is_later[positions] = repeat_keys > np.repeat(
        np.minimum.reduceat(repeat_keys, repeats.intervals), sizes
    )
    return is_later


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse


def _initial_symbol_ranks(terminated: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Rank the terminators from 0, with all byte values ranked after them."""
    symbols = terminated.astype(np.int64) + len(lengths)
    symbols[np.cumsum(lengths + 1) - 1] = np.arange(len(lengths))
    return symbols


def _extend_prefixes(
    ranks: np.ndarray, depth: int, max_depth: int
) -> tuple[np.ndarray, int]:
    """Bit-pack each position's rank with subsequent ranks; return the keys and their new depth."""
    bits = max(int(ranks.max()).bit_length(), 1)
    keys, key_depth = ranks.copy(), depth
    for _ in range(63 // bits - 1):
        if key_depth < max_depth:
            key_depth = min(key_depth + depth, max_depth)
            next_ranks = ranks[key_depth - depth :]
            keys <<= bits
            keys[: len(next_ranks)] |= next_ranks
    return keys, key_depth
