"""Word shingling, MinHash LSH forest paths and exact Jaccard similarity between texts.

A text's shingles are its n-grams of ``width`` words. A shorter text forms a single shingle.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from forumflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    value_counts,
    to_binary,
)
from forumflow.llm.texts import WORD_BOUNDARY, TextBuffer, WordSpans, is_space, slices

# Initial prefix length in hashes, and the number of bits kept per hash below a trie's root.
TREE_HEIGHT = 16
DIGIT_BITS = 10

# Number of cells per slice when multiplying the text-by-shingle incidence matrix.
_SLICE_CELLS = 2**22

# Approximate number of shingles hashed or compared at a time.
_SHINGLES_PER_PART = 2**19


@dataclass(frozen=True)
class LSHForest:
    """An LSH forest (Bawa et al., 2005): a text's path in each tree is a sequence of MinHashes.

    Two texts share a prefix of ``d`` hashes with probability ``similarity ** d``. They are a
    candidate pair if they match in any tree down to that tree's entry in ``depths``. Each tree can
    therefore be partitioned into one trie per prefix of ``root_depth`` hashes.
    """

    depths: tuple[int, ...]
    seed: int = 0

    @classmethod
    def reaching(
        cls, similarity: float, recall: float, trees: int, seed: int = 0
    ) -> LSHForest:
        """Shorten the longest prefix one hash at a time to reach ``recall`` at ``similarity``."""
        forest = cls((TREE_HEIGHT,) * trees, seed)
        while forest.recall(similarity) < recall:
            max_depth, *other_depths = forest.depths
            if max_depth == 1:
                raise ValueError(f"{trees} trees cannot reach a recall of {recall}.")
            forest = cls((*other_depths, max_depth - 1), seed)
        return forest

    @property
    def trees(self) -> int:
        return len(self.depths)

    @property
    def root_depth(self) -> int:
        return min(self.depths)

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts with this similarity are a candidate pair."""
        return 1 - math.prod(1 - similarity**depth for depth in self.depths)

    def place(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the trie root and the path below it for each text and tree."""
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=(max(self.depths), self.trees), dtype=np.uint32
        )
        minhashes = np.empty((*multipliers.shape, len(offsets) - 1), np.uint64)
        permuted = np.empty_like(shingles)
        for index, multiplier in np.ndenumerate(multipliers | 1):
            np.multiply(shingles, multiplier, out=permuted)
            minhashes[index] = np.minimum.reduceat(permuted, offsets[:-1])

        roots = np.arange(self.trees, dtype=np.uint64)[:, None]
        paths = np.zeros_like(minhashes[0])
        for level in minhashes[: self.root_depth]:
            roots = mix64(roots * GOLDEN_GAMMA + level)
        for depth, level in enumerate(minhashes[self.root_depth :], self.root_depth):
            in_prefix = depth < np.array(self.depths)[:, None]
            paths = (paths << DIGIT_BITS) | (
                mix64(level) >> (64 - DIGIT_BITS)
            ) * in_prefix
        return roots.T.astype(np.int64), paths.T.astype(np.int32)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Return all word hashes, plus each text's word count and whitespace-normalized digest."""
    hashes = []
    word_counts = 0
    digests = [hashlib.sha256() for _ in range(len(texts))]
    for buffer, words in _iter_word_slices(texts):
        hashes.append(buffer.hashes(words))
        word_counts += words.per_text
        keep_mask = ~is_space(buffer.data)
        normalized = np.where(keep_mask, buffer.data, ord(" "))
        keep_mask[words.ends] = True
        for digest, (start, end) in zip(digests, pairwise(buffer.offsets)):
            digest.update(normalized[start:end][keep_mask[start:end]])
    return np.concatenate(hashes), word_counts, [digest.digest() for digest in digests]


def hash_shingles(
    words: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Combine word hashes into 32-bit shingle hashes and return them with per-text offsets."""
    padded, is_shingle_start, shingle_counts = _pad_texts(words, word_counts, width)
    return _hash_windows(padded, width)[is_shingle_start], lengths_to_offsets(
        shingle_counts
    )


def jaccard_matrix(
    texts: pa.Array, left: np.ndarray, right: np.ndarray, width: int
) -> np.ndarray:
    """Return exact Jaccard similarities between the texts indexed by ``left`` and ``right``."""
    sizes = np.zeros(len(texts))
    intersections = np.zeros((len(left), len(right)))
    for text_ids, shingles in _iter_shingle_partitions(texts, width):
        sizes += np.bincount(text_ids, minlength=len(texts))

        # Only shingles that occur in multiple texts can contribute to an intersection.
        is_shared = np.bincount(shingles) > 1
        shared_mask = is_shared[shingles]
        rows = text_ids[shared_mask]
        columns = np.cumsum(is_shared)[shingles[shared_mask]] - 1
        num_shared = int(is_shared.sum())
        step = max(_SLICE_CELLS // len(texts), 1)
        for start in range(0, num_shared, step):
            cells = slice(*np.searchsorted(columns, [start, start + step]))
            incidence = np.zeros(
                (len(texts), min(step, num_shared - start)), np.float32
            )
            incidence[rows[cells], columns[cells] - start] = 1
            intersections += incidence[left] @ incidence[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def is_near_centroid(
    texts: pa.Array, is_reference: np.ndarray, threshold: float, width: int
) -> np.ndarray:
    """Flag texts close enough to the centroid to guarantee pairwise similarity >= ``threshold``.

    The centroid is the set of shingles found in a majority of the reference texts. The bound
    assumes the worst case: two texts lack different centroid shingles and add different extra ones.
    """
    centroid_size = 0
    overlap = np.zeros(len(texts))
    extra = np.zeros(len(texts))
    for text_ids, shingles in _iter_shingle_partitions(texts, width):
        in_centroid = (
            2 * np.bincount(shingles, is_reference[text_ids]) > is_reference.sum()
        )
        centroid_size += in_centroid.sum()
        overlap += np.bincount(text_ids, in_centroid[shingles], len(texts))
        extra += np.bincount(text_ids, ~in_centroid[shingles], len(texts))
    return (centroid_size - 2 * (centroid_size - overlap)) / (
        centroid_size + 2 * extra
    ) >= threshold


def _iter_shingle_partitions(
    texts: pa.Array, width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield distinct (text, shingle) pairs, partitioned and sorted by shingle.

    Shingles are hash-partitioned but compared by their bytes, so hash collisions are harmless.
    """
    word_ids, word_counts = _encode_words(texts)
    padded, is_shingle_start, _ = _pad_texts(word_ids, word_counts, width)
    windows = sliding_window_view(padded, width)
    text_starts = lengths_to_offsets(word_counts + width)
    num_partitions = len(windows) // _SHINGLES_PER_PART + 1
    partition_ids = (
        _hash_windows(padded, width) % num_partitions if num_partitions > 1 else 0
    )
    for partition in range(num_partitions):
        starts = np.flatnonzero(is_shingle_start & (partition_ids == partition))
        if len(starts):
            offsets = np.arange(len(starts) + 1) * width * padded.itemsize
            shingles = _dictionary_encode([to_binary(windows[starts], offsets)])
            text_ids = lengths_to_segment_ids(np.diff(starts.searchsorted(text_starts)))
            pairs, _ = value_counts(shingles.astype(np.int64) << 32 | text_ids)
            yield pairs & (2**32 - 1), pairs >> 32


def _iter_word_slices(texts: pa.Array) -> Iterator[tuple[TextBuffer, WordSpans]]:
    for buffer in map(TextBuffer, slices(texts, WORD_BOUNDARY)):
        yield buffer, buffer.words()


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode words as 1-based ids and return them with each text's word count."""
    encoded, word_counts = [], 0
    for buffer, words in _iter_word_slices(texts):
        word_bytes = to_binary(
            buffer.data[~is_space(buffer.data)], lengths_to_offsets(words.lengths)
        )
        encoded.append(word_bytes.dictionary_encode())
        word_counts += words.per_text
    if len(encoded) == 1:
        return encoded[0].indices.to_numpy() + 1, word_counts
    global_ids = _dictionary_encode([part.dictionary for part in encoded]) + 1
    offsets = lengths_to_offsets([len(part.dictionary) for part in encoded])
    word_ids = [
        global_ids[start:][part.indices.to_numpy()]
        for start, part in zip(offsets, encoded)
    ]
    return np.concatenate(word_ids), word_counts


def _dictionary_encode(parts: list[pa.Array]) -> np.ndarray:
    values = pa.concat_arrays(parts) if len(parts) > 1 else parts[0]
    return values.dictionary_encode().indices.to_numpy()


def _hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 32-bit hash of each sliding window of ``width`` values."""
    hashes = np.empty(len(values) - width + 1, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_PART):
        chunk = values[start : start + _SHINGLES_PER_PART + width - 1].astype(
            np.uint64, copy=False
        )
        sums = chunk[: len(chunk) - width + 1]
        for offset in range(1, width):
            sums = sums * GOLDEN_GAMMA + chunk[offset : offset + len(sums)]
        hashes[start : start + len(sums)] = mix64(sums) >> 32
    return hashes


def _pad_texts(
    values: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return word values zero-padded per text, a shingle start mask and per-text shingle counts."""
    padded_lengths = word_counts + width
    shingle_counts = np.maximum(word_counts - width + 1, 1)

    def prefix_mask(lengths: np.ndarray) -> np.ndarray:
        return np.tile([True, False], len(padded_lengths)).repeat(
            np.c_[lengths, padded_lengths - lengths].ravel()
        )

    padded = np.zeros(padded_lengths.sum(), values.dtype)
    padded[prefix_mask(word_counts)] = values
    return (
        padded,
        prefix_mask(shingle_counts)[: len(padded) - width + 1],
        shingle_counts,
    )
