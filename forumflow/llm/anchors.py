"""Minimizers (Roberts et al., 2004): hashes shared by equal windows and most adjacent windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from forumflow.llm.arrays import changes, mix64

# Long texts are hashed in slices of this many window lengths.
_WINDOWS_PER_SLICE = 2**13


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the sliding windows of each text into runs that share an anchor.

    A window's anchor is the minimum hash of its substrings of ``anchor_length``. Returns each run's
    text index, anchor, start offset within the text, and window count. If two windows are equal,
    their anchor appears in at least two runs.
    """
    padded = np.append(data, np.zeros(window, np.uint8))
    ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    anchor_slices = []
    step = window * _WINDOWS_PER_SLICE
    is_boundary[offsets] = is_boundary[ends] = True
    for slice_start in range(0, len(is_boundary), step):
        overlap = min(slice_start, 1)
        slice_mask = is_boundary[slice_start : slice_start + step]
        slice_data = padded[slice_start - overlap : slice_start + step + window - 1]
        hashes, anchors = _compute_hashes_and_anchors(
            slice_data, window, max(anchor_length, 1)
        )
        slice_mask |= changes(anchors)[overlap:]
        # When an anchor leaves the window and an equal hash replaces it, the run may contain
        # duplicate windows, so split it. One split per window length is enough, and limits the
        # number of runs in periodic text.
        splits = (
            np.flatnonzero(hashes[: len(anchors) - 1] == anchors[:-1]) + 1 - overlap
        )
        splits = splits[~slice_mask[splits]]
        run_ids = np.searchsorted(np.flatnonzero(slice_mask), splits)
        slice_mask[splits[changes(run_ids) | changes(splits // window)]] = True
        anchor_slices.append(anchors[overlap:][slice_mask])

    boundaries = np.flatnonzero(is_boundary)
    anchors = np.concatenate(anchor_slices)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    runs = np.flatnonzero(boundaries[:-1] < ends[rows])
    starts = boundaries[runs] - offsets[rows[runs]]
    sizes = np.diff(boundaries)[runs]
    return rows[runs], anchors[runs].view(np.int64), np.int32(starts), np.int32(sizes)


def _compute_hashes_and_anchors(
    data: np.ndarray, window: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every substring of ``anchor_length`` and the minimum hash per window."""
    byte_hashes = mix64(np.arange(1, 257, dtype=np.uint64))
    hashes = byte_hashes.take(data)
    for step, multiplier in zip(_doubling_steps(anchor_length), mix64(byte_hashes) | 1):
        hashes = hashes[:-step] * multiplier + hashes[step:]
    anchors = hashes
    for step in _doubling_steps(window - anchor_length + 1):
        anchors = np.minimum(anchors[:-step], anchors[step:])
    return hashes, anchors


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield increments that grow a span from 1 to ``length``, at most doubling it each time."""
    span = 1
    while span < length:
        yield min(span, length - span)
        span *= 2
