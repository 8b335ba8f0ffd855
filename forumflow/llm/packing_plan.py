"""Plan sequence packing from the length histogram alone (Krell et al., 2021).

The cost of planning depends on the sequence capacity, not on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

# The lengths of the items packed into one sequence.
Pattern = tuple[int, ...]


def plan_packing(histogram: np.ndarray) -> Counter[Pattern]:
    """Return a repeat count for each pattern such that every item has exactly one slot.

    ``histogram[n]`` counts the items of length ``n``, up to the capacity; ``histogram[0]`` must be
    zero. Repeat counts of the patterns that fill a sequence exactly are fitted to the histogram and
    rounded. The remaining items are packed by best-fit decreasing.
    """
    patterns = enumerate_full_patterns(histogram)
    # Rounding errors are carried from pattern to pattern, so that small fractions are not lost.
    repeats = np.diff(
        np.round(np.cumsum(fit_pattern_counts(patterns, histogram))), prepend=0
    )
    remaining, plan = histogram.tolist(), Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        pattern = tuple(filter(None, patterns[index].tolist()))
        available = (remaining[length] // pattern.count(length) for length in pattern)
        plan[pattern] = min(int(repeats[index]), *available)
        for length in pattern:
            remaining[length] -= plan[pattern]
    return plan + best_fit_decreasing(np.array(remaining))


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """List all patterns of up to three observed lengths that sum to the capacity, zero-padded."""
    capacity = len(histogram) - 1
    is_present = np.append(True, histogram[1:] > 0)
    longest, middle = (
        grid.ravel() for grid in np.meshgrid(*[np.flatnonzero(is_present)] * 2)
    )
    patterns = np.stack([longest, middle, capacity - longest - middle], axis=1)
    patterns = patterns[
        (longest >= middle) & (middle >= patterns[:, 2]) & (patterns[:, 2] >= 0)
    ]
    return patterns[is_present[patterns[:, 2]]]


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, num_steps: int = 400
) -> np.ndarray:
    """Fit pattern repeat counts to the histogram by non-negative least squares.

    Uses accelerated projected gradient descent (Beck and Teboulle, 2009). Each residual is weighted
    by its length, since long leftover items are harder to place. Each pattern's step size is the
    reciprocal of its row sum in the Gram matrix, which prevents overshooting.
    """
    weights = np.arange(len(histogram)) ** 2.0
    slot_lengths = np.ascontiguousarray(patterns.T)

    def to_histogram(repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in slot_lengths
        )

    def correlate(counts: np.ndarray) -> np.ndarray:
        return (weights * counts).take(slot_lengths).sum(axis=0)

    step_sizes = 1 / correlate(to_histogram(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(num_steps):
        updated = np.maximum(
            lookahead - step_sizes * correlate(to_histogram(lookahead) - histogram), 0
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack items by best-fit decreasing, updating sequences with the same pattern in bulk."""
    capacity = len(histogram) - 1
    # Lists of (pattern, number of sequences), indexed by the free space that the pattern leaves.
    by_free_space: list[list[tuple[Pattern, int]]] = [[] for _ in range(capacity)]
    by_free_space.append([((), int(histogram.sum()))])
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            pattern, num_sequences = by_free_space[free_space].pop()
            per_sequence = min(free_space // length, remaining)
            num_filled = min(num_sequences, remaining // per_sequence)
            if num_filled < num_sequences:
                by_free_space[free_space].append((pattern, num_sequences - num_filled))
            by_free_space[free_space - per_sequence * length].append(
                (pattern + (length,) * per_sequence, num_filled)
            )
            remaining -= per_sequence * num_filled
    plan = Counter()
    for pattern, num_sequences in (
        entry for entries in by_free_space[:capacity] for entry in entries
    ):
        plan[pattern] += num_sequences
    return plan
