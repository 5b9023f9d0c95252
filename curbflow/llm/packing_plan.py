"""Plan sequence packing with non-negative least squares (NNLS) histogram packing (after Krell et al., 2021).

The plan is built from a histogram of lengths, so its cost and size do not depend on the size of the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_RIDGE = 1e-12
_STEPS_PER_LENGTH = 4


class Pattern(NamedTuple):
    """A packing pattern for ``repeats`` sequences, each containing ``lengths[n]`` pieces of length ``n``."""

    lengths: Counter[int]
    repeats: int


def plan_packing(
    histogram: np.ndarray, depth: int, length_classes: int | None = None
) -> list[Pattern]:
    """Return packing patterns that cover every piece in a length histogram.

    The histogram's last index is the window size, and its first entry must be zero. NNLS picks a repeat count for
    each combination of at most ``depth`` lengths that fills the window. For that step only, lengths are rounded up
    into ``length_classes`` buckets. The counts are rounded and capped by the available pieces. Leftover pieces are
    packed greedily by exact length, longest first, into the remaining capacity and then into new sequences.
    """
    remaining = histogram.astype(np.int64)
    window = len(histogram) - 1
    num_buckets = min(length_classes or window, window)
    length_to_bucket = -(-np.arange(window + 1) * num_buckets // window)
    bucket_counts = np.zeros(num_buckets + 1, np.int64)
    np.add.at(bucket_counts, length_to_bucket, remaining)
    # Reserve all planned pieces first, so that refilling cannot consume one that a later pattern needs.
    planned = [
        exact
        for bucketed in _solved_patterns(bucket_counts, depth)
        for exact in _exact_patterns(remaining, bucketed, length_to_bucket)
    ]
    refilled = [
        filled
        for pattern in planned
        for filled in _refilled_patterns(remaining, pattern)
    ]
    return [*refilled, *_greedy_patterns(remaining)]


def enumerate_length_combinations(window: int, depth: int) -> np.ndarray:
    """Return all combinations of ``depth`` non-increasing lengths that sum to ``window``, allowing trailing zeros."""
    combinations = np.zeros((1, 0), np.int64)
    capacity = np.array([window])
    max_length = np.array([window])
    lengths = np.arange(window + 1)
    for slots in range(depth, 0, -1):
        fits = (lengths <= np.minimum(capacity, max_length)[:, None]) & (
            lengths * slots >= capacity[:, None]
        )
        rows, max_length = np.nonzero(fits)
        combinations = np.column_stack([combinations[rows], max_length])
        capacity = capacity[rows] - max_length
    return combinations


def solve_repeats(combinations: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Solve for the non-negative repeat counts that best fit the histogram, using the Lawson-Hanson active-set method.

    Residuals are weighted by length, because a long leftover piece is harder to pack than a short one.
    """
    repeats = np.zeros(len(combinations))
    if not len(combinations):
        return repeats
    weights = np.arange(len(histogram)) / (len(histogram) - 1)
    scale = np.linalg.norm(weights * histogram)
    target = weights * histogram / scale
    lengths_by_slot = np.ascontiguousarray(combinations.T)
    active = np.zeros(0, np.int64)
    coeffs = np.zeros(0)
    columns = np.zeros((0, len(histogram)))
    for _ in range(_STEPS_PER_LENGTH * len(histogram)):
        gradient = (
            (weights * (target - coeffs @ columns)).take(lengths_by_slot).sum(axis=0)
        )
        gradient[active] = 0
        best_idx = gradient.argmax()
        if gradient[best_idx] < _TOLERANCE:
            break
        column = weights * np.bincount(combinations[best_idx], minlength=len(histogram))
        active = np.append(active, best_idx)
        coeffs = np.append(coeffs, 0)
        columns = np.vstack([columns, column])
        while (solution := _least_squares(columns, target)).min() <= 0:
            step_sizes = np.where(
                solution <= 0, coeffs / np.maximum(coeffs - solution, _RIDGE), np.inf
            )
            keep_mask = np.arange(len(active)) != step_sizes.argmin()
            active = active[keep_mask]
            coeffs = (coeffs + step_sizes.min() * (solution - coeffs))[keep_mask]
            columns = columns[keep_mask]
        coeffs = solution
    repeats[active] = coeffs * scale
    return repeats


def _least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    return np.linalg.solve(
        columns @ columns.T + _RIDGE * np.eye(len(columns)), columns @ target
    )


def _solved_patterns(histogram: np.ndarray, depth: int) -> Iterator[Pattern]:
    remaining = histogram.copy()
    combinations = enumerate_length_combinations(len(histogram) - 1, depth)
    combinations = combinations[
        ((remaining[combinations] > 0) | (combinations == 0)).all(axis=1)
    ]
    repeats = solve_repeats(combinations, histogram)
    selected = np.flatnonzero(repeats >= 0.5)
    for idx in selected[np.argsort(-repeats[selected], kind="stable")]:
        yield _allocate_pattern(
            remaining,
            Counter(filter(None, combinations[idx].tolist())),
            int(repeats[idx] + 0.5),
        )


def _exact_patterns(
    remaining: np.ndarray, bucketed_pattern: Pattern, length_to_bucket: np.ndarray
) -> Iterator[Pattern]:
    """Resolve a bucketed pattern to exact lengths, filling each slot with the longest remaining piece in its bucket."""
    pending_repeats = bucketed_pattern.repeats
    while pending_repeats:
        lengths = Counter()
        for bucket, slots in bucketed_pattern.lengths.items():
            for length in np.flatnonzero(
                (length_to_bucket == bucket) & (remaining > 0)
            )[::-1].tolist():
                lengths[length] = min(int(remaining[length]), slots)
                slots -= lengths[length]
        pattern = _allocate_pattern(remaining, +lengths, pending_repeats)
        pending_repeats -= pattern.repeats
        yield pattern


def _refilled_patterns(remaining: np.ndarray, pattern: Pattern) -> Iterator[Pattern]:
    lengths, pending_repeats = pattern
    capacity = len(remaining) - 1 - sum(lengths.elements())
    while pending_repeats and (extra_lengths := _greedy_fill(remaining, capacity)):
        repeats = _allocate_pattern(remaining, extra_lengths, pending_repeats).repeats
        pending_repeats -= repeats
        yield Pattern(lengths + extra_lengths, repeats)
    if pending_repeats:
        yield Pattern(lengths, pending_repeats)


def _greedy_patterns(remaining: np.ndarray) -> Iterator[Pattern]:
    while remaining.any():
        yield _allocate_pattern(
            remaining, _greedy_fill(remaining, len(remaining) - 1), int(remaining.max())
        )


def _greedy_fill(remaining: np.ndarray, capacity: int) -> Counter[int]:
    """Select pieces that fit into ``capacity``, longest first, and return their counts by length."""
    lengths, max_length = Counter(), capacity
    while len(candidates := np.flatnonzero(remaining[: max_length + 1])):
        length = int(candidates[-1])
        lengths[length] = min(int(remaining[length]), capacity // length)
        capacity -= length * lengths[length]
        max_length = min(capacity, length - 1)
    return lengths


def _allocate_pattern(
    remaining: np.ndarray, lengths: Counter[int], max_repeats: int
) -> Pattern:
    """Allocate up to ``max_repeats`` copies of a pattern and subtract their pieces from ``remaining`` in place."""
    repeats = min(
        max_repeats,
        *(int(remaining[length]) // count for length, count in lengths.items()),
    )
    for length, count in lengths.items():
        remaining[length] -= count * repeats
    return Pattern(lengths, repeats)
