"""Content-defined anchors for matching identical windows across texts.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer). Identical windows have the
same anchor, and adjacent windows usually share one, so each text has few anchor runs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from curbflow.llm.batches import sliding_uint64, run_starts, mix64

# Process windows in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor. ``recurs`` flags runs where the anchor occurs more than once."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_length: int
) -> AnchorRuns:
    """Group each text's consecutive windows into runs by anchor. Texts shorter than ``window`` produce no runs."""
    if len(data) < window:
        return AnchorRuns(*[np.zeros(0, np.int64)] * 4, np.zeros(0, bool))
    chunk_starts = range(0, len(data) - window + 1, _CHUNK_SIZE)
    chunk_results = [
        _find_anchor_changes(
            data[i : i + _CHUNK_SIZE + window - 1], i, window, anchor_length
        )
        for i in chunk_starts
    ]
    changes, positions, anchors = map(np.concatenate, zip(*chunk_results))

    starts = np.sort(np.concatenate([changes, offsets[:-1]]))
    text_idx = (
        np.minimum(np.searchsorted(offsets, starts, side="right"), len(offsets) - 1) - 1
    )
    in_bounds = starts + window <= offsets[text_idx + 1]
    starts = starts[in_bounds]
    text_idx = text_idx[in_bounds]
    change_idx = np.searchsorted(changes, starts, side="right") - 1
    positions = positions[change_idx]
    anchors = anchors[change_idx]

    first = run_starts(text_idx, anchors)
    last = first + np.diff(first, append=len(starts)) - 1
    starts, text_idx = starts[first], text_idx[first]
    window_counts = np.minimum(
        np.diff(starts, append=len(data)), offsets[text_idx + 1] - window + 1 - starts
    )
    return AnchorRuns(
        text_idx,
        starts - offsets[text_idx],
        window_counts,
        anchors[first].view(np.int64),
        positions[first] != positions[last],
    )


def _find_anchor_changes(
    chunk: np.ndarray, chunk_offset: int, window: int, anchor_length: int
) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, with each new anchor's position and hash."""
    hashes = _substring_hashes(chunk, anchor_length)
    position_mask = np.uint64(2 ** (_CHUNK_SIZE + window).bit_length() - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, window - anchor_length + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    changes = run_starts(minimizers)
    positions = (minimizers[changes] & position_mask).astype(np.int64)
    return changes + chunk_offset, positions + chunk_offset, mix64(hashes[positions])


def _substring_hashes(chunk: np.ndarray, length: int) -> np.ndarray:
    seed_len = min(length, 8)
    hashes = (
        sliding_uint64(chunk)[: len(chunk) - seed_len + 1]
        << np.uint64(64 - 8 * seed_len)
    ) * _HASH_MULTIPLIER
    for step in _doubling_steps(seed_len, length):
        left = hashes[:-step]
        hashes = (
            (left ^ left >> np.uint64(29)) * _HASH_MULTIPLIER + hashes[step:]
        ) * _HASH_MULTIPLIER
    return hashes


def _doubling_steps(span: int, target_span: int) -> list[int]:
    """Return the shifts that grow ``span`` to ``target_span`` by repeatedly combining it with a shifted copy."""
    steps = []
    while span < target_span:
        steps.append(min(span, target_span - span))
        span += steps[-1]
    return steps
