"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004) for text that fits in a single task's memory.

Both phases refine groups of tied suffixes, processing all groups in the same vectorized step.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbflow.llm.batches import sliding_uint64

SHALLOW_DEPTH = 16
_COMPARE_BATCH_SIZE = 8192


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = SHALLOW_DEPTH
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes, zero-padding the end of ``data``.

    Returns the suffix array and a mask of the entries that differ from their predecessor within that depth.
    """
    padded = np.concatenate([data, np.zeros(depth, np.uint8)])
    state = _PartialSuffixArray(starts)
    _multikey_quicksort(state, padded, min(shallow_depth, depth))
    if depth > shallow_depth:
        _blind_trie_sort(
            state, sliding_window_view(padded[shallow_depth:], depth - shallow_depth)
        )
    return state.suffixes, state.begins_group


class _PartialSuffixArray:
    """A partially sorted suffix array. ``tied`` holds the indices of entries in groups that are not yet sorted."""

    def __init__(self, starts: np.ndarray) -> None:
        self.suffixes = starts.astype(np.int64)
        self.begins_group = np.arange(len(starts)) == 0
        self.tied = np.arange(len(starts))

    def groups(self) -> np.ndarray:
        """Return the group index of each tied entry."""
        return np.cumsum(self.begins_group[self.tied]) - 1

    def refine(self, keys: np.ndarray, finished: np.ndarray | None = None) -> None:
        """Sort tied entries by ``keys``, which must be prefixed by group. Equal keys stay tied unless ``finished``."""
        sort_idx = np.argsort(keys, kind="quicksort")
        keys = keys[sort_idx]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        self.suffixes[self.tied] = self.suffixes[self.tied[sort_idx]]
        self.begins_group[self.tied] = is_boundary[:-1]
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        self.tied = self.tied[
            ~is_singleton if finished is None else ~(is_singleton | finished[sort_idx])
        ]


def _multikey_quicksort(
    state: _PartialSuffixArray, data: np.ndarray, depth: int
) -> None:
    """Quicksort on the next few bytes, packed into an integer, then continue only within groups of equal keys."""
    words = sliding_uint64(data, ">")
    offset = 0
    while len(state.tied) and offset < depth:
        groups = state.groups().astype(np.uint64)
        width = min((64 - int(groups[-1]).bit_length()) // 8, depth - offset)
        symbols = words[state.suffixes[state.tied] + offset].astype(
            np.uint64
        ) >> np.uint64(64 - 8 * width)
        state.refine(
            symbols if width == 8 else groups << np.uint64(8 * width) | symbols
        )
        offset += width


def _blind_trie_sort(state: _PartialSuffixArray, tails: np.ndarray) -> None:
    """Sort each group in the leaf order of its blind trie, whose nodes store only a depth and branching bytes.

    The trie is processed one root-to-leaf path at a time. A single comparison with the path's leaf gives the node
    and byte at which a suffix diverges, regardless of the common prefix length. The resulting order is: smaller
    branches from the root down, then the leaf, then larger branches from the leaf up. Suffixes on the same branch
    form a subtrie, whose first path is processed in the next iteration.
    """
    length = tails.shape[1]
    while len(state.tied):
        groups = state.groups()
        suffixes = state.suffixes[state.tied]
        sizes = np.bincount(groups)
        leaves = suffixes[np.cumsum(sizes) - 1 - sizes // 2][groups]
        depth = _first_difference(tails, suffixes, leaves)
        branch_byte = tails[suffixes, depth]
        leaf_byte = tails[leaves, depth]
        matches_leaf = branch_byte == leaf_byte
        rank = np.where(
            matches_leaf,
            length,
            np.where(branch_byte < leaf_byte, depth, 2 * length - depth),
        )
        state.refine(
            (groups * (2 * length + 1) + rank) * 256 + branch_byte,
            finished=matches_leaf,
        )


def _first_difference(
    tails: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the offset of the first mismatch for each pair of tails, or 0 if they are equal."""
    offsets = np.zeros(len(left), np.int64)
    to_compare = np.flatnonzero(left != right)
    for start in range(0, len(to_compare), _COMPARE_BATCH_SIZE):
        batch = to_compare[start : start + _COMPARE_BATCH_SIZE]
        offsets[batch] = (tails[left[batch]] != tails[right[batch]]).argmax(axis=1)
    return offsets
