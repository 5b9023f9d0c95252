"""Build the lattice of vocabulary pieces in a batch of words, and segment it with the unigram or BPE algorithm."""

from __future__ import annotations

import heapq
from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from curbflow.llm.batches import ranges, run_starts
from curbflow.llm.suffix_sort import sort_suffixes

NO_PIECE = -1
NO_MERGE_RANK = 2**30

# Merging in rounds is quadratic in word length, so longer words use a heap instead. The result is the same.
_MAX_ROUND_MERGE_LENGTH = 48
_CHUNK_PIECES = 32
_CHUNK_CACHE_SIZE = 64
_INDEX_BATCH_SIZE = 2**18


def match_pieces(
    data: np.ndarray,
    char_offsets: np.ndarray,
    pieces: np.ndarray,
    piece_ids: np.ndarray,
) -> np.ndarray:
    """Build the lattice, where ``lattice[c, n]`` is the id of the ``n``-character piece starting at character ``c``.

    ``char_offsets`` are the byte offsets of the characters in ``data``, and ``pieces`` is an array of byte strings.
    A piece's occurrences form a contiguous range in the text's suffix array, which is found with two binary searches.
    """
    depth = pieces.itemsize + 1
    prefixes = sliding_window_view(
        np.concatenate([data, np.full(depth, 0xFE, np.uint8)]), depth
    )
    lower_keys = pieces.astype(f"S{depth}")
    upper_keys = np.strings.add(pieces, b"\xff")
    piece_bytes = pieces.view(np.uint8).reshape(len(pieces), -1)
    lengths = np.strings.str_len(pieces) - (piece_bytes & 0xC0 == 0x80).sum(axis=1)

    lattice = np.full(
        (len(char_offsets), lengths.max() + 2),
        NO_PIECE,
        np.min_scalar_type(-piece_ids.max() - 1),
    )
    for batch_start in range(0, len(char_offsets), _INDEX_BATCH_SIZE):
        starts = char_offsets[batch_start : batch_start + _INDEX_BATCH_SIZE]
        text = data[starts[0] : starts[-1] + depth]
        suffixes, _ = sort_suffixes(
            np.append(text, np.uint8(0xFE)), starts - starts[0], depth
        )
        sorted_prefixes = prefixes[starts[0] + suffixes].view(f"S{depth}").ravel()
        low = np.searchsorted(sorted_prefixes, lower_keys)
        high = np.searchsorted(sorted_prefixes, upper_keys)
        piece_idx = np.repeat(np.arange(len(pieces)), high - low)
        byte_to_char = batch_start + np.cumsum(text & 0xC0 != 0x80) - 1
        lattice[byte_to_char[suffixes[ranges(low, high - low)]], lengths[piece_idx]] = (
            piece_ids[piece_idx]
        )
    return lattice


def segment_unigram(
    lattice: np.ndarray,
    word_offsets: np.ndarray,
    scores: np.ndarray,
    unknown_score: float,
) -> np.ndarray:
    """Return a mask of token starts on each word's highest-scoring path (unigram Viterbi segmentation).

    ``word_offsets`` are measured in characters. Edges are relaxed from left to right, vectorized across all words.
    """
    lengths = np.arange(lattice.shape[1])
    best_scores = np.full(len(lattice) + len(lengths), -np.inf)
    backpointers = np.zeros(len(lattice) + len(lengths), np.int64)
    pos = word_offsets[:-1]
    word_ends = word_offsets[1:]
    prefix_scores = np.zeros(len(word_offsets) - 1)
    while len(pos):
        edge_scores = np.where(
            lattice[pos] == NO_PIECE,
            np.where(lengths == 1, unknown_score, -np.inf),
            scores[lattice[pos]],
        )
        path_scores = prefix_scores[:, None] + edge_scores
        targets = pos[:, None] + lengths
        word, length = np.nonzero(
            (path_scores > best_scores[targets]) & (targets <= word_ends[:, None])
        )
        best_scores[pos[word] + length], backpointers[pos[word] + length] = (
            path_scores[word, length],
            pos[word],
        )
        unfinished = pos + 1 < word_ends
        pos = pos[unfinished] + 1
        word_ends = word_ends[unfinished]
        prefix_scores = best_scores[pos]

    is_token_start = np.zeros(len(lattice), bool)
    is_token_start[word_offsets[:-1]] = True
    pos = backpointers[word_offsets[1:]]
    while len(pos := pos[~is_token_start[pos]]):
        is_token_start[pos] = True
        pos = backpointers[pos]
    return is_token_start


def segment_bpe(
    lattice: np.ndarray, word_offsets: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return a mask of token starts under byte-pair encoding (BPE).

    Each word starts with one token per character. The adjacent pair that forms the lowest-ranked piece is merged,
    leftmost first on ties, until no merge is possible. ``ranks[NO_PIECE]`` must be ``NO_MERGE_RANK``.
    """
    word_offsets = _split_at_safe_boundaries(lattice, word_offsets)
    is_token_start = np.ones(len(lattice), bool)
    lengths = np.diff(word_offsets)
    for word in np.flatnonzero(lengths > _MAX_ROUND_MERGE_LENGTH):
        is_token_start[word_offsets[word] : word_offsets[word + 1]] = _merge_in_chunks(
            lattice[word_offsets[word] : word_offsets[word + 1]], ranks
        )

    short_words = np.flatnonzero((lengths > 1) & (lengths <= _MAX_ROUND_MERGE_LENGTH))
    pos = ranges(word_offsets[short_words], lengths[short_words])
    word_ends = np.repeat(word_offsets[short_words + 1], lengths[short_words])
    while len(pos):
        padded_pos = np.append(pos, [len(lattice)] * 2)
        pair_lengths = np.where(
            padded_pos[1:-1] < word_ends, np.minimum(padded_pos[2:], word_ends) - pos, 0
        )
        candidates = ranks[
            lattice[pos, np.minimum(pair_lengths, lattice.shape[1] - 1)]
        ] << 32 | np.arange(len(pos))
        group_starts = run_starts(word_ends)
        best_merges = np.minimum.reduceat(candidates, group_starts)
        can_merge = best_merges >> 32 < NO_MERGE_RANK
        right_tokens = (best_merges[can_merge] & 0xFFFFFFFF) + 1
        is_token_start[pos[right_tokens]] = False
        keep_mask = np.repeat(can_merge, np.diff(group_starts, append=len(pos)))
        keep_mask[right_tokens] = False
        pos = pos[keep_mask]
        word_ends = word_ends[keep_mask]
    return is_token_start


def _split_at_safe_boundaries(
    lattice: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Add a word boundary at every position that no piece spans.

    No merge can cross these boundaries, so text without spaces mostly splits into short words.
    """
    max_lengths = np.ones(len(lattice), np.int32)
    for length in range(2, lattice.shape[1]):
        max_lengths[lattice[:, length] != NO_PIECE] = length
    positions = np.arange(len(lattice))
    is_boundary = np.append(
        True, np.maximum.accumulate(positions + max_lengths) == positions + 1
    )
    is_boundary[word_offsets] = True
    return np.flatnonzero(is_boundary)


def _merge_in_chunks(lattice: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Apply BPE to a long word in overlapping chunks to keep the heap small. Chunks are cached for periodic text.

    A segmentation is correct if every adjacent token pair, encoded on its own, yields the same two tokens. A chunk
    can therefore start at a token of the previous chunk, provided it reproduces that token. Otherwise, the whole
    word is reprocessed with larger chunks.
    """
    num_chars, width = lattice.shape

    @lru_cache(maxsize=_CHUNK_CACHE_SIZE)
    def merge_chunk(edges: bytes) -> np.ndarray:
        return np.array(
            _merge_by_heap(
                ranks[np.frombuffer(edges, lattice.dtype).reshape(-1, width)].tolist()
            )
        )

    is_token_start = np.ones(num_chars, bool)
    chunk_size = _CHUNK_PIECES * width
    start = first_token_end = 0
    while True:
        chunk_mask = merge_chunk(lattice[start : start + chunk_size].tobytes())
        boundaries = start + np.flatnonzero(np.append(chunk_mask, True))
        if start and boundaries[1] != first_token_end:
            start, chunk_size = 0, 2 * chunk_size
            continue
        is_token_start[start : start + chunk_size] = chunk_mask
        if boundaries[-1] == num_chars:
            return is_token_start
        start, first_token_end = boundaries[len(boundaries) * 7 // 8 :][:2]


def _merge_by_heap(edge_ranks: list[list[int]]) -> list[bool]:
    num_chars = len(edge_ranks)
    width = len(edge_ranks[0])
    token_end = list(range(1, num_chars + 2))
    prev_start = list(range(-1, num_chars))
    is_token_start = [True] * num_chars
    heap = [
        (edges[2], start, start + 2)
        for start, edges in enumerate(edge_ranks[:-1])
        if edges[2] < NO_MERGE_RANK
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        if is_token_start[start] and token_end[token_end[start]] == end:
            is_token_start[token_end[start]], token_end[start], prev_start[end] = (
                False,
                end,
                start,
            )
            for left, right in ((prev_start[start], end), (start, token_end[end])):
                if (
                    left >= 0
                    and right <= num_chars
                    and right - left < width
                    and edge_ranks[left][right - left] < NO_MERGE_RANK
                ):
                    heapq.heappush(heap, (edge_ranks[left][right - left], left, right))
    return is_token_start
