"""Compute the set of word n-grams (shingles) for each text in a batch, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbflow.llm.batches import (
    sliding_uint64,
    flatten_to_bytes,
    sizes_to_offsets,
    slice_by_size,
    ranges,
    run_starts,
    mix64,
)

_BATCH_BYTES = 2**18
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def shingle_sets(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct shingle hashes, and the offsets that delimit the texts.

    ASCII letters are lowercased, and words are split on ASCII whitespace. A text with fewer than ``ngram_size``
    words yields a single shingle of all its words, and a text with no words yields none.
    """
    sizes = pc.binary_length(texts).to_numpy()
    results = [
        _hash_shingles(*flatten_to_bytes(pc.ascii_lower(texts[chunk])), ngram_size)
        for chunk in slice_by_size(sizes, _BATCH_BYTES)
    ]
    shingles, counts = map(np.concatenate, zip(*results))
    return shingles, sizes_to_offsets(counts)


def _hash_shingles(
    data: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = _word_bounds(data, offsets)
    word_counts = np.diff(np.searchsorted(starts, offsets))

    # Zero-pad each text's word hashes so that a short text still fills one shingle.
    padded_offsets = sizes_to_offsets(word_counts + ngram_size)
    word_hashes = np.zeros(padded_offsets[-1] + ngram_size, np.uint64)
    word_hashes[ranges(padded_offsets[:-1], word_counts)] = _hash_slices(
        data, starts, ends - starts
    )
    hashes = word_hashes[:-ngram_size]
    for step in range(1, ngram_size):
        hashes = mix64(hashes) + word_hashes[step : step - ngram_size]

    counts = np.maximum(word_counts - ngram_size + 1, word_counts > 0)
    shingles = hashes[ranges(padded_offsets[:-1], counts)].view(np.int64)
    for text_shingles in np.split(shingles, np.cumsum(counts)[:-1]):
        text_shingles.sort()
    distinct_indices = run_starts(shingles, np.repeat(np.arange(len(counts)), counts))
    return shingles[distinct_indices], np.diff(
        np.searchsorted(distinct_indices, sizes_to_offsets(counts))
    )


def _word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each slice by summing its 8-byte blocks, each mixed with its distance from the end of the slice."""
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (blocks[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + mix64(remaining.astype(np.uint64))
        )

    hashes = hash_blocks(starts, lengths)
    long_slices = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_slices] - 1) // 8
    slice_ids = np.repeat(long_slices, extra_blocks)
    block_offsets = 8 * ranges(np.ones_like(extra_blocks), extra_blocks)
    np.add.at(
        hashes,
        slice_ids,
        hash_blocks(
            starts[slice_ids] + block_offsets, lengths[slice_ids] - block_offsets
        ),
    )
    return hashes
