"""Cache token ids per distinct word, since most words in a batch have been seen before."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbflow.llm.batches import list_array, list_lengths, sizes_to_offsets

MAX_CACHE_BYTES = 32 * 2**20

_MAX_CHUNKS = 256


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, falling back to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


class WordCache:
    """Per-worker token id cache of up to ``max_bytes``, with no eviction. Uncached words are encoded once per batch."""

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        max_bytes: int = MAX_CACHE_BYTES,
    ) -> None:
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each text, given as a list of words."""
        pa.default_memory_pool().release_unused()
        words = pc.dictionary_encode(texts.flatten())
        ids = self._look_up(words.dictionary.cast(pa.string())).take(words.indices)
        return list_array(
            ids.flatten(), ids.offsets.to_numpy()[sizes_to_offsets(list_lengths(texts))]
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        indices = pc.index_in(self._words, value_set=unique_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(unique_words)), hits)
        new_words = unique_words.take(misses)
        ids = self._ids.filter(indices.is_valid()).chunks
        if len(misses):
            ids.append(self._encode_words(new_words))
            if (
                self._words.nbytes + self._ids.nbytes < self._max_bytes
                and self._ids.num_chunks < _MAX_CHUNKS
            ):
                self._words = pa.chunked_array([*self._words.chunks, new_words])
                self._ids = pa.chunked_array([*self._ids.chunks, ids[-1]])
        return (
            pa.chunked_array(ids, self._ids.type)
            .combine_chunks()
            .take(np.argsort(np.concatenate([hits, misses])))
        )
