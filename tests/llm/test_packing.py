from __future__ import annotations

from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbflow.llm.packing import assemble_sequences, tokenize_into_pieces, pack
from curbflow.llm.packing_plan import (
    enumerate_length_combinations,
    plan_packing,
    solve_repeats,
)
from curbflow.llm.queries import WORD_TOKENIZER
from curbflow.llm.word_cache import WordCache, resolve_tokenizer_path
from tests.llm.texts import documents, generate_prose

TEXTS = [
    None,
    "",
    " \n",
    "It's 12 É́ ́x\xa0y\x1fΣ.",
    "a<|endoftext|>b",
    generate_prose(1, 3000),
    "twin",
    "twin",
]


def test_enumerates_all_length_combinations_that_fill_window():
    expected = {
        parts[::-1]
        for parts in combinations_with_replacement(range(13), 4)
        if sum(parts) == 12
    }
    assert sorted(map(tuple, enumerate_length_combinations(12, 4))) == sorted(expected)


def test_least_squares_finds_perfect_packing_missed_by_greedy_algorithm():
    histogram = np.bincount([5, 3, 2] * 100 + [4, 3, 3] * 100, minlength=11)
    assert sum(pattern.repeats for pattern in plan_packing(histogram, depth=1)) > 200
    assert sum(pattern.repeats for pattern in plan_packing(histogram, depth=3)) == 200


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=16),
    st.integers(1, 4),
)
def test_plan_is_least_squares_optimal_and_packs_each_piece_once(counts, depth):
    histogram = np.array([0, *counts])
    window = len(counts)
    packed_counts = Counter()
    for lengths, repeats in plan_packing(histogram, depth):
        assert sum(lengths.elements()) <= window
        packed_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert [packed_counts[length] for length in range(window + 1)] == histogram.tolist()

    if any(counts):
        combinations = enumerate_length_combinations(window, depth)
        matrix = np.array(
            [
                np.bincount(combination, minlength=window + 1)
                for combination in combinations
            ]
        )
        repeats = solve_repeats(combinations, histogram)
        gradient = (
            matrix
            @ ((histogram - repeats @ matrix) * (np.arange(window + 1) / window) ** 2)
            / max(counts)
        )
        assert (
            repeats.min() >= 0
            and gradient.max() < 1e-5
            and np.allclose(gradient[repeats > 0], 0, atol=1e-5)
        )


@pytest.mark.parametrize("max_bytes", [0, 10**6])
def test_cached_words_are_encoded_once_with_consistent_ids(max_bytes):
    cache_misses = []

    def encode(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            [list(word.encode()) for word in words.to_pylist()], pa.list_(pa.int32())
        )

    cache = WordCache(encode, max_bytes)
    assert cache.encode(pa.array([["a", "b", "a"], []])).to_pylist() == [
        [97, 98, 97],
        [],
    ]
    assert cache.encode(pa.array([["cc"], ["b", "a"]])).to_pylist() == [
        [99, 99],
        [98, 97],
    ]
    assert len(cache_misses) == (3 if max_bytes else 5)


@pytest.mark.parametrize(
    ("name", "word_by_word"), [(WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_sequences_contain_each_token_exactly_once(spark, name, word_by_word):
    texts = TEXTS + [generate_prose(seed, seed % 23) for seed in range(200)]
    packed_df = pack(
        tokenize_into_pieces(
            documents(spark, enumerate(texts)),
            resolve_tokenizer_path(name),
            2,
            64,
            word_by_word,
        ),
        64,
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed_df, 64, pad_id=70_000).collect()
    }
    token_ids = {
        sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for sequence_id, row in sequences.items()
    }

    reconstructed = [[] for _ in texts]
    for piece in packed_df.orderBy("doc_id", "start").collect():
        assert piece.start == len(reconstructed[piece.doc_id])
        reconstructed[piece.doc_id] += token_ids[piece.sequence_id][
            piece.offset : piece.offset + piece.length
        ]
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    assert reconstructed == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for text in texts
    ]

    assert sorted(sequences) == list(range(len(sequences)))
    assert (
        sum(row.n_tokens for row in sequences.values())
        == sum(map(len, reconstructed))
        > 0.98 * 64 * len(sequences)
    )
    for sequence_id, row in sequences.items():
        assert token_ids[sequence_id][row.n_tokens :] == [70_000] * (
            64 - row.n_tokens
        ) * (row.n_tokens.bit_count() != 1)


def test_pack_rejects_piece_longer_than_window(spark):
    pieces_df = spark.range(1).select(
        F.lit(1).alias("doc_id"), F.lit(0).alias("start"), F.lit(65).alias("length")
    )
    with pytest.raises(ValueError, match="longer than the window"):
        pack(pieces_df, 64)


@pytest.mark.parametrize(
    ("lengths", "sequences"),
    [([20] * 2040, 10), ([1] * 4096, 1), ([2033] * 20 + [30] * 10, 10)],
    ids=range(3),
)
def test_pack_fills_sequences_using_exact_lengths(spark, lengths, sequences):
    pieces_df = documents(
        spark,
        [(n, "", 0, length) for n, length in enumerate(lengths)],
        "start long, length long",
    )
    sequence_lengths = dict(
        pack(pieces_df).groupBy("sequence_id").agg(F.sum("length")).collect()
    )
    assert sorted(sequence_lengths) == list(range(sequences))
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) == sum(lengths)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**9]), min_size=1, max_size=60),
    st.integers(1, 12),
)
def test_plan_with_length_buckets_packs_each_piece_once(counts, n_buckets):
    packed_counts = Counter()
    for lengths, repeats in plan_packing(np.array([0, *counts]), 4, n_buckets):
        assert repeats > 0 and 0 < sum(lengths.elements()) <= len(counts)
        packed_counts.update(
            {length: count * repeats for length, count in lengths.items()}
        )
    assert [packed_counts[length + 1] for length in range(len(counts))] == counts
