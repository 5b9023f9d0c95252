from __future__ import annotations

import random
from functools import partial

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import substring_dedup
from curbflow.llm.anchors import find_anchor_runs
from curbflow.llm.batches import sizes_to_offsets
from curbflow.llm.substring_dedup import find_repeats, remove_repeats
from curbflow.llm.suffix_sort import sort_suffixes
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_repeated_spans
from tests.llm.texts import documents, generate_prose

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"\xff", b"a", b"ab" * 9, b"a" * 23]), max_size=25
).map(b"".join)


def assert_equals_brute_force(spark, texts: dict[int, str | None], **options) -> None:
    rows = find_repeats(documents(spark, texts.items()), **options).collect()
    assert len(rows) == len(texts)
    by_id = {row.doc_id: (list(map(tuple, row.removed)), row.kept) for row in rows}
    assert by_id == find_repeated_spans(texts, options["window"])


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES, st.integers(1, 60), st.integers(1, 20))
def test_sort_suffixes_orders_by_prefix_and_marks_ties(content, depth, shallow_depth):
    suffixes, differs = sort_suffixes(
        np.frombuffer(content, np.uint8), np.arange(len(content)), depth, shallow_depth
    )
    prefixes = [
        content[start : start + depth].ljust(depth, b"\0") for start in suffixes
    ]
    assert sorted(suffixes) == list(range(len(content))) and prefixes == sorted(
        prefixes
    )
    assert differs.tolist() == [
        prefix != previous for prefix, previous in zip(prefixes, [None, *prefixes])
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=5),
    st.integers(1, 12),
    st.integers(0, 20),
)
def test_anchor_runs_cover_each_window_once_with_consistent_anchors(
    texts, anchor_length, extra_length
):
    window = anchor_length + extra_length
    offsets = sizes_to_offsets(np.array(list(map(len, texts))))
    runs = find_anchor_runs(
        np.frombuffer(b"".join(texts), np.uint8), offsets, window, anchor_length
    )
    covered, anchors = [], {}
    for text_index, first, count, anchor, may_repeat in zip(*runs):
        contents = [
            texts[text_index][start : start + window]
            for start in range(first, first + count)
        ]
        covered += [(text_index, start) for start in range(first, first + count)]
        assert all(
            anchors.setdefault(content, anchor) == anchor for content in contents
        )
        assert may_repeat or len(set(contents)) == count
    assert covered == [
        (n, start)
        for n, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]


def test_find_repeats_handles_duplicates_shared_passages_and_long_texts(spark):
    passage = generate_prose(1, 60)
    long_text = generate_prose(2, 40_000)
    texts = {
        -5: f"{generate_prose(3, 30)} {passage}",
        0: None,
        1: "",
        2: passage[:99],
        3: passage[:100],
        4: passage + passage,
        7: long_text + passage + long_text[5000:60_000],
        8: long_text,
        9: "x" * 100,
        10: "x" * 300_000,
        11: "é😀 " * 40,
        12: passage[:60] + "\0" + passage[61:],
    }
    assert_equals_brute_force(spark, texts, window=100)


def test_splitting_oversized_families_preserves_matches(spark):
    rng = random.Random(0)
    base_text = generate_prose(4, 30)

    def make_variant() -> str:
        pos = rng.randrange(len(base_text))
        return f"{rng.random()}{base_text[:pos]}{rng.choice('XYZ')}{base_text[pos:]}"

    texts = [make_variant() for _ in range(300)] + [
        "-" * length for length in range(35, 200, 3)
    ]
    assert_equals_brute_force(
        spark, dict(enumerate(texts)), window=40, max_family_bytes=2000
    )


def test_oversized_family_lookup_works_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(
        substring_dedup,
        "join_lookup",
        partial(substring_dedup.join_lookup, max_broadcast_bytes=0),
    )
    base_text = generate_prose(6, 30)
    texts = {
        pos: f"{base_text[:pos]}X{base_text[pos:]}"
        for pos in range(0, len(base_text), 2)
    }
    assert_equals_brute_force(spark, texts, window=40, max_family_bytes=8000)


def test_remove_repeats_handles_null_or_duplicate_ids_and_split_utf8_characters(spark):
    passage = generate_prose(5, 40)
    rows = [
        (1, f"é{passage}é"),
        (1, f"é{passage}é"),
        (2, f"aũ{passage}èb"),
        (2, "other"),
        (None, passage),
        (3, None),
    ]
    expected = [*rows[:2], (2, "ab"), (2, "other"), (None, ""), (3, None)]
    assert_same_rows(remove_repeats(documents(spark, rows)), expected)
