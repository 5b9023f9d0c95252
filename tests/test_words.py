from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from curbflow.operators import words
from curbflow.sources.feeds import CONTROL_WORDS, WORD_EVENTS
from curbflow.streaming.words import (
    start_control_filter,
    start_frequent_words,
    start_joined_texts,
)
from tests.comparing import assert_same_rows
from tests.rows import make_message, make_feed_df


def typed(word: str | None, taxi_id: int = 0) -> dict:
    return make_message(taxi_id=taxi_id, word=word)


def test_prefix_filter_treats_wildcards_as_literals(spark):
    messages_df = make_feed_df(spark, WORD_EVENTS, map(typed, ["%_a", "xya", None]))
    assert_same_rows(
        words.filter_by_prefix(messages_df, "%_").select("word"), [("%_a",)]
    )


def test_empty_blocklist_drops_only_nulls(spark):
    messages_df = make_feed_df(spark, WORD_EVENTS, map(typed, ["", None]))
    assert_same_rows(words.exclude_blocklisted(messages_df, []).select("word"), [("",)])


def test_non_integers_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    messages_df = make_feed_df(spark, WORD_EVENTS, map(typed, ["12", "twelve"]))
    words.convert_or_quarantine(messages_df, str(tmp_path / "bad"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "bad")).select("word", "status"),
        [("twelve", "not_integer")],
    )

    assert_same_rows(
        words.parse_integers(messages_df.filter("word = '12'"), strict=True).select(
            "int_value"
        ),
        [(12,)],
    )
    with pytest.raises(
        PySparkException, match="does not convert to an integer: not_integer"
    ):
        words.parse_integers(messages_df, strict=True).count()


def test_blocking_is_permanent_but_not_retroactive(live):
    live.start(start_control_filter, WORD_EVENTS, CONTROL_WORDS)
    assert live.send(WORD_EVENTS, typed("stop")) == []
    assert [row[-1] for row in live.send(CONTROL_WORDS, make_message(word="stop"))] == [
        "stop"
    ]
    assert live.send(WORD_EVENTS, typed("stop"), typed("Stop"), typed(None)) == []
    assert [row[-1] for row in live.send(CONTROL_WORDS, make_message(word=None))] == [
        "Stop"
    ]


def test_emits_concatenated_text_per_sender_on_each_update(live):
    live.start(start_joined_texts, WORD_EVENTS)
    first_batch = live.send(WORD_EVENTS, typed("a", 1), typed("b", 1), typed("x", 2))
    assert [row[:3] for row in first_batch] == [(1, "ab", 2), (2, "x", 1)]
    assert [
        row[:3]
        for row in live.send(WORD_EVENTS, typed("", 1), typed(None, 2), typed("c", 1))
    ] == [(1, "abc", 4)]


def test_frequent_word_estimates_stay_within_error_bound_on_sketch_overflow(live):
    common_words = ["", "a", "A"] * 400 + ["just"] * 301 + ["short"] * 239
    input_words = (
        common_words
        + [f"rare {number}" for number in range(60_000 - len(common_words))]
        + [None] * 500
    )
    random.Random(1).shuffle(input_words)
    live.start(start_frequent_words, WORD_EVENTS)
    live.send(WORD_EVENTS, *map(typed, input_words[:25_000]))
    results = live.send(WORD_EVENTS, *map(typed, input_words[25_000:]))

    exact_counts = Counter(input_words)
    assert {word for word, _, _ in results} == {"", "a", "A", "just"}
    assert all(
        abs(estimate - exact_counts[word]) <= 60 and total == 60_000
        for word, estimate, total in results
    )
    assert live.state_rows() == 1
