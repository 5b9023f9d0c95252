from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from curbflow.llm.quality import (
    jensen_shannon_distance,
    evaluate_quality,
    learn_references,
)
from tests.comparing import assert_same_rows
from tests.llm.brute_force import quality_counts
from tests.llm.texts import SYLLABLES, documents, generate_prose

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(*probabilities: float) -> float:
        return -sum(p * math.log2(p) for p in probabilities)

    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.2, 0.8], [0.6, 0.1]),
    ]
    distances = (
        spark.range(1)
        .select(*(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs))
        .first()
    )
    expected_distance = math.sqrt(
        entropy(0.4, 0.45, 0.15) - (entropy(0.2, 0.8) + entropy(0.6, 0.1, 0.3)) / 2
    )
    assert list(distances) == pytest.approx([0, 1, expected_distance])


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a ",
        "a ",
        "a a ",
        "b ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
        "\xa0",
        "😀",
        "<#>",
        "\n \n",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(400)]
    vocab = [f"w{n}" for n in range(100)]
    texts += [
        None,
        "a " * 8,
        "a " * 9,
        " ".join(vocab[:85] + vocab[:15]),
        generate_prose(1, 50_000) + " " + generate_prose(1, 900),
    ]
    scored_df = evaluate_quality(documents(spark, enumerate(texts)), references=[])
    expected = [
        (n, *counts, not counts[-1])
        for n, counts in enumerate(map(quality_counts, texts))
    ]
    assert_same_rows(scored_df.select("doc_id", *COUNTS, "kept"), expected)


def test_rejects_out_of_distribution_texts_and_keeps_mislabelled_texts(spark):
    clean_rows = [
        (generate_prose(seed, 20 + 7 * seed, language), language)
        for language in SYLLABLES
        for seed in range(60)
    ]
    clean_rows += [
        (generate_prose(99, 300, "bb"), None),
        (generate_prose(98, 300, "cc"), "aa"),
    ]
    # Synthetic low-quality texts: all caps, symbol-heavy, and with stop words removed.
    text = generate_prose(97, 400)
    outliers = [
        text.upper(),
        text.replace(" ", "### "),
        " ".join(word for word in text.split() if len(word) > 4),
    ]
    docs_df = documents(
        spark,
        [(0, *row) for row in clean_rows]
        + [(1, outlier, "aa") for outlier in outliers],
        "lang string",
    )

    references = learn_references(docs_df)
    assert sorted(reference.language for reference in references) == sorted(SYLLABLES)
    counts_df = (
        evaluate_quality(docs_df, references)
        .groupBy("doc_id", "base_failed", "kept")
        .count()
    )
    assert_same_rows(counts_df, [(0, False, True, 182), (1, False, False, 3)])


def test_stop_word_counts_are_case_insensitive(spark):
    texts = [generate_prose(seed, 200, "bb") for seed in range(5)]
    (lowercase_ref,) = learn_references(
        documents(spark, [(0, text, "bb") for text in texts], "lang string")
    )
    (titlecase_ref,) = learn_references(
        documents(spark, [(0, text.title(), "bb") for text in texts], "lang string")
    )
    assert titlecase_ref.words == lowercase_ref.words

    scored_df = evaluate_quality(
        documents(spark, enumerate([texts[0], texts[0].title(), texts[0].upper()])),
        [lowercase_ref],
    )
    (distance,) = {row.word_distance for row in scored_df.collect()}
    assert distance < 0.2
