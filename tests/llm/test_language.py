from __future__ import annotations

import numpy as np
import pytest

from curbflow.llm.language import drop_rejected, identify_language, train_language_model
from tests.comparing import assert_same_rows
from tests.llm.texts import SYLLABLES, documents, generate_prose


def make_labelled_documents(spark, seeds: range, n_words: int):
    return documents(
        spark,
        [
            (n, generate_prose(n, n_words, lang), lang)
            for n in seeds
            for lang in SYLLABLES
        ],
        "lang string",
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(
        make_labelled_documents(spark, range(100), 80), max_examples=150
    )


def test_predictions_on_unseen_short_texts_are_accurate_and_calibrated(spark, model):
    rows = identify_language(
        make_labelled_documents(spark, range(1000, 1300), 3), model
    ).collect()
    accuracy = np.mean([row.lang_pred == row.lang for row in rows])
    assert (
        accuracy > 0.98 and abs(np.mean([row.score for row in rows]) - accuracy) < 0.03
    )


def test_classifies_full_text_and_rejects_unknown_languages(spark, model):
    texts = [
        generate_prose(1, 3000, "aa") + generate_prose(2, 60_000, "cc"),
        "совсем другое письмо",
        None,
        "",
        "12 + ½ 😀",
    ]
    docs_df = documents(
        spark, [(n, text, "clash") for n, text in enumerate(texts)], "score string"
    )
    mostly_cc, unknown, *non_alphabetic = (
        identify_language(docs_df, model).orderBy("doc_id").collect()
    )
    assert (mostly_cc.lang_pred, mostly_cc.rejected) == ("cc", False)
    assert unknown.lang_pred in SYLLABLES and unknown.rejected
    assert {(row.lang_pred, row.score, row.rejected) for row in non_alphabetic} == {
        ("und", 0.0, True)
    }
    assert_same_rows(drop_rejected(docs_df, model), [(0, texts[0], "clash")])


def test_training_is_invariant_to_partitioning_and_duplicates(spark, model):
    docs_df = make_labelled_documents(spark, range(100), 80)
    retrained = train_language_model(
        docs_df.union(docs_df.filter("doc_id < 30")).repartition(5), max_examples=150
    )
    assert np.array_equal(retrained.embeddings, model.embeddings)


def test_untrained_model_rejects_only_texts_without_letters(spark):
    docs_df = documents(
        spark, [(1, "some text", None), (2, "123", "aa")], "lang string"
    )
    predictions_df = identify_language(docs_df, train_language_model(docs_df))
    assert_same_rows(
        predictions_df.select("doc_id", "lang_pred", "rejected"),
        [(1, "und", False), (2, "und", True)],
    )
