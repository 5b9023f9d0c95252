"""Check that every operator handles nulls in any column, duplicate rows, column name collisions and empty tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from curbflow.llm import (
    jaccard,
    language,
    main_text,
    packing,
    privacy,
    quality,
    sentence_pieces,
    sharding,
)
from curbflow.llm.queries import PIECE_MODEL, token_pieces
from curbflow.llm.substring_dedup import find_repeats
from curbflow.llm.word_cache import resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.concurrently import submit_selected_cases
from tests.llm.texts import EDGE_CASE_ROWS, make_edge_case_documents

OPERATORS = {
    "repeats": (find_repeats, "removed kept"),
    "packing": (
        lambda df: packing.pack(df.withColumn("length", F.lit(9))).drop("length"),
        "sequence_id offset",
    ),
    "groups": (jaccard.near_duplicate_groups, "n_shingles component_id"),
    "pieces": (
        lambda df: sentence_pieces.encode(df, resolve_tokenizer_path(PIECE_MODEL)),
        "ids",
    ),
    "privacy": (privacy.find_personal_data, "spans"),
    "shards": (sharding.assign_shards, "shard slot"),
    "quality": (
        lambda df: quality.evaluate_quality(
            df, quality.learn_references(df, min_documents=1)
        ),
        "n_words word_chars n_symbols n_dup_lines n_repeat_words char_distance word_distance base_failed kept",
    ),
    "language": (
        lambda df: language.identify_language(df, language.train_language_model(df)),
        "lang_pred score rejected",
    ),
    "html": (
        lambda df: main_text.extract_main_text(
            df.withColumn("html", F.col("text"))
        ).drop("html"),
        "text",
    ),
}


@pytest.fixture(scope="module")
def results(request, spark):
    def check(name: str, is_empty: bool) -> None:
        (operator, added_columns), docs_df = OPERATORS[name], make_edge_case_documents(
            spark
        ).filter(F.lit(not is_empty))
        result_df = operator(docs_df)
        passthrough_df = docs_df.drop(*added_columns.split())
        assert sorted(result_df.columns) == sorted(
            [*passthrough_df.columns, *added_columns.split()]
        )
        assert_same_rows(
            result_df.toArrow().select(passthrough_df.columns), passthrough_df
        )

    yield from submit_selected_cases(request, check)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_columns(request, results, name, is_empty):
    results[request.node.name].result()


def test_every_row_is_tokenized(spark):
    assert token_pieces(make_edge_case_documents(spark)).filter(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)
