from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from curbflow.llm.queries import WORD_TOKENIZER
from curbflow.llm.word_cache import resolve_tokenizer_path
from tests.concurrently import submit_selected_cases
from tests.llm.texts import (
    SYLLABLES,
    documents,
    make_edge_case_documents,
    generate_prose,
)

EXPECTED_ROW_COUNTS = {
    "language_id": 4,
    "ngram_jaccard_join": 6,
    "suffix_array_dedup": 7,
    "personal_data": 7,
}


@pytest.fixture(scope="module")
def results(request, spark):
    def check(name: str, is_empty: bool) -> None:
        docs_df = make_edge_case_documents(spark).filter(F.lit(not is_empty))
        result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, "unused")
        rows = result_df.collect()
        if name in EXPECTED_ROW_COUNTS:
            assert result_df.dtypes == docs_df.dtypes and len(rows) == (
                0 if is_empty else EXPECTED_ROW_COUNTS[name]
            )
            assert all(
                row.n_chars == (None if row.text is None else len(row.text))
                for row in rows
            )
        else:
            assert sum(row.start == 0 for row in rows) == docs_df.count()

    yield from submit_selected_cases(request, check)


@pytest.mark.parametrize("is_empty", [False, True], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_cases_and_preserves_schema(
    request, results, name, is_empty
):
    results[request.node.name].result()


def test_pipeline_applies_all_stages_end_to_end(spark, tmp_path):
    rows = [
        (n, generate_prose(n, 150, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 10)
    ]
    unique = generate_prose(50, 100)
    duplicate = rows[0][1][:400]
    clean = generate_prose(51, 80) + " the an" * 4
    # The name and email address are synthetic.
    injected = {
        40: "12345",
        41: rows[3][1] + " the",
        42: f"{unique}\n{duplicate}",
        43: f"{clean} Qux x@example.com",
    }
    injected_rows = [(doc_id, text, None) for doc_id, text in injected.items()]
    documents(spark, rows + injected_rows, "lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )

    expected = {doc_id: text for doc_id, text, _ in rows} | {
        42: unique,
        43: f"{clean} [REMOVED] [EMAIL]",
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {
        piece.doc_id: np.frombuffer(piece.ids, "<u4").tolist() for piece in pieces
    } == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in expected.items()
    }
