"""Validate the built-in queries on sample tables against brute force, reference tokenizers and held-out labels."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from curbflow.llm import queries
from curbflow.llm.word_cache import resolve_tokenizer_path
from tests.concurrently import submit_selected_cases
from tests.llm import brute_force


def read_column_by_id(
    folder: str, table_name: str = "documents", column: str = "text"
) -> dict:
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


def check_suffix_array_dedup(rows, folder):
    texts = read_column_by_id(folder)
    assert sorted(rows) == [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, (spans, deduped) in brute_force.find_repeated_spans(
            texts, 100
        ).items()
    ]


def check_sequence_packing(rows, folder):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    sequence_lengths = Counter()
    ids = {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for n, text in read_column_by_id(folder).items()
    }
    for row in sorted(rows, key=lambda row: row.offset):
        piece_tokens = np.array(
            ids[row.doc_id][row.start : row.start + row.length], "<u4"
        )
        assert (row.ids_crc32, row.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(ids[row.doc_id]),
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sequence_lengths.total()
        == sum(map(len, ids.values()))
        > 0.95 * 4096 * len(sequence_lengths)
    )


def check_ngram_jaccard_join(rows, folder):
    expected = brute_force.jaccard_components(read_column_by_id(folder), 4, "0.85")
    assert sorted(rows) == sorted(
        (doc_id, *result) for doc_id, result in expected.items()
    )


def check_sentencepiece_round_trip(rows, folder):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded = {
        doc_id: reference.encode(text)
        for doc_id, text in read_column_by_id(folder).items()
    }
    assert sorted(rows) == sorted(
        (doc_id, len(ids), ids, True) for doc_id, ids in encoded.items()
    )


def check_personal_data(rows, folder):
    texts = read_column_by_id(folder)
    assert len(rows) == len(texts)
    for row in rows:
        spans = brute_force.find_pii_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def check_minimax_shards(rows, folder):
    contents = {
        doc_id: text.encode() for doc_id, text in read_column_by_id(folder).items()
    }
    shard_sizes = Counter()
    assert sorted(row[:3] for row in rows) == sorted(
        (n, len(data) + 1, zlib.crc32(data)) for n, data in contents.items()
    )
    assert len({(contents[row.doc_id], row.shard) for row in rows}) == len(
        set(contents.values())
    )
    for row in rows:
        shard_sizes[row.shard] += row.size
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) < 1.15 * shard_sizes.total() / 16
    )


def check_nearest_neighbours(rows, folder):
    vectors = read_column_by_id(folder, "embeddings", "embedding")
    unit_vectors = {
        vec_id: np.array(vector) / np.linalg.norm(vector)
        for vec_id, vector in vectors.items()
    }
    expected = {
        (query_id, vec_id)
        for query_id in unit_vectors
        if query_id % 50 == 0
        for vec_id in sorted(
            unit_vectors.keys() - {query_id},
            key=lambda i: -unit_vectors[i] @ unit_vectors[query_id],
        )[:5]
    }
    assert len(rows) == len(expected) and len(
        expected & {(row.query_id, row.vec_id) for row in rows}
    ) >= 0.95 * len(expected)


def check_quality_rules(rows, folder):
    texts = read_column_by_id(folder)
    labels = read_column_by_id(folder, "labels", "quality")
    assert sorted(row[:7] for row in rows) == sorted(
        (n, *brute_force.quality_counts(text)) for n, text in texts.items()
    )
    labelled_rows = [row for row in rows if row.doc_id in labels and row.n_words >= 20]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) > 0.95


def check_language_id(rows, folder):
    langs = read_column_by_id(folder, column="lang")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [
                row.lang_pred == langs[row.doc_id] and not row.rejected
                for row in rows
                if row.held_out
            ]
        )
        > 0.95
    )


def check_html_main_text(rows, folder):
    pages = read_column_by_id(folder, "pages", "html")
    assert len(rows) == len(pages)
    for row in rows:
        blocks = re.split(
            "</?(?:p|h1|br|b)>",
            re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1],
        )
        expected = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (row.text, row.n_chars) == (expected, len(expected))


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in list(globals().items())
    if name.startswith("check_")
}


@pytest.fixture(scope="module")
def results(request, spark, data_root):
    def check(name: str) -> None:
        folder = str(data_root / "sf0.001")
        CHECKS[name](getattr(queries, name)(spark, folder).collect(), folder)

    yield from submit_selected_cases(request, check)


@pytest.mark.parametrize("name", CHECKS)
def test_query_returns_expected_results_on_sample_data(request, results, name):
    results[request.node.name].result()


def test_nearest_neighbours_returns_no_rows_for_empty_table(spark, data_root, tmp_path):
    empty_table = pq.read_table(data_root / "sf0.001" / "embeddings.parquet").slice(
        0, 0
    )
    pq.write_table(empty_table, tmp_path / "embeddings.parquet")
    assert queries.nearest_neighbours(spark, str(tmp_path)).collect() == []
