from __future__ import annotations

import random
from functools import partial

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from curbflow.llm import jaccard
from curbflow.llm.components import connected_components
from curbflow.llm.jaccard import drop_near_duplicates, near_duplicate_groups
from curbflow.llm.shingles import shingle_sets
from tests.comparing import assert_same_rows
from tests.llm.brute_force import jaccard_components, shingles
from tests.llm.texts import documents, generate_prose

TEXT = st.lists(
    st.sampled_from([*"aAÉé \t\n\0\x1c\xa0", "longerthaneight", " a b "]), max_size=20
).map("".join)


def assert_equals_brute_force(
    spark, texts: list[str | None], shingle_size: int, threshold: str, **options
) -> None:
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), shingle_size, float(threshold), **options
    )
    expected = jaccard_components(dict(enumerate(texts)), shingle_size, threshold)
    assert_same_rows(
        groups_df.drop("text"),
        [(doc_id, *result) for doc_id, result in expected.items()],
    )


@settings(deadline=None, database=None)
@given(TEXT, TEXT, st.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlap(left, right, shingle_size):
    hashes, (_, offset, _) = shingle_sets(pa.array([left, right]), shingle_size)
    assert (offset, len(hashes) - offset) == (
        len(shingles(left, shingle_size)),
        len(shingles(right, shingle_size)),
    )
    assert len(set(hashes)) == len(
        shingles(left, shingle_size) | shingles(right, shingle_size)
    )


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    def make_text(prefix: str, start: int, shingle_count: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(start, start + shingle_count + 3))

    long_text = generate_prose(1, 30_000)
    texts = [
        make_text("a", 0, 20),
        make_text("a", 0, 17),
        make_text("b", 0, 100),
        make_text("b", 0, 84),
    ]
    texts += [make_text("c", 4 * step, 60) for step in (5, 1, 3, 0, 4, 2, 6)]
    texts += [
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "two words more",
        "É",
        "é",
        long_text,
        f"{long_text} and more",
    ]
    assert_equals_brute_force(spark, texts, 4, "0.85")


def test_striping_large_blocks_preserves_groups(spark):
    rng = random.Random(2)

    def mutate_words(words: list[str], n_edits: int) -> list[str]:
        replacements = {
            rng.randrange(len(words)): f"new{rng.randrange(2)}" for _ in range(n_edits)
        }
        return [replacements.get(i, word) for i, word in enumerate(words)]

    base_variants = [
        mutate_words(generate_prose(3, 60).split(), rng.randrange(5)) for _ in range(40)
    ]
    texts = [
        " ".join(mutate_words(rng.choice(base_variants), rng.randrange(4)))
        for _ in range(400)
    ]
    assert_equals_brute_force(spark, texts, 3, "0.8", stripe_rows=8)


def test_groups_match_brute_force_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(
        jaccard, "join_lookup", partial(jaccard.join_lookup, max_broadcast_bytes=0)
    )
    texts = [
        f"{generate_prose(n % 5, 20 + 20 * (n % 5))} end{n % 40} {n % 3}"
        for n in range(120)
    ]
    assert_equals_brute_force(spark, texts, 4, "0.85")


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_prose(4, 200)
    other_text = generate_prose(5, 200)
    rows = [
        (5, text),
        (5, text),
        (5, other_text),
        (7, f"{text} end"),
        (None, text),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    assert_same_rows(
        drop_near_duplicates(documents(spark, rows)), [rows[0], rows[2], *rows[5:]]
    )


def test_connected_components_resolves_long_chain_to_one_root_and_ignores_self_loops(
    spark,
):
    nodes = random.Random(0).sample(range(40), 40)
    edges_df = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (7, 7), (50, 50)], "node long, root long"
    )
    assert_same_rows(
        connected_components(edges_df), [(node, 0) for node in range(1, 40)]
    )
