"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import random

from curbflow.llm.privacy import BASE_PATTERNS, Policy, find_personal_data, sanitise
from tests.comparing import assert_same_rows
from tests.llm.brute_force import find_pii_spans
from tests.llm.texts import documents

PARTS = [
    *"a.@-+ (1)0😀\n_",
    "x@y.z",
    "1.2.3.4",
    "256",
    "0000000255",
    "4111 1111 1111 1111",
    "+1 (555) 010-0199",
    "٣",
]


def test_pii_spans_match_brute_force_on_adversarial_input(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(12))) for _ in range(1500)]
    texts += [
        None,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "7" * 20_000,
        "a@b" + ".c" * 20_000,
        "x@y.z 😀 " * 5000,
    ]
    spans_by_id = {
        row.doc_id: row.spans
        for row in find_personal_data(documents(spark, enumerate(texts))).collect()
    }
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span) for span in spans_by_id[doc_id] if span.kind in BASE_PATTERNS
        ] == find_pii_spans(text)


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    expected = {
        "mail Marlowe or Zyx at m@example.com": "mail Mar* or [REMOVED] at [EMAIL]",
        "at M@example.com, mail zyx or marlowe or ZYX": "at [EMAIL], mail [REMOVED] or mar* or [REMOVED]",
        "mail Onceonly at 10.0.0.1 😀": "mail Onceonly at [IP] 😀",
        "+000000000000 or mail": "[PHONE] or mail",
        "Grey Fever or quillex": "[PROTECTED] or [REMOVED]",
        "quillex at grey fever": "[REMOVED] at [PROTECTED]",
        "a" * 300_000 + " b@example.com": "a" * 300_000 + " [EMAIL]",
        None: None,
    }
    texts = [
        *expected,
        "mail Onceonly at 10.0.0.1 😀",
        *["mail or call at the market"] * 200,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    sanitised_df = sanitise(
        documents(spark, rows), Policy(min_texts=2, protected=("grey fever",))
    )
    assert_same_rows(
        sanitised_df, [(doc_id, expected.get(text, text)) for doc_id, text in rows]
    )


def test_default_policy_flags_rare_word_near_entity(spark):
    texts = [
        "call Qux at 10.0.0.1" + " at" * 8 + " Faraway",
        "Elsewhere at",
        *["call at"] * 50,
    ]
    spans_df = find_personal_data(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(spans_df, [(0, "removed", 5, 8), (0, "ip", 12, 20)])


def test_term_is_scored_and_redacted_at_any_distance_from_entity(spark):
    padding = " at" * 30
    expected = {
        f"Zorblat{padding} z@example.com": f"[REMOVED]{padding} [EMAIL]",
        f"z@example.com{padding} Zorblat": f"[EMAIL]{padding} [REMOVED]",
        "Quillex 10.0.0.1": "[REMOVED] [IP]",
        **{
            f"Quillex{padding * n} 10.0.0.1": f"[REMOVED]{padding * n} [IP]"
            for n in range(1, 10)
        },
        f"Marlowe{padding} marlowe@example.com": f"[REMOVED]{padding} [EMAIL]",
    }
    rows = list(enumerate([*expected, *["call at"] * 200]))
    assert_same_rows(
        sanitise(documents(spark, rows)),
        [(n, expected.get(text, text)) for n, text in rows],
    )


def test_policy_can_flag_distant_term_from_single_cooccurrence(spark):
    docs_df = documents(
        spark, enumerate(["10.0.0.1" + " at" * 8 + " Faraway", *["call at"] * 50])
    )
    spans_df = find_personal_data(docs_df, Policy(min_far_texts=1)).selectExpr(
        "doc_id", "inline(spans)"
    )
    assert_same_rows(spans_df, [(0, "ip", 0, 8), (0, "removed", 33, 40)])


def test_invalid_and_adjacent_matches_do_not_truncate_context_window(spark):
    expected = {
        "Zorblat, exp 12/27, card 4111 1111 1111 1111": "[REMOVED], exp 12/27, card [CARD]",
        "5555 5555 5555 4444 exp 12/27 at at at at Qux Ninth": "[CARD] exp 12/27 at at at at [REMOVED] Ninth",
        "Beyond Vex"
        + " at" * 7
        + " 10.0.0.1 10.9.9.9": "Beyond [REMOVED]"
        + " at" * 7
        + " [IP] [IP]",
        "card exp 12/27 at 10.0.0.1": "card exp 12/27 at [IP]",
    }
    rows = list(
        enumerate(
            [
                *expected,
                *["card exp 12/27 at 10.0.0.1"] * 20,
                *["card exp 12/27 at"] * 200,
                "Vex",
            ]
        )
    )
    assert_same_rows(
        sanitise(documents(spark, rows)),
        [(n, expected.get(text, text)) for n, text in rows],
    )
