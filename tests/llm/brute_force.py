"""Brute-force reference implementations used to verify the operators."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from fractions import Fraction

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def find_repeated_spans(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Map each document ID to the byte spans covered by previously seen windows and the remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        content = (texts[doc_id] or "").encode()
        mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_repeated in zip(content, mask) if not is_repeated
        )
    return result


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def jaccard_components(
    texts: dict[int, str | None], shingle_size: int, threshold: str
) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and the smallest ID in its connected component."""
    shingles_by_id = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    components = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for doc_id, doc_shingles in shingles_by_id.items():
        for other, overlap in Counter(
            other for shingle in doc_shingles for other in inverted_index[shingle]
        ).items():
            if Fraction(
                overlap, len(doc_shingles) + len(shingles_by_id[other]) - overlap
            ) >= Fraction(threshold):
                merged = components[doc_id] | components[other]
                components.update(dict.fromkeys(merged, merged))
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(doc_shingles), min(components[doc_id]))
        for doc_id, doc_shingles in shingles_by_id.items()
    }


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Return validated matches of the unoptimized PII patterns, sorted by start offset and then by kind."""

    def get_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value: str) -> bool:
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(get_digits(value)[::-1])
        )
        return 12 <= len(get_digits(value)) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> tuple[int, int, int, int, int, bool]:
    """Return the word, word character, symbol, duplicate line and repeated word counts, plus a failure flag."""
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, window in enumerate(ngrams)
            if counts[window] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )
