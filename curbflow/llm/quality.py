"""Flag documents whose character or common-word distribution matches no language, using only built-in functions.

Each language reference is a pair of histograms learned from the whole corpus. Documents are compared with them using
the base-2 Jensen-Shannon distance, which ranges from 0 to 1. Evaluation takes a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.documents import temp_column_name, text_or_empty, split_words
from curbflow.llm.expressions import nested_literal, let
from curbflow.llm.tables import scratch_tables

COMMON_WORDS = 24
MAX_LANGUAGES = 256

# The character classes are spaces, lowercase or caseless letters, the rare classes below, and everything else.
_LOWERCASE_LETTERS = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_RARE_CLASSES = {
    "capitals": r"[\p{Lu}\p{Lt}]+",
    "punctuation and line ends": r"""[.,;:?'"()\s\p{Pd}\p{Pi}\p{Pf}]+""",
    "digits": r"\p{N}+",
}
_CLASS_COUNT = len(_RARE_CLASSES) + 3
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 8
_HASHED_POSITIONS = (0, 2, 5, 7)
# Total weight per document, split evenly across its words so that a few long documents cannot skew a reference.
_VOTE_SCALE = 10**7


@dataclass(frozen=True)
class LanguageReference:
    """A language's expected relative frequency of each character class and each word common in any language."""

    language: str
    classes: list[float]
    words: dict[str, float]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    A histogram of ``n`` items is only checked once ``n`` reaches a minimum. Sampling noise adds a squared distance
    proportional to ``1 / n``, so the effective threshold is ``sqrt(max_distance ** 2 + noise / n)``.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.15
    char_noise: float = 16.0
    min_judged_chars: int = 80
    max_word_distance: float = 0.2
    word_noise: float = 7.0
    min_judged_words: int = 50


def learn_references(
    docs: DataFrame,
    common_words: int = COMMON_WORDS,
    min_documents: int = 5,
    max_languages: int = MAX_LANGUAGES,
) -> list[LanguageReference]:
    """Build a reference for each of the most frequent ``lang`` values from its non-blank documents.

    Character class frequencies are medians and word frequencies are means across documents, so both are robust to
    outliers. Rows with a null ``lang`` and languages with fewer than ``min_documents`` documents are ignored.
    """
    texts = docs.select(F.col("lang").cast("string"), text_or_empty().alias("text"))
    texts = texts.filter(F.isnotnull("lang") & F.col("text").rlike(r"\S"))
    class_shares = let(
        _rare_characters(F.col("text")),
        lambda rare_chars: _class_shares(F.col("text"), rare_chars),
    )
    shares = texts.select(
        "lang", F.explode_outer(F.array(class_shares)).alias("shares")
    )
    medians = F.array(
        *(F.median(F.round(F.col("shares")[i], 3)) for i in range(_CLASS_COUNT))
    )
    languages = shares.groupBy("lang").agg(
        medians.alias("classes"), F.count("*").alias("documents")
    )
    languages = languages.filter(F.col("documents") >= min_documents).orderBy(
        F.desc("documents"), "lang"
    )
    languages = languages.limit(max_languages).collect()

    word_shares = _word_shares(texts, [row.lang for row in languages], common_words)
    return [
        LanguageReference(row.lang, _normalized(row.classes), word_shares[row.lang])
        for row in languages
    ]


def evaluate_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add count metrics, the distances to the nearest reference, and a ``kept`` flag.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier line) and ``n_repeat_words`` (words covered by repeated 8-word windows). ``base_failed`` flags too few
    words or too many repeated words; null and empty texts have all-zero counts and so fail. ``char_distance`` and
    ``word_distance`` are null, and their checks are skipped, if the text is too short or there are no references.
    Each row is evaluated on its text alone, regardless of ``lang``.
    """
    text = text_or_empty()
    temp_cols = [
        temp_column_name(name) for name in ("words", "rare", "hashes", "measures")
    ]
    words, rare_chars, hashes, metrics_col = map(F.col, temp_cols)
    n_words = F.col("n_words")
    n_chars = F.length(text)
    char_distance = F.when(
        n_chars >= rules.min_judged_chars,
        _char_distance(_class_shares(text, rare_chars), references),
    )
    word_distance = F.when(
        F.size(words) >= rules.min_judged_words, _word_distance(text, words, references)
    )
    metrics = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.regexp_count(rare_chars, F.lit(f"[{_SYMBOLS}]")).cast("long"),
        "n_dup_lines": _count_duplicate_lines(text).cast("long"),
        "n_repeat_words": _count_repeated_words(words, hashes),
        "char_distance": char_distance,
        "word_distance": word_distance,
    }
    metrics_struct = F.struct(*(value.alias(name) for name, value in metrics.items()))
    metrics_df = docs.drop(*metrics)
    for name, value in zip(
        temp_cols,
        (
            split_words(text),
            _rare_characters(text),
            _window_hashes(words),
            metrics_struct,
        ),
    ):
        metrics_df = metrics_df.withColumn(name, value)
    # Emit the metrics from a generator so they are computed once, however often downstream filters reference them.
    metrics_df = metrics_df.select("*", F.inline(F.array(metrics_col))).drop(*temp_cols)

    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    chars_ok = _is_within_tolerance(
        F.col("char_distance"), rules.max_char_distance, rules.char_noise, n_chars
    )
    words_ok = _is_within_tolerance(
        F.col("word_distance"), rules.max_word_distance, rules.word_noise, n_words
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & chars_ok & words_ok}
    )


def jensen_shannon_distance(shares: Column, reference: Column) -> Column:
    """Return the distance between two aligned distributions. Bins where ``shares`` is zero may be omitted."""

    def bin_overlap(p: Column, q: Column) -> Column:
        return F.when(
            (p > 0) & (q > 0), p * F.log2(1 + q / p) + q * F.log2(1 + p / q)
        ).otherwise(0.0)

    total_overlap = F.aggregate(
        F.zip_with(shares, reference, bin_overlap), F.lit(0.0), lambda acc, x: acc + x
    )
    return F.sqrt(F.greatest(1 - total_overlap / 2, F.lit(0.0)))


def _is_within_tolerance(
    distance: Column, threshold: float, noise: float, sample_size: Column
) -> Column:
    return distance.isNull() | (
        (distance * distance - threshold * threshold) * sample_size <= noise
    )


def _word_shares(
    texts: DataFrame, languages: list[str], common_words: int
) -> dict[str, dict[str, float]]:
    tokenized = texts.filter(F.col("lang").isin(languages)).select(
        "lang", split_words(F.lower("text")).alias("words")
    )
    weighted = tokenized.select(
        "lang", F.ceil(_VOTE_SCALE / F.size("words")).alias("votes"), "words"
    )
    exploded = weighted.select("lang", "votes", F.explode_outer("words").alias("word"))
    with scratch_tables(texts.sparkSession) as materialize:
        word_weights = materialize(
            exploded.groupBy("lang", "word").agg(F.sum("votes").alias("votes"))
        )
        totals = dict(word_weights.groupBy("lang").agg(F.sum("votes")).collect())
        vocabulary = _top_words(
            word_weights.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+$")), common_words
        )
        shares = {language: dict.fromkeys(vocabulary, 0.0) for language in languages}
        for language, word, weight in word_weights.filter(
            F.col("word").isin(vocabulary)
        ).collect():
            shares[language][word] = weight / totals[language]
    return shares


def _top_words(word_weights: DataFrame, count: int) -> list[str]:
    """Return the union of each language's top words. Tasks shuffle only their local top words, which avoids skew."""
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("votes"), "word")
    )
    return sorted(
        {
            row.word
            for row in word_weights.withColumn("place", rank)
            .filter(F.col("place") <= count)
            .collect()
        }
    )


def _rare_characters(text: Column) -> Column:
    """Strip spaces and lowercase letters. An ASCII range removes most of them much faster than a Unicode category."""
    return F.regexp_replace(
        F.regexp_replace(text, "[ a-z]+", ""), _LOWERCASE_LETTERS, ""
    )


def _class_shares(text: Column, rare_chars: Column) -> Column:
    """Compute each character class's relative frequency from the drop in length when the class is removed."""
    stripped = accumulate(
        _RARE_CLASSES.values(),
        lambda acc, pattern: F.regexp_replace(acc, pattern, ""),
        initial=rare_chars,
    )
    lengths = F.array(
        *map(F.length, (text, F.replace(text, F.lit(" ")), *stripped)), F.lit(0)
    )
    return let(
        lengths,
        lambda lens: F.array(
            *((lens[i] - lens[i + 1]) / lens[0] for i in range(_CLASS_COUNT))
        ),
    )


def _normalized(shares: list[float]) -> list[float]:
    return [share / (sum(shares) or 1) for share in shares]


def _char_distance(
    class_shares: Column, references: Sequence[LanguageReference]
) -> Column:
    ref_histograms = nested_literal(
        [reference.classes for reference in references], "array<array<double>>"
    )

    def min_distance(shares: Column) -> Column:
        return F.array_min(
            F.transform(
                ref_histograms,
                lambda reference: jensen_shannon_distance(shares, reference),
            )
        )

    return let(class_shares, min_distance)


def _word_distance(
    text: Column, words: Column, references: Sequence[LanguageReference]
) -> Column:
    """Return the distance from the document's word histogram to the nearest reference.

    There is one bin per common word found in the document (case-insensitive), plus one for all other words.
    """
    vocabulary = sorted({word for reference in references for word in reference.words})
    ref_shares = [
        [reference.words.get(word, 0.0) for word in vocabulary]
        for reference in references
    ]
    ref_histograms = nested_literal(
        [[1 - sum(shares), *shares] for shares in ref_shares], "array<array<double>>"
    )
    bin_names = nested_literal(vocabulary, "array<string>")

    def build_histogram(common_words: Column) -> Column:
        def build_bin(word: Column) -> Column:
            count = F.size(common_words) - F.size(F.array_remove(common_words, word))
            return F.struct(
                F.array_position(bin_names, word).alias("bin"),
                (count / F.size(words)).alias("share"),
            )

        other_bin = F.struct(
            F.lit(0).cast("long").alias("bin"),
            (1 - F.size(common_words) / F.size(words)).alias("share"),
        )
        return F.array_append(
            F.transform(F.array_distinct(common_words), build_bin), other_bin
        )

    def min_distance(bins: Column) -> Column:
        def distance_to(reference: Column) -> Column:
            return jensen_shannon_distance(
                bins["share"], F.transform(bins["bin"], lambda index: reference[index])
            )

        return F.array_min(F.transform(ref_histograms, distance_to))

    return let(
        let(
            F.filter(split_words(F.lower(text)), lambda word: word.isin(vocabulary)),
            build_histogram,
        ),
        min_distance,
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _window_hashes(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW)
    hashes = F.transform(
        starts, lambda start: F.hash(*(words[start + i] for i in _HASHED_POSITIONS))
    )
    return F.when(F.size(words) > _REPEAT_WINDOW, hashes)


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated windows. Only windows whose cheap hashes match are compared in full."""

    def pack_key(window_hash: Column, start: Column) -> Column:
        return F.shiftleft(window_hash.cast("long"), 32) + start

    def get_window(key: Column) -> Column:
        start = key.bitwiseAND(2**32 - 1)
        window = F.concat_ws(" ", *(words[start + i] for i in range(_REPEAT_WINDOW)))
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, i: F.least(
                F.get(starts, i + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)

    candidates = _filter_shared_prefixes(
        F.transform(hashes, pack_key), lambda key: F.shiftright(key, 32)
    )
    repeated = _filter_shared_prefixes(
        F.transform(candidates, get_window), lambda item: item["window"]
    )
    has_candidates = F.size(F.array_distinct(hashes)) < F.size(hashes)
    return F.when(
        has_candidates, let(F.sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def _filter_shared_prefixes(
    items: Column, prefix: Callable[[Column], Column]
) -> Column:
    """Keep the items that share a prefix with another item. The prefix must be their leading sort key."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def matches_adjacent(item: Column, i: Column) -> Column:
            return (prefix(item) == prefix(F.get(sorted_items, i - 1))) | (
                prefix(item) == prefix(F.get(sorted_items, i + 1))
            )

        return F.filter(sorted_items, matches_adjacent)

    return let(F.sort_array(items), keep_duplicates)
