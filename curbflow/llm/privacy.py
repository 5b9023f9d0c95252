"""Find personal data and the words that give it away, with built-in functions only.

Patterns find the protected entities. Masking them is not enough if another word, such as a rare name, tells a
reader of the corpus what was masked. Following C-sanitisation (Sanchez and Batet, 2016), a term ``t`` discloses an
entity ``c`` by the share of the entity's information that it carries::

    disclosure = PMI(c; t) / IC(c) = log(p(c | t) / p(c)) / -log(p(c))

The probabilities are shares of all documents. A term at or over the threshold is generalised to its first
characters if those are too common to disclose the entity, and removed otherwise.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.llm.documents import (
    KEY,
    join_results,
    keyed_texts,
    temp_column_name,
    text_or_empty,
)
from curbflow.llm.expressions import let
from curbflow.llm.tables import Materializer, scratch_tables, store

# Possessive repeats and look-behinds keep matching linear and off the stack. They change no match.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = (*BASE_PATTERNS, "protected", "generalised", "removed")

_BASE_PREFILTER_PATTERN = "[0-9@]"
_TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class Policy:
    """What counts as disclosure.

    A term co-occurs with an entity in every document that holds both, however far apart. It takes ``min_texts``
    different texts to count as evidence; by default one does, since a word that stands almost nowhere else leads
    straight to the entity. Any long text has rare words by chance, so a term that is nowhere part of the entity or
    among the ``context_terms`` terms on either side of it also needs ``min_far_texts`` different texts.
    ``protected`` lists further words or phrases to treat as entities, whatever their case. A generalised term keeps
    ``stem_length`` characters.
    """

    max_disclosure: float = 0.8
    context_terms: int = 8
    min_texts: int = 1
    stem_length: int = 3
    protected: tuple[str, ...] = ()
    min_far_texts: int = 2

    def patterns(self) -> dict[str, str]:
        if not self.protected:
            return BASE_PATTERNS
        phrases = "|".join(
            map(re.escape, sorted(self.protected, key=len, reverse=True))
        )
        return BASE_PATTERNS | {
            "protected": f"(?<![{_TERM_CHARACTERS}])(?iu:{phrases})(?![{_TERM_CHARACTERS}])"
        }


def find_personal_data(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start`` and exclusive ``end`` in code points, by start and then as in ``KINDS``.

    Matches of one kind are leftmost and never overlap; those of different kinds may. An address needs parts of at
    most 255, a card 12 to 19 digits that pass the Luhn test, and a phone number 9 to 15 digits. A match that fails
    is dropped whole. A term that discloses an entity is marked throughout every document that holds both, so a
    document without an entity, like a null or empty one, has no spans. Repeated rows get the same spans. Copies count
    in the probabilities, but as one text of evidence.
    """
    span = F.struct("kind", "start", "end")
    with scratch_tables(docs.sparkSession) as keep:
        found = store(_collect_sorted(_find_spans(docs, policy, keep), span, "spans"))
    return join_results(docs, found).withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
    )


def sanitise(docs: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Rewrite what ``find_personal_data`` marks in ``text``, and change nothing else. A null text stays null.

    A generalised term becomes its stem and a star. Any other span becomes its kind, such as ``[EMAIL]``.
    """
    edits = temp_column_name("edits")
    stem = F.concat(F.substring("value", 1, policy.stem_length), F.lit("*"))
    label = F.when(F.col("kind") == "generalised", stem).otherwise(
        F.format_string("[%s]", F.upper("kind"))
    )
    with scratch_tables(docs.sparkSession) as keep:
        visible = _find_spans(docs, policy, keep).filter(
            F.col("end") > F.col("covered")
        )
        found = store(
            _collect_sorted(
                visible,
                F.struct("covered", "start", "end", label.alias("label")),
                edits,
            )
        )
    rewritten = F.when(
        F.isnotnull(edits), _apply_edits(F.col("text"), F.col(edits))
    ).otherwise(F.col("text"))
    return join_results(docs, found).withColumn("text", rewritten).drop(edits)


def _find_spans(docs: DataFrame, policy: Policy, keep: Materializer) -> DataFrame:
    """A row per span, with how far the spans before it have ``covered`` the text."""
    patterns, text = policy.patterns(), F.col("text")
    suspect = reduce(
        operator.or_,
        (
            F.exists(_extract_matches(text, p), _get_validator(kind))
            for kind, p in patterns.items()
        ),
    )
    if not policy.protected:
        suspect = text.rlike(_BASE_PREFILTER_PATTERN) & suspect
    holders = keep(
        keyed_texts(docs)
        .filter(suspect)
        .groupBy(*KEY, "text")
        .agg(F.count("*").alias("copies"))
    )
    mentions = keep(_find_mentions(holders, policy))
    placed = keep(_terms_with_positions(holders, mentions))

    hidden = _find_disclosing_terms(
        docs,
        holders,
        mentions,
        _context_terms(placed, policy.context_terms),
        policy,
        keep,
    )
    terms = placed.join(hidden, [*KEY, "term"])
    columns = [*KEY, "kind", "start", "end", "value"]
    spans = mentions.select(columns).unionByName(terms.select(columns))
    spans = spans.withColumn(
        "order", F.array_position(F.lit(list(KINDS)), F.col("kind"))
    )
    before = (
        Window.partitionBy(*KEY)
        .orderBy("start", "order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("covered", F.zeroifnull(F.max("end").over(before)))
    return spans.filter(
        F.col("kind").isin(*patterns) | (F.col("end") > F.col("covered"))
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _split_by_matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Per kind that matches, a row for each ``gap`` and the ``value`` after it, which is null for the last gap."""

    def pieces(kind: str, pattern: str) -> Column:
        text = F.col("text")
        zipped = F.arrays_zip(
            F.split(text, pattern).alias("gap"),
            _extract_matches(text, pattern).alias("value"),
        )
        return F.struct(
            F.lit(kind).alias("kind"),
            F.when(text.rlike(pattern), zipped).alias("pieces"),
        )

    kinds = texts.select(
        *KEY,
        "copies",
        F.inline(F.array(*(pieces(*entry) for entry in patterns.items()))),
    )
    rows = kinds.select(*KEY, "copies", "kind", F.posexplode("pieces")).select(
        *KEY, "copies", "kind", "pos", "col.*"
    )
    end = F.sum(F.length("gap") + F.length("value")).over(
        Window.partitionBy(*KEY, "kind").orderBy("pos")
    )
    return rows.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length("value")
    )


def _find_mentions(holders: DataFrame, policy: Policy) -> DataFrame:
    """The valid matches, each with its ``entity`` in a standard spelling."""
    patterns = policy.patterns()
    kind = F.col("kind")
    value = F.col("value")
    valid = F.coalesce(
        *(F.when(kind == name, _get_validator(name)(value)) for name in patterns)
    )
    entity = F.when(kind.isin("card", "phone"), _extract_digits(value)).otherwise(
        F.lower(value)
    )
    return (
        _split_by_matches(holders, patterns)
        .filter(valid)
        .withColumn("entity", entity)
        .drop("pos", "gap")
    )


def _terms_with_positions(holders: DataFrame, mentions: DataFrame) -> DataFrame:
    """The mentions, and each ``term`` that none of them covers. ``place`` counts those terms up to the row."""
    terms = _split_by_matches(holders, {"term": f"[{_TERM_CHARACTERS}]+"}).filter(
        F.isnotnull("value")
    )
    terms = terms.drop("kind", "pos", "gap").withColumn("term", F.lower("value"))
    so_far = Window.partitionBy(*KEY).orderBy("start", F.asc_nulls_first("term"))
    rows = terms.unionByName(mentions.drop("kind"), allowMissingColumns=True)
    rows = rows.withColumn(
        "covered",
        F.zeroifnull(F.max(F.when(F.isnotnull("entity"), F.col("end"))).over(so_far)),
    )
    rows = rows.filter(F.isnotnull("entity") | (F.col("end") > F.col("covered")))
    return rows.withColumn("place", F.count("term").over(so_far)).drop("covered")


def _context_terms(placed: DataFrame, reach: int) -> DataFrame:
    """A row for each mention and each ``term`` in it or among the ``reach`` terms on either side."""
    mentions = placed.filter(F.isnotnull("entity")).drop("term")
    inside = mentions.withColumn("term", F.explode(_split_terms(F.col("value"))))
    places = F.slice(
        F.sequence(F.col("place") - reach, F.col("place") + reach), 2, 2 * reach
    )
    terms = placed.filter(F.isnotnull("term")).select(*KEY, "place", "term")
    return inside.unionByName(
        mentions.withColumn("place", F.explode(places)).join(terms, [*KEY, "place"])
    )


def _get_validator(kind: str) -> Callable[[Column], Column]:
    tests = {
        "ip": lambda value: F.forall(
            F.split(value, r"\."), lambda part: part.cast("double") <= 255
        ),
        "card": lambda value: let(_extract_digits(value), _is_card_number),
        "phone": lambda value: F.length(_extract_digits(value)).between(9, 15),
    }
    return tests.get(kind, lambda value: value.isNotNull())


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(digits: Column) -> Column:
    def weighted(digit: Column, place: Column) -> Column:
        product = digit.cast("int") * (1 + place % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    luhn_sum = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), weighted),
        F.lit(0),
        lambda a, b: a + b,
    )
    return F.when(F.length(digits).between(12, 19), luhn_sum % 10 == 0).otherwise(False)


def _split_terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), f"[^{_TERM_CHARACTERS}]+"), "")


def _find_disclosing_terms(
    docs: DataFrame,
    holders: DataFrame,
    mentions: DataFrame,
    near: DataFrame,
    policy: Policy,
    keep: Materializer,
) -> DataFrame:
    """Per document, the terms that disclose one of its entities, and the ``kind`` of span that they become."""
    total = F.lit(docs.count())
    stem = F.substring("term", 1, policy.stem_length).alias("stem")
    each_term = F.explode(F.array_distinct(_split_terms(text_or_empty()))).alias("term")
    terms = keep(
        docs.select(each_term).groupBy("term").agg(F.count("*").alias("with_term"))
    )
    # The count of a stem's most frequent term understates the stem's, which errs towards removal.
    stems = terms.groupBy(stem).agg(F.max("with_term").alias("with_stem"))
    texts = F.count_distinct("variant")
    held_terms = keep(holders.select(*KEY, each_term).join(terms, "term"))
    held_entities = mentions.select(*KEY, "copies", "entity").distinct()
    entities = keep(
        held_entities.groupBy("entity").agg(
            F.sum("copies").alias("with_entity"), texts.alias("spread")
        )
    )
    allowed = policy.max_disclosure * F.log(total / F.col("with_entity"))

    def discloses(together: Column) -> Column:
        disclosed = F.log(
            together / F.greatest("with_term", together) * total / F.col("with_entity")
        )
        return (disclosed >= allowed) & (allowed > 0)

    # Two prunings that change no result. A term or entity of a single text pairs only in that text, so unless one
    # text is evidence at any distance, its near pairs are all that matter. And no pair is commoner than either half.
    recurs = F.col("spread") >= min(policy.min_far_texts, 2)
    recurring = keep(
        held_terms.groupBy("term")
        .agg(texts.alias("spread"))
        .filter(recurs)
        .select("term")
    )
    anywhere = held_entities.join(entities.filter(recurs), "entity").join(
        held_terms.join(recurring, "term"), KEY
    )
    anywhere = anywhere.filter(discloses(F.least("with_term", "with_entity")))
    pair = [*KEY, "copies", "entity", "term"]
    near = near.select(*pair, F.lit(True).alias("is_near"))
    held = near.unionByName(anywhere.select(*pair, F.lit(False).alias("is_near")))
    held = keep(held.groupBy(*pair).agg(F.bool_or("is_near").alias("is_near")))

    pairs = held.groupBy("entity", "term").agg(
        F.sum("copies").alias("together"),
        texts.alias("texts"),
        F.bool_or("is_near").alias("is_near"),
    )
    evident = (F.col("texts") >= policy.min_texts) & (
        F.col("is_near") | (F.col("texts") >= policy.min_far_texts)
    )
    counted = pairs.filter(evident).join(terms, "term").join(entities, "entity")
    risky = (
        counted.filter(discloses(F.col("together")))
        .select("*", stem)
        .join(keep(stems), "stem")
    )
    stem_is_safe = (F.col("stem") != F.col("term")) & (
        F.log(total / F.col("with_stem")) < allowed
    )
    risky = risky.select("entity", "term", stem_is_safe.alias("safe"))
    kind = F.when(F.bool_and("safe"), "generalised").otherwise("removed")
    return keep(
        held.join(risky, ["entity", "term"])
        .groupBy(*KEY, "term")
        .agg(kind.alias("kind"))
    )


def _collect_sorted(spans: DataFrame, item: Column, name: str) -> DataFrame:
    in_order = F.sort_array(
        F.collect_list(F.struct("start", "order", item.alias("item")))
    )
    return spans.groupBy(*KEY).agg(in_order["item"].alias(name))


def _apply_edits(text: Column, edits: Column) -> Column:
    """A character of an array takes constant time to find, which one of a UTF-8 string does not."""

    def apply(characters: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            picked = F.transform(F.sequence(start, end - 1), lambda at: characters[at])
            return F.when(start < end, F.array_join(picked, "")).otherwise("")

        parts = F.transform(
            edits,
            lambda edit: F.concat(
                between(edit["covered"], edit["start"]), edit["label"]
            ),
        )
        return F.concat(
            F.array_join(parts, ""),
            between(F.element_at(edits, -1)["end"], F.size(characters)),
        )

    return let(F.split(text, ""), apply)
