"""Document keys, and helpers for joining results back to their documents."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A document is keyed by its id and a hash of its text. Keys sort by id (nulls last), then by hash.
# Rows with the same key are duplicates of one document.
KEY = ["id", "variant"]
KEY_SCHEMA = "id long, variant int"
NULL_ID = 2**63 - 1


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def key_columns() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    return [doc_id.alias("id"), F.hash(text_or_empty()).alias("variant")]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's key and text, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def temp_column_name(prefix: str) -> str:
    """Return a column name with a random suffix to avoid collisions with input columns."""
    return f"{prefix}_{uuid.uuid4().int % 10**12}"


def join_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per key, onto ``docs``. Unmatched rows get nulls."""
    temp_key_names = {name: temp_column_name(name) for name in KEY}
    keyed_docs = docs.withColumns(dict(zip(temp_key_names.values(), key_columns())))
    keyed_docs = keyed_docs.drop(*(name for name in results.columns if name not in KEY))
    return keyed_docs.join(
        results.withColumnsRenamed(temp_key_names),
        list(temp_key_names.values()),
        "left",
    ).drop(*temp_key_names.values())
