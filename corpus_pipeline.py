"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the document schema and pass extra columns through unchanged. Empty input produces empty output.

Null and empty texts are dropped by the first stage, left unchanged by the next three, and packed as a single
end-of-document token. Only the second stage deduplicates rows with the same id and text; the other stages process
each copy identically. Null ids sort last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.llm import jaccard, language, packing, privacy, substring_dedup
from curbflow.llm.queries import read_table, token_pieces
from curbflow.llm.tables import scratch_tables, store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identification model on the labelled documents and drop documents it cannot classify."""
    return language.drop_rejected(docs, language.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard threshold of 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs, words=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence."""
    return _update_char_count(substring_dedup.remove_repeats(docs, window=100))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data and the terms that disclose it."""
    return _update_char_count(privacy.sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 4096-token sequence."""
    return packing.pack(token_pieces(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("personal_data", mask_personal_data),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir))


def _update_char_count(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    dtypes = dict(docs.dtypes)
    return (
        docs.withColumn("n_chars", F.length("text").cast(dtypes["n_chars"]))
        if "n_chars" in dtypes
        else docs
    )
