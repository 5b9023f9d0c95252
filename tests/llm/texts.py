"""Synthetic test documents."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "the an ing er st ou re nd ble wh".split(),
    "bb": "sch ung keit ü zu ein ach pf lich ö".split(),
    "cc": "ción ez ñ os ado mi ll ja í que".split(),
}


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate sentences in a synthetic language whose most frequent words are single syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.choice((1, 1, 3, 4, 5))))
        for _ in range(num_words)
    ]
    return " ".join(word + "." * (index % 12 == 11) for index, word in enumerate(words))


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``."""
    schema = ", ".join(filter(None, ("doc_id long, text string", extra_schema)))
    names = [column.split()[0] for column in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(dict(zip(names, zip(*rows)))), schema
    ).repartition(3)


EDGE_CASE_ROWS = [
    (1, generate_prose(1, 200), "aa", "web"),
    (1, generate_prose(1, 200), "aa", "web"),
    (1, generate_prose(2, 30, "bb") + " someone@example.com", "bb", None),
    (None, generate_prose(3, 20_000), None, "web"),
    (2, "", "aa", "web"),
    (3, None, "aa", "web"),
    (None, None, None, None),
]
CONFLICTING_COLUMN_NAMES = "id variant start end size row rank count spans kept score ids shard offset words root a.b".split()


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with nulls, duplicate rows and IDs, and column names the operators also use internally."""
    docs = documents(spark, EDGE_CASE_ROWS, "lang string, source string").withColumn(
        "n_chars", F.length("text").cast("long")
    )
    return docs.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})
