"""Filters and conversions for the short text messages entered at cab terminals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.text import split_on_commas, is_full_match, utf16_length


def filter_by_prefix(words: DataFrame, prefix: str) -> DataFrame:
    """Return the messages that start with ``prefix``, matched literally without wildcards."""
    return words.filter(F.col("word").startswith(prefix))


def filter_longer_than(words: DataFrame, code_units: int) -> DataFrame:
    """Return the messages whose UTF-16 length exceeds ``code_units``, adding that length as ``unit_cnt``."""
    return words.withColumn("unit_cnt", utf16_length(F.col("word"))).filter(
        F.col("unit_cnt") > code_units
    )


def exclude_blocklisted(words: DataFrame, blocklist: Iterable[str]) -> DataFrame:
    """Drop the messages whose word is null or in ``blocklist``."""
    return words.filter(F.isnotnull("word") & ~F.col("word").isin(list(blocklist)))


def pieces(words: DataFrame) -> DataFrame:
    """Explode each message into one row per comma-separated token, numbered from 1."""
    exploded = words.select(
        "msg_id",
        F.posexplode(split_on_commas(F.col("word"))).alias("piece_no", "piece"),
    )
    return exploded.withColumn("piece_no", F.col("piece_no") + 1)


def parse_integers(words: DataFrame, *, strict: bool = False) -> DataFrame:
    """Parse each word into a 32-bit ``int_value``, and add a ``status`` that is ``ok`` or the failure reason.

    With ``strict``, evaluating a row that cannot be parsed fails the job.
    """
    word = F.col("word")
    is_integer = is_full_match(word, "[+-]?[0-9]+")
    value = F.when(is_integer, word.try_cast("int"))
    status = (
        F.when(word.isNull(), "missing")
        .when(~is_integer, "not_integer")
        .when(value.isNull(), "out_of_range")
        .otherwise("ok")
    )
    parsed = words.withColumns({"status": status, "int_value": value})
    if not strict:
        return parsed
    error_message = F.format_string(
        "message %d does not convert to an integer: %s", "msg_id", "status"
    )
    return parsed.filter(
        F.when(F.col("status") == "ok", True).otherwise(F.raise_error(error_message))
    )


def convert_or_quarantine(words: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse a batch of words as integers, write failures with their text to a new quarantine, and return all rows."""
    parsed = parse_integers(words)
    parsed.filter(F.col("status") != "ok").drop("int_value").write.parquet(
        quarantine_path
    )
    return parsed
