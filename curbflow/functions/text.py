"""String helpers that apply no whitespace trimming, case conversion or normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the pattern matches the entire string. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16BE")), 1)


def split_on_commas(text: Column) -> Column:
    """Split on commas and drop trailing empty fields. A string without a comma yields a single field."""
    trimmed = F.rtrim(text, F.lit(","))
    only_commas = (trimmed == "") & (text != "")
    return F.when(only_commas, F.array()).otherwise(F.split(trimmed, ","))
