"""Deduplicate messages with the same key by arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import date_of

ARRIVAL_ORDER = ("arrived_at", "msg_id")


def delivery_date() -> Column:
    """Return a message's UTC arrival date, which identifies its delivery."""
    return date_of("arrived_at")


def message(*fields: Column | str) -> Column:
    """Wrap message fields in a struct that sorts by arrival order.

    ``min`` selects the earliest message and ``max`` the latest. Both use partial aggregation before the shuffle,
    so they are safe for keys with any number of duplicates.
    """
    return F.struct(*ARRIVAL_ORDER, *fields)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the fields of the earliest message for each key, by arrival order."""
    return (
        df.groupBy(*keys)
        .agg(F.min(message(*fields)).alias("chosen"))
        .select(*keys, "chosen.*")
    )


def get_last_per_key(
    df: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the fields of the latest message for each key, by arrival order."""
    return (
        df.groupBy(*keys)
        .agg(F.max(message(*fields)).alias("chosen"))
        .select(*keys, "chosen.*")
    )
