"""Sessionization: split each key's events into sessions wherever inactivity exceeds a gap.

All operators work on spans: key columns, ``first_ms``, ``last_ms``, and additive totals in all other columns.
An event is a zero-length span and a completed session is also a span, so stored sessions and late events merge
the same way. Unlike Spark's ``session_window``, this does not send all of a key's events to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import MILLISECOND, floor_ms, millis
from curbflow.operators.ordered import GREATEST, order_within_keys


def events_to_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, count: str, **totals: Column
) -> DataFrame:
    """Convert each event to a zero-length span, with 1 in the column named by ``count`` and any additional ``totals``."""
    time_ms = F.unix_millis(time_col)
    columns = {
        "first_ms": time_ms,
        "last_ms": time_ms,
        count: F.lit(1).cast("long"),
        **totals,
    }
    return events.select(*keys, *(value.alias(name) for name, value in columns.items()))


def preaggregate_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge spans that start in the same gap-sized time bucket. This requires no sort."""
    return _merge_spans(
        spans, spans.columns, keys, floor_ms(F.col("first_ms"), gap + MILLISECOND)
    )


def sessionize(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge spans that overlap or are at most ``gap`` apart. Pre-aggregate and cache the input first."""
    ordered = order_within_keys(spans, keys, ["first_ms"]).running(
        reached_ms=GREATEST.before("last_ms")
    )
    is_new_session = F.isnull("reached_ms") | (
        F.col("first_ms") - F.col("reached_ms") > millis(gap)
    )
    labeled = ordered.running(
        opened_ms=GREATEST(F.when(is_new_session, F.col("first_ms")))
    ).rows
    return _merge_spans(labeled, spans.columns, keys, F.col("opened_ms"))


def _merge_spans(
    spans: DataFrame, columns: Sequence[str], keys: Sequence[str], group_id: Column
) -> DataFrame:
    totals = (
        F.sum(name).alias(name)
        for name in columns
        if name not in (*keys, "first_ms", "last_ms")
    )
    bounds = (F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
    return (
        spans.groupBy(*keys, group_id.alias("span_label"))
        .agg(*bounds, *totals)
        .drop("span_label")
    )
