"""Streaming deduplication that keeps the first occurrence of each key.

``dropDuplicates`` keeps an arbitrary row from a batch and shuffles all duplicates of a key to one task. These
operators use aggregations instead, selecting the first row by arrival and combining duplicates before the shuffle.
Each first row is tagged with its monotonically increasing micro-batch marker. Run them in update mode.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import DAY
from curbflow.operators.arrival import message
from curbflow.sources.feeds import RIDE_FIELDS
from curbflow.sources.sinks import Sink
from curbflow.streaming.run import JobRun
from curbflow.streaming.windows import (
    SINGLE_WATERMARK_CONFIG,
    WATERMARK_TIME,
    with_watermark,
)


def deduplicate_keys(stream: DataFrame, keys: Sequence[str], run: JobRun) -> DataFrame:
    """Emit each distinct key once, in the micro-batch where it first appears. A watermark on a key column evicts old keys."""
    current_batch = run.batch_marker()
    # Grouping normalizes -0.0 to 0.0, so preserve the original floating-point key values in separate columns.
    float_copies = {
        name: f"original_{name}"
        for name, dtype in stream.select(*keys).dtypes
        if dtype in ("float", "double")
    }
    tagged = stream.withColumns(
        {"batch": current_batch}
        | {copy_name: F.col(name) for name, copy_name in float_copies.items()}
    )
    first_seen = tagged.groupBy(*keys).agg(
        *(F.min(name).alias(name) for name in ("batch", *float_copies.values()))
    )
    return first_seen.filter(F.col("batch") == current_batch).select(
        *(F.col(float_copies.get(name, name)).alias(name) for name in keys)
    )


def track_first_arrivals(stream: DataFrame, key: str, run: JobRun) -> DataFrame:
    """Track the first message of each kind per key. Non-key columns must be ``message`` structs, one per kind.

    Whenever a key receives a new kind, emit a row with all its first messages so far and a ``<kind>_is_new`` flag for each.
    """
    current_batch = run.batch_marker()
    kinds = stream.drop(key).columns
    min_exprs = (
        F.min(F.when(F.isnotnull(kind), F.struct("batch", kind))).alias(kind)
        for kind in kinds
    )
    first_messages = (
        stream.withColumn("batch", current_batch).groupBy(key).agg(*min_exprs)
    )
    is_new_cols = {
        f"{kind}_is_new": F.col(f"{kind}.batch").eqNullSafe(current_batch)
        for kind in kinds
    }
    updates = first_messages.withColumns(is_new_cols).filter(
        F.array_contains(F.array(*is_new_cols), True)
    )
    return updates.select(key, *(f"{kind}.{kind}" for kind in kinds), *is_new_cols)


def deduplicate_messages(
    stream: DataFrame, key: str, *fields: str, run: JobRun
) -> DataFrame:
    """Emit the fields of each key's first message once, in the micro-batch where it arrives."""
    return track_first_arrivals(
        stream.select(key, message(*fields).alias("first")), key, run
    ).select(key, "first.*")


def start_first_events(
    events: DataFrame, *, sink: Sink, run: JobRun, key: str = "event_key"
) -> StreamingQuery:
    """Write only the first event per key, retaining state indefinitely. Events with a null key are dropped."""
    fields = events.drop(key, "arrived_at", "msg_id").columns
    first_events = deduplicate_messages(
        events.filter(F.isnotnull(key)), key, *fields, run=run
    )
    return run.start(first_events.drop("arrived_at"), sink, mode="update")


def start_resend_filter(
    events: DataFrame, *, sink: Sink, run: JobRun, memory: timedelta = DAY
) -> StreamingQuery:
    """Deduplicate ride events, using ``memory`` as the event-time retention period for state.

    Older events can no longer be checked for duplicates and are dropped. Corrections are kept because they differ
    from the original event in at least one field.
    """
    deduplicated = deduplicate_keys(
        with_watermark(events, "event_time", memory),
        [WATERMARK_TIME, *RIDE_FIELDS],
        run,
    )
    return run.start(
        deduplicated.drop(WATERMARK_TIME),
        sink,
        mode="update",
        settings=SINGLE_WATERMARK_CONFIG,
    )
