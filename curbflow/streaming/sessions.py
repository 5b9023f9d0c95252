"""Streaming jobs that sessionize each key's events by inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import DAY, millis
from curbflow.functions.numbers import amount_or_zero
from curbflow.operators.combine import semi_join
from curbflow.operators.sessions import events_to_spans, preaggregate_spans, sessionize
from curbflow.sources.sinks import Sink
from curbflow.sources.versioned import KeyedTable, read_table
from curbflow.storage import cached
from curbflow.streaming.firsts import deduplicate_messages
from curbflow.streaming.lateness import has_reached, watermark_ms
from curbflow.streaming.run import JobRun, advance_clock
from curbflow.streaming.windows import PULSE_WATERMARK_DELAY

BURST_TIMEOUT = timedelta(milliseconds=100)

# Stored sessions are looked up by key and time bucket. Each bucket spans this many session gaps.
_GAPS_PER_BUCKET = 64


def start_bursts(
    events: DataFrame,
    *,
    path: str,
    run: JobRun,
    key: str = "event_key",
    time: str = "ts",
    timeout: timedelta = BURST_TIMEOUT,
) -> StreamingQuery:
    """Maintain a table of event bursts per key. A burst ends after ``timeout`` of inactivity."""
    spans = events_to_spans(events.filter(F.isnotnull(key)), [key], time, "event_cnt")
    return _start_session_merge(spans, [key], timeout, path, run)


def read_bursts(
    spark: SparkSession, path: str, timeout: timedelta = BURST_TIMEOUT
) -> DataFrame:
    """Read the bursts written by ``start_bursts``, each with its timeout timestamp."""
    return _with_timeout(read_table(spark, path), timeout)


def start_timed_out_bursts(
    events: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    key: str = "event_key",
    time: str = "ts",
    timeout: timedelta = BURST_TIMEOUT,
    delay: timedelta = PULSE_WATERMARK_DELAY,
) -> StreamingQuery:
    """Write each burst once, when the watermark reaches its timeout, and evict it from state. Late events are dropped."""
    state_table = run.table("running_bursts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        on_time_spans = batch.filter(
            ~has_reached(
                watermark_ms(state_table.latest().clock_ms, delay), F.col("first_ms")
            )
        )
        with cached(
            preaggregate_spans(
                on_time_spans.unionByName(state_table.read(like=batch)), [key], timeout
            )
        ) as spans:
            max_time_ms = advance_clock(state_table, spans, "last_ms")
            is_expired = has_reached(
                watermark_ms(max_time_ms, delay), F.col("last_ms") + millis(timeout)
            )
            with cached(
                sessionize(spans.filter(F.isnotnull(key)), [key], timeout)
            ) as bursts:
                sink(_with_timeout(bursts.filter(is_expired), timeout), batch_id)
                state_table.replace(
                    bursts.filter(~is_expired), batch_id, clock_ms=max_time_ms
                )

    keyed_events = run.with_end(events.filter(F.isnotnull(key)), time)
    return run.start(
        events_to_spans(keyed_events, [key], time, "event_cnt"),
        process_batch,
        state=state_table,
    )


def start_shifts(
    fares: DataFrame,
    *,
    path: str,
    run: JobRun,
    max_break: timedelta = timedelta(hours=4),
) -> StreamingQuery:
    """Maintain a table of driver shifts with ride counts and earnings, using only the first fare for each ride."""
    spans = events_to_spans(
        deduplicate_messages(
            fares, "ride_id", "driver_id", "start_time", "tip", "total_fare", run=run
        ),
        ["driver_id"],
        "start_time",
        "ride_cnt",
        tip_sum=amount_or_zero("tip"),
        fare_sum=amount_or_zero("total_fare"),
    )
    return _start_session_merge(spans, ["driver_id"], max_break, path, run)


def start_active_counts(
    events: DataFrame, *, sink: Sink, run: JobRun, expiry: timedelta = DAY / 2
) -> StreamingQuery:
    """Count events per driver, evicting a count when no event arrives for longer than ``expiry``.

    Each count covers the driver's current session. Every micro-batch emits all active counts, for a snapshot sink.
    """
    state_table = run.table("active_counts")
    keys = ["driver_id"]

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            preaggregate_spans(
                batch.unionByName(state_table.read(like=batch)), keys, expiry
            )
        ) as spans:
            max_time_ms = advance_clock(state_table, spans, "last_ms")
            active_sessions = sessionize(spans, keys, expiry).filter(
                F.col("last_ms") + millis(expiry) >= F.lit(max_time_ms)
            )
            with cached(
                active_sessions.select("driver_id", "event_cnt", "first_ms", "last_ms")
            ) as counts:
                sink(counts, batch_id)
                state_table.replace(counts, batch_id, clock_ms=max_time_ms)

    return run.start(
        events_to_spans(events, keys, "arrived_at", "event_cnt"),
        process_batch,
        state=state_table,
    )


def _with_timeout(bursts: DataFrame, timeout: timedelta) -> DataFrame:
    return bursts.withColumn(
        "last_ms", F.col("last_ms") + millis(timeout)
    ).withColumnRenamed("last_ms", "timeout_ms")


def _start_session_merge(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, path: str, run: JobRun
) -> StreamingQuery:
    """Merge each micro-batch into a table of sessions.

    Sessions are never final, because a late event may extend one or merge two. Only sessions near a new span
    with the same key are merged and rewritten.
    """
    table = KeyedTable(run.spark, path, ["first_ms", *keys])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(preaggregate_spans(batch, keys, gap)) as new_spans:
            if not table.latest().parts:
                table.append(sessionize(new_spans, keys, gap), batch_id)
                return
            with cached(
                _find_nearby_sessions(table, new_spans, keys, gap)
            ) as nearby_sessions:
                table.append(
                    sessionize(new_spans.unionByName(nearby_sessions), keys, gap),
                    batch_id,
                    removed=nearby_sessions,
                )

    return run.start(spans, process_batch, mode="update", state=table)


def _find_nearby_sessions(
    table: KeyedTable, new_spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    first_ms = F.col("first_ms")
    last_ms = F.col("last_ms")
    gap_ms = millis(gap)

    def explode_buckets(from_ms: Column, to_ms: Column) -> Column:
        return F.explode(
            F.sequence(
                *(
                    F.floor(edge_ms / (_GAPS_PER_BUCKET * (gap_ms + 1)))
                    for edge_ms in (from_ms, to_ms)
                )
            )
        )

    earliest_ms, latest_ms = new_spans.agg(
        F.min(first_ms) - gap_ms, F.max(last_ms) + gap_ms
    ).first()
    stored_sessions = table.matching(
        new_spans, keys, within=(last_ms >= earliest_ms) & (first_ms <= latest_ms)
    )
    bucketed_spans = new_spans.withColumn(
        "step", explode_buckets(first_ms - gap_ms, last_ms + gap_ms)
    )
    bucketed_sessions = stored_sessions.withColumn(
        "step", explode_buckets(first_ms, last_ms)
    )
    return (
        semi_join(bucketed_sessions, bucketed_spans, [*keys, "step"])
        .drop("step")
        .distinct()
    )
