"""Apply user-defined Python handlers per key, with state and timers, to one or more streams.

State and timers are backed by Spark's ``transformWithState``. This module adds ordering: Spark passes a key's
rows unsorted and fires timers only after a micro-batch. Here rows and timers are processed in strict time order,
so the result does not depend on micro-batch boundaries.

Processing is sequential per key, and each key's rows in a micro-batch are sorted within one task. Pre-aggregate
hot keys, as ``start_silent_taxis`` does, or, if timers are not needed, use
``curbflow.streaming.co_process``, which streams the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import (
    StatefulProcessor,
    StatefulProcessorHandle,
    StreamingQuery,
)
from pyspark.sql.types import StructType

from curbflow.functions.clock import (
    HOUR,
    MINUTE,
    NO_DELAY,
    format_interval,
    millis,
    window_end_ms,
)
from curbflow.operators.arrival import message
from curbflow.operators.combine import union_all, union_with_label
from curbflow.session import distribute_package
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.run import JobRun


@dataclass
class KeyContext:
    """State and timers for one key. ``state`` is a tuple matching the state schema, or None if unset."""

    key: Any
    state: tuple | None
    timers: set[int]

    def set_timer(self, due_ms: int) -> None:
        """Register a timer that fires after all rows up to and including ``due_ms`` are processed."""
        self.timers.add(due_ms)

    def cancel_timer(self, due_ms: int) -> None:
        self.timers.discard(due_ms)

    def clear_state(self) -> None:
        self.state = None


RowHandler = Callable[[KeyContext, Row], Iterable[tuple] | None]
TimerHandler = Callable[[KeyContext, int], Iterable[tuple] | None]


def process_keyed(
    inputs: Sequence[tuple[DataFrame, RowHandler]],
    key: str,
    *,
    state_schema: str,
    output_schema: str,
    on_timer: TimerHandler | None = None,
    lag: timedelta = NO_DELAY,
) -> DataFrame:
    """Call each input's handler for its rows and ``on_timer`` for expired timers; both may return output rows.

    Every input must have the columns ``key``, ``time_ms`` and ``msg_id``. Timestamp ties are broken by input order,
    then by ``msg_id``. Timers for idle keys fire based on the input watermark minus ``lag``, which accounts for an
    upstream operator emitting rows that far behind the watermark. Drop the watermarked column to also receive late rows.
    """
    rows = union_with_label(
        "input_no", {index: stream for index, (stream, _) in enumerate(inputs)}
    )
    output_names = StructType.fromDDL(output_schema).names
    processor = _KeyedProcessor(
        [handler for _, handler in inputs],
        on_timer,
        state_schema,
        output_names,
        millis(lag),
    )
    distribute_package(rows.sparkSession)
    return rows.groupBy(key).transformWithState(
        processor, output_schema, "append", "eventTime" if on_timer else "none"
    )


class _KeyedProcessor(StatefulProcessor):
    """Stores each key's timers with its state and registers only the earliest timer with Spark."""

    def __init__(
        self,
        handlers: list[RowHandler],
        on_timer: TimerHandler | None,
        state_schema: str,
        output_names: list[str],
        lag_ms: int,
    ) -> None:
        self._handlers = handlers
        self._on_timer = on_timer
        self._state_schema = state_schema
        self._output_names = output_names
        self._lag_ms = lag_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._saved = handle.getValueState(
            "context", f"state struct<{self._state_schema}>, timers array<bigint>"
        )

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        context = (
            self._load(key) if self._saved.exists() else KeyContext(key[0], None, set())
        )
        registered = min(context.timers, default=None)
        for row in sorted(rows, key=itemgetter("time_ms", "input_no", "msg_id")):
            yield from self._as_rows(self._fire_before(context, row.time_ms))
            yield from self._as_rows(self._handlers[row.input_no](context, row) or ())
        self._save(context, registered)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        context = self._load(key)
        yield from self._as_rows(
            self._fire_before(
                context, timerValues.getCurrentWatermarkInMs() - self._lag_ms
            )
        )
        self._save(context, registered=None)

    def _fire_before(self, context: KeyContext, time_ms: int) -> Iterator[tuple]:
        while (due_ms := min(context.timers, default=time_ms)) < time_ms:
            context.cancel_timer(due_ms)
            yield from self._on_timer(context, due_ms) or ()

    def _load(self, key: tuple) -> KeyContext:
        state, timers = self._saved.get()
        return KeyContext(key[0], None if state is None else tuple(state), set(timers))

    def _save(self, context: KeyContext, registered: int | None) -> None:
        next_due_ms = min(context.timers, default=None)
        if registered not in (None, next_due_ms):
            self._handle.deleteTimer(registered + self._lag_ms + 1)
        if next_due_ms not in (None, registered):
            self._handle.registerTimer(next_due_ms + self._lag_ms + 1)
        if context.state is None and next_due_ms is None:
            self._saved.clear()
        else:
            self._saved.update((context.state, sorted(context.timers)))

    def _as_rows(self, output: Iterable[tuple]) -> Iterator[Row]:
        return (Row(**dict(zip(self._output_names, values))) for values in output)


def start_silent_taxis(
    events: DataFrame,
    *,
    sink: Sink,
    late_sink: Sink,
    run: JobRun,
    silence: timedelta = HOUR,
    step: timedelta = timedelta(minutes=15),
    landing_delay: timedelta = MINUTE,
) -> StreamingQuery:
    """Emit an alert whenever no message arrives from a taxi for longer than ``silence``.

    Messages are pre-aggregated per taxi into tumbling windows of length ``step``, which are too short to hide such
    a gap. This bounds the work per taxi regardless of message volume and delays an alert by at most one window.
    A message ingested more than ``landing_delay`` out of arrival order may miss its window. It is then written to
    ``late_sink``, so every message is either counted or reported as late.
    """
    step = min(step, silence)
    messages = events.select("taxi_id", "arrived_at", "msg_id", "is_start")
    windowed_activity = (
        run.with_end(messages, "arrived_at")
        .withWatermark("arrived_at", format_interval(landing_delay))
        .groupBy("taxi_id", F.window("arrived_at", format_interval(step)))
        .agg(
            F.min("arrived_at").alias("first"),
            F.max(message("is_start")).alias("last"),
            F.count("*").alias("messages"),
        )
        .select(
            "taxi_id",
            F.unix_millis("first").alias("time_ms"),
            F.unix_millis("last.arrived_at").alias("last_ms"),
            "last.msg_id",
            "last.is_start",
            "messages",
        )
    )
    alerts = process_keyed(
        [
            (
                windowed_activity,
                partial(_update_taxi_activity, silence_ms=millis(silence)),
            )
        ],
        "taxi_id",
        state_schema="last_msg_id bigint, due_ms bigint, occupied boolean, message_cnt bigint",
        output_schema="last_msg_id bigint, taxi_id bigint, due_ms bigint, occupied boolean, message_cnt bigint",
        on_timer=_emit_inactivity_alert,
        lag=step,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            sink(batch.filter(F.isnotnull("report")).select("report.*"), batch_id)
            is_late = window_end_ms("message.arrived_at", step) <= run.watermark_met_ms(
                batch_id
            )
            late_sink(batch.filter(is_late).select("message.*"), batch_id)

    output_streams = [
        alerts.select(F.struct("*").alias("report")),
        messages.select(F.struct("*").alias("message")),
    ]
    return run.start(union_all(output_streams), process_batch)


def _update_taxi_activity(taxi: KeyContext, row: Row, silence_ms: int) -> None:
    message_cnt = 0
    if taxi.state is not None:
        _, due_ms, _, message_cnt = taxi.state
        taxi.cancel_timer(due_ms)
    taxi.set_timer(row.last_ms + silence_ms)
    taxi.state = (
        row.msg_id,
        row.last_ms + silence_ms,
        row.is_start,
        message_cnt + row.messages,
    )


def _emit_inactivity_alert(taxi: KeyContext, due_ms: int) -> list[tuple]:
    last_msg_id, _, occupied, message_cnt = taxi.state
    taxi.clear_state()
    return [(last_msg_id, taxi.key, due_ms, occupied, message_cnt)]
