"""Align multiple streams by arrival time, regardless of how far one lags behind another.

Each stream must be delivered in its own arrival order. A row is buffered only until every other stream has advanced
past it, through a later row, ``JobRun.declare_up_to_date``, or end of input. Results are therefore independent of
micro-batch boundaries and never lag behind the slowest stream.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.combine import union_all, union_with_label
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.run import END_OF_TIME_MS, JobRun, StateTable

_MIN_TIME_MS = -END_OF_TIME_MS


@dataclass(frozen=True)
class InputProgress:
    """The latest arrival time reached by each input. Ties are broken by input order in ``reached_ms``."""

    reached_ms: dict[str, int]

    @classmethod
    def saved_with(
        cls, state: StateTable, inputs: Mapping[str, DataFrame]
    ) -> InputProgress:
        return cls(
            state.latest().notes.get("reached_ms")
            or dict.fromkeys(inputs, _MIN_TIME_MS)
        )

    @property
    def slowest_ms(self) -> int:
        return min(self.reached_ms.values())

    def after(self, batch: DataFrame) -> tuple[InputProgress, dict[str, int]]:
        """Return the progress after a ``union_with_progress`` batch, and each input's latest message time in that batch."""
        arrived_ms = F.unix_millis("arrived_at")
        max_times = (
            batch.groupBy("input")
            .agg(F.max(arrived_ms), F.max(F.when(is_message(), arrived_ms)))
            .collect()
        )
        reached_ms = {
            name: max(
                [
                    previous_ms,
                    *(
                        time_ms
                        for input_name, time_ms, _ in max_times
                        if input_name in (name, None)
                    ),
                ]
            )
            for name, previous_ms in self.reached_ms.items()
        }
        return InputProgress(reached_ms), {
            name: time_ms for name, _, time_ms in max_times if time_ms is not None
        }

    def passed_ms(self, name: str) -> int:
        """Return the arrival time up to which no future row from another input can precede this input's rows."""
        input_index = list(self.reached_ms).index
        bounds_ms = (
            time_ms - (input_index(other) < input_index(name))
            for other, time_ms in self.reached_ms.items()
            if other != name
        )
        return min(bounds_ms, default=END_OF_TIME_MS)

    def has_passed(self) -> Column:
        limit_ms = F.coalesce(
            *(
                F.when(F.col("input") == name, self.passed_ms(name))
                for name in self.reached_ms
            )
        )
        return F.unix_millis("arrived_at") <= limit_ms


def is_message() -> Column:
    """Return true for messages and false for heartbeat rows, which only report an input's progress."""
    return F.isnotnull("msg_id")


def with_heartbeats(messages: DataFrame, ignored: DataFrame) -> DataFrame:
    """Union ``messages`` with heartbeats from the feed's ``ignored`` rows, so those rows still advance its progress."""
    return union_all([messages, ignored.select("arrived_at")])


def union_with_progress(inputs: Mapping[str, DataFrame], run: JobRun) -> DataFrame:
    """Union the inputs and their progress declarations into one stream, labeled by the ``input`` column."""
    return union_all(
        [
            union_with_label("input", inputs),
            run.declarations().toDF("input", "arrived_at"),
        ]
    )


def start_aligned_inputs(
    inputs: Mapping[str, DataFrame],
    process_rows: Sink,
    *,
    run: JobRun,
    state: StateTable,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Pass messages that are ready, labeled by ``input``, to ``process_rows``. The callback must write ``state`` last.

    Buffered rows are written once, by the batch they arrive in, and evicted together once all have been processed.
    """
    buffer_table = run.table("held_rows")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            previous_progress = InputProgress.saved_with(buffer_table, inputs)
            progress, newest_ms = previous_progress.after(batch)
            messages = batch.filter(is_message())
            if not state.holds(batch_id):
                process_rows(
                    messages.unionByName(held_rows(run, messages)).filter(
                        progress.has_passed()
                    ),
                    batch_id,
                )
            retained_parts = [
                part
                for part in buffer_table.latest().parts
                if any(
                    time_ms > progress.passed_ms(name)
                    for name, time_ms in part.notes["newest_ms"].items()
                )
            ]
            has_pending = any(
                time_ms > progress.passed_ms(name)
                for name, time_ms in newest_ms.items()
            )
            pending = (
                messages.filter(~progress.has_passed())
                if has_pending
                else messages.limit(0)
            )
            buffer_table.replace(
                pending,
                batch_id,
                retained_parts,
                reached_ms=progress.reached_ms,
                newest_ms=newest_ms,
            )

    return run.start(
        union_with_progress(inputs, run),
        process_batch,
        state=buffer_table,
        settings=settings,
    )


def held_rows(run: JobRun, like: DataFrame | None = None) -> DataFrame:
    """Return the buffered messages that are still waiting for another input to advance past them."""
    buffer_table = run.table("held_rows")
    reached_ms = buffer_table.latest().notes.get("reached_ms")
    return (
        buffer_table.read(like=like).filter(~InputProgress(reached_ms).has_passed())
        if reached_ms
        else buffer_table.read(like=like)
    )
