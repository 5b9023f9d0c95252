"""Run user-defined handlers over multiple streams that share per-key state, entirely within the JVM.

The state is a set of fields, each accumulated as a sum, a maximum or a latest value. These can be computed in
parallel over ranges of a key's rows, so even a heavily skewed key is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.numbers import amount_or_zero
from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.combine import union_all
from curbflow.operators.ordered import LATEST, TOTAL, Accumulator, order_within_keys
from curbflow.operators.rides import ends, starts
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.in_step import with_heartbeats, start_aligned_inputs
from curbflow.streaming.run import JobRun

# A key's stored state is treated as one more change, sorted before its new rows.
_ORDER_COLS = ("is_new", "arrived_at", "input_no", "msg_id")


@dataclass(frozen=True)
class Handler:
    """State update and output callbacks for one stream; ``row`` and ``state`` are struct columns.

    ``update(row)`` returns the values a row contributes to the state fields. ``emit(row, state)`` returns the
    row's output columns, given the state just after its own update. Both are optional.
    """

    stream: DataFrame
    update: Callable[[Column], Mapping[str, Column]] | None = None
    emit: Callable[[Column, Column], Sequence[Column]] | None = None


def start_shared_state(
    inputs: Mapping[str, Handler],
    key: str,
    state_fields: Mapping[str, Accumulator],
    *,
    sink: Sink,
    run: JobRun,
) -> StreamingQuery:
    """Apply the handlers in arrival order, whichever stream is ingested first. Ties follow the order of ``inputs``."""
    state_table = run.keyed_table("shared_state", [key])
    handlers = list(inputs.values())

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            state_table.matching(
                batch_df, [key], like=batch_df.select(key, *state_fields)
            )
        ) as prior_state_df:
            sort_first_cols = dict(
                zip(
                    _ORDER_COLS,
                    (F.lit(False), F.timestamp_millis(F.lit(0)), F.lit(-1), F.lit(0)),
                )
            )
            changes_df = union_all(
                [batch_df, prior_state_df.withColumns(sort_first_cols)]
            )

            running_aggs = {
                name: accumulator(name) for name, accumulator in state_fields.items()
            }
            sink(
                _emit_rows(
                    order_within_keys(changes_df, [key], _ORDER_COLS)
                    .running(**running_aggs)
                    .rows,
                    handlers,
                    state_fields,
                ),
                batch_id,
            )

            sort_key = F.struct(*_ORDER_COLS)
            final_aggs = (
                accumulator.of_group(F.col(name), sort_key).alias(name)
                for name, accumulator in state_fields.items()
            )
            state_table.append(
                changes_df.groupBy(key)
                .agg(*final_aggs)
                .dropna("all", subset=list(state_fields)),
                batch_id,
            )

    streams = {
        name: _as_changes(handler, input_no, key)
        for input_no, (name, handler) in enumerate(inputs.items())
    }
    return start_aligned_inputs(streams, process_batch, run=run, state=state_table)


def start_driver_tips_so_far(
    events: DataFrame, fares: DataFrame, *, sink: Sink, run: JobRun
) -> StreamingQuery:
    """Enrich each START with the count, tip sum and last message ID of its driver's fares that arrived before it."""

    def enrich_start(start: Column, state: Column) -> list[Column]:
        return [
            start.msg_id.alias("msg_id"),
            start.driver_id.alias("driver_id"),
            F.zeroifnull(state.fare_cnt).alias("fare_cnt"),
            F.zeroifnull(state.tip_sum).alias("tip_sum"),
            state.last_fare_msg_id.alias("last_fare_msg_id"),
        ]

    def build_fare_update(fare: Column) -> dict[str, Column]:
        return {
            "fare_cnt": F.lit(1),
            "tip_sum": amount_or_zero(fare.tip),
            "last_fare_msg_id": fare.msg_id,
        }

    handlers = {
        "events": Handler(
            with_heartbeats(
                starts(events).select("driver_id", *ARRIVAL_ORDER), ends(events)
            ),
            emit=enrich_start,
        ),
        "fares": Handler(fares, update=build_fare_update),
    }
    state_fields = {"fare_cnt": TOTAL, "tip_sum": TOTAL, "last_fare_msg_id": LATEST}
    return start_shared_state(handlers, "driver_id", state_fields, sink=sink, run=run)


def _as_changes(handler: Handler, input_no: int, key: str) -> DataFrame:
    row = F.struct(*handler.stream.columns)
    columns = {
        "is_new": F.lit(True),
        "input_no": F.lit(input_no),
        **(handler.update(row) if handler.update else {}),
    }
    if handler.emit:
        columns[f"row_{input_no}"] = row
    return handler.stream.select(
        key, *ARRIVAL_ORDER, *(value.alias(name) for name, value in columns.items())
    )


def _emit_rows(
    df: DataFrame, handlers: Sequence[Handler], state_fields: Mapping[str, Accumulator]
) -> DataFrame:
    return union_all(
        df.filter(F.col("input_no") == input_no).select(
            *handler.emit(F.col(f"row_{input_no}"), F.struct(*state_fields))
        )
        for input_no, handler in enumerate(handlers)
        if handler.emit
    )
