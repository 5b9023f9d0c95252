"""Process multiple streams with user-defined Python handlers that read, update and clear shared per-key state.

Rows are processed in arrival order across all streams. Spark sorts them and the handlers consume them lazily,
so a key's rows are never collected in memory. For timers, see ``curbflow.streaming.keyed_process``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.combine import union_all
from curbflow.operators.ordered import GREATEST, LATEST, TOTAL, order_within_keys
from curbflow.operators.rides import ends, starts
from curbflow.session import distribute_package
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.in_step import with_heartbeats, start_aligned_inputs
from curbflow.streaming.run import JobRun

CHUNK_ROWS = 100_000

_ORDER_COLS = ("arrived_at", "input_no", "msg_id")
_OUTPUT_BATCH_ROWS = 10_000


@dataclass
class KeyState:
    """Per-key state. ``value`` is a dict matching the state schema, or None if unset. Handlers may reassign it."""

    key: Any
    value: dict | None = None


RowHandler = Callable[[KeyState, dict], Iterable[tuple] | None]


def start_co_process(
    inputs: Mapping[str, tuple[DataFrame, RowHandler]],
    key: str,
    *,
    state_schema: str,
    output_schema: str,
    sink: Sink,
    run: JobRun,
    topic: str | None = None,
    stretch_rows: int = CHUNK_ROWS,
) -> StreamingQuery:
    """Apply each input's handler to its rows and write the results. Arrival-time ties are broken by input order.

    Processing is sequential per key. Set ``topic`` to a column only if a change in its value from the previous row
    always overwrites the state, regardless of the prior state. Hot keys are then split at those rows into chunks of
    about ``stretch_rows`` rows, which run in parallel.
    """
    state_table = run.keyed_table("key_state", [key])
    handlers = [handler for _, handler in inputs.values()]
    streams = {
        name: stream.select(
            key,
            *ARRIVAL_ORDER,
            F.lit(input_index).alias("input_no"),
            F.struct(F.col(topic or key).alias("value")).alias("topic"),
            F.struct("*").alias(f"row_{input_index}"),
        )
        for input_index, (name, (stream, _)) in enumerate(inputs.items())
    }
    result_schema = StructType.fromDDL(
        f"output struct<{output_schema}>, state struct<{state_schema}>, stretch long"
    )
    result_schema.add(key, next(iter(streams.values())).schema[key].dataType)

    def process_rows(rows: DataFrame, batch_id: int) -> None:
        state_template = rows.select(
            key, F.lit(None).cast(result_schema["state"].dataType).alias("state")
        )
        with cached(
            state_table.matching(rows, [key], like=state_template)
        ) as stored_state:
            records = union_all(
                [
                    _split_into_chunks(rows, key, stretch_rows),
                    stored_state.withColumn("stretch", F.lit(0)),
                ]
            )
            ordered = records.repartition(key, "stretch").sortWithinPartitions(
                key, "stretch", "place"
            )
            with cached(
                ordered.mapInArrow(
                    partial(_run, handlers, key, to_arrow_schema(result_schema)),
                    result_schema,
                )
            ) as results:
                sink(results.where(F.isnull("stretch")).select("output.*"), batch_id)
                final_state = results.groupBy(key).agg(
                    F.max_by("state", "stretch").alias("state")
                )
                state_table.append(
                    final_state.where(F.isnotnull("state")),
                    batch_id,
                    removed=stored_state.select(key),
                )

    distribute_package(run.spark)
    return start_aligned_inputs(streams, process_rows, run=run, state=state_table)


def start_unpaid_rides(
    events: DataFrame,
    fares: DataFrame,
    *,
    sink: Sink,
    run: JobRun,
    stretch_rows: int = CHUNK_ROWS,
) -> StreamingQuery:
    """Report whether each buffered START or fare is matched (paid) before its taxi moves on to another ride."""
    fields = (
        "taxi_id",
        "ride_id",
        *ARRIVAL_ORDER,
        F.unix_millis("arrived_at").alias("arrived_ms"),
    )
    return start_co_process(
        {
            "events": (
                with_heartbeats(starts(events).select(*fields), ends(events)),
                partial(_buffer_or_match, "ride"),
            ),
            "fares": (fares.select(*fields), partial(_buffer_or_match, "fare")),
        },
        "taxi_id",
        state_schema="side string, msg_id bigint, ride_id bigint, arrived_ms bigint",
        output_schema="held_side string, held_msg_id bigint, taxi_id bigint, ride_id bigint, outcome string, "
        "next_msg_id bigint, wait_ms bigint",
        sink=sink,
        run=run,
        topic="ride_id",
        stretch_rows=stretch_rows,
    )


def _buffer_or_match(side: str, taxi: KeyState, row: dict) -> Iterator[tuple]:
    buffered, taxi.value = taxi.value, {"side": side} | {
        name: row[name] for name in ("msg_id", "ride_id", "arrived_ms")
    }
    if buffered is None or (buffered["ride_id"], buffered["side"]) == (
        row["ride_id"],
        side,
    ):
        return
    if buffered["ride_id"] == row["ride_id"]:
        outcome, taxi.value = "paid", None
    else:
        outcome = "unpaid" if buffered["side"] == "ride" else "stray_fare"
    wait_ms = row["arrived_ms"] - buffered["arrived_ms"]
    yield buffered["side"], buffered["msg_id"], taxi.key, buffered[
        "ride_id"
    ], outcome, row["msg_id"], wait_ms


def _split_into_chunks(rows: DataFrame, key: str, stretch_rows: int) -> DataFrame:
    """Add a row number (``place``) and chunk ID (``stretch``). Boundary rows repeat in the next chunk as ``only_sets_state``."""
    numbered = order_within_keys(rows, [key], _ORDER_COLS).running(
        place=TOTAL(F.lit(1)), last_topic=LATEST.before("topic")
    )
    chunk_id = F.when(
        ~F.col("topic").eqNullSafe(F.col("last_topic")),
        F.floor((F.col("place") - 1) / stretch_rows),
    )
    chunked = numbered.running(
        begins=GREATEST(chunk_id), continues=GREATEST.before(chunk_id)
    ).rows.fillna(0, ["continues"])
    exploded = chunked.withColumn(
        "stretch", F.explode(F.array_distinct(F.array("continues", "begins")))
    )
    only_sets_state = (F.col("stretch") != F.col("continues")).alias("only_sets_state")
    return exploded.select(
        key,
        "stretch",
        "place",
        "input_no",
        only_sets_state,
        exploded.colRegex("`row_[0-9]+`"),
    )


def _run(
    handlers: list[RowHandler], key: str, schema: pa.Schema, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for output_batch in batched(
        _apply_handlers(handlers, key, records), _OUTPUT_BATCH_ROWS
    ):
        yield pa.RecordBatch.from_pylist(list(output_batch), schema)


def _apply_handlers(
    handlers: list[RowHandler], key: str, records: Iterator[dict]
) -> Iterator[dict]:
    """Yield each chunk's output rows, followed by its final state."""
    for (key_value, chunk_id), chunk_records in groupby(
        records, itemgetter(key, "stretch")
    ):
        state = KeyState(key_value)
        for record in chunk_records:
            if record["input_no"] is None:
                state.value = record["state"]
                continue
            outputs = (
                handlers[record["input_no"]](state, record[f"row_{record['input_no']}"])
                or ()
            )
            yield from (
                {"output": output}
                for output in outputs
                if not record["only_sets_state"]
            )
        yield {key: key_value, "stretch": chunk_id, "state": state.value}
