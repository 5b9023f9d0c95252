"""Streaming versions of the reductions and window functions in ``curbflow.operators.custom``."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import NO_DELAY
from curbflow.operators import recipes
from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.custom import WindowFunction, pairwise_fold
from curbflow.operators.ordered import order_within_keys
from curbflow.sources.sinks import Sink, with_transform
from curbflow.storage import cached
from curbflow.streaming.run import JobRun
from curbflow.streaming.windows import (
    SINGLE_WATERMARK_CONFIG,
    aggregate_tumbling_windows,
)


def start_rolling_fold(
    stream: DataFrame,
    key: str,
    value: Column,
    fold_array: Callable[[Column], Column],
    *,
    sink: Sink,
    run: JobRun,
) -> StreamingQuery:
    """Fold each key's ``value`` structs in arrival order, and upsert the flattened results for updated keys.

    ``fold_array`` reduces an array of consecutive values to one. Use ``pairwise_fold`` to build it from a combiner.
    """
    state_table = run.keyed_table("folded", [key])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_values = order_within_keys(batch, [key], ARRIVAL_ORDER).fold(
                F.col("value"), fold_array, "value"
            )
            stored = state_table.matching(batch, [key], like=batch_values)
            joined = batch_values.join(
                stored.toDF("stored_key", "earlier"),
                F.col(key).eqNullSafe(F.col("stored_key")),
                "left",
            )
            merged_value = fold_array(F.array_compact(F.array("earlier", "value")))
            with cached(joined.select(key, merged_value.alias("value"))) as updates:
                sink(updates.select(key, "value.*"), batch_id)
                state_table.append(updates, batch_id)

    return run.start(
        stream.select(key, *ARRIVAL_ORDER, value.alias("value")),
        process_batch,
        state=state_table,
    )


def start_window_function(
    stream: DataFrame,
    function: WindowFunction,
    *,
    sink: Sink,
    run: JobRun,
    delay: timedelta = NO_DELAY,
) -> StreamingQuery:
    """Apply a window function to each key and window once the watermark has closed the window."""
    rows = run.with_end(
        stream.select(function.key, function.time, *function.fields), function.time
    )
    row_count = F.count("*").alias("copies")
    counts = aggregate_tumbling_windows(
        rows,
        function.time,
        function.length,
        delay,
        [function.key, *function.fields],
        row_count,
    )
    return run.start(
        counts,
        with_transform(function.apply_to_counted, sink),
        settings=SINGLE_WATERMARK_CONFIG,
    )


def start_cash_streaks(fares: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
    """Upsert each driver's longest streak of consecutive cash fares as fares arrive."""
    fold_array = pairwise_fold(recipes.join_streaks)
    return start_rolling_fold(
        fares, "driver_id", recipes.init_cash_streaks(), fold_array, sink=sink, run=run
    )


def start_tip_spreads(
    fares: DataFrame, *, sink: Sink, run: JobRun, delay: timedelta = NO_DELAY
) -> StreamingQuery:
    """Write each driver's median tip and tip spread when the hourly window closes."""
    return start_window_function(
        fares, recipes.TIP_SPREAD, sink=sink, run=run, delay=delay
    )
