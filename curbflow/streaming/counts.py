"""Running counts per driver and per pickup cell. All jobs except the count log write changed rows to an upsert sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.ordered import TOTAL, order_within_keys
from curbflow.operators.rides import cleanse, starts, with_cells
from curbflow.operators.sketches import build_distinct_sketch
from curbflow.operators.skew import join_lookup
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.run import JobRun


def start_driver_counts(
    events: DataFrame, *, sink: Sink, run: JobRun
) -> StreamingQuery:
    """Count events per driver. Both START and END events are included, so a completed ride counts twice."""
    return run.start(
        events.groupBy("driver_id").agg(F.count("*").alias("event_cnt")),
        sink,
        mode="update",
    )


def start_count_log(events: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
    """Append one row per event with its driver's running event count, in arrival order."""
    state_table = run.keyed_table("counts", ["driver_id"], "sum")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), cached(batch.groupBy("driver_id").count()) as batch_counts:
            with cached(
                state_table.matching(batch_counts, ["driver_id"], like=batch_counts)
            ) as stored_counts:
                numbered = (
                    order_within_keys(batch, ["driver_id"], ARRIVAL_ORDER)
                    .running(place=TOTAL(F.lit(1)))
                    .rows
                )
                joined = join_lookup(numbered, stored_counts, ["driver_id"], "left")
                event_cnt = (F.zeroifnull("count") + F.col("place")).alias("event_cnt")
                sink(joined.select("msg_id", "driver_id", event_cnt), batch_id)
            state_table.append(batch_counts, batch_id)

    return run.start(
        events.select("driver_id", *ARRIVAL_ORDER), process_batch, state=state_table
    )


def start_cell_counts(events: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
    """Count all events and START events per pickup cell for rides within the city bounds."""
    by_cell = with_cells(cleanse(events)).groupBy("start_cell")
    counts = by_cell.agg(
        F.count("*").alias("event_cnt"), F.count_if("is_start").alias("start_cnt")
    )
    return run.start(counts, sink, mode="update")


def start_drivers_per_cell(
    events: DataFrame, *, sink: Sink, run: JobRun
) -> StreamingQuery:
    """Estimate the distinct driver count per pickup cell in the city, using a bounded-size HyperLogLog sketch."""
    by_cell = with_cells(cleanse(starts(events))).groupBy("start_cell")
    driver_estimate = F.hll_sketch_estimate(build_distinct_sketch("driver_id")).alias(
        "driver_estimate"
    )
    return run.start(
        by_cell.agg(F.count("*").alias("start_cnt"), driver_estimate),
        sink,
        mode="update",
    )
