"""Join START events and fares one-to-one across two streams, regardless of which arrives first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.pairing import (
    get_completed_pairs,
    to_queue_rows,
    resolve_pairs,
    get_pending_rows,
)
from curbflow.operators.rides import ends, starts
from curbflow.sources.sinks import Sink
from curbflow.sources.versioned import KeyedTable
from curbflow.storage import UNCOMPRESSED_CACHE_CONFIG, cached
from curbflow.streaming.in_step import with_heartbeats, held_rows, start_aligned_inputs
from curbflow.streaming.run import JobRun


def start_pairing(
    events: DataFrame, fares: DataFrame, *, sink: Sink, run: JobRun
) -> StreamingQuery:
    """Write a pair once both feeds have advanced to its later row. Rows never expire and are paired at most once.

    Spark's stream-stream join would retain matched rows and fan out on duplicates. Here the checkpoint stores only
    pending rows, and each micro-batch resolves and writes only the rides it contains.
    """
    pending_table = _get_pending_table(run)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        queue = batch.drop("input")
        with cached(
            pending_table.matching(queue, ["ride_id"], like=queue)
        ) as stored_rows:
            with cached(
                resolve_pairs(queue.unionByName(stored_rows)).filter(
                    F.col("completes") | F.col("waits")
                )
            ) as resolved:
                sink(get_completed_pairs(resolved), batch_id)
                pending_table.append(
                    get_pending_rows(resolved),
                    batch_id,
                    removed=stored_rows.select("ride_id"),
                )

    return start_aligned_inputs(
        build_pairing_inputs(events, fares),
        process_batch,
        run=run,
        state=pending_table,
        settings=UNCOMPRESSED_CACHE_CONFIG,
    )


def build_pairing_inputs(events: DataFrame, fares: DataFrame) -> dict[str, DataFrame]:
    """Build the two inputs of a pairing queue. END events serve only as heartbeats for the ride feed."""
    return {
        "events": with_heartbeats(to_queue_rows(starts(events), "ride"), ends(events)),
        "fares": to_queue_rows(fares, "fare"),
    }


def read_pending_rows(run: JobRun) -> DataFrame:
    """Read a pairing job's checkpointed STARTs and fares that are waiting for a match or for the other feed to advance."""
    unpaired = _get_pending_table(run).read().unionByName(held_rows(run).drop("input"))
    return unpaired.select(
        "ride_id",
        F.when(F.col("is_fare"), "fare").otherwise("ride").alias("side"),
        "msg_id",
        F.coalesce("ride.driver_id", "fare.driver_id").alias("driver_id"),
        F.unix_millis(F.coalesce("ride.event_time", "fare.start_time")).alias(
            "event_ms"
        ),
    )


def _get_pending_table(run: JobRun) -> KeyedTable:
    return run.keyed_table("waiting", ["ride_id"])
