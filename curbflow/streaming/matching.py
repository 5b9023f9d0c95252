"""Interval join of START events and fares on arrival time, with bounded state on unbounded streams.

Spark's stream-stream join would pass every row through the state store and send a skewed ride to a single task.
Here each micro-batch runs one batch outer join, and only rows that can still match are saved.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import MILLISECOND, MINUTE, floor_ms, millis
from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.combine import union_with_label
from curbflow.operators.pairing import BLOCK_KEYS, find_skewed_rides, salt_skewed_rides
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.in_step import InputProgress, is_message, union_with_progress
from curbflow.streaming.lateness import has_reached, watermark_ms
from curbflow.streaming.pairing import build_pairing_inputs
from curbflow.streaming.run import JobRun


def start_bounded_matching(
    events: DataFrame,
    fares: DataFrame,
    *,
    sink: Sink,
    unmatched_sink: Sink,
    run: JobRun,
    bound: timedelta = timedelta(hours=2),
    landing_delay: timedelta = MINUTE,
) -> StreamingQuery:
    """Write every combination of a START and a fare for the same ride that arrive at most ``bound`` apart.

    A row expires once both feeds have advanced past its bound or are declared up to date. If it never matched, it
    goes to ``unmatched_sink``. ``landing_delay`` is how far out of arrival order a feed's rows may be ingested.
    """
    state_table = run.table("recent_rows")
    feeds = build_pairing_inputs(
        events.select("ride_id", "is_start", *ARRIVAL_ORDER, "event_time"),
        fares.select("ride_id", *ARRIVAL_ORDER, "total_fare"),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            progress, _ = InputProgress.saved_with(state_table, feeds).after(batch)
            expiry_watermark = watermark_ms(progress.slowest_ms, bound + landing_delay)
            is_expired = has_reached(expiry_watermark, F.unix_millis("arrived_at"))
            new_rows = (
                batch.filter(is_message())
                .drop("input")
                .withColumn("has_matched", F.lit(False))
            )
            queue = union_with_label(
                "is_new", {True: new_rows, False: state_table.read(like=new_rows)}
            )
            with (
                cached(find_skewed_rides(queue)) as skewed_rides,
                cached(
                    _outer_join(salt_skewed_rides(queue, skewed_rides), bound)
                ) as joined,
                cached(
                    _get_pending_rows(joined, queue.columns, is_expired)
                ) as pending_rows,
            ):
                sink(_classify_matches(_get_new_matches(joined)), batch_id)
                unmatched_sink(
                    _classify_matches(
                        pending_rows.filter(is_expired & ~F.col("has_matched"))
                    ),
                    batch_id,
                )
                unexpired_rows = pending_rows.filter(~is_expired).select(
                    *new_rows.columns
                )
                state_table.replace(
                    unexpired_rows, batch_id, reached_ms=progress.reached_ms
                )

    return run.start(union_with_progress(feeds, run), process_batch, state=state_table)


def _outer_join(salted_rows: DataFrame, bound: timedelta) -> DataFrame:
    """Full outer join STARTs and fares within ``bound``, returning them as the structs ``start`` and ``paid``."""
    bucketed_rows = _bucket_by_time(salted_rows, bound)
    row_struct = F.struct(*bucketed_rows.columns)
    start_rows = bucketed_rows.filter(~F.col("is_fare")).select(
        row_struct.alias("start")
    )
    fare_rows = bucketed_rows.filter(F.col("is_fare")).select(row_struct.alias("paid"))
    key_conditions = [
        F.col("start")[key] == F.col("paid")[key] for key in (*BLOCK_KEYS, "slot")
    ]
    arrival_diff_ms = F.abs(
        F.unix_millis("start.arrived_at") - F.unix_millis("paid.arrived_at")
    )
    joined = start_rows.join(
        fare_rows, [*key_conditions, arrival_diff_ms <= millis(bound)], "full"
    )
    return joined.withColumn("is_match", F.isnotnull("start") & F.isnotnull("paid"))


def _bucket_by_time(salted_rows: DataFrame, bound: timedelta) -> DataFrame:
    """Split skewed rides into time buckets to avoid comparing rows that arrive far apart.

    A START belongs to one bucket (``slot``). A fare is replicated to the one or two buckets within its bound.
    """
    arrived_ms = F.unix_millis("arrived_at")
    margin_ms = F.when(F.col("is_fare"), millis(bound)).otherwise(0)
    bucket_starts = (
        floor_ms(edge_ms, 2 * bound + MILLISECOND)
        for edge_ms in (arrived_ms - margin_ms, arrived_ms + margin_ms)
    )
    buckets = F.when(F.isnull("crowd_matches"), F.array(F.lit(0))).otherwise(
        F.array_distinct(F.array(*bucket_starts))
    )
    return salted_rows.withColumn(
        "copies", F.col("copies") * F.size(buckets)
    ).withColumn("slot", F.explode(buckets))


def _get_new_matches(joined: DataFrame) -> DataFrame:
    """Return matches involving a row from this micro-batch; matches between two buffered rows were already written."""
    is_new = F.col("start.is_new") | F.col("paid.is_new")
    return joined.filter(F.col("is_match") & is_new).select(
        "start.ride_id", "start.ride", "paid.fare"
    )


def _get_pending_rows(
    joined: DataFrame, columns: list[str], is_expired: Column
) -> DataFrame:
    """Return unexpired or possibly unmatched rows, deduplicated. A row is unmatched only if none of its copies matched."""
    unpivoted = joined.select("is_match", F.inline(F.array("start", "paid"))).filter(
        F.isnotnull("ride_id")
    )
    return (
        unpivoted.filter(~F.col("is_match") | ~is_expired)
        .groupBy(*columns, "copies")
        .agg(F.count_if(~F.col("is_match")).alias("lone_copies"))
        .withColumn(
            "has_matched",
            F.col("has_matched") | (F.col("lone_copies") < F.col("copies")),
        )
    )


def _classify_matches(df: DataFrame) -> DataFrame:
    return df.select(
        "ride_id",
        F.when(F.isnull("fare"), "no_fare")
        .when(F.isnull("ride"), "no_start")
        .otherwise("matched")
        .alias("outcome"),
        F.col("ride.msg_id").alias("ride_msg_id"),
        F.col("fare.msg_id").alias("fare_msg_id"),
        "ride.event_time",
        "fare.total_fare",
    )
