"""Batch and streaming joins between rides and fares."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.clock import to_epoch_ms
from curbflow.operators import pairing
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink, discard
from curbflow.streaming.matching import start_bounded_matching
from curbflow.streaming.pairing import start_pairing, read_pending_rows
from curbflow.streaming.replay import Replay
from curbflow.streaming.run import JobRun, run_single_batch

RESTART_AT = datetime(2025, 5, 8, tzinfo=timezone.utc)

# Process each ride's messages in arrival order, carrying the pending unmatched row as state.
_PAIRING_CTE = """
WITH RECURSIVE messages AS (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, side DESC, msg_id) AS step FROM (
        SELECT ride_id, arrived_at, 'ride' AS side, msg_id, driver_id, event_time FROM ride_events WHERE is_start
        UNION ALL SELECT ride_id, arrived_at, 'fare', msg_id, driver_id, start_time FROM fare_events)),
walk AS (
    SELECT ride_id, step, side, msg_id, NULL::BIGINT AS partner FROM messages WHERE step = 1
    UNION ALL
    SELECT m.ride_id, m.step, m.side, m.msg_id, CASE WHEN w.partner IS NULL AND w.side <> m.side THEN w.msg_id END
    FROM walk w JOIN messages m ON m.ride_id = w.ride_id AND m.step = w.step + 1)"""
_PAIRS_FROM_CLAUSE = """
FROM walk w
JOIN ride_events r ON r.msg_id = CASE side WHEN 'ride' THEN w.msg_id ELSE partner END
JOIN fare_events f ON f.msg_id = CASE side WHEN 'fare' THEN w.msg_id ELSE partner END"""


def rides_and_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair START events with fares in a one-to-one stream-stream join."""
    sink = FolderSink(spark)
    run_single_batch(
        start_pairing,
        RIDE_EVENTS.stream(spark, data_dir),
        FARE_EVENTS.stream(spark, data_dir),
        sink=sink,
    )
    return sink.read()


RIDES_AND_FARES_SQL = f"""{_PAIRING_CTE}
SELECT r.msg_id AS ride_msg_id, f.msg_id AS fare_msg_id, w.ride_id, event_time, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, r.taxi_id, r.driver_id, f.taxi_id AS fare_taxi_id, f.driver_id AS fare_driver_id,
       start_time, payment_type, tip, tolls, total_fare
{_PAIRS_FROM_CLAUSE}"""


def pair_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the one-to-one pairs of START events and fares from the stored tables."""
    return pairing.pair_once(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


PAIR_ONCE_SQL = RIDES_AND_FARES_SQL


def assign_run() -> Column:
    """Assign a message to run 1 if it arrived before ``RESTART_AT``, otherwise to run 2."""
    return F.when(F.unix_millis("arrived_at") < to_epoch_ms(RESTART_AT), 1).otherwise(2)


def resumable_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pairing job across a checkpoint restart, tagging each pair with the run that emitted it."""
    sink = FolderSink(spark)
    run = JobRun(spark, every=None)
    feeds = RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    with Replay(*feeds, delivery=assign_run()) as replayer:

        def run_pairing_job(run_no: int) -> None:
            tagged_streams = (
                stream.withColumn("run_no", F.lit(run_no))
                for stream in replayer.streams
            )
            start_pairing(*tagged_streams, sink=sink, run=run).awaitTermination()

        replayer.land("1")
        run_pairing_job(1)
        replayer.land("2")
        run.end_input(lambda: run_pairing_job(2))
    return sink.read().select(
        "ride_msg_id",
        "fare_msg_id",
        "ride_id",
        "total_fare",
        F.greatest("run_no", "fare_run_no").alias("run_no"),
        (F.col("run_no") != F.col("fare_run_no")).alias("carried"),
    )


RESUMABLE_JOIN_SQL = f"""{_PAIRING_CTE}
SELECT r.msg_id AS ride_msg_id, f.msg_id AS fare_msg_id, w.ride_id, total_fare,
       CASE WHEN {sql.day("greatest(r.arrived_at, f.arrived_at)")} < DATE '2025-05-08' THEN 1 ELSE 2 END AS run_no,
       run_no = 2 AND {sql.day("least(r.arrived_at, f.arrived_at)")} < DATE '2025-05-08' AS carried
{_PAIRS_FROM_CLAUSE}"""


def pending_state_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched START events and fares in a stopped pairing job's checkpointed state."""
    events = RIDE_EVENTS.stream(spark, data_dir)
    fares = FARE_EVENTS.stream(spark, data_dir)
    return read_pending_rows(
        run_single_batch(start_pairing, events, fares, sink=discard)
    )


PENDING_STATE_REPORT_SQL = f"""{_PAIRING_CTE}
SELECT ride_id, m.side, m.msg_id, driver_id, epoch_ms(event_time) AS event_ms
FROM walk JOIN messages m USING (ride_id, step)
QUALIFY step = max(step) OVER (PARTITION BY ride_id) AND partner IS NULL"""


def rides_and_fares_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join stored START events and fares on ``ride_id``, reporting the fan-out caused by duplicates."""
    return pairing.match_all(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


RIDES_AND_FARES_BATCH_SQL = """
SELECT r.msg_id AS ride_msg_id, f.msg_id AS fare_msg_id, ride_id, event_time, passenger_cnt, r.driver_id,
       payment_type, tip, total_fare, count(*) OVER (PARTITION BY ride_id) AS match_cnt
FROM ride_events r JOIN fare_events f USING (ride_id) WHERE is_start"""


def rides_and_fares_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join START events and fares that arrived within two hours of each other, keeping unmatched rows."""
    matched_sink = FolderSink(spark)
    unmatched_sink = FolderSink(spark)
    events = RIDE_EVENTS.stream(spark, data_dir)
    fares = FARE_EVENTS.stream(spark, data_dir)
    run_single_batch(
        start_bounded_matching,
        events,
        fares,
        sink=matched_sink,
        unmatched_sink=unmatched_sink,
    )
    return matched_sink.read().unionByName(unmatched_sink.read())


RIDES_AND_FARES_BOUNDED_SQL = """
SELECT coalesce(r.ride_id, f.ride_id) AS ride_id,
       CASE WHEN f.msg_id IS NULL THEN 'no_fare' WHEN r.msg_id IS NULL THEN 'no_start' ELSE 'matched' END AS outcome,
       r.msg_id AS ride_msg_id, f.msg_id AS fare_msg_id, event_time, total_fare
FROM (SELECT * FROM ride_events WHERE is_start) r FULL JOIN fare_events f
ON r.ride_id = f.ride_id AND epoch_ms(f.arrived_at) BETWEEN epoch_ms(r.arrived_at) - 7200000
                                                        AND epoch_ms(r.arrived_at) + 7200000"""
