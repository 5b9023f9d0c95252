"""Ride event cleansing, counts, ordering and durations."""

from __future__ import annotations

from operator import methodcaller

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.geo import COORDINATES
from curbflow.functions.printing import driver_count_line
from curbflow.operators import rides, sketches
from curbflow.plans import sql_parts as sql
from curbflow.plans.pairing import assign_run
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink, SnapshotSink, UpsertSink, with_transform
from curbflow.storage import new_scratch_path
from curbflow.streaming.cleansing import start_cleansing
from curbflow.streaming.counts import start_count_log, start_driver_counts
from curbflow.streaming.firsts import start_resend_filter
from curbflow.streaming.replay import Replay, replay
from curbflow.streaming.run import JobRun, run_single_batch
from curbflow.streaming.sessions import start_active_counts
from curbflow.streaming.trips import read_trips, start_trip_table


def ride_cleansing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ride event stream to rides that both start and end in the city."""
    sink = FolderSink(spark)
    run_single_batch(start_cleansing, RIDE_EVENTS.stream(spark, data_dir), sink=sink)
    return sink.read()


RIDE_CLEANSING_SQL = (
    f"SELECT msg_id, {sql.RIDE_COLUMNS} FROM ride_events WHERE {sql.IN_CITY}"
)


def start_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all START events, including duplicates."""
    return rides.starts(RIDE_EVENTS.table(spark, data_dir)).drop("arrived_at")


START_EVENTS_SQL = f"SELECT msg_id, {sql.RIDE_COLUMNS} FROM ride_events WHERE is_start"


def dedup_ride_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate resent ride events on the stream, retaining state for one day of event time."""
    sink = FolderSink(spark)
    replay(start_resend_filter, RIDE_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


DEDUP_RIDE_RESENDS_SQL = f"""
SELECT DISTINCT {sql.RIDE_COLUMNS} FROM {sql.with_delivery_progress("ride_events", "event_time")}
WHERE seen_ms IS NULL OR epoch_ms(event_time) > seen_ms - 86400000"""


def ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming event counts per driver and return the resulting table."""
    sink = UpsertSink(spark, ["driver_id"])
    run_single_batch(
        start_driver_counts, RIDE_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()


RIDE_COUNT_SQL = "SELECT driver_id, count(*) AS event_cnt FROM ride_events GROUP BY ALL"


def ride_count_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the driver's running count for each event across a job restart, tagged with the run number."""
    log_sink = FolderSink(spark)
    run = JobRun(spark, every=None)
    with Replay(RIDE_EVENTS.table(spark, data_dir), delivery=assign_run()) as replayer:
        for run_no in (1, 2):
            replayer.land(str(run_no))
            add_log_cols = methodcaller(
                "withColumns", {"run_no": F.lit(run_no), "line": driver_count_line()}
            )
            start_count_log(
                *replayer.streams, sink=with_transform(add_log_cols, log_sink), run=run
            ).awaitTermination()
    return log_sink.read()


RIDE_COUNT_LOG_SQL = f"""
SELECT msg_id, driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY arrived_at, msg_id) AS event_cnt,
       CASE WHEN {sql.day("arrived_at")} < DATE '2025-05-08' THEN 1 ELSE 2 END AS run_no,
       concat('(', driver_id, ',', event_cnt, ')') AS line
FROM ride_events"""


def ride_count_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events per driver, expiring each count after 12 hours of inactivity."""
    sink = SnapshotSink(spark)
    run_single_batch(
        start_active_counts, RIDE_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()


RIDE_COUNT_EXPIRING_SQL = f"""
SELECT driver_id, count(*) AS event_cnt, min(ms) AS first_ms, max(ms) AS last_ms
FROM {sql.with_session_numbers("ride_events", "driver_id", "arrived_at", 43_200_000)}
GROUP BY driver_id, session HAVING last_ms + 43200000 >= (SELECT epoch_ms(max(arrived_at)) FROM ride_events)"""


def running_ride_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's running event and START counts in arrival order, matching the streaming counter."""
    return rides.compute_running_counts(RIDE_EVENTS.table(spark, data_dir))


RUNNING_RIDE_COUNT_SQL = """
SELECT msg_id, driver_id, count(*) OVER so_far AS event_cnt, count(*) FILTER (is_start) OVER so_far AS start_cnt
FROM ride_events WINDOW so_far AS (PARTITION BY driver_id ORDER BY arrived_at, msg_id)"""


def order_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global and per-driver row numbers in event-time order."""
    events = RIDE_EVENTS.table(spark, data_dir)
    return rides.number_by_event_time(
        events.select("msg_id", "ride_id", "is_start", "event_time", "driver_id")
    )


ORDER_RIDE_EVENTS_SQL = """
SELECT msg_id, ride_id, is_start, event_time, driver_id,
       row_number() OVER (ORDER BY event_time, is_start DESC, ride_id, msg_id) AS overall_pos,
       row_number() OVER (PARTITION BY driver_id ORDER BY event_time, is_start DESC, ride_id, msg_id) AS driver_pos
FROM ride_events"""


def ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's duration from its first START event to its first END event."""
    return rides.compute_durations(RIDE_EVENTS.table(spark, data_dir))


RIDE_DURATIONS_SQL = f"""
SELECT ride_id, coalesce(s.driver_id, e.driver_id) AS driver_id, s.event_time AS start_time, e.event_time AS end_time,
       epoch_ms(e.event_time) - epoch_ms(s.event_time) AS duration_ms
FROM {sql.FIRST_STARTS} s FULL JOIN {sql.FIRST_ENDS} e USING (ride_id)"""


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride duration quantiles by hour of day."""
    return sketches.estimate_duration_quantiles(RIDE_EVENTS.table(spark, data_dir))


def event_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive epoch milliseconds, the hourly window end and any alert deadline for each ride event and fare."""
    return rides.derive_time_columns(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


EVENT_TIME_COLUMNS_SQL = f"""
SELECT 'ride' AS feed, msg_id, ride_id, epoch_ms(event_time) AS event_ms,
       {sql.window_end("event_time")} - 1 AS window_last_ms,
       CASE WHEN is_start THEN event_ms + 7200000 END AS deadline_ms
FROM ride_events
UNION ALL
SELECT 'fare', msg_id, ride_id, epoch_ms(start_time), {sql.window_end("start_time")} - 1, NULL FROM fare_events"""


def trip_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily delivery into the trip table and return the current row for each ride."""
    path = new_scratch_path(spark, "trips")
    events = RIDE_EVENTS.table(spark, data_dir).drop(*COORDINATES)
    replay(start_trip_table, events, FARE_EVENTS.table(spark, data_dir), path=path)
    return read_trips(spark, path)


TRIP_TABLE_UPSERT_SQL = f"""
SELECT ride_id, coalesce(s.driver_id, e.driver_id, f.driver_id) AS driver_id,
       s.event_time AS start_time, e.event_time AS end_time, payment_type, tip, total_fare,
       s.msg_id IS NOT NULL AND e.msg_id IS NOT NULL AND f.msg_id IS NOT NULL AS is_complete,
       greatest(s.arrived_at, e.arrived_at, f.arrived_at) AS updated_at
FROM {sql.LAST_STARTS} s FULL JOIN {sql.LAST_ENDS} e USING (ride_id) FULL JOIN {sql.LAST_FARES} f USING (ride_id)"""
