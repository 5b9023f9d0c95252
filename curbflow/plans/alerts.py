"""Queries that detect long rides and missing ride events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.rides import find_long_rides
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import RIDE_EVENTS
from curbflow.sources.sinks import FolderSink
from curbflow.streaming.alerts import (
    start_expiring_alerts,
    start_long_ride_alerts,
    start_missing_event_notices,
)
from curbflow.streaming.replay import replay
from curbflow.streaming.run import run_single_batch


def long_ride_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming alerts for rides longer than two hours, triggered by the END event or by a timer."""
    sink = FolderSink(spark)
    replay(start_long_ride_alerts, _load_ride_timings(spark, data_dir), sink=sink)
    return sink.read()


LONG_RIDE_ALERTS_SQL = f"""
SELECT ride_id, start_ms + 7200000 AS deadline_ms,
       CASE WHEN end_ms IS NULL THEN 'timer'
            WHEN {sql.day("arrived_at")} < end_day AND seen_ms - 60001 >= deadline_ms THEN 'timer'
            WHEN end_ms > deadline_ms THEN 'end' END AS cause
FROM {sql.TRIPS}
LEFT JOIN (SELECT DISTINCT delivery AS end_day, seen_ms FROM {sql.with_delivery_progress("ride_events", "event_time")})
ON end_day = {sql.day("end_arrived_at")}
WHERE cause IS NOT NULL"""


def long_ride_alerts_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return long ride alerts from a job that expires each ride's state six hours after its latest event."""
    sink = FolderSink(spark)
    replay(start_expiring_alerts, _load_ride_timings(spark, data_dir), sink=sink)
    return sink.read()


def long_rides_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, in batch mode, the rides that took over two hours or are overdue as of the latest event."""
    return find_long_rides(RIDE_EVENTS.table(spark, data_dir))


LONG_RIDES_SNAPSHOT_SQL = f"""
SELECT ride_id, CASE WHEN end_ms IS NULL THEN 'open' ELSE 'finished' END AS status, driver_id,
       event_time AS start_time, duration_ms
FROM {sql.TRIPS}
WHERE duration_ms > 7200000
   OR end_ms IS NULL AND start_ms + 7200000 <= (SELECT epoch_ms(max(event_time)) FROM ride_events)"""


def missing_ride_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return notices for rides whose START or END did not arrive within six hours of their first event."""
    sink = FolderSink(spark)
    run_single_batch(
        start_missing_event_notices, RIDE_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()


MISSING_RIDE_EVENTS_SQL = """
SELECT ride_id, CASE WHEN is_start THEN 'END' ELSE 'START' END AS missing_kind, msg_id AS seen_msg_id, taxi_id,
       epoch_ms(arrived_at) + 21600000 AS due_ms
FROM (SELECT * FROM ride_events QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY arrived_at, msg_id) = 1) seen
WHERE NOT EXISTS (
    SELECT 1 FROM ride_events other
    WHERE other.ride_id = seen.ride_id AND other.is_start <> seen.is_start
      AND epoch_ms(other.arrived_at) <= epoch_ms(seen.arrived_at) + 21600000)"""


def _load_ride_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the ride event columns that alerts need, since a replay copies its input."""
    return RIDE_EVENTS.table(spark, data_dir).select(
        *ARRIVAL_ORDER, "ride_id", "is_start", "event_time"
    )
