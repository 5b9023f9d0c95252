"""Fleet queries for driver shifts, overlapping rides, empty legs and taxi availability."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import fleet, sharing
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import FARE_EVENTS, LANDMARKS, RIDE_EVENTS
from curbflow.sources.versioned import read_table
from curbflow.storage import new_scratch_path
from curbflow.streaming.history import start_driver_history
from curbflow.streaming.replay import replay
from curbflow.streaming.run import run_single_batch
from curbflow.streaming.sessions import start_shifts


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the fare stream into driver shifts, split at gaps over four hours, with ride counts and earnings."""
    path = new_scratch_path(spark, "shifts")
    run_single_batch(start_shifts, FARE_EVENTS.stream(spark, data_dir), path=path)
    return read_table(spark, path)


DRIVER_SHIFTS_SQL = f"""
SELECT driver_id, min(ms) AS first_ms, max(ms) AS last_ms, count(*) AS ride_cnt,
       sum({sql.finite_or_zero("tip")}) AS tip_sum, sum({sql.finite_or_zero("total_fare")}) AS fare_sum
FROM {sql.with_session_numbers(sql.FIRST_FARES, "driver_id", "start_time", 14_400_000)} GROUP BY driver_id, session"""


def overlapping_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides that overlap in time with other rides by the same driver, and count the overlaps."""
    return fleet.count_overlapping_rides(RIDE_EVENTS.table(spark, data_dir))


OVERLAPPING_RIDES_SQL = f"""
WITH rides AS (SELECT * FROM {sql.TRIPS} WHERE duration_ms > 0)
SELECT a.ride_id, a.driver_id, count(*) AS overlap_cnt
FROM rides a JOIN rides b
ON a.driver_id = b.driver_id AND a.ride_id <> b.ride_id AND a.start_ms < b.end_ms AND b.start_ms < a.end_ms
GROUP BY ALL"""


def taxi_empty_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each taxi's idle time and empty distance between consecutive rides."""
    return fleet.compute_empty_legs(RIDE_EVENTS.table(spark, data_dir))


TAXI_EMPTY_LEGS_SQL = f"""
WITH rides AS (SELECT *, row_number() OVER (PARTITION BY taxi_id ORDER BY start_ms, ride_id) AS place FROM {sql.TRIPS})
SELECT b.ride_id, b.taxi_id, a.ride_id AS previous_ride_id, b.start_ms - a.end_ms AS idle_ms,
       CASE WHEN {sql.in_bounding_box("a.end_")} AND {sql.in_bounding_box("b.start_")} THEN {sql.km("a.end_", "b.start_")} END AS empty_km
FROM rides a JOIN rides b ON a.taxi_id = b.taxi_id AND a.place + 1 = b.place"""


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides in progress and the passengers on board at each minute boundary."""
    return fleet.compute_occupancy(RIDE_EVENTS.table(spark, data_dir))


RIDES_IN_PROGRESS_SQL = f"""
SELECT minute_ms, count(*) AS ride_cnt, sum(greatest(coalesce(passenger_cnt, 0), 0))::BIGINT AS passenger_sum
FROM (SELECT *, coalesce(end_ms, start_ms + 7200000) AS until_ms,
             unnest(range({sql.floor_to("start_ms", 60_000)}, until_ms, 60000)) AS minute_ms
      FROM {sql.TRIPS})
WHERE minute_ms >= start_ms GROUP BY ALL"""


def nearest_free_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three available taxis nearest to each landmark at each hour boundary."""
    return fleet.nearest_free_taxis(
        RIDE_EVENTS.table(spark, data_dir), LANDMARKS.table(spark, data_dir)
    )


NEAREST_FREE_TAXIS_SQL = f"""
WITH hours AS (
    SELECT DISTINCT taxi_id, -{sql.floor_to("-epoch_ms(event_time)", 3_600_000)} AS hour_ms FROM ride_events),
instants AS (
    SELECT *, epoch_ms(event_time) AS ms FROM ride_events
    QUALIFY row_number() OVER (PARTITION BY taxi_id, event_time ORDER BY is_start, msg_id DESC) = 1),
free AS (
    SELECT e.*, hour_ms FROM hours h ASOF JOIN instants e ON h.taxi_id = e.taxi_id AND h.hour_ms >= e.ms
    WHERE NOT is_start AND hour_ms - ms < 1800000 AND {sql.in_bounding_box("end_")})
SELECT hour_ms, landmark_id,
       (row_number() OVER (PARTITION BY hour_ms, landmark_id ORDER BY distance_km, taxi_id))::INTEGER AS rank_no,
       taxi_id, distance_km
FROM (SELECT hour_ms, landmark_id, taxi_id, {sql.km("", "end_")} AS distance_km
      FROM free JOIN landmarks ON isfinite(lon) AND isfinite(lat))
QUALIFY rank_no <= 3"""


def taxi_driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each taxi's driver history (SCD Type 2), updated incrementally by each delivery of START events."""
    path = new_scratch_path(spark, "history")
    replay(start_driver_history, RIDE_EVENTS.table(spark, data_dir), path=path)
    return read_table(spark, path)


TAXI_DRIVER_HISTORY_SQL = f"""
SELECT taxi_id, ride_id AS first_ride_id, driver_id, lead(place, 1, rides + 1) OVER by_place - place AS ride_cnt,
       event_time AS valid_from, lead(event_time) OVER by_place AS valid_to
FROM (
    SELECT *, row_number() OVER by_time AS place, count(*) OVER (PARTITION BY taxi_id) AS rides FROM {sql.LAST_STARTS}
    WINDOW by_time AS (PARTITION BY taxi_id ORDER BY event_time, ride_id)
    QUALIFY driver_id IS DISTINCT FROM lag(driver_id) OVER by_time)
WINDOW by_place AS (PARTITION BY taxi_id ORDER BY place)"""


def shareable_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each ride to the closest other ride within five minutes, 250 m of its pickup and 500 m of its drop-off."""
    return sharing.shareable_rides(RIDE_EVENTS.table(spark, data_dir))


SHAREABLE_RIDES_SQL = f"""
WITH rides AS (SELECT *, epoch_ms(event_time) AS ms FROM {sql.FIRST_STARTS} WHERE {sql.IN_CITY})
SELECT own.ride_id, other.ride_id AS partner_ride_id, {sql.km("other.start_", "own.start_")} AS pickup_km,
       {sql.km("other.end_", "own.end_")} AS dropoff_km, other.ms - own.ms AS gap_ms
FROM rides own JOIN rides other ON other.ms BETWEEN own.ms - 300000 AND own.ms + 300000
WHERE other.ride_id <> own.ride_id AND pickup_km <= 0.25 AND dropoff_km <= 0.5
QUALIFY row_number() OVER (PARTITION BY own.ride_id ORDER BY pickup_km + dropoff_km, other.ride_id) = 1"""
