"""Queries built on user-defined logic, one for each extension point."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.clock import HOUR
from curbflow.operators import recipes
from curbflow.operators.rides import trips
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import FARE_EVENTS, LANDMARKS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink, UpsertSink
from curbflow.streaming.co_process import start_unpaid_rides
from curbflow.streaming.custom import start_cash_streaks, start_tip_spreads
from curbflow.streaming.keyed_process import start_silent_taxis
from curbflow.streaming.replay import replay
from curbflow.streaming.run import run_single_batch
from curbflow.streaming.shared_state import start_driver_tips_so_far


def _tip_spread_sql(fares: str) -> str:
    return f"""
SELECT {sql.window_end("start_time")} AS window_end_ms, driver_id, count(*) AS fare_cnt,
       median(tip::DOUBLE) FILTER (isfinite(tip)) AS median_tip,
       mad(tip::DOUBLE) FILTER (isfinite(tip)) AS median_deviation
FROM {fares} GROUP BY ALL"""


def custom_map_geohash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per geohash using a custom filter and key function."""
    return recipes.count_pickups_by_geohash(RIDE_EVENTS.table(spark, data_dir))


def custom_setup_nearest_landmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pickup's nearest landmark using a custom map function with one-time setup."""
    return recipes.find_nearest_landmarks(
        RIDE_EVENTS.table(spark, data_dir), LANDMARKS.table(spark, data_dir)
    )


CUSTOM_SETUP_NEAREST_LANDMARK_SQL = f"""
SELECT msg_id, ride_id, best.id AS landmark_id, best.km AS distance_km FROM (
    SELECT msg_id, ride_id, min({{'km': {sql.km("", "start_")}, 'id': landmark_id}}) AS best
    FROM ride_events LEFT JOIN landmarks ON {sql.km("", "start_")} >= 0 WHERE is_start GROUP BY ALL)"""


def custom_flat_map_hour_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each ride into one row per clock hour it overlaps, using a custom flat-map function."""
    return recipes.split_rides_by_hour(
        trips(RIDE_EVENTS.table(spark, data_dir), "taxi_id")
    )


CUSTOM_FLAT_MAP_HOUR_SLICES_SQL = f"""
SELECT ride_id, hour_ms + 3600000 AS window_end_ms, taxi_id,
       least(end_ms, window_end_ms) - greatest(start_ms, hour_ms) AS occupied_ms
FROM (SELECT *, unnest(range({sql.floor_to("start_ms", 3_600_000)}, end_ms, 3600000)) AS hour_ms
      FROM {sql.TRIPS} WHERE duration_ms > 0)"""


def custom_reduce_cash_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's longest streak of cash fares using a custom combiner."""
    return recipes.cash_streaks(FARE_EVENTS.table(spark, data_dir))


CUSTOM_REDUCE_CASH_STREAK_SQL = """
WITH numbered AS (
    SELECT driver_id, payment_type IS NOT DISTINCT FROM 'CASH' AS is_cash,
           count(*) FILTER (NOT is_cash) OVER (PARTITION BY driver_id ORDER BY arrived_at, msg_id) AS breaks
    FROM fare_events),
runs AS (SELECT driver_id, breaks, count(*) AS fares, count(*) FILTER (is_cash) AS run FROM numbered GROUP BY ALL)
SELECT driver_id, sum(fares)::BIGINT AS fare_cnt, max(run) AS longest_run,
       coalesce(max(run) FILTER (breaks = 0), 0) AS leading_run, arg_max(run, breaks) AS trailing_run
FROM runs GROUP BY driver_id"""


def live_cash_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each driver's longest streak of cash fares from the fare stream, using a custom combiner."""
    sink = UpsertSink(spark, ["driver_id"])
    run_single_batch(start_cash_streaks, FARE_EVENTS.stream(spark, data_dir), sink=sink)
    return sink.read()


LIVE_CASH_STREAKS_SQL = CUSTOM_REDUCE_CASH_STREAK_SQL


def custom_window_tip_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's hourly median tip and median absolute deviation using a custom full-window function."""
    return recipes.TIP_SPREAD.apply(FARE_EVENTS.table(spark, data_dir))


CUSTOM_WINDOW_TIP_SPREAD_SQL = _tip_spread_sql("fare_events")


def closed_hour_tip_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each driver's median tip and median absolute deviation, applying a custom function as each hour closes."""
    sink = FolderSink(spark)
    replay(start_tip_spreads, FARE_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


CLOSED_HOUR_TIP_SPREAD_SQL = _tip_spread_sql(sql.OPEN_WINDOW_FARES)


def custom_timer_silent_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each period of over an hour without events from a taxi, using custom logic with state and timers."""
    events = RIDE_EVENTS.stream(spark, data_dir)
    sink = FolderSink(spark)
    # Latency does not matter for historical events, so compact them with the largest possible step.
    run_single_batch(
        start_silent_taxis, events, sink=sink, late_sink=FolderSink(spark), step=HOUR
    )
    return sink.read()


CUSTOM_TIMER_SILENT_TAXIS_SQL = f"""
SELECT last(msg_id ORDER BY ms, msg_id) AS last_msg_id, taxi_id, max(ms) + 3600000 AS due_ms,
       last(is_start ORDER BY ms, msg_id) AS occupied, count(*) AS message_cnt
FROM {sql.with_session_numbers("ride_events", "taxi_id", "arrived_at", 3_600_000)} GROUP BY taxi_id, session"""


def custom_two_stream_driver_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each START with its driver's tip total as of its arrival, using custom two-stream handlers with shared state."""
    sink = FolderSink(spark)
    events = RIDE_EVENTS.stream(spark, data_dir)
    fares = FARE_EVENTS.stream(spark, data_dir)
    run_single_batch(start_driver_tips_so_far, events, fares, sink=sink)
    return sink.read()


CUSTOM_TWO_STREAM_DRIVER_TIPS_SQL = f"""
WITH known AS (
    SELECT driver_id, arrived_at, max(msg_id) AS last_fare_msg_id, sum(count(*)) OVER so_far AS fares,
           sum(sum({sql.finite_or_zero("tip")})) OVER so_far AS tips
    FROM fare_events GROUP BY driver_id, arrived_at WINDOW so_far AS (PARTITION BY driver_id ORDER BY arrived_at))
SELECT msg_id, s.driver_id, coalesce(fares, 0)::BIGINT AS fare_cnt, coalesce(tips, 0) AS tip_sum, last_fare_msg_id
FROM (SELECT * FROM ride_events WHERE is_start) s
ASOF LEFT JOIN known k ON s.driver_id = k.driver_id AND s.arrived_at > k.arrived_at"""


def custom_two_stream_unpaid_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each START or fare was matched before the taxi's next ride, using handlers that read and clear state."""
    sink = FolderSink(spark)
    run_single_batch(
        start_unpaid_rides,
        RIDE_EVENTS.stream(spark, data_dir),
        FARE_EVENTS.stream(spark, data_dir),
        sink=sink,
    )
    return sink.read()


# In a sequence of alternating START and fare messages for the same ride, every second message clears the state.
CUSTOM_TWO_STREAM_UNPAID_RIDES_SQL = """
WITH messages AS (
    SELECT taxi_id, ride_id, epoch_ms(arrived_at) AS ms, 'ride' AS side, msg_id FROM ride_events WHERE is_start
    UNION ALL SELECT taxi_id, ride_id, epoch_ms(arrived_at), 'fare', msg_id FROM fare_events),
steps AS (
    SELECT *, row_number() OVER turn AS step, lag(messages) OVER turn AS held,
           coalesce(lag(ride_id) OVER turn = ride_id AND lag(side) OVER turn <> side, false) AS alternates
    FROM messages WINDOW turn AS (PARTITION BY taxi_id ORDER BY ms, side DESC, msg_id)),
chains AS (
    SELECT *, (step - max(step) FILTER (NOT alternates) OVER (PARTITION BY taxi_id ORDER BY step)) % 2 = 1 AS clears
    FROM steps)
SELECT held.side AS held_side, held.msg_id AS held_msg_id, taxi_id, held.ride_id AS ride_id,
       CASE WHEN clears THEN 'paid' WHEN held.side = 'ride' THEN 'unpaid' ELSE 'stray_fare' END AS outcome,
       msg_id AS next_msg_id, ms - held.ms AS wait_ms
FROM chains
QUALIFY NOT lag(clears) OVER (PARTITION BY taxi_id ORDER BY step) AND (clears OR held.ride_id <> chains.ride_id)"""
