"""Data quality checks and late-data reports for the feeds."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.clock import NO_DELAY
from curbflow.operators import quality
from curbflow.operators.combine import union_with_label
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import FARE_EVENTS, KEYED_EVENTS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink
from curbflow.streaming.alerts import RIDE_WATERMARK_DELAY
from curbflow.streaming.lateness import start_watermark_report
from curbflow.streaming.replay import Replay
from curbflow.streaming.run import JobRun
from curbflow.streaming.windows import PULSE_WATERMARK_DELAY

_WATERMARKED_FEEDS = {
    "fare": (FARE_EVENTS, "start_time", NO_DELAY),
    "ride": (RIDE_EVENTS, "event_time", RIDE_WATERMARK_DELAY),
    "keyed": (KEYED_EVENTS, "ts", PULSE_WATERMARK_DELAY),
}


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ride and fare rows that violate each data quality rule."""
    return quality.build_quality_report(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


FEED_QUALITY_REPORT_SQL = f"""
WITH rides AS (
    SELECT row_number() OVER (PARTITION BY ride_id, is_start) > 1 AS repeat,
           len([x FOR x IN [start_lon, start_lat, end_lon, end_lat] IF NOT isnan(x)]) < 4 AS no_position,
           NOT no_position AND NOT {sql.IN_CITY} AS outside_box, coalesce(passenger_cnt, 0) < 1 AS bad_passengers,
           epoch_ms(arrived_at) - epoch_ms(event_time) > 60000 AS delayed
    FROM ride_events),
fares AS (
    SELECT row_number() OVER (PARTITION BY ride_id) > 1 AS repeat,
           coalesce(payment_type, '') NOT IN ('CASH', 'CARD') AS bad_payment,
           len([x FOR x IN [tip, tolls, total_fare] IF NOT isnan(x)]) < 3 AS no_amount,
           tip < 0 OR tolls < 0 OR total_fare < 0 AS negative_amount,
           epoch_ms(arrived_at) - epoch_ms(start_time) > 60000 AS delayed
    FROM fare_events)
SELECT 'ride' AS feed, rule_name, bad_cnt, row_cnt
FROM (SELECT count(*) AS row_cnt, count(nullif(COLUMNS(*), false)) FROM rides)
UNPIVOT (bad_cnt FOR rule_name IN (repeat, no_position, outside_box, bad_passengers, delayed))
UNION ALL
SELECT 'fare', rule_name, bad_cnt, row_cnt
FROM (SELECT count(*) AS row_cnt, count(nullif(COLUMNS(*), false)) FROM fares)
UNPIVOT (bad_cnt FOR rule_name IN (repeat, bad_payment, no_amount, negative_amount, delayed))"""


def ride_fare_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides with missing, duplicate or inconsistent START, END or fare records."""
    return quality.find_unreconciled_rides(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


RIDE_FARE_RECONCILIATION_SQL = f"""
WITH counts AS (
    SELECT ride_id, count(*) FILTER (is_start) AS start_cnt, count(*) FILTER (NOT is_start) AS end_cnt,
           count(*) FILTER (is_start IS NULL) AS fare_cnt
    FROM (SELECT ride_id, is_start FROM ride_events UNION ALL SELECT ride_id, NULL FROM fare_events) GROUP BY ride_id)
SELECT counts.*, (f.start_time <> s.event_time) IS TRUE AS time_differs,
       list_unique([s.driver_id, e.driver_id, f.driver_id]) > 1 AS driver_differs,
       list_unique([s.taxi_id, e.taxi_id, f.taxi_id]) > 1 AS taxi_differs,
       (e.event_time < s.event_time) IS TRUE AS ends_before_start
FROM counts LEFT JOIN {sql.FIRST_STARTS} s USING (ride_id) LEFT JOIN {sql.FIRST_ENDS} e USING (ride_id)
LEFT JOIN {sql.FIRST_FARES} f USING (ride_id)
WHERE [start_cnt, end_cnt, fare_cnt] <> [1, 1, 1]
   OR time_differs OR driver_differs OR taxi_differs OR ends_before_start"""


def watermark_delay_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per feed that would be late under each candidate watermark delay."""
    return quality.count_late_rows_by_delay(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )


WATERMARK_DELAY_TRADEOFF_SQL = """
WITH disorder AS (
    SELECT feed, max(ms) OVER (PARTITION BY feed ORDER BY arrived_at, msg_id) - ms AS disorder_ms FROM (
        SELECT 'ride' AS feed, arrived_at, msg_id, epoch_ms(event_time) AS ms FROM ride_events
        UNION ALL SELECT 'fare', arrived_at, msg_id, epoch_ms(start_time) FROM fare_events))
SELECT feed, delay_s, count(*) FILTER (disorder_ms > 1000 * delay_s) AS late_cnt, count(*) AS row_cnt,
       max(disorder_ms) AS max_disorder_ms
FROM (SELECT *, unnest([0, 20, 60, 120, 3600, 86400]) AS delay_s FROM disorder) GROUP BY ALL"""


def watermark_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the watermark and the counts of late and tolerated out-of-order rows per feed and delivery."""
    sinks = {name: FolderSink(spark) for name in _WATERMARKED_FEEDS}
    feeds = [
        feed.table(spark, data_dir).select("arrived_at", time_col)
        for feed, time_col, _ in _WATERMARKED_FEEDS.values()
    ]
    with Replay(*feeds) as replayer, ExitStack() as stack:
        queries = []
        for stream, (name, (_, time_col, delay)) in zip(
            replayer.streams, _WATERMARKED_FEEDS.items()
        ):
            run = JobRun(spark, every=NO_DELAY)
            queries.append(
                start_watermark_report(
                    stream, sink=sinks[name], run=run, time=time_col, delay=delay
                )
            )
            stack.callback(queries[-1].stop)
        replayer.land_all(*queries)
    return union_with_label("feed", {name: sink.read() for name, sink in sinks.items()})


WATERMARK_BOUNDED_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, {sql.day("arrived_at")} AS delivery_date, seen_ms - {delay_ms} - 1 AS watermark_ms,
       count(*) AS row_cnt, count(*) FILTER (epoch_ms({time_col}) < seen_ms - {delay_ms}) AS late_cnt,
       count(*) FILTER (epoch_ms({time_col}) BETWEEN seen_ms - {delay_ms} AND seen_ms - 1) AS tolerated_cnt
FROM {sql.with_delivery_progress(f"{feed}_events", time_col)} GROUP BY ALL"""
    for feed, time_col, delay_ms in (
        ("fare", "start_time", 0),
        ("ride", "event_time", 60_000),
        ("keyed", "ts", 20_000),
    )
)
