"""Hourly tip totals and top drivers by tips."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import tips
from curbflow.operators.combine import union_with_label
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink
from curbflow.sources.versioned import read_table
from curbflow.storage import new_scratch_path
from curbflow.streaming import tips as jobs
from curbflow.streaming.ledger import start_tip_ledger
from curbflow.streaming.replay import drain_backlog, replay
from curbflow.streaming.run import run_single_batch
from curbflow.streaming.windows import window_sink


def project_driver_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each fare's driver and tip, treating null or non-finite tips as zero."""
    return tips.select_driver_tips(FARE_EVENTS.table(spark, data_dir))


PROJECT_DRIVER_TIPS_SQL = (
    f"SELECT msg_id, driver_id, {sql.finite_or_zero('tip')} AS tip FROM fare_events"
)


def hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tips per driver and hour over all stored fares."""
    return tips.tip_totals(FARE_EVENTS.table(spark, data_dir))


HOURLY_TIPS_SQL = f"SELECT * FROM {sql.hourly_totals('fare_events')}"


def watermark_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tips per driver and hour with no watermark delay, dropping fares for closed windows."""
    sink = FolderSink(spark)
    replay(jobs.start_closed_totals, FARE_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


WATERMARK_IN_ORDER_SQL = f"SELECT * FROM {sql.hourly_totals(sql.OPEN_WINDOW_FARES)}"


def hourly_max_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit the top driver by tips from the fare stream as each hourly window closes."""
    sink = FolderSink(spark)
    replay(jobs.start_closed_winners, FARE_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


HOURLY_MAX_TIPS_SQL = f"SELECT * FROM {sql.hourly_winners(sql.OPEN_WINDOW_FARES)}"


def pseudo_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum tips per driver and hour for fares that arrived ahead of the watermark."""
    totals_sink, _ = _write_totals_and_late_fares(spark, data_dir)
    return totals_sink.read()


PSEUDO_WINDOW_SQL = f"""
SELECT {sql.window_end("start_time")} - 1 AS window_last_ms, driver_id, sum({sql.finite_or_zero("tip")}) AS tip_sum
FROM {sql.with_delivery_progress("fare_events", "start_time")}
WHERE seen_ms IS NULL OR epoch_ms(start_time) >= seen_ms GROUP BY ALL"""


def late_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late fares excluded from the on-time totals, each with the watermark at its arrival."""
    _, late_sink = _write_totals_and_late_fares(spark, data_dir)
    return late_sink.read()


LATE_FARES_SQL = f"""
SELECT msg_id, {sql.FARE_COLUMNS}, seen_ms - 1 AS watermark_ms
FROM {sql.with_delivery_progress("fare_events", "start_time")} WHERE epoch_ms(start_time) <= watermark_ms"""


def hourly_tips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge each delivery, including late fares, into the hourly totals table."""
    path = new_scratch_path(spark, "hourly-tips")
    replay(jobs.start_running_totals, FARE_EVENTS.table(spark, data_dir), path=path)
    return read_table(spark, path)


HOURLY_TIPS_INCREMENTAL_SQL = f"""
SELECT {sql.window_end("start_time")} AS window_end_ms, driver_id, sum({sql.finite_or_zero("tip")}) AS tip_sum,
       count(*) AS fare_cnt, count(DISTINCT {sql.day("arrived_at")})::INTEGER AS delivery_cnt,
       max({sql.day("arrived_at")}) AS last_delivery
FROM fare_events GROUP BY ALL"""


def batch_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hour's top driver by tips, running the same job in both batch and streaming mode."""
    path = FARE_EVENTS.path_in(data_dir)
    return union_with_label(
        "run_mode",
        {
            mode: jobs.compute_top_drivers(spark, path, mode)
            for mode in ("batch", "stream")
        },
    )


BATCH_STREAM_PARITY_SQL = f"SELECT unnest(['batch', 'stream']) AS run_mode, * FROM {sql.hourly_winners('fare_events')}"


def rolling_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running top driver by tips within each hour, with one row per driver total."""
    return tips.compute_rolling_leaders(FARE_EVENTS.table(spark, data_dir))


ROLLING_MAX_BY_SQL = f"""
WITH totals AS (
    SELECT {sql.window_end("start_time")} AS window_end_ms, driver_id, sum({sql.finite_or_zero("tip")}) AS tip_sum,
           min((arrived_at, msg_id)) AS first_fare
    FROM fare_events GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY window_end_ms ORDER BY tip_sum DESC, driver_id) AS place FROM totals)
SELECT window_end_ms, driver_id, tip_sum, count(*) OVER so_far AS step_no,
       arg_min(driver_id, place) OVER so_far AS best_driver_id, max(tip_sum) OVER so_far AS best_tip_sum
FROM ranked WINDOW so_far AS (PARTITION BY window_end_ms ORDER BY first_fare)"""


def cascaded_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up streaming hourly tip totals into six-hour windows and select the top driver-hour in each."""
    sink = window_sink(spark)
    run_single_batch(jobs.start_cascade, FARE_EVENTS.stream(spark, data_dir), sink=sink)
    return sink.read()


CASCADED_WINDOWS_SQL = f"""
SELECT outer_end AS window_end_ms, count(*) OVER quarter AS driver_hour_cnt, sum(total) OVER quarter AS tip_sum,
       driver_id AS best_driver_id, hour_end AS best_hour_end_ms, total AS best_tip_sum
FROM (SELECT *, {sql.floor_to("hour_end - 1", 21_600_000)} + 21600000 AS outer_end
      FROM {sql.hourly_totals("fare_events")} totals(hour_end, driver_id, total))
WINDOW quarter AS (PARTITION BY outer_end)
QUALIFY row_number() OVER (PARTITION BY outer_end ORDER BY total DESC, driver_id, hour_end) = 1"""


def city_hourly_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each hour's top three drivers by tips on city rides, using the ride and fare streams."""
    sink = window_sink(spark)
    events = RIDE_EVENTS.stream(spark, data_dir)
    fares = FARE_EVENTS.stream(spark, data_dir)
    run_single_batch(jobs.start_city_top_drivers, events, fares, sink=sink)
    return sink.read()


CITY_HOURLY_TOP_DRIVERS_SQL = f"""
SELECT window_end_ms,
       (row_number() OVER (PARTITION BY window_end_ms ORDER BY tip_sum DESC, driver_id))::INTEGER AS rank_no,
       driver_id, ride_cnt, tip_sum
FROM (SELECT {sql.window_end("start_time")} AS window_end_ms, driver_id, count(*) AS ride_cnt,
             sum({sql.finite_or_zero("tip")}) AS tip_sum
      FROM {sql.FIRST_FARES} WHERE ride_id IN (SELECT ride_id FROM {sql.CITY_TRIPS}) GROUP BY ALL)
QUALIFY rank_no <= 3"""


def hourly_winner_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hour's published top driver with the restated result after late fares and adjustments."""
    return tips.restate_winners(FARE_EVENTS.table(spark, data_dir))


HOURLY_WINNER_RESTATEMENT_SQL = f"""
SELECT window_end_ms, p.driver_id AS published_driver_id, p.tip_sum AS published_tip_sum,
       s.driver_id AS settled_driver_id, s.tip_sum AS settled_tip_sum,
       NOT coalesce(p.driver_id = s.driver_id, false) AS winner_changed
FROM {sql.hourly_winners(sql.OPEN_WINDOW_FARES)} p
FULL JOIN {sql.hourly_winners(sql.LAST_FARES)} s USING (window_end_ms)"""


def _write_totals_and_late_fares(
    spark: SparkSession, data_dir: str
) -> tuple[FolderSink, FolderSink]:
    totals_sink = FolderSink(spark)
    late_sink = FolderSink(spark)
    replay(
        jobs.start_on_time_totals,
        FARE_EVENTS.table(spark, data_dir),
        sink=totals_sink,
        late_sink=late_sink,
    )
    return totals_sink, late_sink


def backlog_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly top-driver job over the fare backlog in up to 12 data batches and return per-batch metrics."""
    fares = FARE_EVENTS.table(spark, data_dir)
    metrics_sink = FolderSink(spark)
    batch_size = max(math.ceil(fares.count() / 12), 1)
    drain_backlog(
        jobs.start_accounted_winners,
        fares,
        batch_rows=batch_size,
        sink=FolderSink(spark),
        record_sink=metrics_sink,
    )
    return metrics_sink.read()


BACKLOG_DRAIN_SQL = f"""
WITH fares AS (
    SELECT *, {sql.window_end("start_time")} AS end_ms,
           (row_number() OVER (ORDER BY arrived_at, msg_id) - 1) // ((count(*) OVER () + 11) // 12) + 1 AS batch_no
    FROM fare_events),
batches AS (
    SELECT *, lag(clock_ms, 1, -9e18::BIGINT) OVER (ORDER BY batch_no) AS before_ms FROM (
        SELECT batch_no, false AS is_end, max(epoch_ms(max(start_time))) OVER (ORDER BY batch_no) AS clock_ms
        FROM fares GROUP BY batch_no
        UNION ALL SELECT coalesce(max(batch_no), 0) + 1, true, 9e18::BIGINT FROM fares)),
judged AS (SELECT *, end_ms <= before_ms AS is_dropped FROM fares JOIN batches USING (batch_no)),
hours AS (
    SELECT end_ms, max(tips) AS best, min(first_batch) AS first_batch FROM (
        SELECT end_ms, sum({sql.finite_or_zero("tip")}) AS tips, min(batch_no) AS first_batch
        FROM judged WHERE NOT is_dropped GROUP BY end_ms, driver_id) GROUP BY end_ms)
SELECT batch_no::INTEGER AS batch_no, is_end,
       (SELECT count(*) FROM judged WHERE batch_no = b.batch_no) AS row_cnt,
       (SELECT count(*) FROM judged WHERE batch_no = b.batch_no AND is_dropped) AS dropped_cnt,
       count(*) FILTER (end_ms <= clock_ms) AS published_cnt,
       coalesce(sum(best) FILTER (end_ms <= clock_ms), 0) AS published_tip_sum,
       count(*) FILTER (end_ms > clock_ms) AS open_hour_cnt
FROM batches b LEFT JOIN hours ON end_ms > before_ms AND first_batch <= batch_no GROUP BY b.batch_no, is_end"""


def tip_payout_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger of each delivery's tip postings and reversals per driver and day, with a running balance."""
    sink = FolderSink(spark)
    replay(start_tip_ledger, FARE_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


TIP_PAYOUT_LEDGER_SQL = f"""
WITH claims AS (
    SELECT *, lag(claim) OVER (PARTITION BY ride_id ORDER BY delivery_date) AS earlier FROM (
        SELECT ride_id, {sql.day("arrived_at")} AS delivery_date,
               last({{'driver': driver_id, 'day': {sql.day("start_time")}, 'tip': {sql.finite_or_zero("tip")} + 0.0}}
                    ORDER BY arrived_at, msg_id) AS claim
        FROM fare_events GROUP BY ALL)
    QUALIFY claim IS DISTINCT FROM earlier),
entries AS (
    SELECT delivery_date, claim, 1 AS sign FROM claims
    UNION ALL SELECT delivery_date, earlier, -1 FROM claims WHERE earlier IS NOT NULL)
SELECT *, sum(tip_change) OVER (PARTITION BY driver_id, service_date ORDER BY delivery_date) AS tip_balance FROM (
    SELECT delivery_date, claim.driver AS driver_id, claim.day AS service_date,
           count(*) FILTER (sign > 0) AS booked_cnt, count(*) FILTER (sign < 0) AS reversed_cnt,
           sum(sign * claim.tip) AS tip_change
    FROM entries GROUP BY ALL)"""
