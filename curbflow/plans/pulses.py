"""Windowed counts, burst sessionization and distinct counts for device pulses (keyed events)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators.sketches import roll_up_distinct_keys, summarize_keys_by_hour
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import KEYED_EVENTS
from curbflow.sources.sinks import FolderSink
from curbflow.storage import materialize, new_scratch_path
from curbflow.streaming.firsts import start_first_events
from curbflow.streaming.replay import replay
from curbflow.streaming.run import run_single_batch
from curbflow.streaming.sessions import (
    read_bursts,
    start_bursts,
    start_timed_out_bursts,
)
from curbflow.streaming.windows import (
    start_global_counts,
    start_keyed_counts,
    window_sink,
)

_NON_NULL_KEY_EVENTS = "(SELECT * FROM keyed_events WHERE event_key IS NOT NULL)"


def _bursts_sql(events: str) -> str:
    return f"""
SELECT event_key, min(ms) AS first_ms, max(ms) + 100 AS timeout_ms, count(*) AS event_cnt
FROM {sql.with_session_numbers(events, "event_key", "ts", 100)} GROUP BY event_key, session"""


def dedup_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream by key, keeping the first event to arrive."""
    sink = FolderSink(spark)
    run_single_batch(
        start_first_events, KEYED_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()


DEDUP_FIRST_SQL = f"""
SELECT event_key, msg_id, ts FROM {_NON_NULL_KEY_EVENTS}
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY arrived_at, msg_id) = 1"""


def count_with_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each key's events into bursts using a 100 ms inactivity gap."""
    path = new_scratch_path(spark, "bursts")
    run_single_batch(start_bursts, KEYED_EVENTS.stream(spark, data_dir), path=path)
    return read_bursts(spark, path)


COUNT_WITH_TIMEOUT_SQL = _bursts_sql(_NON_NULL_KEY_EVENTS)


def timed_out_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit bursts from the stream as they time out, dropping events more than 20 seconds out of order."""
    sink = FolderSink(spark)
    replay(start_timed_out_bursts, KEYED_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


TIMED_OUT_BURSTS_SQL = _bursts_sql(
    f"{sql.with_delivery_progress(_NON_NULL_KEY_EVENTS, 'ts')} WHERE seen_ms IS NULL OR epoch_ms(ts) >= seen_ms - 20000"
)


def tumbling_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per key in five-second tumbling windows with a 20-second watermark delay."""
    sink = FolderSink(spark)
    replay(start_keyed_counts, KEYED_EVENTS.table(spark, data_dir), sink=sink)
    return sink.read()


TUMBLING_KEYED_SQL = f"""
SELECT event_key, {sql.window_end("ts", 5000)} AS window_end_ms, count(*) AS event_cnt
FROM {sql.with_delivery_progress(_NON_NULL_KEY_EVENTS, "ts")} WHERE seen_ms IS NULL OR seen_ms < window_end_ms + 20000 GROUP BY ALL"""


def tumbling_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events and distinct keys in five-second tumbling windows, including all late events."""
    sink = window_sink(spark)
    run_single_batch(
        start_global_counts, KEYED_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()


TUMBLING_GLOBAL_SQL = f"""
SELECT {sql.window_end("ts", 5000)} AS window_end_ms, count(*) AS event_cnt, count(DISTINCT event_key) AS key_cnt
FROM keyed_events GROUP BY ALL"""


def approx_distinct_keys_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct key counts per hour, per day and overall from materialized hourly sketches."""
    return roll_up_distinct_keys(
        materialize(summarize_keys_by_hour(KEYED_EVENTS.table(spark, data_dir)))
    )
