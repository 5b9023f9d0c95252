"""Jobs produce the same results despite a restart for each input, batch replays and cache loss."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from curbflow.catalog import JOBS
from curbflow.plans import (
    alerts,
    custom,
    files,
    fleet,
    geography,
    models,
    pairing,
    pulses,
    rides,
    tips,
    words,
)
from curbflow.sources.feeds import RIDE_EVENTS, Feed
from curbflow.sources.sinks import FolderSink, Sink
from curbflow.sources.versioned import read_table
from curbflow.streaming.archive import read_archive, start_archive
from curbflow.streaming.run import JobRun
from curbflow.streaming.sessions import read_bursts
from curbflow.streaming.trips import read_trips
from tests.awkward_data import START_MS
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.concurrently import submit_selected_cases
from tests.landing import land
from tests.rows import DAY_MS, read_rows


@dataclass(frozen=True)
class Case:
    sql: str
    read_path: Callable[[SparkSession, str], DataFrame] | None = None
    second_sink: str | None = None


CASES = {
    "pair": Case(pairing.RIDES_AND_FARES_SQL),
    "match-bounded": Case(
        f"{pairing.RIDES_AND_FARES_BOUNDED_SQL} WHERE outcome = 'matched'",
        None,
        "unmatched_sink",
    ),
    "drop-resends": Case(rides.DEDUP_RIDE_RESENDS_SQL),
    "trip-table": Case(rides.TRIP_TABLE_UPSERT_SQL, read_trips),
    "driver-counts": Case(rides.RIDE_COUNT_SQL),
    "active-driver-counts": Case(rides.RIDE_COUNT_EXPIRING_SQL),
    "hourly-winners": Case(tips.HOURLY_MAX_TIPS_SQL),
    "on-time-totals": Case(tips.PSEUDO_WINDOW_SQL, None, "late_sink"),
    "running-totals": Case(tips.HOURLY_TIPS_INCREMENTAL_SQL, read_table),
    "city-top-drivers": Case(tips.CITY_HOURLY_TOP_DRIVERS_SQL),
    "busy-cells": Case(geography.BUSY_CELLS_SLIDING_SQL),
    "long-ride-alerts": Case(alerts.LONG_RIDE_ALERTS_SQL),
    "missing-events": Case(alerts.MISSING_RIDE_EVENTS_SQL),
    "silent-taxis": Case(custom.CUSTOM_TIMER_SILENT_TAXIS_SQL, None, "late_sink"),
    "unpaid-rides": Case(custom.CUSTOM_TWO_STREAM_UNPAID_RIDES_SQL),
    "tip-ledger": Case(tips.TIP_PAYOUT_LEDGER_SQL),
    "driver-history": Case(fleet.TAXI_DRIVER_HISTORY_SQL, read_table),
    "driver-count-log": Case(
        f"SELECT msg_id, driver_id, event_cnt FROM ({rides.RIDE_COUNT_LOG_SQL})"
    ),
    "tips-so-far": Case(custom.CUSTOM_TWO_STREAM_DRIVER_TIPS_SQL),
    "cash-streaks": Case(custom.LIVE_CASH_STREAKS_SQL),
    "shifts": Case(fleet.DRIVER_SHIFTS_SQL, read_table),
    "travel-times": Case(models.TRAVEL_TIME_ONLINE_SQL),
    "first-pulses": Case(pulses.DEDUP_FIRST_SQL),
    "pulse-bursts": Case(pulses.COUNT_WITH_TIMEOUT_SQL, read_bursts),
    "timed-out-bursts": Case(pulses.TIMED_OUT_BURSTS_SQL),
    "pulses-overall": Case(pulses.TUMBLING_GLOBAL_SQL),
    "control-filter": Case(words.CONTROL_STREAM_FILTER_SQL),
    "joined-texts": Case(words.ROLLING_REDUCE_SQL),
    "depot-trips": Case(files.DEPOT_FILES_TO_TRIPS_SQL, read_table, "quarantine_sink"),
}


def write_daily_input(base_dir: Path, feed: Feed, data_dir: str, day: int) -> None:
    def get_day_index(row: dict) -> int:
        return (
            (row["arrived_at"] - START_MS) // DAY_MS
            if "arrived_at" in row
            else row["line_id"] % 3
        )

    land(
        base_dir,
        feed,
        (row for row in read_rows(feed, data_dir) if get_day_index(row) == day),
    )


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Simulate a crash after the last batch was fully written but before it was committed to the checkpoint."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / filename).unlink(missing_ok=True)


def failing_after_write(sink: Sink) -> Sink:
    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        sink(batch_df, batch_id)
        raise RuntimeError("stopped between the sink and the state")

    return write_and_fail


def losing_cached_rows(sink: Sink) -> Sink:
    """Wrap a sink to clear all cached blocks mid-batch, simulating executor loss."""

    def clear_cache_and_write(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.sparkSession.catalog.clearCache()
        sink(batch_df, batch_id)

    return clear_cache_and_write


def run_with_failures(
    spark: SparkSession, job_name: str, data_dir: str, base_dir: Path
) -> None:
    spec = JOBS[job_name]
    case = CASES[job_name]
    output_path = str(base_dir / "output")
    run = JobRun(spark, base_dir / "checkpoint", every=None)

    def open_sink():
        return (spec.table or FolderSink)(spark, output_path)

    def resume_job(wrap_sink: Callable[[Sink], Sink] = lambda sink: sink) -> None:
        outputs = (
            {"path": output_path}
            if case.read_path
            else {"sink": wrap_sink(open_sink())}
        )
        if case.second_sink:
            outputs[case.second_sink] = FolderSink(spark, base_dir / "second")
        streams = (feed.follow(spark, base_dir / feed.name) for feed in spec.feeds)
        spec.start(*streams, run=run, **outputs).awaitTermination()

    for day in range(3):
        for feed in spec.feeds:
            write_daily_input(base_dir, feed, data_dir, day)
        if day == 1 and not case.read_path:
            with pytest.raises(StreamingQueryException, match="stopped between"):
                resume_job(failing_after_write)
        if day == 2:
            delete_last_commit(base_dir / "checkpoint")
        resume_job(losing_cached_rows)
    run.end_input(resume_job)
    resume_job()
    assert_matches_sql(
        case.read_path(spark, output_path) if case.read_path else open_sink().read(),
        case.sql,
        data_dir,
    )


@pytest.fixture(scope="module")
def recoveries(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("recoveries")
    yield from submit_selected_cases(
        request, lambda name: run_with_failures(spark, name, awkward_dir, root / name)
    )


@pytest.mark.parametrize("name", CASES)
def test_job_recovers_from_failures_and_restarts(request, recoveries, name):
    recoveries[request.node.name].result()


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_archive_writes_exactly_once_across_restarts(
    spark, awkward_dir, tmp_path, file_format
):
    run = JobRun(spark, tmp_path / "checkpoint", every=None)
    path = str(tmp_path / "archive")
    for day in range(4):
        write_daily_input(tmp_path, RIDE_EVENTS, awkward_dir, day)
        if day == 2:
            delete_last_commit(tmp_path / "checkpoint")
        events = RIDE_EVENTS.follow(spark, tmp_path / RIDE_EVENTS.name)
        start_archive(
            events, path=path, run=run, file_format=file_format
        ).awaitTermination()

    assert_same_rows(
        read_archive(spark, path, file_format).drop("event_date"),
        RIDE_EVENTS.table(spark, awkward_dir),
    )
    assert (tmp_path / "archive" / "event_date=2025-05-07").is_dir()
