from __future__ import annotations

import threading

import pyarrow.parquet as pq
import pytest

from curbflow.plans import files
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS
from curbflow.streaming.alerts import start_long_ride_alerts
from curbflow.streaming.run import JobRun, run_concurrently
from tests.comparing import assert_same_rows
from tests.rows import make_arrow_table, at, end, fare, start


def test_printed_results_launches_jobs_concurrently(spark, tmp_path, monkeypatch):
    for feed, row in ((RIDE_EVENTS, start(1)), (FARE_EVENTS, fare(1))):
        pq.write_table(make_arrow_table(feed, [row]), feed.path_in(tmp_path))
    original_launch = JobRun.launch
    barrier = threading.Barrier(4, timeout=60)

    def launch_after_barrier(*args):
        barrier.wait()
        return original_launch(*args)

    monkeypatch.setattr(JobRun, "launch", launch_after_barrier)
    result_df = files.printed_results(spark, str(tmp_path))
    jobs = "ride_cleansing", "rides_and_fares", "hourly_max_tips", "long_ride_alerts"
    assert_same_rows(result_df.select("job", "line_cnt"), [(job, 1) for job in jobs])


def test_run_concurrently_propagates_failure_and_completes_other_jobs(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(True))
    assert finished == [True]


def test_alerts_are_deduplicated_without_per_ride_state_store_lookups(live):
    live.start(start_long_ride_alerts, RIDE_EVENTS)
    assert live.send(RIDE_EVENTS, start(1), end(1, 180), start(2), end(2, 5)) == [
        (1, at(120), "end")
    ]
    assert live.send(RIDE_EVENTS, start(1), end(1, 180), start(2), start(3)) == [
        (3, at(120), "timer")
    ]
    assert live.query.lastProgress.stateOperators == []
    assert (live.held("seen_rides"), live.held("open_rides")) == (3, 0)
