"""Test that job results are independent of micro-batch boundaries and that small batches stay cheap."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from curbflow.catalog import JOBS
from curbflow.plans import alerts, custom, pairing, rides, tips, words
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS, ReadLimit
from curbflow.sources.sinks import FolderSink, discard
from curbflow.streaming.pairing import read_pending_rows
from curbflow.streaming.replay import drain_backlog
from curbflow.streaming.run import JobRun, run_single_batch, run_to_completion
from curbflow.streaming.tips import start_accounted_winners
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.concurrently import submit_selected_cases
from tests.landing import land
from tests.rows import (
    NOON,
    at,
    group_by_arrival_day,
    end,
    fare,
    read_rows,
    make_message,
    start,
    make_feed_df,
)

SQL = {
    "pair": pairing.RIDES_AND_FARES_SQL,
    "control-filter": words.CONTROL_STREAM_FILTER_SQL,
    "tips-so-far": custom.CUSTOM_TWO_STREAM_DRIVER_TIPS_SQL,
    "unpaid-rides": custom.CUSTOM_TWO_STREAM_UNPAID_RIDES_SQL,
    "cleanse": rides.RIDE_CLEANSING_SQL,
    "hourly-winners": tips.HOURLY_MAX_TIPS_SQL,
    "long-ride-alerts": alerts.LONG_RIDE_ALERTS_SQL,
    "driver-counts": rides.RIDE_COUNT_SQL,
}
# Row factories for each job, one per input. Each builds that input's n-th row.
GROWING_STATE = {
    "pair": [
        lambda n: start(n, arrived_at=NOON + n),
        lambda n: fare(-1 - n, arrived_at=NOON + n),
    ],
    "long-ride-alerts": [end],
    "trip-table": [start, fare],
    "joined-texts": [lambda n: make_message(taxi_id=n, word=f"word {n}")],
    "pulse-bursts": [lambda n: make_message(event_key=f"key {n}", ts=NOON + 200 * n)],
    "pulses-overall": [
        lambda n: make_message(event_key=f"key {n**3}", ts=NOON + 200 * n)
    ],
    "depot-trips": [
        lambda n: {
            "line_id": n,
            "line": f"{n},START,2025-05-07T08:07:07Z,-73.9,40.7,-73.9,40.7,2,4,9",
        },
        lambda n: {
            "line_id": n,
            "line": f"{n},4,9,2025-05-07T08:07:07Z,CASH,1.0,0.0,9.0",
        },
    ],
}


@pytest.fixture(scope="module")
def paced_runs(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("paced")

    def run_case(name: str, behind: int | None) -> None:
        spec = JOBS[name]
        case_dir = root / f"{name}-{behind}"
        for feed_index, feed in enumerate(spec.feeds):
            for batch in [[]] * (feed_index == behind) + list(
                group_by_arrival_day(read_rows(feed, awkward_dir))
            ):
                land(case_dir, feed, batch)
        streams = [
            feed.follow(spark, case_dir / feed.name, pace=ReadLimit(max_files=1))
            for feed in spec.feeds
        ]
        sink = (spec.table or FolderSink)(spark, str(case_dir / "output"))
        run = JobRun(spark, every=None)
        run.end_input(
            lambda: spec.start(*streams, sink=sink, run=run).awaitTermination()
        )
        assert len(run.checkpoint.names("commits")) >= 3
        assert_matches_sql(sink.read(), SQL[name], awkward_dir)
        if name == "pair":
            assert_matches_sql(
                read_pending_rows(run), pairing.PENDING_STATE_REPORT_SQL, awkward_dir
            )

    yield from submit_selected_cases(request, run_case)


@pytest.mark.parametrize("behind", [0, 1])
@pytest.mark.parametrize(
    "name", ["pair", "control-filter", "tips-so-far", "unpaid-rides"]
)
def test_result_is_unchanged_when_either_feed_lags_by_one_batch(
    request, paced_runs, name, behind
):
    paced_runs[request.node.name].result()


@pytest.mark.parametrize("behind", [None])
@pytest.mark.parametrize(
    "name", ["cleanse", "pair", "hourly-winners", "long-ride-alerts", "driver-counts"]
)
def test_reads_all_input_with_one_file_per_batch(request, paced_runs, name, behind):
    paced_runs[request.node.name].result()


@pytest.fixture(scope="module")
def small_batches(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("small")

    def get_file_sizes(directory: Path) -> dict[Path, int]:
        return {
            file: file.stat().st_size for file in directory.glob("**/data/*/*.parquet")
        }

    def run_case(name: str) -> None:
        spec = JOBS[name]
        case_dir = root / name
        written = [{}]
        outputs = {
            "sink": (
                spec.table(spark, str(case_dir / "output")) if spec.table else discard
            )
        }
        if name in ("trip-table", "pulse-bursts", "depot-trips"):
            outputs = {"path": str(case_dir / "output")} | (
                {"quarantine_sink": discard} if name == "depot-trips" else {}
            )
        for row_ids in (range(60_000), range(59_995, 60_005)):
            for feed, make_row in zip(spec.feeds, GROWING_STATE[name]):
                land(case_dir, feed, map(make_row, row_ids))
            streams = (feed.follow(spark, case_dir / feed.name) for feed in spec.feeds)
            spec.start(
                *streams,
                run=JobRun(spark, case_dir / "checkpoint", every=None),
                **outputs,
            ).awaitTermination()
            written.append(
                {
                    file: size
                    for file, size in get_file_sizes(case_dir).items()
                    if file not in written[-1]
                }
            )
        assert 0 < 10 * sum(written[2].values()) < sum(written[1].values())

    yield from submit_selected_cases(request, run_case)


@pytest.mark.parametrize("name", GROWING_STATE)
def test_small_batch_does_not_rewrite_large_state(request, small_batches, name):
    small_batches[request.node.name].result()


def test_non_windowed_job_rejects_data_after_end_of_input(spark, tmp_path):
    land(tmp_path, RIDE_EVENTS, [start(1)])
    job = JOBS["cleanse"].start
    events = RIDE_EVENTS.follow(spark, tmp_path / RIDE_EVENTS.name)
    checkpoint = run_to_completion(job, events, sink=discard).checkpoint.path
    land(tmp_path, RIDE_EVENTS, [start(2)])
    with pytest.raises(StreamingQueryException, match="has ended"):
        job(
            events, sink=discard, run=JobRun(spark, checkpoint, every=None)
        ).awaitTermination()


def test_rate_limited_stream_is_never_silently_truncated(spark, tmp_path):
    for hour in range(3):
        land(tmp_path, FARE_EVENTS, [fare(minute=60 * hour)])
    job = JOBS["hourly-winners"].start
    sink = FolderSink(spark)
    fares = FARE_EVENTS.follow(
        spark, tmp_path / FARE_EVENTS.name, pace=ReadLimit(max_bytes=1)
    )
    run_to_completion(job, fares, sink=sink)
    assert_same_rows(sink.read(), [(at(60 * hour), 0, 0.0) for hour in (1, 2, 3)])
    with pytest.raises(StreamingQueryException, match="has ended"):
        run_single_batch(job, fares, sink=discard)


def test_interrupted_backlog_resumes_without_closing_windows_early(spark, tmp_path):
    fares = [fare(minute=minute, tip=1.0) for minute in (0, 10, 20, 70, 30, 80)]
    winners_sink = FolderSink(spark)
    metrics_sink = FolderSink(spark)

    def fail_on_second_batch(batch_df, batch_id):
        assert batch_id == 0, "stopped by the test"
        winners_sink(batch_df, batch_id)

    def drain(rows, sink):
        options = {
            "batch_rows": 2,
            "checkpoint": str(tmp_path),
            "sink": sink,
            "record_sink": metrics_sink,
        }
        drain_backlog(
            start_accounted_winners, make_feed_df(spark, FARE_EVENTS, rows), **options
        )

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        drain(fares, fail_on_second_batch)
    assert winners_sink.read().isEmpty()
    drain(fares, winners_sink)
    assert_same_rows(winners_sink.read(), [(at(60), 0, 3.0), (at(120), 0, 2.0)])
    expected_metrics = [
        (1, False, 2, 0, 0, 0.0, 1),
        (2, False, 2, 0, 1, 3.0, 1),
        (3, False, 2, 1, 0, 0.0, 1),
    ]
    assert_same_rows(
        metrics_sink.read(), [*expected_metrics, (4, True, 0, 0, 1, 2.0, 0)]
    )
    with pytest.raises(ValueError, match="another backlog"):
        drain([*fares, fare()], winners_sink)
