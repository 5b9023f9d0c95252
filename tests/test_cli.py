from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from curbflow import cli
from curbflow.sources.feeds import CONTROL_WORDS, FARE_EVENTS, RIDE_EVENTS, WORD_EVENTS
from tests.comparing import assert_same_rows
from tests.landing import land
from tests.rows import DAY_MS, NORTH_POLE, at, fare, start


@pytest.fixture
def curbflow(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_job_accepts_parameters_and_prints_by_default(curbflow, tmp_path, capsys):
    land(
        tmp_path,
        RIDE_EVENTS,
        [start(111_111), start(222_222, 0, NORTH_POLE, NORTH_POLE)],
    )
    curbflow(
        "job",
        "cleanse",
        "--events",
        tmp_path / "ride_events",
        "--box=-1,1,89,90",
        "--once",
    )
    assert (
        capsys.readouterr().out
        == "222222,START,2020-01-01T12:00:00Z,0.0,90.0,0.0,90.0,1,0,0\n"
    )


def test_large_batch_prints_one_line_per_row(curbflow, tmp_path, capsys):
    land(tmp_path, RIDE_EVENTS, [start(ride_id) for ride_id in range(3000)])
    land(tmp_path, FARE_EVENTS, [fare(ride_id, driver_id=9) for ride_id in range(3000)])
    curbflow(
        "job",
        "pair",
        "--events",
        tmp_path / "ride_events",
        "--fares",
        tmp_path / "fare_events",
        "--final",
    )
    ride = "START,2020-01-01T12:00:00Z,-73.9947,40.750626,-73.9947,40.750626,1,0,0"
    expected = [
        f"<{n},{ride} / {n},0,9,2020-01-01T12:00:00Z,CARD,0.0,0.0,0.0>"
        for n in range(3000)
    ]
    assert sorted(capsys.readouterr().out.splitlines()) == sorted(expected)


def test_rate_limited_final_run_reads_all_files_then_rejects_new_input(
    curbflow, tmp_path, capsys
):
    job_args = [
        "job",
        "hourly-winners",
        "--fares",
        tmp_path / "fare_events",
        "--checkpoint",
        tmp_path / "checkpoint",
    ]
    for hour in range(5):
        land(tmp_path, FARE_EVENTS, [fare(minute=60 * hour, tip=2.35)])
    curbflow(*job_args, "--batch-files", 1, "--final")
    assert capsys.readouterr().out.split() == [
        f"({at(60 * hour)},0,2.35)" for hour in range(1, 6)
    ]

    land(tmp_path, FARE_EVENTS, [fare(minute=400)])
    with pytest.raises(StreamingQueryException, match="has ended"):
        curbflow(*job_args, "--once")


def test_idle_input_can_be_marked_up_to_date(curbflow, tmp_path, capsys):
    land(
        tmp_path,
        WORD_EVENTS,
        [{"msg_id": 1, "arrived_at": at(1), "taxi_id": 2, "word": "go"}],
    )
    land(tmp_path, CONTROL_WORDS, [])
    job_args = [
        "job",
        "control-filter",
        "--words",
        tmp_path / "word_events",
        "--control",
        tmp_path / "control_words",
    ]
    job_args += [
        "--checkpoint",
        tmp_path / "checkpoint",
        "--batch-bytes",
        1000,
        "--once",
    ]
    curbflow(*job_args)
    assert capsys.readouterr().out == ""
    curbflow("up-to-date", tmp_path / "checkpoint", "control", "2020-01-01T12:02:00Z")
    curbflow(*job_args)
    assert capsys.readouterr().out == "(1,2,go)\n"


def test_enriched_rides_can_be_written_as_text(curbflow, spark, tmp_path):
    land(tmp_path, RIDE_EVENTS, [start(1)])
    sink_args = ["--sink", tmp_path / "out", "--sink-format", "text"]
    curbflow(
        "job", "enrich", "--events", tmp_path / "ride_events", "--once", *sink_args
    )
    line = "1,START,2020-01-01T12:00:00Z,-73.9947,40.750626,-73.9947,40.750626,1,0,0,startCell=49789, endCell=49789"
    assert_same_rows(spark.read.text(str(tmp_path / "out")).select("value"), [(line,)])


def test_open_windows_are_emitted_only_on_final_run(curbflow, spark, tmp_path):
    job_args = [
        "job",
        "hourly-winners",
        "--fares",
        tmp_path / "fare_events",
        "--length",
        "30m",
    ]
    job_args += ["--sink", tmp_path / "out", "--checkpoint", tmp_path / "checkpoint"]
    land(tmp_path, FARE_EVENTS, [fare(tip=1.0)])
    curbflow(*job_args, "--once")
    land(tmp_path, FARE_EVENTS, [fare(tip=2.0)])
    curbflow(*job_args, "--final")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "out")).drop("batch"), [(at(30), 0, 3.0)]
    )


def test_replay_reproduces_original_watermarks(curbflow, spark, tmp_path):
    land(tmp_path, FARE_EVENTS, [fare(1, 30), fare(2, 10, arrived_at=at(0) + DAY_MS)])
    curbflow(
        "job",
        "on-time-totals",
        "--fares",
        tmp_path / "fare_events",
        "--late-sink",
        tmp_path / "late",
        "--replay",
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "late")).select("ride_id"), [(2,)]
    )


def test_tables_and_pending_rows_can_be_read_back(curbflow, tmp_path, capsys):
    land(tmp_path, RIDE_EVENTS, [start(333_333, driver_id=444_444)])
    land(tmp_path, FARE_EVENTS, [])
    common_args = ["--events", tmp_path / "ride_events", "--once"]
    curbflow("job", "driver-counts", *common_args, "--sink", tmp_path / "counts")
    curbflow("table", tmp_path / "counts")
    assert "|444444   |1 " in capsys.readouterr().out
    curbflow(
        "job",
        "pair",
        *common_args,
        "--fares",
        tmp_path / "fare_events",
        "--checkpoint",
        tmp_path / "pairing",
    )
    curbflow("waiting", tmp_path / "pairing")
    assert "|333333 |ride" in capsys.readouterr().out


def test_query_writes_result(curbflow, spark, awkward_dir, tmp_path):
    curbflow(
        "query",
        "feed_quality_report",
        awkward_dir,
        "--output",
        tmp_path / "report",
        "--format",
        "json",
    )
    assert spark.read.json(str(tmp_path / "report")).count() == 10


def test_accepts_empty_directory_but_rejects_files_from_another_feed(
    curbflow, tmp_path, capsys
):
    curbflow("job", "cleanse", "--events", tmp_path, "--once")
    land(tmp_path, FARE_EVENTS, [fare()])
    with pytest.raises(SystemExit):
        curbflow("job", "cleanse", "--events", tmp_path / "fare_events", "--once")
    assert "does not hold ride_events" in capsys.readouterr().err


def test_rejects_invalid_duration(curbflow, capsys):
    with pytest.raises(SystemExit):
        curbflow(
            "job", "long-ride-alerts", "--events", "anywhere", "--limit", "two hours"
        )
    assert "invalid duration" in capsys.readouterr().err
