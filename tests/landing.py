"""Run a streaming job against landing directories that a test populates one micro-batch at a time."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbflow.functions.clock import EPOCH, MILLISECOND, NO_DELAY
from curbflow.sources.feeds import Feed
from curbflow.sources.versioned import read_table
from curbflow.streaming.run import StreamingJob, JobRun
from tests.comparing import as_tuples
from tests.rows import make_arrow_table

_BASE_MTIME_S = 1_700_000_000
_file_numbers = itertools.count()


def land(folder: Path, feed: Feed, rows: Iterable[dict]) -> None:
    """Atomically add a file to a feed's landing directory, with an mtime one second after the previous file's."""
    landing_dir = folder / feed.name
    landing_dir.mkdir(parents=True, exist_ok=True)
    file_number = next(_file_numbers)
    file_name = f"{file_number}.parquet"
    pq.write_table(make_arrow_table(feed, rows), folder / file_name)
    os.utime(folder / file_name, (0, _BASE_MTIME_S + file_number))
    (folder / file_name).rename(landing_dir / file_name)


class RecordingSink:
    """A sink that buffers rows in memory until ``take`` drains them."""

    def __init__(self) -> None:
        self._rows: list[tuple] = []

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self._rows += as_tuples(rows)

    def take(self) -> list[tuple]:
        sorted_rows, self._rows = sorted(self._rows, key=repr), []
        return sorted_rows


class StreamingJobHarness:
    def __init__(self, spark: SparkSession, folder: Path) -> None:
        self.run = JobRun(spark, folder / "checkpoint", every=NO_DELAY)
        self.sink = RecordingSink()
        self.query = None
        self._folder = folder

    def start(self, job: StreamingJob, *feeds: Feed, **job_kwargs) -> None:
        for feed in feeds:
            (self._folder / feed.name).mkdir(exist_ok=True)
        streams = (
            feed.follow(self.run.spark, self._folder / feed.name) for feed in feeds
        )
        self.query = job(*streams, sink=self.sink, run=self.run, **job_kwargs)

    def send(self, feed: Feed, *rows: dict) -> list[tuple]:
        """Send one micro-batch and return the resulting output rows."""
        land(self._folder, feed, rows)
        self.query.processAllAvailable()
        return self.sink.take()

    def declare(self, input_name: str, time_ms: int) -> list[tuple]:
        """Declare an input up to date as of ``time_ms`` and return the resulting output rows."""
        self.run.declare_up_to_date(input_name, EPOCH + time_ms * MILLISECOND)
        self.query.processAllAvailable()
        return self.sink.take()

    def end_input(self) -> list[tuple]:
        self.run.end_input(self.query.processAllAvailable)
        return self.sink.take()

    def held(self, table_name: str) -> int:
        """Return the row count of one of the job's checkpoint tables."""
        return read_table(
            self.run.spark, self.run.checkpoint / f"tables/{table_name}"
        ).count()

    def state_rows(self) -> int:
        """Return the row count of Spark's built-in state store."""
        return (
            self.run.spark.read.format("statestore")
            .load(self.run.checkpoint.path)
            .count()
        )

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()
