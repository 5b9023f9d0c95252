"""Replay historical data through a streaming job, preserving the original delivery batches."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import NO_DELAY
from curbflow.operators.arrival import ARRIVAL_ORDER, delivery_date
from curbflow.operators.combine import union_with_label
from curbflow.operators.ordered import TOTAL, order_within_keys
from curbflow.storage import Folder, new_scratch_path
from curbflow.streaming.run import StreamingJob, JobRun


class Replay:
    """Exposes stored feeds as ``streams`` that receive one delivery at a time.

    Watermarks advance between micro-batches, so a job that drops late rows reproduces its original result only
    with the original batches. A single shuffle-free pass partitions the rows by delivery, which defaults to the
    UTC arrival date. Moving a partition directory into the inbox publishes it to all feeds at once.
    Pass the ``path`` of an earlier replay to resume with its unpublished deliveries.
    """

    def __init__(
        self, *feeds: DataFrame, delivery: Column | None = None, path: str | None = None
    ) -> None:
        spark = feeds[0].sparkSession
        self._folder = Folder(spark, path or new_scratch_path(spark, "replay"))
        rows = union_with_label("feed_no", dict(enumerate(feeds)))
        partition_col = delivery_date() if delivery is None else delivery
        if not self._folder.has("sorted_into"):
            staging_dir = f"pending-{uuid.uuid4().hex}"
            rows.withColumn("delivery", partition_col).write.partitionBy(
                "delivery"
            ).parquet(self._folder / staging_dir)
            self._folder.create("sorted_into", staging_dir.encode())
        self._pending = self._folder.read("sorted_into").decode()
        self._is_scratch = path is None
        self._no_rows = rows.limit(0)

        source_stream = spark.readStream.schema(rows.schema).parquet(
            self._folder.make("inbox"), recursiveFileLookup=True
        )
        self.streams = [
            source_stream.filter(F.col("feed_no") == index).select(*feed.columns)
            for index, feed in enumerate(feeds)
        ]

    def __enter__(self) -> Replay:
        return self

    def __exit__(self, *exc_info) -> None:
        if self._is_scratch:
            self._folder.remove("")

    def remaining(self) -> list[str]:
        """Return the labels of the unpublished deliveries, in order."""
        return [
            name.removeprefix("delivery=") for name in self._folder.names(self._pending)
        ]

    def land(self, label: str) -> None:
        """Publish one delivery to the inbox, writing an empty file if it has no rows."""
        partition_dir = f"delivery={label}"
        if not self._folder.has(f"{self._pending}/{partition_dir}"):
            self._no_rows.write.parquet(
                self._folder / f"{self._pending}/{partition_dir}"
            )
        self._folder.move(f"{self._pending}/{partition_dir}", f"inbox/{partition_dir}")

    def land_all(self, *queries: StreamingQuery) -> None:
        """Publish the remaining deliveries in ascending label order, waiting for the queries to process each one."""

        def process_available() -> None:
            for query in queries:
                query.processAllAvailable()

        process_available()
        # A job needs at least one batch to produce readable output.
        for label in self.remaining() or ["empty"] * self._is_scratch:
            self.land(label)
            process_available()

    def play(self, job: StreamingJob, run: JobRun, **job_kwargs) -> None:
        """Run a job over the remaining deliveries, then signal end of input."""
        query = job(*self.streams, run=run, **job_kwargs)
        try:
            self.land_all(query)
            run.end_input(query.processAllAvailable)
        finally:
            query.stop()


def replay(
    job: StreamingJob, *feeds: DataFrame, checkpoint: str | None = None, **job_kwargs
) -> JobRun:
    """Run a job over stored feeds, one micro-batch per delivery, then signal end of input."""
    run = JobRun(feeds[0].sparkSession, checkpoint, every=NO_DELAY)
    if run.checkpoint.names():
        raise ValueError(
            f"a replay starts from the first delivery, so {run.checkpoint.path} must be empty"
        )
    with Replay(*feeds) as history:
        history.play(job, run, **job_kwargs)
    return run


def drain_backlog(
    job: StreamingJob,
    feed: DataFrame,
    *,
    batch_rows: int,
    checkpoint: str | None = None,
    **job_kwargs,
) -> JobRun:
    """Run a job over a stored feed in arrival order, ``batch_rows`` rows at a time, then signal end of input.

    Batches are staged in the checkpoint, so calling this again after an interruption resumes the backlog.
    Raises ``ValueError`` if the feed has changed in the meantime.
    """
    if batch_rows < 1:
        raise ValueError("a batch must hold at least one row")
    run = JobRun(feed.sparkSession, checkpoint, every=NO_DELAY)
    fingerprint = repr(
        tuple(feed.agg(F.count("*"), F.bit_xor(F.xxhash64(*ARRIVAL_ORDER))).first())
    ).encode()
    if not run.checkpoint.has("backlog/contents"):
        run.checkpoint.create("backlog/contents", fingerprint)
    if run.checkpoint.read("backlog/contents") != fingerprint:
        raise ValueError(
            f"{run.checkpoint.path} belongs to another backlog; new input needs a new checkpoint"
        )

    numbered_rows = (
        order_within_keys(feed, [], ARRIVAL_ORDER)
        .running(backlog_place=TOTAL(F.lit(1)))
        .rows
    )
    batch_label = F.format_string(
        "%019d", F.call_function("div", F.col("backlog_place") - 1, F.lit(batch_rows))
    )
    backlog = Replay(
        numbered_rows, delivery=batch_label, path=run.checkpoint / "backlog"
    )
    backlog.play(
        lambda stream, **kwargs: job(stream.drop("backlog_place"), **kwargs),
        run,
        **job_kwargs,
    )
    return run
