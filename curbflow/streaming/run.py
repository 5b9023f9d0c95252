"""Streaming job execution: checkpoints, triggers and end-of-input handling."""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbflow.functions.clock import NO_DELAY, to_epoch_ms, format_interval
from curbflow.session import configured
from curbflow.sources.sinks import Sink, write_noop
from curbflow.sources.versioned import KeyedTable, MergeRule, VersionedTable
from curbflow.storage import Folder, new_scratch_path

StreamingJob = Callable[..., StreamingQuery]
StateTable = VersionedTable | KeyedTable

CHECKPOINT_INTERVAL = timedelta(seconds=10)

# Sentinel timestamp about 100,000 years in the future, later than any window or deadline.
END_OF_TIME_MS = 3 * 10**15

# Keep state on disk rather than on the heap, checkpoint incrementally, and skip the extra lookup on each write
# that Spark needs to report the state row count. Values set on the session take precedence.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a mounted disk, Hadoop's default rename implementation spawns several processes per checkpoint file.
# Hadoop also writes a checksum for each file there, so Spark's own checksum is redundant.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Windows close in a no-data micro-batch, which Spark runs after the watermark advances.
_REQUIRED_CONFIG = {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}

# Spark disables adaptive query execution for stateful streams. Enable it inside foreachBatch, including for cached
# plans, so that small batches produce few tasks and files.
_BATCH_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

_QUERY_START_LOCK = threading.Lock()
_END_MARKER_PATH = "declarations/end"
# Epoch milliseconds fit into this many bits until the year 2109.
_CLOCK_BITS = 42


class _PlannedBatch(NamedTuple):
    """Metadata that Spark writes to the offset log before running a micro-batch."""

    time_ms: int
    watermark_ms: int
    source_offsets: list[str]


class JobRun:
    """The checkpoint and trigger of one job. Restarting the job with the same checkpoint resumes it.

    ``every`` is the trigger interval, and therefore also the checkpoint interval. With ``every=None`` the job
    processes all available input and stops.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str | os.PathLike[str] | None = None,
        every: timedelta | None = CHECKPOINT_INTERVAL,
    ) -> None:
        self.spark = spark
        self.checkpoint = Folder(
            spark, checkpoint or new_scratch_path(spark, "checkpoint")
        )
        self.every = every
        self._reads_declarations = False
        self._marks_batches = False

    def table(self, name: str) -> VersionedTable:
        """Return a table in the checkpoint for bounded state carried between micro-batches."""
        return VersionedTable(self.spark, self.checkpoint / f"tables/{name}")

    def keyed_table(
        self, name: str, keys: Sequence[str], merge_rule: MergeRule = "latest"
    ) -> KeyedTable:
        """Return a table in the checkpoint for state that may grow large while each micro-batch accesses few rows."""
        return KeyedTable(
            self.spark, self.checkpoint / f"tables/{name}", keys, merge_rule
        )

    def declarations(self) -> DataFrame:
        """Stream the ``time`` up to which each ``input`` is declared complete. A null ``input`` marks end of input."""
        self._reads_declarations = True
        declarations = self.spark.readStream.json(
            self.checkpoint.make("declarations"), "input string, time_ms long"
        )
        return declarations.select("input", F.timestamp_millis("time_ms").alias("time"))

    def with_end(self, stream: DataFrame, time_col: str) -> DataFrame:
        """At end of input, append a sentinel row with ``time_col`` later than every deadline and all other columns null.

        Spark advances event time only when data arrives, so without this row the last windows would never close.
        """
        sentinel = (
            self.declarations()
            .filter(F.isnull("input"))
            .select(F.col("time").alias(time_col))
        )
        return stream.unionByName(sentinel, allowMissingColumns=True)

    def declare_up_to_date(self, input_name: str, time: datetime) -> None:
        """Declare that the job has read all of an idle input's arrivals before ``time``, unblocking the other inputs.

        Input names match the job's parameters, such as ``events``, ``fares`` or ``control``.
        """
        declaration = json.dumps({"input": input_name, "time_ms": to_epoch_ms(time)})
        self.checkpoint.create(f"declarations/{uuid.uuid4().hex}", declaration.encode())

    def end_input(self, process_available: Callable[[], object]) -> None:
        """Process all available input, in as many micro-batches as needed, then finalize the job's open state.

        ``process_available`` must block until the job has processed all available input. Later input is rejected.
        """
        process_available()
        if not self.checkpoint.has(_END_MARKER_PATH):
            self.end_with_batch(
                max(map(int, self.checkpoint.names("offsets")), default=-1)
                + self._reads_declarations
            )
            if self._reads_declarations:
                process_available()

    def end_with_batch(self, batch_id: int) -> None:
        """Write the end-of-input marker. The job fails if a micro-batch after ``batch_id`` contains new input."""
        self.checkpoint.create(
            _END_MARKER_PATH,
            json.dumps({"time_ms": END_OF_TIME_MS, "last_batch": batch_id}).encode(),
        )

    def batch_marker(self) -> Column:
        """Return a value that is constant within a micro-batch and greater than in any previously completed batch.

        It orders by the job's start count, then by wall-clock time, so restarting on a host with a lagging clock is safe.
        If the clock moves backwards while the job is running, the job fails and can be safely restarted.
        """
        self._marks_batches = True
        start_no = max(map(int, self.checkpoint.names("starts")), default=0) + 1
        self.checkpoint.make(f"starts/{start_no}")
        return F.unix_millis(F.current_timestamp()) + (start_no << _CLOCK_BITS)

    def watermark_met_ms(self, batch_id: int) -> int:
        """Return the watermark that Spark's built-in operators use to drop late rows in this micro-batch."""
        return self._planned(batch_id - 1).watermark_ms if batch_id else 0

    def start(
        self,
        stream: DataFrame,
        process_batch: Sink,
        *,
        mode: str = "append",
        state: StateTable | None = None,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` for each micro-batch of ``stream``.

        A job with a ``state`` table must write it last. A batch already committed to that table therefore
        completed just before a failure, and is skipped on retry.
        """
        last_time_ms = -1

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            nonlocal last_time_ms
            self._refuse_input_after_the_end(batch_id)
            if self._marks_batches:
                previous_time_ms, last_time_ms = (
                    last_time_ms,
                    self._planned(batch_id).time_ms,
                )
                if last_time_ms <= previous_time_ms:
                    raise RuntimeError(
                        "the clock has stepped back; start the job again"
                    )
            if state is not None and state.holds(batch_id):
                write_noop(batch)
                return
            with configured(batch.sparkSession, _BATCH_CONFIG):
                process_batch(batch.toDF(*stream.columns), batch_id)

        # Spark 4.1 cannot cache a batch sorted by a column that still has its source name.
        renamed = stream.toDF(*(f"batch_{name}" for name in stream.columns))
        return self.launch(
            renamed.writeStream.outputMode(mode).foreachBatch(handle_batch), settings
        )

    def launch(
        self, writer: DataStreamWriter, settings: Mapping[str, str] | None = None
    ) -> StreamingQuery:
        """Start a stream writer with this checkpoint and trigger, then restore the session configuration."""
        trigger_options = (
            {"availableNow": True}
            if self.every is None
            else {"processingTime": format_interval(self.every)}
        )
        with _QUERY_START_LOCK, configured(
            self.spark, self._unset_defaults() | _REQUIRED_CONFIG | dict(settings or {})
        ):
            return (
                writer.trigger(**trigger_options)
                .option("checkpointLocation", self.checkpoint.path)
                .start()
            )

    def _refuse_input_after_the_end(self, batch_id: int) -> None:
        if (
            self.checkpoint.has(_END_MARKER_PATH)
            and batch_id
            > json.loads(self.checkpoint.read(_END_MARKER_PATH))["last_batch"]
        ):
            if (
                not batch_id
                or self._planned(batch_id).source_offsets
                != self._planned(batch_id - 1).source_offsets
            ):
                raise ValueError(
                    f"the input of {self.checkpoint.path} has ended; new input needs a new checkpoint"
                )

    def _planned(self, batch_id: int) -> _PlannedBatch:
        _, metadata_json, *offsets = (
            self.checkpoint.read(f"offsets/{batch_id}").decode().splitlines()
        )
        metadata = json.loads(metadata_json)
        return _PlannedBatch(
            metadata["batchTimestampMs"], metadata["batchWatermarkMs"], offsets
        )

    def _unset_defaults(self) -> dict[str, str]:
        defaults = _STATE_DEFAULTS | (
            _MOUNTED_DISK_DEFAULTS if self.checkpoint.scheme == "file" else {}
        )
        return {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }


def run_to_completion(job: StreamingJob, *streams: DataFrame, **job_kwargs) -> JobRun:
    """Run a job with the currently available data as its entire input, and wait for it to finish."""
    run = JobRun(streams[0].sparkSession, every=NO_DELAY)
    query = job(*streams, run=run, **job_kwargs)
    try:
        run.end_input(query.processAllAvailable)
    finally:
        query.stop()
    return run


def run_single_batch(job: StreamingJob, *streams: DataFrame, **job_kwargs) -> JobRun:
    """Process all available data and the end-of-input marker in one micro-batch. Fails for rate-limited streams."""
    run = JobRun(streams[0].sparkSession, every=None)
    run.end_with_batch(0)
    job(*streams, run=run, **job_kwargs).awaitTermination()
    return run


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent jobs concurrently, so each can use the cores that the others leave idle between stages.

    If a job fails, its exception is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(len(jobs)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job)) for job in jobs
        ]:
            future.result()


def advance_clock(
    state: StateTable, df: DataFrame, time_ms: Column | str
) -> int | None:
    """Return the maximum timestamp across ``df`` and the clock saved with ``state``, or None if neither has one."""
    times = (state.latest().clock_ms, df.agg(F.max(time_ms)).first()[0])
    return max((time for time in times if time is not None), default=None)
