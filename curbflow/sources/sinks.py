"""Output sinks for streaming jobs.

A sink is any callable with the ``foreachBatch`` signature ``(rows, batch_id)``. After a failure, a job replays its
last batch with the same ID; the storage sinks here are idempotent, so a replay writes no duplicates.
"""

from __future__ import annotations

import json
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions.printing import tuple_line
from curbflow.sources.feeds import get_format_options
from curbflow.sources.versioned import KeyedTable, VersionedTable
from curbflow.storage import NO_SUCCESS_FILE_OPTIONS, Folder, new_scratch_path

Sink = Callable[[DataFrame, int], None]
LineFormatter = Callable[[], Column]


def write_noop(rows: DataFrame) -> None:
    """Evaluate ``rows`` without writing output. Spark commits a batch's state only once it is fully evaluated."""
    rows.write.format("noop").mode("append").save()


def discard(rows: DataFrame, batch_id: int) -> None:
    """Evaluate and discard a batch. Use as the sink for an unneeded output."""
    write_noop(rows)


def with_transform(transform: Callable[[DataFrame], DataFrame], sink: Sink) -> Sink:
    """Wrap ``sink`` to apply ``transform`` to each batch before writing."""
    return lambda rows, batch_id: sink(transform(rows), batch_id)


def with_line_format(sink: Sink, formatter: LineFormatter | None = None) -> Sink:
    """Wrap ``sink`` to format each row as a ``line`` column, by default as a tuple such as ``(7,CASH,2.5)``."""
    return with_transform(
        lambda rows: rows.select(
            (formatter() if formatter else tuple_line(rows.dtypes)).alias("line")
        ),
        sink,
    )


def console_sink(prefix: str = "") -> Sink:
    """Return a sink that prints ``with_line_format`` output, fetching one bounded-size partition at a time."""

    def print_batch(lines_df: DataFrame, batch_id: int) -> None:
        sys.stdout.writelines(
            f"{prefix}{line}\n"
            for (line,) in lines_df.hint("rebalance").toLocalIterator()
        )
        sys.stdout.flush()

    return print_batch


class FolderSink:
    """Sink that appends each batch as a ``batch=N`` partition, by default under a new directory in shared storage.

    A batch is written in place and committed by a marker in ``_done``. The marker lists any orphaned files that an
    interrupted attempt left in the partition, and ``read`` skips them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike[str] | None = None,
        file_format: str = "parquet",
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path or new_scratch_path(spark, "sink"))
        self._format = file_format
        self._options = (
            {"lineSep": "\n"}
            if file_format == "text"
            else get_format_options(file_format)
        )

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        self._folder.claim()
        batch_dir = f"batch={batch_id}"
        marker = f"_done/{batch_id}"
        if self._folder.has(marker) or self._folder.has(f"{marker}-retried"):
            write_noop(rows)
            return
        orphaned_files = self._folder.names(batch_dir)
        rows.write.options(**self._options, **NO_SUCCESS_FILE_OPTIONS).save(
            self._folder / batch_dir, self._format, "append"
        )
        self._folder.create(
            f"{marker}-retried" if orphaned_files else marker,
            json.dumps(orphaned_files).encode(),
        )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = self._folder.names("_done")
        last_batch_id = max(
            (int(name.removesuffix("-retried")) for name in markers), default=-1
        )
        orphans_per_batch = (
            json.loads(self._folder.read(f"_done/{name}"))
            for name in markers
            if name.endswith("-retried")
        )
        is_orphaned = F.col("_metadata.file_name").isin(
            [name for names in orphans_per_batch for name in names]
        )
        written_df = self._spark.read.options(**self._options).load(
            self._folder.path, self._format
        )
        return written_df.filter((F.col("batch") <= last_batch_id) & ~is_orphaned).drop(
            "batch"
        )


class UpsertSink:
    """Sink that upserts each batch into a table by key, writing only the changed rows."""

    def __init__(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        path: str | os.PathLike[str] | None = None,
    ) -> None:
        self._table = KeyedTable(spark, path or new_scratch_path(spark, "sink"), keys)

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        if self._table.holds(batch_id):
            write_noop(rows)
        else:
            self._table.append(rows, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()


class SnapshotSink:
    """Sink that overwrites a table with each batch, for jobs that emit their complete result every time."""

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike[str] | None = None
    ) -> None:
        self._table = VersionedTable(spark, path or new_scratch_path(spark, "sink"))

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        if self._table.holds(batch_id):
            write_noop(rows)
        else:
            self._table.replace(rows, batch_id)

    def read(self) -> DataFrame:
        return self._table.read()
