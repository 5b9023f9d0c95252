"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Skip the _SUCCESS file for writes that publish their own commit marker.
NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# For jobs that cache mostly struct columns. Spark cannot compress structs, and compressing the rest is slow.
UNCOMPRESSED_CACHE_CONFIG = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="curbflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage."""
    return f"{get_shared_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, path: str | None = None, *, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to Parquet in shared storage and read them back, so plans can reuse them without recomputing."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary_tables(
    spark: SparkSession, write: Callable[[DataFrame, str], DataFrame] = materialize
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes DataFrames in a new scratch directory, which is deleted on exit."""
    scratch_dir = Folder(spark, new_scratch_path(spark, "scratch"))
    try:
        yield lambda rows: write(rows, scratch_dir / uuid.uuid4().hex)
    finally:
        scratch_dir.remove("")


class IterationCheckpointer:
    """Materializes each iteration of a loop, then deletes the previous iteration it was built from."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = Folder(spark, new_scratch_path(spark, "passes"))
        self._written = 0

    def materialize(self, rows: DataFrame) -> DataFrame:
        self._written += 1
        materialized_df = materialize(rows, self._folder / str(self._written))
        self._folder.remove(str(self._written - 1))
        return materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed.

    Uses ``DISK_ONLY`` because a large micro-batch would consume the heap that joins and file writers need.
    """
    if rows.is_cached:
        yield rows
        return
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


class Folder:
    """Basic file operations within a directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike[str]) -> None:
        self.path = str(path).rstrip("/")
        self._context = spark.sparkContext
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    @property
    def scheme(self) -> str:
        return self._files.getUri().getScheme()

    @property
    def address(self) -> str:
        """The fully qualified URI, including scheme and host."""
        return self._files.makeQualified(self._at("")).toUri().toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def has_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def names(self, subdir: str = "") -> list[str]:
        """List a subdirectory's entries in sorted order, excluding those that Spark treats as hidden."""
        if not self.has(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subdir))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def make(self, subdir: str) -> str:
        self._files.mkdirs(self._at(subdir))
        return self / subdir

    def move(self, source: str, target: str) -> None:
        """Atomically rename a file or directory. An existing target is never overwritten."""
        if self.has(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise OSError(f"cannot move {self / source} to {self / target}")

    def remove(self, name: str) -> None:
        self._files.delete(self._at(name), True)

    def claim(self) -> None:
        """Register the current thread's streaming query, if any, as the directory's only writer.

        A job with a fresh checkpoint restarts batch IDs at 0, so its batches would be mistaken for replays and dropped.
        """
        query_id = self._context.getLocalProperty("sql.streaming.queryId")
        if query_id is None or self.has(f"_writer/{query_id}"):
            return
        if self.names("_writer"):
            raise ValueError(
                f"{self.path} is another job's output; resume from its checkpoint or write elsewhere"
            )
        self.make(f"_writer/{query_id}")

    def read(self, name: str) -> bytes:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> str:
        """Atomically create a new file and return its fully qualified path."""
        temp_name = f"{name.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move(temp_name, name)
        return self._files.makeQualified(self._at(name)).toString()
