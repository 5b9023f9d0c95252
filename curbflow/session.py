"""SparkSession creation, configuration and package distribution."""

from __future__ import annotations

import io
import os
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

from curbflow.storage import Folder, get_shared_root

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same plans. These settings let Spark compile the generated code only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}
_LOCAL_MODE_CONFIG = {
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
}

_DISTRIBUTION_LOCK = threading.Lock()
_distributed_app_ids: set[str] = set()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the spark-submit master."""
    builder = SparkSession.builder.appName("curbflow").config(map=_DEFAULT_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=_LOCAL_MODE_CONFIG)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they do not need it installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _DISTRIBUTION_LOCK:
        if sc.applicationId in _distributed_app_ids:
            return
        if package_dir.is_dir():
            shared_dir = Folder(spark, get_shared_root(spark))
            sc.addPyFile(
                shared_dir.create(
                    f"curbflow-{uuid.uuid4().hex}.zip", _zip_package(package_dir)
                )
            )
        # The Python worker that initializes a stateful processor runs on the driver and ignores addPyFile files.
        python_paths = (sc.environment.get("PYTHONPATH"), str(package_dir.parent))
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, python_paths))
        _distributed_app_ids.add(sc.applicationId)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source_file in package_dir.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(package_dir.parent).as_posix(),
                source_file.read_bytes(),
            )
    return buffer.getvalue()
