"""Helpers for materializing intermediate tables in shared storage and computing global prefix sums."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbflow.llm.documents import temp_column_name
from curbflow.llm.expressions import nested_literal
from curbflow.session import get_shuffle_partitions
from curbflow.storage import materialize, temporary_tables

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()
_saved_settings: dict[SparkSession, list[str]] = {}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` in shared storage to survive executor loss, and clean up the upstream shuffle files."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, path)


def scratch_tables(spark: SparkSession) -> AbstractContextManager[Materializer]:
    """Return a context manager that provides ``store`` for temporary tables scoped to the ``with`` block."""
    return temporary_tables(spark, store)


def constant_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from literals in the query plan, so reading it starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def with_prefix_sum(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    value: Column,
    output_col: str,
    keep: Materializer = store,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value``, ordered by ``order_by``. A value of 1 gives a zero-based rank.

    The table is range-partitioned evenly, so a skewed leading key is spread across many tasks. Only one total
    per partition is collected. ``rows`` is read twice and should be cheap to compute.
    """
    part_col = temp_column_name("range")
    row_col = temp_column_name("row")
    df = rows.repartitionByRange(get_shuffle_partitions(rows.sparkSession), *order_by)
    df = keep(
        df.withColumns(
            {part_col: F.spark_partition_id(), row_col: F.monotonically_increasing_id()}
        )
    )
    totals = dict(df.groupBy(part_col).agg(F.sum(value)).collect())
    offsets = list(
        accumulate((totals.get(i, 0) for i in range(max(totals, default=0))), initial=0)
    )
    preceding = (
        Window.partitionBy(part_col)
        .orderBy(*order_by, row_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sum = nested_literal(offsets, "array<long>")[F.col(part_col)] + F.zeroifnull(
        F.sum(value).over(preceding)
    )
    return df.withColumn(output_col, prefix_sum).drop(part_col, row_col)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup. With concurrent threads, the last to exit restores the original value."""
    with _CONF_LOCK:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CONF_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _saved_settings[spark].pop())
