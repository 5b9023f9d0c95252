"""Apply user-defined logic to DataFrames. For stateful stream processing, see ``curbflow.streaming``.

A callback that maps columns to a column can use built-in functions, which keeps execution in the JVM,
or be any UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import batched, groupby, pairwise
from operator import itemgetter
from typing import Any, TypeVar

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from curbflow.functions.clock import millis, window_end_ms
from curbflow.operators.ordered import order_within_keys
from curbflow.session import distribute_package

Prepared = TypeVar("Prepared")
RowFunction = Callable[[Column], Column]
Combiner = Callable[[Column, Column], Column]

_WINDOWS_PER_BATCH = 10_000


def filter_and_key(
    df: DataFrame, keep: RowFunction, key: RowFunction, key_name: str
) -> GroupedData:
    """Filter by ``keep(row)`` and group by ``key(row)``; both receive the row as a struct."""
    return df.where(keep(_row_as_struct(df))).groupBy(
        key(_row_as_struct(df)).alias(key_name)
    )


def flat_map(df: DataFrame, func: RowFunction, schema: str) -> DataFrame:
    """Explode the struct array ``func(row)`` into rows; a null or empty array produces no rows."""
    return df.select(
        F.inline(func(_row_as_struct(df)).cast(ArrayType(StructType.fromDDL(schema))))
    )


def map_with_setup(
    df: DataFrame,
    setup: Callable[[], Prepared],
    mapping: Callable[[Prepared, pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Call ``setup`` once per task, then call ``mapping`` with its result on each of the task's batches."""

    def map_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        context = setup()
        for batch in batches:
            yield mapping(context, batch)

    distribute_package(df.sparkSession)
    return df.mapInPandas(map_partition, schema)


def pairwise_fold(combine: Combiner) -> Callable[[Column], Column]:
    """Turn ``combine(earlier, later)`` into a function that reduces a whole array.

    The combiner must be associative, because slices of a skewed key are reduced in parallel, but need not
    be commutative. It must use only built-in functions and preserve the value's type.
    """
    return lambda values: F.reduce(
        F.slice(values, 2, F.size(values)), values[0], combine
    )


def reduce_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    combine: Combiner,
) -> DataFrame:
    """Reduce each key's values, in order, to one ``reduced`` value. See ``pairwise_fold`` for the combiner."""
    return order_within_keys(df, keys, order_by).fold(
        value, pairwise_fold(combine), "reduced"
    )


@dataclass(frozen=True)
class WindowRows:
    """The deduplicated rows of one key and window in columnar form, with their occurrence counts in ``copies``."""

    key: Any
    start_ms: int
    end_ms: int
    columns: pa.RecordBatch
    copies: np.ndarray


@dataclass(frozen=True)
class WindowFunction:
    """A Python ``function`` that aggregates the ``fields`` of a key's tumbling window into one row of ``schema``.

    The function needs the whole window in one task, so duplicate rows are collapsed into counts before the shuffle.
    A window then has only as many rows as distinct values, however skewed its key. List only the required fields.
    Rows reach Python sorted, in Arrow batches of thousands of windows, and each window is sliced from those batches.
    """

    key: str
    time: str
    length: timedelta
    fields: Sequence[str]
    function: Callable[[WindowRows], tuple]
    schema: str

    def apply(self, df: DataFrame) -> DataFrame:
        window_end = window_end_ms(self.time, self.length).alias("window_end_ms")
        return self.apply_to_counted(
            df.groupBy(self.key, window_end, *self.fields).agg(
                F.count("*").alias("copies")
            )
        )

    def apply_to_counted(self, row_counts: DataFrame) -> DataFrame:
        """Apply the function to the deduplicated rows of complete windows, with ``window_end_ms`` and ``copies``."""
        keys = self.key, "window_end_ms"
        sorted_df = (
            row_counts.select(*keys, "copies", *self.fields)
            .repartition(*keys)
            .sortWithinPartitions(*keys)
        )
        distribute_package(row_counts.sparkSession)
        return sorted_df.mapInArrow(
            partial(self._run, to_arrow_schema(StructType.fromDDL(self.schema))),
            self.schema,
        )

    def _run(
        self, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for results in batched(
            map(self.function, self._windows(batches)), _WINDOWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, pa.struct(schema)))

    def _windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[WindowRows]:
        chunks = (
            chunk for batch in batches if len(batch) for chunk in self._pieces(batch)
        )
        for (key, end_ms), window_chunks in groupby(chunks, itemgetter(0, 1)):
            first, *rest = (rows for _, _, rows in window_chunks)
            rows = pa.concat_batches([first, *rest]) if rest else first
            yield WindowRows(
                key,
                end_ms - millis(self.length),
                end_ms,
                rows,
                rows["copies"].to_numpy(),
            )

    def _pieces(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[Any, int, pa.RecordBatch]]:
        """Split a sorted batch into one ``(key, end_ms, rows)`` chunk per window."""
        keys = batch[self.key]
        window_ends = batch["window_end_ms"]
        key_codes = pc.dictionary_encode(
            keys, null_encoding="encode"
        ).indices.to_numpy()
        offsets = np.flatnonzero(
            np.append(
                True, (np.diff(key_codes) != 0) | (np.diff(window_ends.to_numpy()) != 0)
            )
        )
        slices = (batch[start:end] for start, end in pairwise([*offsets, len(batch)]))
        return zip(
            keys.take(offsets).to_pylist(),
            window_ends.take(offsets).to_pylist(),
            slices,
        )


def _row_as_struct(df: DataFrame) -> Column:
    return F.struct(*df.columns)
