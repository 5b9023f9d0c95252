"""Per-key running aggregates and ordered reductions that stay parallel under data skew.

A plain window sends all rows of a key to one task. Here a skewed key is range-partitioned into slices of
consecutive rows. Each slice is processed independently and merged with the aggregate of the preceding slices.
The number of slices is bounded regardless of input size, so their aggregates can be broadcast.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from curbflow.operators.skew import SAMPLE_ROWS_PER_SPLIT, collect_sample

_FOLD_WIDTH = 4096
_POSITION = "order_position"
_SLICE = "order_slice"


@dataclass(frozen=True)
class Accumulator:
    """An aggregation over ordered rows whose partial results can be merged. Null values are ignored."""

    along: Callable[[Column], Column]
    of_group: Callable[[Column, Column], Column]
    join: Callable[[Column, Column], Column]

    def __call__(self, value: Column | str) -> RunningAggregate:
        """Aggregate up to and including the current row."""
        return RunningAggregate(
            self, F.col(value) if isinstance(value, str) else value, 0
        )

    def before(self, value: Column | str) -> RunningAggregate:
        """Aggregate over the preceding rows; null for a key's first row."""
        return replace(self(value), last_row=-1)

    def overall(self, value: Column | str) -> RunningAggregate:
        """Aggregate over all rows of the key."""
        return replace(self(value), last_row=Window.unboundedFollowing)


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over the frame from a key's first row to ``last_row``, an offset from the current row."""

    accumulator: Accumulator
    value: Column
    last_row: int

    def within_slice(self, window: WindowSpec) -> Column:
        return self.accumulator.along(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, self.last_row)
        )

    def across_slices(self, slice_agg: Column, window: WindowSpec) -> Column:
        """Merge the partial aggregates of the preceding slices, or of all slices for an overall aggregate."""
        last_slice = self.last_row if self.last_row > 0 else -1
        return self.accumulator.along(slice_agg).over(
            window.rowsBetween(Window.unboundedPreceding, last_slice)
        )

    def completed(self, carry: Column, local: Column) -> Column:
        return (
            F.coalesce(carry, local)
            if self.last_row > 0
            else self.accumulator.join(carry, local)
        )


TOTAL = Accumulator(
    along=F.sum,
    of_group=lambda value, sort_key: F.sum(value),
    join=lambda earlier, later: F.coalesce(earlier + later, later, earlier),
)
GREATEST = Accumulator(
    along=F.max, of_group=lambda value, sort_key: F.max(value), join=F.greatest
)
LATEST = Accumulator(
    along=lambda value: F.last(value, ignorenulls=True),
    of_group=lambda value, sort_key: F.max_by(
        value, F.when(value.isNotNull(), sort_key)
    ),
    join=lambda earlier, later: F.coalesce(later, earlier),
)


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key; created by ``order_within_keys``."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    is_cut: Column | None

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE)

    @property
    def _group(self) -> tuple[str, ...]:
        return self.keys if self.is_cut is None else (*self.keys, _SLICE)

    def running(self, **aggregates: RunningAggregate) -> OrderedRows:
        """Add running aggregate columns. Chained calls can reference earlier columns and share one shuffle."""
        window = Window.partitionBy(*self._group).orderBy(*self.order)
        df = self.sliced.withColumns(
            {name: spec.within_slice(window) for name, spec in aggregates.items()}
        )
        if self.is_cut is not None:
            carry_df = F.broadcast(self._carried_in(aggregates))
            merged = {
                name: spec.completed(F.col("carried")[name], F.col(name))
                for name, spec in aggregates.items()
            }
            df = df.join(
                carry_df, F.struct(*self._group) == F.col("carried_into"), "left"
            )
            df = df.withColumns(merged).drop("carried_into", "carried")
        return replace(self, sliced=df)

    def fold(
        self, value: Column, fold_array: Callable[[Column], Column], output_col: str
    ) -> DataFrame:
        """Fold each key's values, in order, into ``output_col``, returning one row per key.

        ``fold_array`` reduces an array of consecutive values to one value of the same type, and must be
        associative. It is applied to blocks of rows, then to the blocks of a slice, then to the slices of a key.
        """

        def fold_by(df: DataFrame, *group_cols: str) -> DataFrame:
            values = F.sort_array(F.collect_list(F.struct("place", output_col)))[
                output_col
            ]
            return df.groupBy(*group_cols).agg(fold_array(values).alias(output_col))

        row_num = F.row_number().over(
            Window.partitionBy(*self._group).orderBy(*self.order)
        )
        df = self.sliced.select(
            *self._group, value.alias(output_col), row_num.alias("place")
        )
        blocks = fold_by(
            df.withColumn("block", F.floor(F.col("place") / _FOLD_WIDTH)),
            *self._group,
            "block",
        )
        slices = fold_by(blocks.withColumnRenamed("block", "place"), *self._group)
        return (
            slices
            if self.is_cut is None
            else fold_by(slices.withColumnRenamed(_SLICE, "place"), *self.keys)
        )

    def _carried_in(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Return one row per slice of a skewed key, with the cross-slice aggregates to merge into that slice."""
        sort_key = F.struct(*self.order)
        slice_aggs = (
            self.sliced.filter(self.is_cut)
            .groupBy(*self._group)
            .agg(
                *(
                    spec.accumulator.of_group(spec.value, sort_key).alias(name)
                    for name, spec in aggregates.items()
                )
            )
        )
        # The second term is always true. Without keys, Spark would warn of a single partition for these few rows.
        window = Window.partitionBy(*self.keys, F.col(_SLICE) >= 0).orderBy(_SLICE)
        carry_cols = (
            spec.across_slices(F.col(name), window).alias(name)
            for name, spec in aggregates.items()
        )
        return slice_aggs.select(
            F.struct(*self._group).alias("carried_into"),
            F.struct(*carry_cols).alias("carried"),
        )


def order_within_keys(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    cut_by: DataFrame | None = None,
) -> OrderedRows:
    """Order rows within ``keys``, or globally if there are none.

    The ``order_by`` columns sort ascending and must be non-null timestamps, integers or booleans. The input is
    read more than once, so cache or materialize it first if it is expensive to compute. ``cut_by`` is an optional
    cheaper DataFrame with the same key and order columns to sample the split points from.
    """
    key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("long")
    sort_key = F.array(key_hash, *(_as_long(df, name) for name in order_by))
    splits = _choose_split_points(
        collect_sample(df if cut_by is None else cut_by, sort_key)
    )
    if not splits:
        return OrderedRows(df, tuple(keys), tuple(order_by), None)
    is_skewed = key_hash.isin(sorted({split[0] for split in splits}))
    return OrderedRows(
        _with_slices(df, F.when(is_skewed, sort_key), splits),
        tuple(keys),
        tuple(order_by),
        is_skewed,
    )


def _as_long(df: DataFrame, name: str) -> Column:
    return (
        F.unix_micros(name)
        if isinstance(df.schema[name].dataType, TimestampType)
        else F.col(name).cast("long")
    )


def _choose_split_points(sample: list[list[int]]) -> list[list[int]]:
    """Return sorted split points that divide each skewed key into slices of roughly equal size."""
    stride = SAMPLE_ROWS_PER_SPLIT
    return [
        split
        for _, group in groupby(sorted(sample), itemgetter(0))
        for split in list(group)[stride::stride]
    ]


def _with_slices(df: DataFrame, sort_key: Column, splits: list[list[int]]) -> DataFrame:
    """Add each row's slice ID: the number of split points at or before its sort key, or 0 if the sort key is null.

    The binary search is unrolled into one projection per bit of the ID, so it runs as generated code.
    """
    slice_id = F.col(_SLICE)
    sliced = df.withColumns({_POSITION: sort_key, _SLICE: F.lit(0)})
    for power in reversed(range(len(splits).bit_length())):
        pivots = F.from_json(
            F.lit(json.dumps(splits[2**power - 1 :: 2 ** (power + 1)])),
            "array<array<bigint>>",
        )
        next_bit = F.when(F.get(pivots, slice_id) <= F.col(_POSITION), 1).otherwise(0)
        sliced = sliced.withColumn(_SLICE, 2 * slice_id + next_bit)
    return sliced.drop(_POSITION)
