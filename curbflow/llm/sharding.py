"""Partition a table into shards, minimizing the size of the largest shard, using only built-in functions.

Groups of rows that must be co-located get consecutive byte ranges from a prefix sum, and each shard covers a contiguous
run of groups. Binary search finds the minimum feasible shard capacity, testing each candidate with a greedy fill.

The search does not collect every group. It uses coarse ranges of group boundaries and treats any offset within a range
as a possible boundary, which can only underestimate the capacity. The ranges containing the cut points are refined
until every cut is an actual group boundary. The capacity is then both feasible and a lower bound, so it is optimal.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.llm.documents import temp_column_name, text_or_empty
from curbflow.llm.expressions import nested_literal
from curbflow.llm.tables import (
    Materializer,
    constant_table,
    scratch_tables,
    store,
    with_prefix_sum,
)

SHARDS = 16
MAP_CELLS = 2**15

# A group is heavy if it exceeds this fraction of the average shard size. Heavy groups sort first, by descending
# size, so they cannot leave a later shard underfilled. The other groups follow in pseudo-random hash order.
_HEAVY_SHARE = 1 / 256
_NEIGHBOURS_MAPPED = 8


class BoundaryRange(NamedTuple):
    """The first and last end offsets of a run of consecutive groups. The boundaries in between are unknown."""

    first: int
    last: int


def document_size() -> Column:
    """Return the text size in UTF-8 bytes (zero if null), plus one byte for a separator."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def text_digest() -> Column:
    """Return the SHA-256 digest of the text, treating null as an empty string."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def assign_shards(
    rows: DataFrame,
    shards: int = SHARDS,
    size: Column | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both numbered consecutively from 0.

    ``size`` must be positive and defaults to ``document_size``. Rows with the same ``group`` (``text_digest`` by
    default) share a shard. Within a group, rows are ordered by ``doc_id``, nulls first, and duplicate rows get
    separate slots. A group larger than the average remaining shard size gets a dedicated shard, and the rest are
    balanced without it. If there are fewer groups than shards, the trailing shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = temp_column_name("group")
    offset_col = temp_column_name("place")
    keyed = rows.withColumn(
        key_col, F.struct(text_digest() if group is None else group)
    )
    aggregations = F.sum(document_size() if size is None else size).alias(
        "size"
    ), F.count("*").alias("rows")
    with scratch_tables(rows.sparkSession) as materialize:
        groups = store(
            _assign_group_shards(
                materialize(keyed.groupBy(key_col).agg(*aggregations)),
                key_col,
                shards,
                materialize,
            )
        )
    row_counts = dict(groups.groupBy("shard").agg(F.sum("rows")).collect())
    first_ranks = [0, *accumulate(row_counts.get(shard, 0) for shard in range(shards))]

    assigned = (
        keyed.drop("shard", "slot")
        .join(groups.select(key_col, F.col("end").alias(offset_col), "shard"), key_col)
        .drop(key_col)
    )
    ranked = with_prefix_sum(assigned, [offset_col, "doc_id"], F.lit(1), "slot")
    return ranked.withColumn(
        "slot",
        F.col("slot") - nested_literal(first_ranks, "array<long>")[F.col("shard")],
    ).drop(offset_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Files read in name order yield rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def minimax_cuts(
    boundaries: DataFrame,
    start: int,
    total: int,
    shards: int,
    map_cells: int = MAP_CELLS,
) -> list[int]:
    """Return the optimal shard end offsets from ``start`` to ``total``, cutting only at offsets in column ``end``.

    Each pass collects about ``map_cells`` rows to the driver, or a few dozen per shard if that is more.
    """
    ranges = [BoundaryRange(start, total)]
    while True:
        cuts = _min_capacity_cuts(ranges, shards)
        range_indices = [bisect_right(ranges, (cut, total)) - 1 for cut in cuts]
        unresolved = [i for i, cut in zip(range_indices, cuts) if cut not in ranges[i]]
        if not unresolved:
            return cuts
        neighbourhoods = (
            ranges[max(i - _NEIGHBOURS_MAPPED, 0) : i + _NEIGHBOURS_MAPPED + 1]
            for i in unresolved
        )
        coarse_ranges = {
            span
            for neighbours in neighbourhoods
            for span in neighbours
            if span.first < span.last
        }
        ranges = sorted(
            {BoundaryRange(start, start), *ranges} - coarse_ranges
            | _refine_boundary_ranges(
                boundaries, sorted(coarse_ranges), start, map_cells
            )
        )


def _assign_group_shards(
    groups: DataFrame, key_col: str, shards: int, materialize: Materializer
) -> DataFrame:
    """Add each group's byte offsets and shard."""
    size = F.col("size")
    total = groups.agg(F.zeroifnull(F.sum(size))).first()[0]
    heavy_first = F.when(size > _HEAVY_SHARE * total / shards, -size).otherwise(0)
    offsets_df = with_prefix_sum(
        groups, [heavy_first, F.xxhash64(key_col), key_col], size, "start", materialize
    )
    offsets_df = materialize(offsets_df.withColumn("end", F.col("start") + size))

    cuts = [0]
    for (group_size,) in (
        groups.select(size).orderBy(size.desc()).limit(shards - 1).collect()
    ):
        if group_size * (shards - len(cuts) + 1) >= total - cuts[-1]:
            cuts.append(cuts[-1] + group_size)
    cuts += minimax_cuts(offsets_df, cuts[-1], total, shards - len(cuts) + 1)
    return offsets_df.withColumn("shard", _count_below(cuts[1:], F.col("end")))


def _min_capacity_cuts(ranges: list[BoundaryRange], shards: int) -> list[int]:
    start, total = ranges[0].first, ranges[-1].last

    def fill_greedily(capacity: int) -> list[int]:
        cuts = [start]
        for _ in range(shards):
            limit = cuts[-1] + capacity
            cuts.append(
                min(limit, ranges[bisect_right(ranges, (limit, total)) - 1].last)
            )
        return cuts[1:]

    return fill_greedily(
        bisect_left(
            range(total - start + 1),
            total,
            key=lambda capacity: fill_greedily(capacity)[-1],
        )
    )


def _refine_boundary_ranges(
    boundaries: DataFrame,
    coarse_ranges: list[BoundaryRange],
    start: int,
    map_cells: int,
) -> set[BoundaryRange]:
    buckets_per_range = max(map_cells // len(coarse_ranges), 2)
    end = F.col("end")
    range_rows = [{"home": i, **span._asdict()} for i, span in enumerate(coarse_ranges)]
    ranges_df = constant_table(
        boundaries.sparkSession, range_rows, "home: int, first: long, last: long"
    )
    indexed = boundaries.filter(end > start).select(
        end, _count_below([span.last for span in coarse_ranges], end).alias("home")
    )
    in_range = indexed.join(F.broadcast(ranges_df), "home").filter(
        end >= F.col("first")
    )
    bucket = F.floor(
        (end - F.col("first"))
        / (F.col("last") - F.col("first") + 1)
        * buckets_per_range
    )
    bucket_bounds = in_range.groupBy("home", bucket).agg(
        F.min(end).alias("low"), F.max(end).alias("high")
    )
    return {
        BoundaryRange(*row) for row in bucket_bounds.select("low", "high").collect()
    }


def _count_below(bounds: Sequence[int], value: Column) -> Column:
    """Count the sorted ``bounds`` that are less than ``value``, using binary search."""
    bounds_array = nested_literal(list(bounds), "array<long>")
    steps = F.lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)
