from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbflow.operators.custom import reduce_in_order
from curbflow.operators.ordered import GREATEST, LATEST, TOTAL, order_within_keys
from curbflow.operators.skew import join_lookup
from tests.comparing import assert_same_rows

ROW_COUNT = 30_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return skewed rows: a third share one hot key, another third have a null key, and half share a timestamp."""
    row_id = F.col("id")
    return spark.range(ROW_COUNT).select(
        F.when(row_id % 3 == 0, "hot")
        .when(row_id % 3 == 1, (row_id % 500).cast("string"))
        .alias("key"),
        F.timestamp_millis(
            F.when(row_id % 2 == 0, 0).otherwise(F.xxhash64(row_id) % 1000)
        ).alias("time"),
        F.xxhash64(row_id, F.lit(1)).alias("serial"),
        F.when(row_id % 7 < 2, F.xxhash64(row_id, F.lit(2)) % 100_000).alias("value"),
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "overall"])
def test_running_aggregates_match_native_window_functions(skewed, keys):
    ordered = order_within_keys(skewed, keys, ["time", "serial"])
    first_pass = ordered.running(
        total=TOTAL("value"),
        earlier=GREATEST.before("value"),
        previous=LATEST.before("value"),
    )
    second_pass = first_pass.running(
        peak=GREATEST("total"), size=TOTAL.overall(F.lit(1))
    )

    window = Window.partitionBy(*keys).orderBy("time", "serial")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        F.sum("value").over(window).alias("total"),
        F.max("value").over(preceding),
        F.last("value", True).over(preceding),
    ).select(
        "*", F.max("total").over(window), F.count("*").over(Window.partitionBy(*keys))
    )
    assert_same_rows(second_pass.rows, expected_df)


def test_hot_keys_are_split_into_small_slices(skewed):
    sizes_df = (
        order_within_keys(skewed, ["key"], ["time", "serial"])
        .sliced.groupBy("key", "order_slice")
        .count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < ROW_COUNT / 8


def test_reduce_in_order_preserves_order_across_blocks_and_slices(spark):
    df = spark.range(100_000).select(
        (F.col("id") % 100 == 0).alias("key"), (-F.col("id")).alias("serial")
    )

    def make_accumulator(first, last, increase_count):
        return F.struct(
            first.alias("first"), last.alias("last"), increase_count.alias("rising")
        )

    def merge_accumulators(left, right):
        boundary_increase = (left["last"] < right["first"]).cast("int")
        return make_accumulator(
            left["first"], right["last"], left.rising + right.rising + boundary_increase
        )

    row_accumulator = make_accumulator(F.col("serial"), F.col("serial"), F.lit(0))
    reduced_df = reduce_in_order(
        df, ["key"], ["serial"], row_accumulator, merge_accumulators
    ).select("key", "reduced.*")
    assert_same_rows(
        reduced_df, [(True, -99_900, 0, 999), (False, -99_999, -1, 98_999)]
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 10_000], ids=["in lanes", "broadcast"]
)
def test_lookup_join_matches_native_join(spark, skewed, how, max_broadcast_bytes):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4)], "key string, entry int"
    )
    assert_same_rows(
        join_lookup(skewed, lookup_df, ["key"], how, max_broadcast_bytes),
        skewed.join(lookup_df, "key", how),
    )
