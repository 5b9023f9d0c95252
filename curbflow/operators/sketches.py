"""Approximate distinct counts and quantiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import HOUR, date_of, floor_ms, hour_of, iso_hour
from curbflow.operators.rides import trips

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_PERCENTILES = (50, 90, 99)


def build_distinct_sketch(value_col: str) -> Column:
    """Build a mergeable HyperLogLog sketch of a column. Values are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(F.xxhash64(value_col), _REGISTER_BITS)


def summarize_keys_by_hour(events: DataFrame) -> DataFrame:
    """Compute the hourly count of events with a non-null key and a sketch of those keys."""
    hour = F.timestamp_millis(floor_ms(F.unix_millis("ts"), HOUR))
    return (
        events.filter(F.isnotnull("event_key"))
        .groupBy(hour.alias("hour"))
        .agg(
            F.count("*").alias("event_cnt"),
            build_distinct_sketch("event_key").alias("key_sketch"),
        )
    )


def roll_up_distinct_keys(summaries: DataFrame) -> DataFrame:
    """Roll up hourly summaries into event counts and approximate distinct key counts per hour, per day and overall."""
    labels = {
        "hour": iso_hour("hour"),
        "day": date_of("hour").cast("string"),
        "all": F.lit("all"),
    }
    periods = summaries.withColumns(labels).unpivot(
        ["event_cnt", "key_sketch"], list(labels), "grain", "period_label"
    )
    return periods.groupBy("grain", "period_label").agg(
        F.sum("event_cnt").alias("event_cnt"),
        F.hll_sketch_estimate(F.hll_union_agg("key_sketch")).alias("key_estimate"),
    )


def estimate_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 ride durations by the hour of day of the START."""
    quantiles = F.percentile_approx(
        "duration_ms", [percent / 100 for percent in _PERCENTILES], _QUANTILE_ACCURACY
    )
    by_hour = (
        trips(events)
        .filter(F.col("duration_ms") >= 0)
        .groupBy(hour_of("start_time").alias("start_hour"))
        .agg(F.count("*").alias("ride_cnt"), quantiles.alias("quantiles"))
    )
    percentile_cols = (
        F.col("quantiles")[index].alias(f"p{percent}_ms")
        for index, percent in enumerate(_PERCENTILES)
    )
    return by_hour.select("start_hour", "ride_cnt", *percentile_cols)
