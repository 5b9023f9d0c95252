"""Forecast pickups per city zone and hour."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import HOUR, floor_ms, to_epoch_ms, millis, to_whole_units
from curbflow.operators.rides import get_first_starts
from curbflow.storage import materialize

# Smoothing prior: above this many expected pickups in an hour of day, a zone's own profile outweighs the city's.
_PRIOR_PICKUPS = 50.0


def forecast_pickups(
    events: DataFrame, cutoff: datetime, history_days: int = 5, horizon_days: int = 2
) -> DataFrame:
    """Return forecast and actual hourly pickups from ``cutoff`` onward, training only on the preceding days.

    Each zone's volume is distributed over the day using the citywide hourly profile, then adjusted toward the
    zone's own profile according to its sample size. After the first aggregation, table sizes are bounded.
    """
    hour = F.col("hour")
    hours_since_cutoff = to_whole_units(
        floor_ms(F.unix_millis("event_time") - to_epoch_ms(cutoff), HOUR), HOUR
    )
    counts = materialize(
        get_first_starts(events, "event_time", "start_lon", "start_lat")
        .filter(geo.CITY_BOUNDS.contains(geo.pickup()))
        .select(
            geo.zone(geo.pickup()).alias("zone_id"), hours_since_cutoff.alias("hour")
        )
        .filter(hour.between(-24 * history_days, 24 * horizon_days - 1))
        .groupBy("zone_id", "hour")
        .agg(F.count("*").alias("pickups"))
    )
    forecast_hours = F.explode(
        F.sequence("hour_of_day", F.lit(24 * horizon_days - 1), F.lit(24))
    )
    forecast = _build_daily_profile(counts.filter(hour < 0)).withColumn(
        "hour", forecast_hours
    )
    return forecast.join(counts, ["zone_id", "hour"], "left").select(
        "zone_id",
        (to_epoch_ms(cutoff) + (hour + 1) * millis(HOUR)).alias("window_end_ms"),
        F.zeroifnull("pickups").alias("actual_cnt"),
        (F.col("smoothed") / history_days).alias("forecast_cnt"),
    )


def _build_daily_profile(history: DataFrame) -> DataFrame:
    """Return smoothed pickup counts for all 24 hours of day, for each zone with historical pickups."""
    slots = history.withColumn(
        "hour_of_day", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23)))
    )
    in_slot = F.pmod("hour", F.lit(24)) == F.col("hour_of_day")
    observed = slots.groupBy("zone_id", "hour_of_day").agg(
        F.sum(F.when(in_slot, F.col("pickups")).otherwise(0)).alias("observed")
    )
    city_share = (
        F.sum("observed").over(Window.partitionBy("hour_of_day"))
        / history.agg(F.sum("pickups")).scalar()
    )
    profile = observed.withColumn(
        "expected", city_share * F.sum("observed").over(Window.partitionBy("zone_id"))
    )
    correction = (F.col("observed") + _PRIOR_PICKUPS) / (
        F.col("expected") + _PRIOR_PICKUPS
    )
    return profile.select(
        "zone_id", "hour_of_day", (F.col("expected") * correction).alias("smoothed")
    )
