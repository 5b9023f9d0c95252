"""Example analyses that show how to use ``curbflow.operators.custom`` with user-defined logic."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import HOUR, floor_ms, millis
from curbflow.functions.numbers import as_double
from curbflow.operators import custom
from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.proximity import find_k_nearest
from curbflow.operators.rides import starts
from curbflow.storage import Folder, new_scratch_path


def count_pickups_by_geohash(events: DataFrame, length: int = 6) -> DataFrame:
    """Count START events and passengers per pickup geohash, for any valid coordinates worldwide."""

    def pickup_point(event: Column) -> geo.Point:
        return geo.Point(as_double(event.start_lon), as_double(event.start_lat))

    grouped = custom.filter_and_key(
        events,
        keep=lambda event: event.is_start
        & geo.has_valid_coordinates(pickup_point(event)),
        key=lambda event: geo.geohash(pickup_point(event), length),
        key_name="geohash",
    )
    return grouped.agg(
        F.count("*").alias("start_cnt"),
        F.sum(F.zeroifnull("passenger_cnt")).alias("passenger_sum"),
    )


def split_rides_by_hour(rides: DataFrame) -> DataFrame:
    """Split each ride into one row per hourly window it overlaps, with the duration of the overlap."""

    def split_ride(ride: Column) -> Column:
        start_ms = F.unix_millis(ride.start_time)
        end_ms = F.unix_millis(ride.end_time)

        def build_hour_slice(hour_ms: Column) -> Column:
            hour_end_ms = hour_ms + millis(HOUR)
            occupied_ms = F.least(end_ms, hour_end_ms) - F.greatest(start_ms, hour_ms)
            return F.struct(ride.ride_id, hour_end_ms, ride.taxi_id, occupied_ms)

        hours = F.sequence(floor_ms(start_ms, HOUR), end_ms - 1, F.lit(millis(HOUR)))
        return F.when(end_ms > start_ms, F.transform(hours, build_hour_slice))

    return custom.flat_map(
        rides,
        split_ride,
        "ride_id bigint, window_end_ms bigint, taxi_id bigint, occupied_ms bigint",
    )


def cash_streaks(fares: DataFrame) -> DataFrame:
    """Compute each driver's longest, leading and trailing streaks of cash fares, in arrival order."""
    reduced = custom.reduce_in_order(
        fares, ["driver_id"], ARRIVAL_ORDER, init_cash_streaks(), join_streaks
    )
    return reduced.select("driver_id", "reduced.*")


def init_cash_streaks() -> Column:
    """Build the initial cash streak state for a single fare."""
    cash_count = F.col("payment_type").eqNullSafe("CASH").cast("long")
    return _build_streak_struct(
        F.lit(1).cast("long"), cash_count, cash_count, cash_count
    )


def join_streaks(earlier: Column, later: Column) -> Column:
    """Merge the streak states of two adjacent sequences of fares."""
    boundary_run = earlier.trailing_run + later.leading_run
    return _build_streak_struct(
        earlier.fare_cnt + later.fare_cnt,
        F.greatest(earlier.longest_run, later.longest_run, boundary_run),
        F.when(earlier.leading_run == earlier.fare_cnt, boundary_run).otherwise(
            earlier.leading_run
        ),
        F.when(later.trailing_run == later.fare_cnt, boundary_run).otherwise(
            later.trailing_run
        ),
    )


def _build_streak_struct(
    fare_count: Column, longest: Column, leading: Column, trailing: Column
) -> Column:
    return F.struct(
        fare_count.alias("fare_cnt"),
        longest.alias("longest_run"),
        leading.alias("leading_run"),
        trailing.alias("trailing_run"),
    )


def _compute_tip_spread(window: custom.WindowRows) -> tuple:
    tips = window.columns["tip"].to_numpy(zero_copy_only=False).astype(float)
    finite_mask = np.isfinite(tips)
    tips = tips[finite_mask]
    weights = window.copies[finite_mask]
    median = deviation = None
    if len(tips):
        median = _weighted_median(tips, weights)
        deviation = _weighted_median(np.abs(tips - median), weights)
    return window.end_ms, window.key, window.copies.sum(), median, deviation


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = values.argsort()
    cum_weights = weights[order].cumsum()
    lower, upper = (
        values[order[cum_weights.searchsorted(cum_weights[-1] / 2, side)]]
        for side in ("left", "right")
    )
    return (lower + upper) / 2


# Median tip and median absolute deviation (MAD) per driver and hour.
TIP_SPREAD = custom.WindowFunction(
    key="driver_id",
    time="start_time",
    length=HOUR,
    fields=["tip"],
    function=_compute_tip_spread,
    schema="window_end_ms bigint, driver_id bigint, fare_cnt bigint, median_tip double, median_deviation double",
)


def find_nearest_landmarks(events: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Label each START with the landmark nearest to its pickup, without shuffling the events.

    Each task loads all valid landmarks from a shared directory during setup. If there are too many for a
    brute-force search per pickup, use ``find_nearest_landmarks_by_join``.
    """
    shared_dir = Folder(
        events.sparkSession, new_scratch_path(events.sparkSession, "landmarks")
    )
    _filter_valid_landmarks(landmarks).write.parquet(shared_dir.path)
    return custom.map_with_setup(
        _select_pickups(events),
        setup=partial(_load_landmarks, shared_dir.address),
        mapping=_label_pickups,
        schema="msg_id bigint, ride_id bigint, landmark_id bigint, distance_km double",
    )


def find_nearest_landmarks_by_join(
    events: DataFrame, landmarks: DataFrame
) -> DataFrame:
    """Compute the same result as ``find_nearest_landmarks`` with a tile-based spatial join, so both inputs can be large."""
    pickups = _select_pickups(events)
    pickup = geo.point("center_")
    has_coordinates = F.coalesce(pickup.is_known(), F.lit(False))
    nearest = find_k_nearest(
        _filter_valid_landmarks(landmarks),
        pickups.where(has_coordinates),
        place_id="landmark_id",
        center_id="msg_id",
        distance_km=geo.distance_km(geo.point(), pickup),
    )
    unlabeled = pickups.where(~has_coordinates).select("msg_id", "ride_id")
    labeled = nearest.select("msg_id", "ride_id", "landmark_id", "distance_km")
    return labeled.unionByName(unlabeled, allowMissingColumns=True)


def _select_pickups(events: DataFrame) -> DataFrame:
    return starts(events).select("msg_id", "ride_id", *geo.pickup().named("center_"))


def _filter_valid_landmarks(landmarks: DataFrame) -> DataFrame:
    return landmarks.select("landmark_id", *geo.point().named()).where(
        geo.point().is_known()
    )


def _load_landmarks(address: str) -> pd.DataFrame:
    return pq.read_table(address).sort_by("landmark_id").to_pandas()


def _label_pickups(landmarks: pd.DataFrame, pickups: pd.DataFrame) -> pd.DataFrame:
    lon, lat = (
        np.where(np.isfinite(pickups[name]), pickups[name], np.nan)
        for name in ("center_lon", "center_lat")
    )
    lon_scale = np.cos(np.radians(lat))
    nearest_id = np.zeros(len(pickups), np.int64)
    nearest_km = np.full(len(pickups), np.inf)
    for landmark in landmarks.itertuples():
        distance_km = geo.KM_PER_DEGREE * np.sqrt(
            (lat - landmark.lat) ** 2 + ((lon - landmark.lon) * lon_scale) ** 2
        )
        is_nearer = distance_km < nearest_km
        np.copyto(nearest_id, landmark.landmark_id, where=is_nearer)
        np.copyto(nearest_km, distance_km, where=is_nearer)
    null_mask = np.isinf(nearest_km)
    return pickups[["msg_id", "ride_id"]].assign(
        landmark_id=pd.arrays.IntegerArray(nearest_id, null_mask),
        distance_km=pd.arrays.FloatingArray(nearest_km, null_mask),
    )
