"""Spatial ride metrics: pickup and drop-off locations, distances and headings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import MINUTE, to_whole_units
from curbflow.operators.ranking import get_top_n_per_group
from curbflow.operators.rides import get_city_starts, cleanse, get_first_starts, trips


def find_occupied_cells(events: DataFrame) -> DataFrame:
    """Return the center, pickup count and drop-off count of every cell where a city ride starts or ends."""
    stops = get_city_starts(events).select(
        F.posexplode(F.array("start_cell", "end_cell")).alias("stop", "cell")
    )
    counts = stops.groupBy("cell").agg(
        F.count_if(F.col("stop") == 0).alias("pickup_cnt"),
        F.count_if(F.col("stop") == 1).alias("dropoff_cnt"),
    )
    center = geo.cell_center(F.col("cell"))
    return counts.select(
        "cell",
        center.lon.cast("float").alias("center_lon"),
        center.lat.cast("float").alias("center_lat"),
        "pickup_cnt",
        "dropoff_cnt",
    )


def compute_distances(events: DataFrame) -> DataFrame:
    """Compute every started ride's straight-line distance, in the city or not; null if a coordinate is unknown."""
    pickup, dropoff = geo.pickup(), geo.dropoff()
    has_coordinates = pickup.is_known() & dropoff.is_known()
    return get_first_starts(events, *geo.COORDINATES).select(
        "ride_id",
        F.when(has_coordinates, geo.distance_km(pickup, dropoff)).alias("distance_km"),
        F.when(has_coordinates, geo.distance_km(pickup, dropoff, legacy=True)).alias(
            "legacy_km"
        ),
    )


def compute_directions(events: DataFrame) -> DataFrame:
    """Compute the heading of each city ride that moved, along with the ride count of its compass sector."""
    pickup, dropoff = geo.pickup(), geo.dropoff()
    moving_rides = get_city_starts(events).filter(
        (pickup.lon != dropoff.lon) | (pickup.lat != dropoff.lat)
    )
    headings = moving_rides.select(
        "ride_id",
        geo.heading(pickup, dropoff).alias("heading"),
        geo.legacy_heading(pickup, dropoff).alias("legacy_heading"),
        geo.sector(pickup, dropoff).alias("sector"),
    )
    return _join_area_summary(headings, "sector", F.count("*").alias("sector_ride_cnt"))


def compute_minutes_by_pickup(events: DataFrame) -> DataFrame:
    """Return each finished city ride's pickup cell and duration in whole minutes, along with the cell's maximum."""
    finished = cleanse(trips(events, *geo.COORDINATES)).filter(
        F.isnotnull("duration_ms")
    )
    durations = finished.select(
        "ride_id",
        geo.grid_cell(geo.pickup()).alias("start_cell"),
        to_whole_units(F.col("duration_ms"), MINUTE).alias("ride_minutes"),
    )
    return _join_area_summary(
        durations, "start_cell", F.max("ride_minutes").alias("cell_max_minutes")
    )


def count_flows(events: DataFrame) -> DataFrame:
    """Count the city rides from each pickup cell to each drop-off cell."""
    return (
        get_city_starts(events)
        .groupBy("start_cell", "end_cell")
        .agg(F.count("*").alias("ride_cnt"))
    )


def get_top_destinations(events: DataFrame, count: int = 3) -> DataFrame:
    """Return each pickup cell's most frequent drop-off cells.

    Skew is bounded: after aggregation a cell has one row per destination, regardless of its ride volume.
    """
    flows = count_flows(events).withColumn(
        "origin_ride_cnt", F.sum("ride_cnt").over(Window.partitionBy("start_cell"))
    )
    ranked = get_top_n_per_group(
        flows, ["start_cell"], [F.desc("ride_cnt"), "end_cell"], count
    )
    return ranked.select(
        "start_cell", "rank_no", "end_cell", "ride_cnt", "origin_ride_cnt"
    )


def _join_area_summary(df: DataFrame, area_col: str, agg_expr: Column) -> DataFrame:
    """Join each row to an aggregate of its sector or city cell. Their number is bounded, so the broadcast stays small."""
    summaries = df.groupBy(F.col(area_col).alias("summarized")).agg(agg_expr)
    return df.join(
        F.broadcast(summaries), F.col(area_col) == F.col("summarized"), "left"
    ).drop("summarized")
