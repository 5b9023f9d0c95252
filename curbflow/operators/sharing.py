"""Match each ride with the best other ride that could have shared its taxi.

Rides cluster at taxi stands and rush hours, where comparing all pairs within range would be quadratic.
Rides with an identical route in the same time slot are grouped into one *stop*, and the distance to a close
neighbor, if any, bounds a ride's search radius. Rides are shuffled by coarse *regions* of time and pickup location,
and only then exploded into the many small tiles used as join keys.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import millis
from curbflow.operators.combine import union_all, union_with_label
from curbflow.operators.ordered import GREATEST, LATEST, order_within_keys
from curbflow.operators.rides import cleanse, get_first_starts
from curbflow.operators.tiling import (
    Axis,
    encode_tile_cover,
    explode_tile_cover,
    containing_tile_key,
)
from curbflow.storage import materialize

# Each level has 1/8 the search radius of the previous one. Tiles are several radii wide, so a query overlaps few.
_NUM_LEVELS = 4
_ZOOM_FACTOR = 8
_TILE_WIDTH_FACTOR = 3

# Regions are hashed into partitions that fit in a task's memory. Skewed regions that do not fit are shuffled by tile.
_SLOTS_PER_REGION = 8
_REGION_WIDTH_FACTOR = 16
_RIDES_PER_PARTITION = 50_000
_MAX_REGION_RIDES = 100_000
_SKEWED_MARKER = -1

_PICKUP_COLUMNS = ("start_lon", "start_lat")
_SLACK = 1 + 1e-9


@dataclass(frozen=True)
class SharingLimits:
    """Maximum start time difference, pickup distance and drop-off distance between two shareable rides."""

    wait: timedelta = timedelta(minutes=5)
    pickup_km: float = 0.25
    dropoff_km: float = 0.5


def shareable_rides(
    events: DataFrame, limits: SharingLimits = SharingLimits()
) -> DataFrame:
    """Find each city ride's best partner within the limits, by smallest pickup plus drop-off distance, then lowest ID."""
    if limits.wait < timedelta(0) or min(limits.pickup_km, limits.dropoff_km) <= 0:
        raise ValueError(
            "the distances must be positive, and the wait must not be negative"
        )
    time_ms = F.unix_millis("event_time")
    rides = materialize(
        cleanse(get_first_starts(events, "event_time", *geo.COORDINATES)).select(
            "ride_id",
            time_ms.alias("time_ms"),
            F.floor(time_ms / (millis(limits.wait) + 1)).alias("slot"),
            F.struct(*geo.COORDINATES).alias("route"),
        )
    )
    nearest = materialize(_find_nearest_stops(rides, limits))
    resolved = _with_lowest_id_partner(
        nearest.filter(F.isnull("partner")).drop("partner"), rides, millis(limits.wait)
    )
    candidates = union_all([nearest.filter(F.isnotnull("partner")), resolved])
    best = F.min(
        F.struct(
            "partner.ride_id",
            "pickup_km",
            "dropoff_km",
            F.col("partner.time_ms") - F.col("time_ms"),
        )
    )
    matches = (
        candidates.groupBy("ride_id")
        .agg(best.alias("best"))
        .select("ride_id", "best.*")
    )
    return matches.toDF(
        "ride_id", "partner_ride_id", "pickup_km", "dropoff_km", "gap_ms"
    )


def _find_nearest_stops(rides: DataFrame, limits: SharingLimits) -> DataFrame:
    """Find each ride's nearest stops that contain another ride within the wait limit.

    The stop's lowest-ID ride usually qualifies as the ``partner``. Otherwise ``partner`` is null, and ``stop``,
    ``slot`` and ``side`` (the stop's slot minus the ride's) are populated for a later lookup.
    """
    is_within_wait = F.abs(F.col("lowest_ms") - F.col("time_ms")) <= millis(limits.wait)
    is_resolved = F.coalesce(
        is_within_wait & (F.col("lowest_id") != F.col("ride_id")), F.lit(False)
    )
    pairs = _find_candidate_stops(rides, limits).select(
        "ride_id",
        "time_ms",
        "pickup_km",
        "dropoff_km",
        F.when(
            is_resolved, _build_partner_struct(F.col("lowest_id"), F.col("lowest_ms"))
        ).alias("partner"),
        *(
            F.when(~is_resolved, F.col(name)).alias(name)
            for name in ("slot", "side", "stop")
        ),
    )
    rank = F.rank().over(
        Window.partitionBy("ride_id").orderBy(F.col("pickup_km") + F.col("dropoff_km"))
    )
    return pairs.withColumn("rank", rank).filter(F.col("rank") == 1).drop("rank")


def _find_candidate_stops(rides: DataFrame, limits: SharingLimits) -> DataFrame:
    """Self-join the rides: each is a candidate in its own region's partition and queries every partition in range."""
    region_axes = _build_region_axes(limits)
    region_counts = rides.groupBy(
        containing_tile_key(region_axes).alias("region")
    ).count()
    region_if_skewed = F.when(F.col("count") > _MAX_REGION_RIDES, F.col("region"))
    ride_count, skewed_regions = region_counts.agg(
        F.zeroifnull(F.sum("count")), F.collect_list(region_if_skewed)
    ).first()
    num_partitions = max(
        math.ceil(ride_count / _RIDES_PER_PARTITION),
        rides.sparkSession.sparkContext.defaultParallelism,
    )

    def get_partition_id(region: Column) -> Column:
        return F.when(region.isin(skewed_regions), _SKEWED_MARKER).otherwise(
            F.pmod(F.hash(region), F.lit(num_partitions))
        )

    partition = F.col("part")
    queries = (
        _with_distance_bound(rides, limits)
        .withColumn("tile", encode_tile_cover(_build_tile_axes(limits), F.col("level")))
        .drop("level")
    )
    queries = explode_tile_cover(
        queries.withColumn("region", encode_tile_cover(region_axes)),
        "region",
        len(region_axes),
    )
    queries = queries.withColumn("part", get_partition_id(F.col("region"))).drop(
        "region"
    )
    candidates = rides.withColumn(
        "part", get_partition_id(containing_tile_key(region_axes))
    )
    partitioned = (
        df.filter(partition != _SKEWED_MARKER).repartitionById(
            num_partitions, partition
        )
        for df in (queries, candidates)
    )
    pairs = _join_on_tiles(*partitioned, limits, "shuffle_hash")
    if not skewed_regions:
        return pairs
    skewed_inputs = (
        df.filter(partition == _SKEWED_MARKER) for df in (queries, candidates)
    )
    return pairs.unionByName(_join_on_tiles(*skewed_inputs, limits, "merge"))


def _build_region_axes(limits: SharingLimits) -> list[Axis]:
    radii = {
        name: _level_radius_degrees(name, limits, F.lit(0)) for name in _PICKUP_COLUMNS
    }
    spatial_axes = (
        Axis(F.col("route")[name], radius, radius * _REGION_WIDTH_FACTOR)
        for name, radius in radii.items()
    )
    return [Axis(F.col("slot"), 1, _SLOTS_PER_REGION), *spatial_axes]


def _build_tile_axes(limits: SharingLimits, route_col: str = "route") -> list[Axis]:
    widths = {
        name: _level_radius_degrees(name, limits) * _TILE_WIDTH_FACTOR
        for name in geo.COORDINATES
    }
    spatial_axes = (
        Axis(F.col(route_col)[name], _search_radius_degrees(name, limits), width)
        for name, width in widths.items()
    )
    return [Axis(F.col("slot"), 1, 2), *spatial_axes]


def _join_on_tiles(
    queries: DataFrame, candidates: DataFrame, limits: SharingLimits, join: str
) -> DataFrame:
    """Join each query to the stops in its partition that satisfy the wait limit, distance limits and its ``bound_km``."""
    stops = candidates.groupBy("part", "slot", F.col("route").alias("stop")).agg(
        F.min("time_ms").alias("first_ms"),
        F.max("time_ms").alias("last_ms"),
        F.count("*").alias("ride_cnt"),
        F.min("ride_id").alias("lowest_id"),
        F.min_by("time_ms", "ride_id").alias("lowest_ms"),
    )
    tile_axes = _build_tile_axes(limits, "stop")
    stops = stops.withColumn("level", F.explode(F.lit(list(range(_NUM_LEVELS)))))
    stops = stops.withColumn(
        "tile", containing_tile_key(tile_axes, F.col("level"))
    ).drop("level")
    queries = explode_tile_cover(
        queries.withColumnRenamed("slot", "own_slot"), "tile", len(tile_axes)
    )

    deltas = {
        name: F.abs(F.col("stop")[name].cast("double") - F.col("route")[name])
        for name in geo.COORDINATES
    }
    radius_checks = (
        degrees <= _search_radius_degrees(name, limits)
        for name, degrees in deltas.items()
    )
    gap_ms = F.greatest(
        F.col("first_ms") - F.col("time_ms"), F.col("time_ms") - F.col("last_ms")
    )
    is_self_match = (
        (F.col("side") == 0)
        & (F.col("stop") == F.col("route"))
        & (F.col("ride_cnt") == 1)
    )
    in_bound = F.col("pickup_km") + F.col("dropoff_km") <= F.col("bound_km")
    pairs = queries.join(stops.hint(join), ["part", "tile"])
    pairs = pairs.withColumns(
        {"side": F.col("slot") - F.col("own_slot")}
        | _endpoint_distances(F.col("stop"), F.col("route"))
    )
    return pairs.filter(
        reduce(
            and_,
            [
                *radius_checks,
                gap_ms <= millis(limits.wait),
                ~is_self_match,
                _is_within_limits(limits),
                in_bound,
            ],
        )
    )


def _with_distance_bound(rides: DataFrame, limits: SharingLimits) -> DataFrame:
    """Add ``bound_km``, an upper bound on the total distance to the partner, and the finest ``level`` that covers it.

    The bound comes from the preceding ride on a space-filling curve within the slot, if that ride is within the limits.
    """
    digits = (
        F.pmod(
            F.floor(
                F.col("route")[name] / _level_radius_degrees(name, limits, F.lit(level))
            ),
            F.lit(_ZOOM_FACTOR),
        )
        for level in range(-1, _NUM_LEVELS)
        for name in geo.COORDINATES
    )
    indexed = rides.withColumn(
        "curve",
        F.reduce(
            F.array(*digits),
            F.lit(0).cast("long"),
            lambda acc, x: acc * _ZOOM_FACTOR + x,
        ),
    )
    with_neighbor = (
        order_within_keys(indexed, ["slot"], ["curve", "ride_id"])
        .running(neighbor=LATEST.before("route"))
        .rows
    )
    neighbor_km = F.when(
        _is_within_limits(limits), _SLACK * (F.col("pickup_km") + F.col("dropoff_km"))
    )
    with_distances = with_neighbor.withColumns(
        _endpoint_distances(F.col("neighbor"), F.col("route"))
    )
    with_bound = with_distances.select(
        *rides.columns, neighbor_km.otherwise(math.inf).alias("bound_km")
    )
    min_limit_km = min(limits.pickup_km, limits.dropoff_km)
    level_checks = (
        F.col("bound_km") <= min_limit_km / _ZOOM_FACTOR**level
        for level in range(1, _NUM_LEVELS)
    )
    return with_bound.withColumn(
        "level", sum(covers_bound.cast("int") for covers_bound in level_checks)
    )


def _with_lowest_id_partner(
    queries: DataFrame, rides: DataFrame, wait_ms: int
) -> DataFrame:
    """Add ``partner``: the stop's lowest-ID ride within the wait limit, excluding the query ride itself.

    Eligible rides form a prefix of a later slot, a suffix of an earlier slot, or all preceding and following rides
    in the query's own slot. Each case is a forward or backward running minimum over the stop's rides.
    """
    slot_offset = F.col("side")
    direction = F.col("direction")
    both_directions = F.lit([-1, 1])
    probes = queries.withColumn(
        "direction",
        F.explode(
            F.when(slot_offset == 0, both_directions).otherwise(F.array(slot_offset))
        ),
    )
    probes = probes.withColumns(
        {
            "along": direction * (F.col("time_ms") + slot_offset * wait_ms)
            + F.abs(slot_offset),
            "tie": F.when(slot_offset != 0, -(2**63)).otherwise(
                _directional_sort_key("ride_id")
            ),
        }
    )
    queried_stops = queries.select("slot", "stop").distinct()
    stop_rides = rides.withColumnRenamed("route", "stop").join(
        queried_stops, ["slot", "stop"], "left_semi"
    )
    candidates = stop_rides.withColumn("direction", F.explode(both_directions)).select(
        "slot",
        "stop",
        direction,
        (direction * F.col("time_ms")).alias("along"),
        _directional_sort_key("ride_id").alias("tie"),
        F.struct(F.bitwise_not("ride_id"), "ride_id", "time_ms").alias("offer"),
    )
    combined = materialize(
        union_with_label("is_offer", {False: probes, True: candidates})
    )
    ordered = order_within_keys(
        combined, ["slot", "stop", "direction"], ["along", "tie", "is_offer"]
    )
    matched = ordered.running(lowest=GREATEST("offer")).rows.filter(
        ~F.col("is_offer") & F.isnotnull("lowest")
    )
    return matched.select(
        *queries.columns,
        _build_partner_struct(F.col("lowest.ride_id"), F.col("lowest.time_ms")),
    )


def _build_partner_struct(ride_id: Column, time_ms: Column) -> Column:
    return F.struct(ride_id.alias("ride_id"), time_ms.alias("time_ms")).alias("partner")


def _directional_sort_key(name: str) -> Column:
    return F.when(F.col("direction") > 0, F.col(name)).otherwise(F.bitwise_not(name))


def _endpoint_distances(other_route: Column, route: Column) -> dict[str, Column]:
    def to_point(coords: Column, prefix: str) -> geo.Point:
        return geo.Point(
            coords[f"{prefix}lon"].cast("double"), coords[f"{prefix}lat"].cast("double")
        )

    prefixes = {"pickup_km": "start_", "dropoff_km": "end_"}
    return {
        name: geo.distance_km(to_point(other_route, prefix), to_point(route, prefix))
        for name, prefix in prefixes.items()
    }


def _is_within_limits(limits: SharingLimits) -> Column:
    return (F.col("pickup_km") <= limits.pickup_km) & (
        F.col("dropoff_km") <= limits.dropoff_km
    )


def _level_radius_degrees(
    coordinate: str, limits: SharingLimits, level: Column | str = "level"
) -> Column:
    """Return a level's search radius in degrees, large enough for any location in the city."""
    limit_km = limits.pickup_km if coordinate.startswith("start") else limits.dropoff_km
    return limit_km * _degrees_per_km(coordinate) / F.pow(F.lit(_ZOOM_FACTOR), level)


def _search_radius_degrees(coordinate: str, limits: SharingLimits) -> Column:
    """Return the search radius in degrees for a query's ``bound_km``. It never exceeds the radius of the query's level."""
    return F.least(
        _level_radius_degrees(coordinate, limits, F.lit(0)),
        F.col("bound_km") * _degrees_per_km(coordinate),
    )


def _degrees_per_km(coordinate: str) -> float:
    """Return an upper bound on a coordinate's degrees per kilometer anywhere in the city."""
    scale = (
        math.cos(math.radians(geo.CITY_BOUNDS.north))
        if coordinate.endswith("lon")
        else 1
    )
    return _SLACK / geo.KM_PER_DEGREE / scale
