"""Exact radius and nearest-neighbor searches, as equi-joins on map tiles. Neither side has to be small.

Data points have the columns ``lon`` and ``lat``. Search centers have ``center_lon`` and ``center_lat``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.numbers import is_finite
from curbflow.operators.ranking import get_top_n_per_group
from curbflow.operators.skew import join_lookup
from curbflow.storage import materialize

# A tile at level n is 2**n degrees wide. The finest spans a few meters, the coarsest the whole 32-bit float range.
_FINEST_LEVEL = -14
_COARSEST_LEVEL = 130
_COUNTED_LEVELS = (-12, -10, -8, -7, -6, -5, -4, -2, 0, 4, _COARSEST_LEVEL)
_TILE_KEYS = ("level", "tile_x", "tile_y")

# Pads every search radius slightly, so that floating-point error cannot drop a pair on the boundary.
_TOLERANCE_FACTOR = 1 + 1e-9


def find_candidate_pairs(
    points: DataFrame, centers: DataFrame, radius_km: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return all point-center pairs that match on ``by`` and lie within the center's radius, plus some just outside.

    Each pair appears once. A center covers at most five by five tiles, at a level chosen from its radius.
    Each point is looked up once per level in use, of which there are fewer than eighty.
    """
    center = geo.point("center_")
    max_radius = F.lit(2.0**_COARSEST_LEVEL)
    lat_radius = F.least(radius_km * _TOLERANCE_FACTOR / geo.KM_PER_DEGREE, max_radius)
    min_lon_scale = F.abs(F.cos(F.radians(center.lat))) - F.radians(lat_radius)
    lon_radius = F.least(
        F.when(min_lon_scale > 0, lat_radius / min_lon_scale), max_radius
    )
    level = F.greatest(
        2 * F.ceil(F.log(4.0, F.col("lon_reach") / 2)), F.lit(_FINEST_LEVEL)
    ).cast("int")
    search_boxes = centers.withColumns(
        {"lon_reach": lon_radius, "lat_reach": lat_radius}
    ).withColumn("level", level)

    def explode_tile_range(coord: Column, radius_col: str) -> Column:
        return F.explode(
            F.sequence(
                _tile_index(coord - F.col(radius_col)),
                _tile_index(coord + F.col(radius_col)),
            )
        )

    search_tiles = search_boxes.withColumn(
        "tile_x", explode_tile_range(center.lon, "lon_reach")
    )
    search_tiles = search_tiles.withColumn(
        "tile_y", explode_tile_range(center.lat, "lat_reach")
    ).drop("lon_reach", "lat_reach")
    levels = [level for (level,) in search_boxes.select("level").distinct().collect()]
    return join_lookup(
        _assign_tiles(points, geo.point(), levels), search_tiles, [*by, *_TILE_KEYS]
    ).drop(*_TILE_KEYS)


def find_k_nearest(
    points: DataFrame,
    centers: DataFrame,
    *,
    place_id: str,
    center_id: str,
    distance_km: Column,
    count: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``count`` nearest points per center and ``by`` group, at any distance; ties go to the lower ID.

    A tile that contains the center and enough points gives an upper bound on the search: the distance to the
    farthest corner of those points' bounding box. The tightest such bound is used for an ordinary radius search.
    """
    point, center = geo.point(), geo.point("center_")
    tile_bounds = (
        _assign_tiles(points, point, _COUNTED_LEVELS)
        .groupBy(*by, *_TILE_KEYS)
        .agg(
            F.count("*").alias("place_cnt"),
            F.min(point.lon).alias("west"),
            F.max(point.lon).alias("east"),
            F.min(point.lat).alias("south"),
            F.max(point.lat).alias("north"),
        )
        .filter((F.col("place_cnt") >= count) | (F.col("level") == _COARSEST_LEVEL))
    )
    farthest_km = geo.KM_PER_DEGREE * F.hypot(
        F.greatest(center.lon - F.col("west"), F.col("east") - center.lon),
        F.greatest(center.lat - F.col("south"), F.col("north") - center.lat),
    )
    search_radii = (
        _assign_tiles(centers, center, _COUNTED_LEVELS)
        .join(tile_bounds, list(_TILE_KEYS))
        .groupBy(*by, *centers.columns)
        .agg(F.min(farthest_km).alias("reach_km"))
    )
    pairs = find_candidate_pairs(
        points, materialize(search_radii), F.col("reach_km"), by
    ).withColumn("distance_km", distance_km)
    within_radius = pairs.filter(
        F.col("distance_km") <= F.col("reach_km") * _TOLERANCE_FACTOR
    ).drop("reach_km")
    return get_top_n_per_group(
        within_radius, [*by, center_id], ["distance_km", place_id], count
    )


def get_landmark_centers(landmarks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the landmarks with valid coordinates as search centers."""
    return landmarks.filter(geo.point().is_known()).select(
        "landmark_id", *geo.point().named("center_"), *extra_cols
    )


def find_events_near_landmarks(events: DataFrame, landmarks: DataFrame) -> DataFrame:
    """Return the pickups and drop-offs within each landmark's radius."""
    radius = F.col("radius_km")
    points = events.select(
        "msg_id", "ride_id", "is_start", *geo.event_location().named()
    ).filter(geo.point().is_known())
    centers = get_landmark_centers(landmarks, "radius_km").filter(
        is_finite(radius) & (radius >= 0)
    )
    return (
        find_candidate_pairs(points, centers, radius)
        .withColumn("distance_km", geo.distance_km(geo.point("center_"), geo.point()))
        .filter(F.col("distance_km") <= radius)
        .select("landmark_id", "msg_id", "ride_id", "is_start", "distance_km")
    )


def _tile_index(degrees: Column) -> Column:
    """Return a coordinate's tile index. Tiles are centered on zero, so one coarsest-level tile contains every point."""
    return F.floor(degrees / F.pow(F.lit(2.0), F.col("level")) + 0.5)


def _assign_tiles(df: DataFrame, point: geo.Point, levels: Iterable[int]) -> DataFrame:
    with_levels = df.withColumn(
        "level", F.explode(F.lit(list(levels)).cast("array<int>"))
    )
    return with_levels.withColumns(
        {"tile_x": _tile_index(point.lon), "tile_y": _tile_index(point.lat)}
    )
