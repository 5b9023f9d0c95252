"""Choose taxi stand sites by clustering pickup locations."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.operators.rides import get_first_starts
from curbflow.storage import cached, materialize

# Length of one degree of longitude at the city's latitude.
KM_PER_LON_DEGREE = 83.5

# Mean squared distances below this, in square kilometers, are treated as floating-point noise.
_COST_EPSILON = 1e-20

Site = tuple[float, float]


def place_stands(
    events: DataFrame, stand_count: int = 20, min_gain: float = 0.01, seed: int = 0
) -> DataFrame:
    """Assign each city pickup to the nearest of at most ``stand_count`` stands, placed by k-means.

    Most iterations run on pickup counts over a fixed-size grid. The sites are then moved to the centroids of
    the individual pickups until the relative cost reduction is no greater than ``min_gain``.
    """
    pickup = geo.pickup()
    pickups = materialize(
        get_first_starts(events, "start_lon", "start_lat")
        .filter(geo.CITY_BOUNDS.contains(pickup))
        .select(
            "ride_id",
            ((pickup.lon - geo.CITY_BOUNDS.west) * KM_PER_LON_DEGREE).alias("x_km"),
            ((geo.CITY_BOUNDS.north - pickup.lat) * geo.KM_PER_DEGREE).alias("y_km"),
            geo.grid_cell(pickup).alias("cell"),
        )
    )
    sites = _fit_initial_sites(pickups, stand_count, seed)
    while refined_sites := _refine_sites(
        _assign_to_nearest_site(pickups, sites), min_gain
    ):
        sites = refined_sites
    return _assign_to_nearest_site(pickups, sites).select(
        "ride_id", "x_km", "y_km", "stand_no", "stand_x_km", "stand_y_km"
    )


def _fit_initial_sites(pickups: DataFrame, stand_count: int, seed: int) -> list[Site]:
    centroid = array_to_vector(F.array(F.avg("x_km"), F.avg("y_km")))
    with cached(
        pickups.groupBy("cell").agg(
            centroid.alias("features"), F.count("*").alias("weight")
        )
    ) as cells:
        if stand_count < 2 or cells.count() == 0:
            return [(0.0, 0.0)]
        model = KMeans(
            k=stand_count,
            weightCol="weight",
            seed=seed,
            initSteps=3,
            maxIter=20,
            tol=0.01,
        ).fit(cells)
    return [(float(x), float(y)) for x, y in model.clusterCenters()]


def _refine_sites(assigned: DataFrame, min_gain: float) -> list[Site]:
    """Return each stand's pickup centroid, or an empty list if the relative cost reduction is at most ``min_gain``."""
    shift_x, shift_y = (
        F.avg(F.col(axis) - F.col(f"stand_{axis}")) for axis in ("x_km", "y_km")
    )
    stands = (
        assigned.groupBy("stand_no", "stand_x_km", "stand_y_km")
        .agg(
            (F.col("stand_x_km") + shift_x).alias("x"),
            (F.col("stand_y_km") + shift_y).alias("y"),
            (F.count("*") * (shift_x**2 + shift_y**2 - _COST_EPSILON)).alias("gain"),
            F.sum("cost").alias("cost"),
        )
        .collect()
    )
    if sum(stand.gain for stand in stands) <= min_gain * sum(
        stand.cost for stand in stands
    ):
        return []
    return [(stand.x, stand.y) for stand in sorted(stands)]


def _assign_to_nearest_site(pickups: DataFrame, sites: list[Site]) -> DataFrame:
    squared_distances = F.array(
        *((F.col("x_km") - x) ** 2 + (F.col("y_km") - y) ** 2 for x, y in sites)
    )
    xs, ys = (F.lit(list(axis)) for axis in zip(*sites))
    return (
        pickups.withColumn("costs", squared_distances)
        .withColumn("cost", F.array_min("costs"))
        .withColumn("stand_no", F.array_position("costs", F.col("cost")).cast("int"))
        .withColumns(
            {
                "stand_x_km": xs[F.col("stand_no") - 1],
                "stand_y_km": ys[F.col("stand_no") - 1],
            }
        )
    )
