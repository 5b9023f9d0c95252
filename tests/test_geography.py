from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.operators import maps
from curbflow.operators.proximity import find_k_nearest
from curbflow.operators.rides import cleanse, with_cells
from curbflow.operators.routes import explode_route_cells
from curbflow.sources.feeds import RIDE_EVENTS
from tests.comparing import assert_same_rows
from tests.rows import NORTH_POLE, PENN_STATION, start, make_feed_df


def test_cleanse_requires_both_endpoints_in_bounding_box(spark):
    invalid_points = [
        NORTH_POLE,
        (-73.7, 40.7),
        (-74.05, 40.7),
        (math.nan, 40.7),
        (-73.9, None),
    ]
    rides = [
        start(1),
        start(2, pickup=(-73.9, 40.5), dropoff=(-73.9, 41.0)),
        start(3, 0, NORTH_POLE, NORTH_POLE),
    ]
    rides += [
        start(4, **{endpoint: point})
        for point in invalid_points
        for endpoint in ("pickup", "dropoff")
    ]
    events_df = make_feed_df(spark, RIDE_EVENTS, rides)
    assert_same_rows(cleanse(events_df).select("ride_id"), [(1,), (2,)])
    assert_same_rows(
        cleanse(events_df, geo.Box(-1, 1, 89, 90)).select("ride_id"), [(3,)]
    )


def test_known_location_maps_to_expected_cell(spark):
    events_df = make_feed_df(
        spark, RIDE_EVENTS, [start(1, dropoff=(-PENN_STATION[0], PENN_STATION[1]))]
    )
    assert_same_rows(
        with_cells(events_df).select("start_cell", "end_cell"), [(49789, 49789)]
    )


def test_cell_centers_round_trip_to_same_cell(spark):
    float32_center = geo.Point(
        *(
            degrees.cast("float").cast("double")
            for degrees in geo.cell_center(F.col("id"))
        )
    )
    matching_df = spark.range(geo.CITY_CELL_COUNT).filter(
        geo.grid_cell(float32_center) == F.col("id")
    )
    assert matching_df.count() == geo.CITY_CELL_COUNT


def test_headings_for_cardinal_directions(spark):
    origin = (-73.9, 40.7)
    targets = [
        (-73.8, 40.7),
        (-73.9, 40.6),
        (-74.0, 40.7),
        (-73.9, 40.8),
        (-73.9, 40.7),
    ]
    events_df = make_feed_df(
        spark,
        RIDE_EVENTS,
        (start(n, 0, origin, target) for n, target in enumerate(targets)),
    )
    expected = [
        (0, 0, 359, 0, 1),
        (1, 90, 89, 2, 1),
        (2, 180, 179, 4, 1),
        (3, 270, 269, 6, 1),
    ]
    assert_same_rows(maps.compute_directions(events_df), expected)


def test_diagonal_step_visits_only_start_and_end_cells(spark):
    routes_df = spark.createDataFrame([(250, 1)], "start_cell int, end_cell int")
    assert_same_rows(explode_route_cells(routes_df).select("cell"), [(250,), (1,)])


def test_route_cells_match_iterative_traversal_for_all_offsets(spark):
    heights, widths = np.divmod(np.arange(geo.CITY_CELL_COUNT), geo.GRID_COLUMNS)
    columns, rows, checksums = (np.zeros_like(widths) for _ in range(3))
    lengths = np.ones_like(widths)
    while (active_mask := (columns < widths) | (rows < heights)).any():
        error = (columns + 0.5) * (heights / (widths + 1e-8)) - 0.5 - rows
        columns += active_mask & (error < 0.05)
        rows += active_mask & (error > -0.05)
        lengths += active_mask
        checksums += active_mask * (columns + geo.GRID_COLUMNS * rows) ** 2

    routes_df = spark.range(geo.CITY_CELL_COUNT).select(
        F.lit(0).alias("start_cell"), F.col("id").alias("end_cell")
    )
    cell = F.col("cell").cast("long")
    route_stats_df = (
        explode_route_cells(routes_df)
        .groupBy("end_cell")
        .agg(F.count("*"), F.sum(cell * cell))
    )
    assert_same_rows(
        route_stats_df,
        zip(range(geo.CITY_CELL_COUNT), lengths.tolist(), checksums.tolist()),
    )


@pytest.mark.parametrize(
    "spread", [0.01, 100.0], ids=["a few blocks", "beyond the poles"]
)
def test_k_nearest_matches_brute_force_search(spark, spread):
    rng = random.Random(5)
    places = [
        (n, n % 3, rng.gauss(0, spread), rng.gauss(40, spread)) for n in range(600)
    ] + [(600, 9, 1.0, 1.0)]
    centers = [
        (n, rng.gauss(0, 2 * spread), rng.gauss(40, 2 * spread)) for n in range(50)
    ]

    def distance(center: tuple, place: tuple) -> float:
        return math.hypot(
            place[3] - center[2],
            (place[2] - center[1]) * math.cos(math.radians(place[3])),
        )

    expected = [
        (group, center[0], rank, place_id)
        for center in centers
        for group in (0, 1, 2, 9)
        for rank, (_, place_id) in enumerate(
            sorted((distance(center, p), p[0]) for p in places if p[1] == group)[:3], 1
        )
    ]
    nearest_df = find_k_nearest(
        spark.createDataFrame(places, "place int, kind int, lon double, lat double"),
        spark.createDataFrame(
            centers, "center int, center_lon double, center_lat double"
        ),
        place_id="place",
        center_id="center",
        distance_km=geo.distance_km(geo.point("center_"), geo.point()),
        count=3,
        by=["kind"],
    )
    assert_same_rows(nearest_df.select("kind", "center", "rank_no", "place"), expected)
