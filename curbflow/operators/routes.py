"""Rasterize the straight-line route from pickup to drop-off into grid cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import HOUR, millis
from curbflow.operators.maps import count_flows
from curbflow.operators.rides import get_timed_city_trips, with_cells

# A path that passes within this fraction of a cell from a corner crosses the corner diagonally.
CORNER_MARGIN = 0.05
# Added to a path's width in grid columns to avoid division by zero in the slope of north-south paths.
WIDTH_EPSILON = 1e-8


def explode_route_cells(routes: DataFrame) -> DataFrame:
    """Explode each route into one row per ``cell`` on the path from ``start_cell`` to ``end_cell``, inclusive.

    No iterative traversal is needed. The line's y values at the two edges of a grid column determine the grid
    rows it covers there, so two nested sequences produce the path inside Spark's generated code.
    """
    start = F.col("start_cell")
    end = F.col("end_cell")
    is_eastbound = geo.cell_x(start) <= geo.cell_x(end)
    west = F.when(is_eastbound, start).otherwise(end)
    east = F.when(is_eastbound, end).otherwise(start)
    delta_y = geo.cell_y(east) - geo.cell_y(west)
    lines = routes.withColumns(
        {
            "west": west,
            "width": geo.cell_x(east) - geo.cell_x(west),
            "height": F.abs(delta_y),
            "row_step": F.when(delta_y < 0, -geo.GRID_COLUMNS).otherwise(
                geo.GRID_COLUMNS
            ),
        }
    )
    x_offset = F.col("column")
    width = F.col("width")
    height = F.col("height")

    def row_offset_at(edge: Column) -> Column:
        return edge * (height / (width + WIDTH_EPSILON)) - 0.5

    first_row = F.when(x_offset == 0, 0).otherwise(
        F.ceil(row_offset_at(x_offset - 0.5) + CORNER_MARGIN)
    )
    last_row = F.when(x_offset == width, height).otherwise(
        F.floor(row_offset_at(x_offset + 0.5) - CORNER_MARGIN) + 1
    )
    cell = F.col("west") + x_offset + F.col("row") * F.col("row_step")
    return (
        lines.withColumn("column", F.explode(F.sequence(F.lit(0), width)))
        .withColumn(
            "row", F.explode(F.sequence(first_row, F.greatest(first_row, last_row)))
        )
        .select(*routes.columns, cell.cast("int").alias("cell"))
    )


def compute_cell_traffic(events: DataFrame) -> DataFrame:
    """Count the city rides that cross each cell. Each path is computed once per pair of start and end cells."""
    return (
        explode_route_cells(count_flows(events))
        .groupBy("cell")
        .agg(F.sum("ride_cnt").alias("ride_cnt"))
    )


def compute_cell_speeds(events: DataFrame) -> DataFrame:
    """Compute each cell's average speed in km/h: total distance over total duration of the rides that cross it."""
    routes = (
        with_cells(get_timed_city_trips(events))
        .groupBy("start_cell", "end_cell")
        .agg(
            F.count("*").alias("ride_cnt"),
            F.sum(geo.ride_km()).alias("km"),
            F.sum("duration_ms").alias("ms"),
        )
    )
    speed = F.sum("km") / (F.sum(F.col("ms").cast("double")) / millis(HOUR))
    return (
        explode_route_cells(routes)
        .groupBy("cell")
        .agg(F.sum("ride_cnt").alias("ride_cnt"), speed.alias("speed_kmh"))
    )
