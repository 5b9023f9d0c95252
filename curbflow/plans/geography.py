"""Geospatial queries for maps, distances, routes and graphs on the city grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbflow.operators import cell_graph, maps, proximity, rides, routes
from curbflow.plans import sql_parts as sql
from curbflow.sources.feeds import LANDMARKS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink, UpsertSink
from curbflow.streaming.cleansing import start_enrichment
from curbflow.streaming.counts import start_cell_counts, start_drivers_per_cell
from curbflow.streaming.run import run_single_batch
from curbflow.streaming.windows import start_busy_cells, window_sink


def _route_paths_sql(trips: str) -> str:
    """Build recursive CTEs that trace each ride's path one grid cell at a time."""
    error = "((i + 0.5) * (abs(dy) / (dx + 1e-8)) - 0.5 - j)"
    return f"""
WITH RECURSIVE trips AS {trips},
ends AS (
    SELECT DISTINCT start_cell, end_cell,
           CASE WHEN start_cell % 250 <= end_cell % 250 THEN start_cell ELSE end_cell END AS origin,
           (start_cell + end_cell - origin) % 250 - origin % 250 AS dx,
           (start_cell + end_cell - origin) // 250 - origin // 250 AS dy
    FROM trips),
walk AS (
    SELECT DISTINCT dx, dy, 0 AS i, 0 AS j FROM ends
    UNION ALL
    SELECT dx, dy, i + ({error} < 0.05)::INTEGER, j + ({error} > -0.05)::INTEGER FROM walk WHERE i < dx OR j < abs(dy)),
paths AS (
    SELECT trips.*, (origin + i + 250 * sign(dy)::INTEGER * j)::INTEGER AS cell
    FROM trips JOIN ends USING (start_cell, end_cell) JOIN walk USING (dx, dy))"""


_EVENT_LOCATIONS = """(
    SELECT *, CASE WHEN is_start THEN start_lon ELSE end_lon END AS lon,
              CASE WHEN is_start THEN start_lat ELSE end_lat END AS lat FROM ride_events)"""


def enrich_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pickup and drop-off grid cells to every ride event, without cleansing."""
    return rides.with_cells(RIDE_EVENTS.table(spark, data_dir)).drop("arrived_at")


ENRICH_GRID_CELLS_SQL = f"""
SELECT msg_id, {sql.RIDE_COLUMNS}, {sql.cell("start_")} AS start_cell, {sql.cell("end_")} AS end_cell
FROM ride_events"""


def cleanse_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ride stream to city events and add their pickup and drop-off grid cells."""
    sink = FolderSink(spark)
    run_single_batch(start_enrichment, RIDE_EVENTS.stream(spark, data_dir), sink=sink)
    return sink.read()


CLEANSE_AND_ENRICH_SQL = f"{ENRICH_GRID_CELLS_SQL} WHERE {sql.IN_CITY}"


def rides_by_start_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming counts of city events per pickup cell."""
    sink = UpsertSink(spark, ["start_cell"])
    run_single_batch(start_cell_counts, RIDE_EVENTS.stream(spark, data_dir), sink=sink)
    return sink.read()


RIDES_BY_START_CELL_SQL = f"""
SELECT {sql.cell("start_")} AS start_cell, count(*) AS event_cnt, count(*) FILTER (is_start) AS start_cnt
FROM ride_events WHERE {sql.IN_CITY} GROUP BY ALL"""


def approx_drivers_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of drivers per pickup cell from the ride stream."""
    sink = UpsertSink(spark, ["start_cell"])
    run_single_batch(
        start_drivers_per_cell, RIDE_EVENTS.stream(spark, data_dir), sink=sink
    )
    return sink.read()


def busy_cells_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride stream's five busiest pickup and drop-off cells per 15-minute window, sliding every five minutes."""
    sink = window_sink(spark)
    run_single_batch(start_busy_cells, RIDE_EVENTS.stream(spark, data_dir), sink=sink)
    return sink.read()


BUSY_CELLS_SLIDING_SQL = f"""
WITH windowed AS (
    SELECT {sql.window_end("event_time", 300_000)} + unnest([0, 300000, 600000]) AS window_end_ms, is_start,
           {sql.cell("")} AS cell
    FROM {_EVENT_LOCATIONS} WHERE {sql.IN_CITY})
SELECT window_end_ms, is_start,
       (row_number() OVER (PARTITION BY window_end_ms, is_start ORDER BY count(*) DESC, cell))::INTEGER AS rank_no,
       cell, count(*) AS event_cnt
FROM windowed GROUP BY window_end_ms, is_start, cell QUALIFY rank_no <= 5"""


def cell_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each occupied cell with its center coordinates and its pickup and drop-off counts."""
    return maps.find_occupied_cells(RIDE_EVENTS.table(spark, data_dir))


CELL_CENTERS_SQL = f"""
SELECT cell, (-(74.05 - 0.0014::DOUBLE * (cell % 250) - 0.0007))::FLOAT AS center_lon,
       (41.0 - 0.00125::DOUBLE * (cell // 250) - 0.000625)::FLOAT AS center_lat,
       count(*) FILTER (is_pickup) AS pickup_cnt, count(*) FILTER (NOT is_pickup) AS dropoff_cnt
FROM (SELECT unnest([start_cell, end_cell]) AS cell, unnest([true, false]) AS is_pickup FROM {sql.CITY_TRIPS})
GROUP BY cell"""


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ride's planar distance from pickup to drop-off using both the corrected and legacy formulas."""
    return maps.compute_distances(RIDE_EVENTS.table(spark, data_dir))


TRIP_DISTANCES_SQL = f"""
SELECT ride_id, {sql.km()} AS distance_km, {sql.km(angle="")} AS legacy_km FROM {sql.FIRST_STARTS}"""


def trip_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city ride's corrected and legacy headings, and the ride count per compass sector."""
    return maps.compute_directions(RIDE_EVENTS.table(spark, data_dir))


TRIP_DIRECTIONS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY sector) AS sector_ride_cnt FROM (
    SELECT ride_id, (floor(-degrees(atan2(dlat, dlon * cos(radians(lat)))))::INTEGER + 360) % 360 AS heading,
           trunc(degrees(atan2(dlat, dlon * cos(lat))))::INTEGER + 179 AS legacy_heading, heading // 45 AS sector
    FROM (SELECT ride_id, start_lat::DOUBLE AS lat, end_lat::DOUBLE - lat AS dlat,
                 end_lon::DOUBLE - start_lon::DOUBLE AS dlon FROM {sql.CITY_TRIPS})
    WHERE dlat <> 0 OR dlon <> 0)"""


def minutes_by_start_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each finished city ride's pickup cell and duration in whole minutes, with that cell's maximum duration."""
    return maps.compute_minutes_by_pickup(RIDE_EVENTS.table(spark, data_dir))


MINUTES_BY_START_CELL_SQL = f"""
SELECT ride_id, start_cell, trunc(duration_ms / 60000)::BIGINT AS ride_minutes,
       max(ride_minutes) OVER (PARTITION BY start_cell) AS cell_max_minutes
FROM {sql.CITY_TRIPS} WHERE duration_ms IS NOT NULL"""


def top_destinations_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent drop-off cells for each pickup cell."""
    return maps.get_top_destinations(RIDE_EVENTS.table(spark, data_dir))


TOP_DESTINATIONS_BY_CELL_SQL = f"""
SELECT start_cell, (row_number() OVER (PARTITION BY start_cell ORDER BY count(*) DESC, end_cell))::INTEGER AS rank_no,
       end_cell, count(*) AS ride_cnt, (sum(count(*)) OVER (PARTITION BY start_cell))::BIGINT AS origin_ride_cnt
FROM {sql.CITY_TRIPS} GROUP BY start_cell, end_cell QUALIFY rank_no <= 3"""


def route_cell_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides that cross each cell on a straight-line path from pickup to drop-off."""
    return routes.compute_cell_traffic(RIDE_EVENTS.table(spark, data_dir))


ROUTE_CELL_TRAFFIC_SQL = f"{_route_paths_sql(sql.CITY_TRIPS)} SELECT cell, count(*) AS ride_cnt FROM paths GROUP BY cell"


def route_cell_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average straight-line speed of the rides that cross each cell."""
    return routes.compute_cell_speeds(RIDE_EVENTS.table(spark, data_dir))


ROUTE_CELL_SPEEDS_SQL = f"""{_route_paths_sql(sql.TIMED_CITY_TRIPS)}
SELECT cell, count(*) AS ride_cnt, sum({sql.km()}) / sum(duration_ms / 3600000) AS speed_kmh FROM paths GROUP BY cell"""


def rides_near_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pickups and drop-offs within each landmark's radius."""
    return proximity.find_events_near_landmarks(
        RIDE_EVENTS.table(spark, data_dir), LANDMARKS.table(spark, data_dir)
    )


RIDES_NEAR_POINT_SQL = f"""
SELECT landmark_id, msg_id, ride_id, is_start, {sql.km("l.", "p.")} AS distance_km
FROM {_EVENT_LOCATIONS} p JOIN landmarks l ON isfinite(radius_km) AND {sql.km("l.", "p.")} <= radius_km"""


def pickup_hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent busy pickup cells into hotspot regions (connected components)."""
    return cell_graph.find_hotspot_regions(RIDE_EVENTS.table(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's PageRank: its long-run share of taxis if they keep following the observed ride flows."""
    return cell_graph.compute_flow_pagerank(RIDE_EVENTS.table(spark, data_dir))


def cell_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times from the busiest pickup cell to every reachable cell in the ride graph."""
    return cell_graph.travel_times(RIDE_EVENTS.table(spark, data_dir))
