"""DuckDB SQL fragments shared by the ``*_SQL`` constants. Values are hardcoded to keep the checks independent."""

from __future__ import annotations

RIDE_COLUMNS = "ride_id, is_start, event_time, start_lon, start_lat, end_lon, end_lat, passenger_cnt, taxi_id, driver_id"
FARE_COLUMNS = (
    "ride_id, taxi_id, driver_id, start_time, payment_type, tip, tolls, total_fare"
)


def floor_to(ms: str, length: int) -> str:
    return f"(({ms}) - ((({ms}) % {length}) + {length}) % {length})"


def window_end(time_col: str, length: int = 3_600_000) -> str:
    return f"({floor_to(f'epoch_ms({time_col})', length)} + {length})"


def utc(time_expr: str) -> str:
    return f"make_timestamp(epoch_us({time_expr}))"


def day(time_expr: str) -> str:
    return f"{utc(time_expr)}::DATE"


def finite_or_zero(column: str) -> str:
    return f"CASE WHEN isfinite({column}) THEN {column}::DOUBLE ELSE 0 END"


def in_bounding_box(prefix: str) -> str:
    return f"({prefix}lon::DOUBLE BETWEEN -74.05 AND -73.7 AND {prefix}lat::DOUBLE BETWEEN 40.5 AND 41.0)"


def grid_x(prefix: str) -> str:
    return f"floor((74.05 - abs({prefix}lon::DOUBLE)) / 0.0014)"


def grid_y(prefix: str) -> str:
    return f"floor((41.0 - {prefix}lat::DOUBLE) / 0.00125)"


def cell(prefix: str) -> str:
    return f"TRY_CAST({grid_x(prefix)} + 250 * {grid_y(prefix)} AS INTEGER)"


def km(origin: str = "start_", target: str = "end_", angle: str = "radians") -> str:
    all_finite = " AND ".join(
        f"isfinite({prefix}{axis})"
        for prefix in (origin, target)
        for axis in ("lon", "lat")
    )
    return f"""CASE WHEN {all_finite} THEN 110.25 * sqrt(pow({target}lat::DOUBLE - {origin}lat::DOUBLE, 2)
        + pow(({target}lon::DOUBLE - {origin}lon::DOUBLE) * cos({angle}({target}lat::DOUBLE)), 2)) END"""


def with_delivery_progress(relation: str, time_col: str) -> str:
    """Build a subquery adding the ``delivery`` date and ``seen_ms``, the max event time of all earlier deliveries."""
    return f"""(
    SELECT * FROM (SELECT *, {day("arrived_at")} AS delivery FROM {relation}) JOIN (
        SELECT {day("arrived_at")} AS delivery,
               max(epoch_ms(max({time_col})))
                   OVER (ORDER BY delivery ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS seen_ms
        FROM {relation} GROUP BY delivery) USING (delivery))"""


def hourly_totals(fares: str) -> str:
    return f"""(
    SELECT {window_end("start_time")} AS window_end_ms, driver_id, sum({finite_or_zero("tip")}) AS tip_sum
    FROM {fares} GROUP BY ALL)"""


def hourly_winners(fares: str) -> str:
    return f"""(
    SELECT * FROM {hourly_totals(fares)}
    QUALIFY row_number() OVER (PARTITION BY window_end_ms ORDER BY tip_sum DESC, driver_id) = 1)"""


def with_session_numbers(
    relation: str, key_col: str, time_col: str, gap_ms: int
) -> str:
    """Build a subquery adding ``ms`` (epoch milliseconds) and a gap-based ``session`` number per key."""
    return f"""(
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {key_col} ORDER BY ms) AS session FROM (
        SELECT *, epoch_ms({time_col}) AS ms, ms - lag(ms) OVER (PARTITION BY {key_col} ORDER BY ms) > {gap_ms} AS opens
        FROM {relation}))"""


def _deduplicate_by_ride(relation: str, direction: str = "ASC") -> str:
    order_by = f"arrived_at {direction}, msg_id {direction}"
    return f"(SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY {order_by}) = 1)"


IN_CITY = f"({in_bounding_box('start_')} AND {in_bounding_box('end_')})"

FIRST_STARTS = _deduplicate_by_ride("ride_events WHERE is_start")
FIRST_ENDS = _deduplicate_by_ride("ride_events WHERE NOT is_start")
FIRST_FARES = _deduplicate_by_ride("fare_events")
LAST_STARTS = _deduplicate_by_ride("ride_events WHERE is_start", "DESC")
LAST_ENDS = _deduplicate_by_ride("ride_events WHERE NOT is_start", "DESC")
LAST_FARES = _deduplicate_by_ride("fare_events", "DESC")

TRIPS = f"""(
    SELECT s.*, e.event_time AS end_time, epoch_ms(s.event_time) AS start_ms, epoch_ms(e.event_time) AS end_ms,
           end_ms - start_ms AS duration_ms, e.arrived_at AS end_arrived_at
    FROM {FIRST_STARTS} s LEFT JOIN {FIRST_ENDS} e USING (ride_id))"""
CITY_TRIPS = f"(SELECT *, {cell('start_')} AS start_cell, {cell('end_')} AS end_cell FROM {TRIPS} WHERE {IN_CITY})"
TIMED_CITY_TRIPS = (
    f"(SELECT * FROM {CITY_TRIPS} WHERE duration_ms BETWEEN 60000 AND 7200000)"
)

OPEN_WINDOW_FARES = f"""(
    SELECT * FROM {with_delivery_progress("fare_events", "start_time")}
    WHERE seen_ms IS NULL OR seen_ms < {window_end("start_time")})"""
