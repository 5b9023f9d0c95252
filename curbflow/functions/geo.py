"""Geospatial expressions: the city bounding box, grid indexing, and planar distances and headings."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.numbers import as_double, is_finite


class Point(NamedTuple):
    """Longitude and latitude in degrees, as doubles."""

    lon: Column
    lat: Column

    def is_known(self) -> Column:
        return is_finite(self.lon) & is_finite(self.lat)

    def named(self, prefix: str = "") -> list[Column]:
        return [self.lon.alias(f"{prefix}lon"), self.lat.alias(f"{prefix}lat")]


@dataclass(frozen=True)
class Box:
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def contains(self, location: Point) -> Column:
        """Check whether a point is within the box. Never true for a null or NaN coordinate."""
        return location.lon.between(self.west, self.east) & location.lat.between(
            self.south, self.north
        )


# New York City's bounding box, cell size, grid dimensions, and kilometers per degree of latitude.
CITY_BOUNDS = Box(west=-74.05, east=-73.7, south=40.5, north=41.0)
CELL_LON_DEGREES = 0.0014
CELL_LAT_DEGREES = 0.00125
GRID_COLUMNS = 250
GRID_ROWS = 400
KM_PER_DEGREE = 110.25

# Points exactly on the city's southern boundary map to an extra row.
CITY_CELL_COUNT = GRID_COLUMNS * (GRID_ROWS + 1)

ZONE_SIDE_CELLS = 50
ZONE_COLUMNS = GRID_COLUMNS // ZONE_SIDE_CELLS
ZONE_COUNT = ZONE_COLUMNS * (GRID_ROWS // ZONE_SIDE_CELLS + 1)

SECTOR_DEGREES = 45

# Standard geohash base32 alphabet (five bits per character).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

COORDINATES = ("start_lon", "start_lat", "end_lon", "end_lat")


def point(prefix: str = "") -> Point:
    """Build a point from the ``<prefix>lon`` and ``<prefix>lat`` columns."""
    return Point(as_double(f"{prefix}lon"), as_double(f"{prefix}lat"))


def pickup() -> Point:
    return point("start_")


def dropoff() -> Point:
    return point("end_")


def event_location() -> Point:
    """Return the pickup location for a START event and the drop-off location for an END event."""
    return Point(
        *(
            F.when(F.col("is_start"), start).otherwise(end)
            for start, end in zip(pickup(), dropoff())
        )
    )


def is_ride_within(box: Box = CITY_BOUNDS) -> Column:
    """Check whether a ride both starts and ends within the bounding box."""
    return box.contains(pickup()) & box.contains(dropoff())


def grid_x(location: Point) -> Column:
    """Return the grid column index, counted from the west."""
    return F.floor((abs(CITY_BOUNDS.west) - F.abs(location.lon)) / CELL_LON_DEGREES)


def grid_y(location: Point) -> Column:
    """Return the grid row index, counted from the north."""
    return F.floor((CITY_BOUNDS.north - location.lat) / CELL_LAT_DEGREES)


def grid_cell(location: Point) -> Column:
    """Return the cell id, in row-major order from the north-west corner.

    There is no bounds check: a point outside the city gets an id that is negative, too large or collides with
    another cell's. The result is null if a coordinate is null or non-finite, or the id overflows a 32-bit integer.
    """
    cell_id = as_double(grid_x(location)) + as_double(grid_y(location)) * GRID_COLUMNS
    return F.when(
        location.is_known() & cell_id.between(-(2**31), 2**31 - 1), cell_id
    ).cast("int")


def cell_x(cell: Column) -> Column:
    return cell % GRID_COLUMNS


def cell_y(cell: Column) -> Column:
    return F.floor(cell / GRID_COLUMNS).cast("int")


def cell_center(cell: Column) -> Point:
    return Point(
        CITY_BOUNDS.west + cell_x(cell) * CELL_LON_DEGREES + CELL_LON_DEGREES / 2,
        CITY_BOUNDS.north - cell_y(cell) * CELL_LAT_DEGREES - CELL_LAT_DEGREES / 2,
    )


def zone(location: Point) -> Column:
    """Return the row-major id of the zone (50 by 50 cells) containing a point in the city."""
    zone_x = F.floor(grid_x(location) / ZONE_SIDE_CELLS)
    zone_y = F.floor(grid_y(location) / ZONE_SIDE_CELLS)
    return (zone_x + zone_y * ZONE_COLUMNS).cast("int")


def distance_km(origin: Point, target: Point, *, legacy: bool = False) -> Column:
    """Compute the equirectangular distance in kilometers, scaling longitude at the target's latitude.

    Legacy mode takes the cosine of the latitude without converting it to radians. This overestimates
    east-west distances in the city by 25% or more and exists to reproduce historical results.
    """
    dy = target.lat - origin.lat
    dx = (target.lon - origin.lon) * F.cos(
        target.lat if legacy else F.radians(target.lat)
    )
    return KM_PER_DEGREE * F.sqrt(dy * dy + dx * dx)


def ride_km() -> Column:
    return distance_km(pickup(), dropoff())


def bearing(origin: Point, target: Point) -> Column:
    """Return the direction of travel in radians, clockwise from east."""
    return -F.atan2(
        target.lat - origin.lat,
        (target.lon - origin.lon) * F.cos(F.radians(origin.lat)),
    )


def heading(origin: Point, target: Point) -> Column:
    """Return the heading in whole degrees clockwise from east: south is 90, west 180 and north 270."""
    return F.pmod(F.floor(F.degrees(bearing(origin, target))), F.lit(360)).cast("int")


def legacy_heading(origin: Point, target: Point) -> Column:
    """Return the legacy heading (latitude not converted to radians): east is 359, south 89, west 179, north 269."""
    angle = F.atan2(
        target.lat - origin.lat, (target.lon - origin.lon) * F.cos(origin.lat)
    )
    return F.degrees(angle).try_cast("int") + 179


def sector(origin: Point, target: Point) -> Column:
    """Return the 45-degree compass sector of the heading, from 0 to 7."""
    return F.floor(heading(origin, target) / SECTOR_DEGREES).cast("int")


def has_valid_coordinates(location: Point) -> Column:
    """Check whether a point's coordinates are in the valid range for geohashing."""
    return (
        (location.lon >= -180)
        & (location.lon < 180)
        & (location.lat >= -90)
        & (location.lat < 90)
    )


def geohash(location: Point, length: int = 6) -> Column:
    """Encode a point as a standard geohash by interleaving longitude and latitude bits, five per character."""
    bit_widths = ((5 * length + 1) // 2, 5 * length // 2)
    quantized_coords = [
        F.floor(degrees / (span / 2**width)) + 2 ** (width - 1)
        for degrees, span, width in zip(location, (360, 180), bit_widths)
    ]

    def get_bit(index: int) -> Column:
        depth, axis = divmod(index, 2)
        return F.shiftright(
            quantized_coords[axis], bit_widths[axis] - 1 - depth
        ).bitwiseAND(1)

    digits = (
        sum(F.shiftleft(get_bit(5 * char_index + i), 4 - i) for i in range(5))
        for char_index in range(length)
    )
    return F.concat(
        *(
            F.substring(F.lit(GEOHASH_ALPHABET), digit.cast("int") + 1, 1)
            for digit in digits
        )
    )
