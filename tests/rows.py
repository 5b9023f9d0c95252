"""Builders for small test feeds. Rows are dicts, and timestamps are epoch milliseconds."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from curbflow.sources.feeds import Feed
from tests.comparing import as_tuples

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Noon on 1 January 2020, UTC.
NOON = 1_577_880_000_000

PENN_STATION = (-73.9947, 40.750626)
NORTH_POLE = (0.0, 90.0)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "smallint": pa.int16(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("ms", "UTC"),
}
_message_ids = itertools.count(1)


def at(minute: float) -> int:
    return NOON + round(minute * MINUTE_MS)


def make_message(**fields) -> dict:
    """Build a message with an auto-incrementing ID and arrival time, unless overridden by ``fields``."""
    msg_id = next(_message_ids)
    return {"msg_id": msg_id, "arrived_at": NOON + msg_id, **fields}


def start(
    ride_id: int, minute: float = 0, pickup=PENN_STATION, dropoff=PENN_STATION, **fields
) -> dict:
    coordinates = dict(
        zip(("start_lon", "start_lat", "end_lon", "end_lat"), (*pickup, *dropoff))
    )
    defaults = {
        "is_start": True,
        "event_time": at(minute),
        "passenger_cnt": 1,
        "taxi_id": 0,
        "driver_id": 0,
    }
    return make_message(ride_id=ride_id, **coordinates, **defaults | fields)


def end(ride_id: int, minute: float = 0, **fields) -> dict:
    return start(ride_id, minute, is_start=False, **fields)


def fare(ride_id: int = 0, minute: float = 0, **fields) -> dict:
    defaults = {
        "taxi_id": 0,
        "driver_id": 0,
        "start_time": at(minute),
        "payment_type": "CARD",
        "tip": 0.0,
        "tolls": 0.0,
    }
    return make_message(ride_id=ride_id, **defaults | {"total_fare": 0.0} | fields)


def cell_point(x: int, y: int) -> tuple[float, float]:
    """Return the center of a grid cell as (lon, lat)."""
    return -74.05 + 0.0014 * (x + 0.5), 41.0 - 0.00125 * (y + 0.5)


def make_arrow_table(feed: Feed, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in feed.fields.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_feed_df(spark: SparkSession, feed: Feed, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(feed, rows), feed.schema)


def read_rows(feed: Feed, data_dir: str | Path) -> list[dict]:
    """Read a Parquet table as dicts, sorted by arrival time (if present) and then by the first column."""
    table = pq.read_table(f"{data_dir}/{feed.name}.parquet")
    rows = [dict(zip(table.column_names, row)) for row in as_tuples(table)]
    return sorted(
        rows, key=lambda row: (row.get("arrived_at", 0), row[table.column_names[0]])
    )


def group_by_arrival_day(rows: list[dict]) -> Iterator[list[dict]]:
    return (
        list(day_rows)
        for _, day_rows in itertools.groupby(
            rows, lambda row: row["arrived_at"] // DAY_MS
        )
    )
