"""Build ride records from raw ride and fare messages."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import HOUR, MINUTE, to_epoch_ms, millis, window_end_ms
from curbflow.operators.arrival import ARRIVAL_ORDER, get_first_per_key, message
from curbflow.operators.combine import union_all, union_with_label
from curbflow.operators.ordered import TOTAL, order_within_keys

# Rides that exceed this duration are reported as long rides.
LONG_RIDE_THRESHOLD = timedelta(hours=2)

Fields = Sequence[Column | str]


def cleanse(events: DataFrame, bounds: geo.Box = geo.CITY_BOUNDS) -> DataFrame:
    """Keep events whose pickup and drop-off are both inside the bounding box."""
    return events.filter(geo.is_ride_within(bounds))


def starts(events: DataFrame) -> DataFrame:
    return events.filter(F.col("is_start"))


def ends(events: DataFrame) -> DataFrame:
    return events.filter(~F.col("is_start"))


def with_cells(events: DataFrame) -> DataFrame:
    """Add the pickup and drop-off grid cells."""
    return events.withColumns(
        {
            "start_cell": geo.grid_cell(geo.pickup()),
            "end_cell": geo.grid_cell(geo.dropoff()),
        }
    )


def get_first_starts(events: DataFrame, *fields: str) -> DataFrame:
    """Return each ride's first START by arrival order. Later ones are duplicates or corrections."""
    return get_first_per_key(starts(events), ["ride_id"], fields).drop(*ARRIVAL_ORDER)


def get_city_starts(events: DataFrame) -> DataFrame:
    """Return the coordinates and grid cells of each ride whose first START is within the city bounds."""
    return with_cells(cleanse(get_first_starts(events, *geo.COORDINATES)))


def union_ride_messages(
    events: DataFrame,
    fares: DataFrame | None = None,
    *,
    start: Fields,
    end: Fields | None = None,
    fare: Fields = (),
) -> DataFrame:
    """Return one row per message, with the selected fields in a ``start``, ``end`` or ``fare`` struct by message type.

    Grouping the result by ride combines all types in one shuffle, whereas joins would need several and fan out
    on duplicates. END events are read only if ``end`` is given. Supports batch and streaming DataFrames.
    """
    if end is None:
        messages = starts(events).select("ride_id", message(*start).alias("start"))
    else:
        messages = events.select(
            "ride_id",
            F.when(F.col("is_start"), message(*start)).alias("start"),
            F.when(~F.col("is_start"), message(*end)).alias("end"),
        )
    return (
        messages
        if fares is None
        else union_all(
            [messages, fares.select("ride_id", message(*fare).alias("fare"))]
        )
    )


def get_first_messages(messages: DataFrame) -> DataFrame:
    """Return one row per ride with the first message of each type."""
    return messages.groupBy("ride_id").agg(
        *(F.min(kind).alias(kind) for kind in messages.columns if kind != "ride_id")
    )


def get_last_messages(messages: DataFrame) -> DataFrame:
    """Return one row per ride with the last message of each type."""
    return messages.groupBy("ride_id").agg(
        *(F.max(kind).alias(kind) for kind in messages.columns if kind != "ride_id")
    )


def duration_ms() -> Column:
    """Return the milliseconds between a ride's ``start`` and ``end`` messages, or null if either is missing."""
    return (F.unix_millis("end.event_time") - F.unix_millis("start.event_time")).alias(
        "duration_ms"
    )


def is_plausible_duration(elapsed_ms: Column) -> Column:
    """Check that a duration is between one minute and two hours. Outliers reflect meter errors rather than traffic."""
    return elapsed_ms.between(millis(MINUTE), millis(LONG_RIDE_THRESHOLD))


def trips(events: DataFrame, *start_fields: str) -> DataFrame:
    """Return one row per started ride, with the times of its first START and first END and the selected START fields."""
    rides = get_first_messages(
        union_ride_messages(
            events, start=["event_time", *start_fields], end=["event_time"]
        )
    )
    return rides.filter(F.col("start").isNotNull()).select(
        "ride_id", *_ride_time_columns(), *(f"start.{name}" for name in start_fields)
    )


def get_timed_city_trips(events: DataFrame, *start_fields: str) -> DataFrame:
    """Return completed city rides of plausible duration, with their coordinates."""
    return cleanse(trips(events, *geo.COORDINATES, *start_fields)).filter(
        is_plausible_duration(F.col("duration_ms"))
    )


def compute_durations(events: DataFrame) -> DataFrame:
    """Compute the start time, end time and duration of every ride, including rides that only have an END."""
    fields = ["event_time", "driver_id"]
    rides = get_first_messages(union_ride_messages(events, start=fields, end=fields))
    return rides.select(
        "ride_id",
        F.coalesce("start.driver_id", "end.driver_id").alias("driver_id"),
        *_ride_time_columns(),
    )


def find_long_rides(
    events: DataFrame,
    threshold: timedelta = LONG_RIDE_THRESHOLD,
    as_of: datetime | None = None,
) -> DataFrame:
    """Find rides that exceeded ``threshold`` or have been open that long at ``as_of`` (default: the latest event time)."""
    if as_of is None:
        as_of_ms = events.agg(F.unix_millis(F.max("event_time"))).scalar()
    else:
        as_of_ms = F.lit(to_epoch_ms(as_of))
    is_open = F.col("end_time").isNull()
    is_overdue = is_open & (F.unix_millis("start_time") + millis(threshold) <= as_of_ms)
    status = F.when(is_open, "open").otherwise("finished")
    return (
        trips(events, "driver_id")
        .filter((F.col("duration_ms") > millis(threshold)) | is_overdue)
        .select(
            "ride_id", status.alias("status"), "driver_id", "start_time", "duration_ms"
        )
    )


def number_by_event_time(events: DataFrame) -> DataFrame:
    """Add global and per-driver row numbers ordered by event time, with STARTs before ENDs on a tie."""
    order_by = ["event_time", "is_end", "ride_id", "msg_id"]
    flagged = events.withColumn("is_end", ~F.col("is_start"))
    per_driver = (
        order_within_keys(flagged, ["driver_id"], order_by)
        .running(driver_pos=TOTAL(F.lit(1)))
        .rows
    )
    overall = (
        order_within_keys(per_driver, [], order_by, cut_by=flagged)
        .running(overall_pos=TOTAL(F.lit(1)))
        .rows
    )
    return overall.select(*events.columns, "overall_pos", "driver_pos")


def compute_running_counts(events: DataFrame) -> DataFrame:
    """Compute running counts of events and STARTs per driver, in arrival order."""
    running_counts = order_within_keys(events, ["driver_id"], ARRIVAL_ORDER).running(
        event_cnt=TOTAL(F.lit(1)), start_cnt=TOTAL(F.col("is_start").cast("int"))
    )
    return running_counts.rows.select("msg_id", "driver_id", "event_cnt", "start_cnt")


def derive_time_columns(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Derive each message's epoch milliseconds, the last millisecond of its hour and, for a START, its alert deadline."""
    feeds = union_with_label(
        "feed",
        {"ride": events, "fare": fares.withColumnRenamed("start_time", "event_time")},
    )
    event_ms = F.unix_millis("event_time")
    return feeds.select(
        "feed",
        "msg_id",
        "ride_id",
        event_ms.alias("event_ms"),
        (window_end_ms("event_time", HOUR) - 1).alias("window_last_ms"),
        F.when(F.col("is_start"), event_ms + millis(LONG_RIDE_THRESHOLD)).alias(
            "deadline_ms"
        ),
    )


def _ride_time_columns() -> list[Column]:
    return [
        F.col("start.event_time").alias("start_time"),
        F.col("end.event_time").alias("end_time"),
        duration_ms(),
    ]
