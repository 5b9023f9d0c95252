"""Taxi and driver utilization over time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import DAY, HOUR, MINUTE, ceil_ms, millis
from curbflow.operators.ordered import GREATEST, LATEST, TOTAL, order_within_keys
from curbflow.operators.proximity import get_landmark_centers, find_k_nearest
from curbflow.operators.rides import LONG_RIDE_THRESHOLD, trips
from curbflow.session import get_shuffle_partitions
from curbflow.storage import materialize


def count_overlapping_rides(events: DataFrame) -> DataFrame:
    """Count each ride's overlaps with other rides of the same driver, omitting rides with none.

    A sweep line avoids pairwise comparison. The count is the rides started before this one ends, minus those
    ended by the time it starts, minus itself; two running counts over the driver's timeline give both terms.
    """
    rides = materialize(
        trips(events, "driver_id").filter(F.col("duration_ms") > 0).drop("duration_ms")
    )
    bounds = rides.select(
        "ride_id",
        "driver_id",
        _explode_interval_bounds(F.col("start_time"), F.col("end_time")),
    )
    is_start = F.col("begins")
    timeline = order_within_keys(
        bounds, ["driver_id"], ["time", "begins", "ride_id"]
    ).running(begun=TOTAL(is_start.cast("int")), over=TOTAL((~is_start).cast("int")))
    overlap_cnt = F.sum(F.when(is_start, -F.col("over")).otherwise(F.col("begun"))) - 1
    counts = timeline.rows.groupBy("ride_id", "driver_id").agg(
        overlap_cnt.alias("overlap_cnt")
    )
    return counts.filter(F.col("overlap_cnt") > 0)


def build_driver_periods(rides: DataFrame) -> DataFrame:
    """Build each taxi's driver history (SCD Type 2).

    A period covers consecutive rides with the same driver and is valid until the next period starts.
    """
    order_by = ["event_time", "ride_id"]
    ordered = order_within_keys(
        rides.select("taxi_id", "driver_id", *order_by), ["taxi_id"], order_by
    ).running(
        place=TOTAL(F.lit(1)),
        last_place=TOTAL.overall(F.lit(1)),
        driver_before=LATEST.before("driver_id"),
    )
    is_new_period = ~F.col("driver_id").eqNullSafe(F.col("driver_before"))
    period_start = F.when(
        is_new_period, F.struct("ride_id", "driver_id", "place", "event_time")
    )
    with_period_starts = ordered.running(
        current=LATEST(period_start), earlier=LATEST.before(period_start)
    ).rows

    def build_period(
        first_ride: Column, end_row_num: Column, valid_to: Column
    ) -> Column:
        return F.struct(
            first_ride.ride_id.alias("first_ride_id"),
            first_ride.driver_id.alias("driver_id"),
            (end_row_num - first_ride.place).alias("ride_cnt"),
            first_ride.event_time.alias("valid_from"),
            valid_to.cast("timestamp").alias("valid_to"),
        )

    row_num = F.col("place")
    closed = F.when(
        is_new_period & F.isnotnull("earlier"),
        build_period(F.col("earlier"), row_num, F.col("event_time")),
    )
    current = F.when(
        row_num == F.col("last_place"),
        build_period(F.col("current"), row_num + 1, F.lit(None)),
    )
    return with_period_starts.select(
        "taxi_id", F.inline(F.array_compact(F.array(closed, current)))
    )


def compute_empty_legs(events: DataFrame) -> DataFrame:
    """Compute the idle time and, within the city, the distance from each drop-off to the taxi's next pickup."""
    rides = materialize(trips(events, "taxi_id", *geo.COORDINATES).drop("duration_ms"))
    ordered = order_within_keys(rides, ["taxi_id"], ["start_time", "ride_id"]).running(
        previous=LATEST.before(F.struct("ride_id", "end_time", "end_lon", "end_lat"))
    )
    dropoff = geo.point("previous.end_")
    pickup = geo.pickup()
    in_city = geo.CITY_BOUNDS.contains(dropoff) & geo.CITY_BOUNDS.contains(pickup)
    return ordered.rows.filter(F.isnotnull("previous")).select(
        "ride_id",
        "taxi_id",
        F.col("previous.ride_id").alias("previous_ride_id"),
        (F.unix_millis("start_time") - F.unix_millis("previous.end_time")).alias(
            "idle_ms"
        ),
        F.when(in_city, geo.distance_km(dropoff, pickup)).alias("empty_km"),
    )


def compute_occupancy(
    events: DataFrame, default_duration: timedelta = LONG_RIDE_THRESHOLD
) -> DataFrame:
    """Count active rides and their passengers at each whole minute. A ride without END lasts ``default_duration``.

    Each ride yields two deltas regardless of its duration: an increment and a decrement. Only the aggregated
    deltas are expanded to one row per minute.
    """
    start_ms = F.unix_millis("start_time")
    end_ms = F.coalesce(F.unix_millis("end_time"), start_ms + millis(default_duration))
    bounds = (
        trips(events, "passenger_cnt")
        .filter(end_ms > start_ms)
        .select(
            "passenger_cnt",
            _explode_interval_bounds(
                ceil_ms(start_ms, MINUTE), ceil_ms(end_ms, MINUTE)
            ),
        )
    )
    sign = F.when(F.col("begins"), 1).otherwise(-1)
    deltas = bounds.groupBy("time").agg(
        F.sum(sign).alias("rides"),
        F.sum(sign * F.greatest("passenger_cnt", F.lit(0))).alias("passengers"),
    )
    intervals = order_within_keys(materialize(deltas), [], ["time"]).running(
        since=GREATEST.before("time"),
        ride_cnt=TOTAL.before("rides"),
        passenger_sum=TOTAL.before("passengers"),
    )
    # A faulty meter clock can make an interval span years, so split and repartition by day before exploding to minutes.
    day, last_ms = F.col("day"), F.col("time") - 1
    minutes = F.sequence(
        day, F.least(last_ms, day + millis(DAY) - 1), F.lit(millis(MINUTE))
    )
    return (
        intervals.rows.filter(F.col("ride_cnt") > 0)
        .withColumn("day", F.explode(F.sequence("since", last_ms, F.lit(millis(DAY)))))
        .repartition(get_shuffle_partitions(events.sparkSession), "day")
        .select(F.explode(minutes).alias("minute_ms"), "ride_cnt", "passenger_sum")
    )


def find_free_taxis(
    events: DataFrame, max_idle: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Locate, at each full hour, the taxis whose latest event is a city drop-off less than ``max_idle`` old."""
    if max_idle > HOUR:
        raise ValueError(
            "a drop-off counts for the next full hour only, so max_idle cannot exceed an hour"
        )
    event_ms = F.unix_millis("event_time")
    event = F.struct(
        "event_time",
        (~F.col("is_start")).alias("is_end"),
        "msg_id",
        "end_lon",
        "end_lat",
    )
    latest = (
        events.withColumn("hour_ms", ceil_ms(event_ms, HOUR))
        .filter(F.col("hour_ms") - event_ms < millis(max_idle))
        .groupBy("hour_ms", "taxi_id")
        .agg(F.max(event).alias("latest"))
    )
    dropoff = geo.point("latest.end_")
    return latest.filter(
        F.col("latest.is_end") & geo.CITY_BOUNDS.contains(dropoff)
    ).select("hour_ms", "taxi_id", *dropoff.named())


def nearest_free_taxis(
    events: DataFrame, landmarks: DataFrame, count: int = 3
) -> DataFrame:
    """Return the ``count`` free taxis nearest to each landmark at each full hour."""
    nearest = find_k_nearest(
        materialize(find_free_taxis(events)),
        get_landmark_centers(landmarks),
        place_id="taxi_id",
        center_id="landmark_id",
        distance_km=geo.distance_km(geo.point("center_"), geo.point()),
        count=count,
        by=["hour_ms"],
    )
    return nearest.select("hour_ms", "landmark_id", "rank_no", "taxi_id", "distance_km")


def _explode_interval_bounds(start: Column, end: Column) -> Column:
    """Explode an interval into two ``(time, begins)`` rows: ``(start, True)`` and ``(end, False)``."""
    return F.stack(F.lit(2), start, F.lit(True), end, F.lit(False)).alias(
        "time", "begins"
    )
