"""Streaming travel-time prediction with online linear regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions import geo
from curbflow.functions.clock import MINUTE, millis
from curbflow.operators.rides import (
    duration_ms,
    is_plausible_duration,
    union_ride_messages,
)
from curbflow.sources.sinks import Sink
from curbflow.storage import cached
from curbflow.streaming.firsts import track_first_arrivals
from curbflow.streaming.run import JobRun


def start_online_travel_times(
    events: DataFrame, *, sink: Sink, run: JobRun, min_examples: int = 10
) -> StreamingQuery:
    """Predict each city ride's duration at its START by regressing minutes on distance for its compass sector.

    Each micro-batch is scored first, then its completed rides update the model. The model stores one row of
    moments for each of the eight sectors, which gives the exact least-squares fit over all examples so far.
    """
    model = run.table("sector_moments")

    def process_batch(rides: DataFrame, batch_id: int) -> None:
        with cached(rides):
            batch_moments = _compute_moments(
                rides.filter(is_plausible_duration(F.col("duration_ms")))
            )
            stored_moments = model.read(like=batch_moments)
            to_score = rides.filter(F.col("start_is_new")).join(
                F.broadcast(stored_moments), "sector", "left"
            )
            sink(_predict_durations(to_score, min_examples), batch_id)
            merged = F.coalesce(
                _merge_moments(F.col("moments"), F.col("more")), "moments", "more"
            ).alias("moments")
            joined = batch_moments.withColumnRenamed("moments", "more").join(
                stored_moments, "sector", "full"
            )
            model.replace(joined.select("sector", merged), batch_id)

    route = F.struct(
        geo.sector(geo.pickup(), geo.dropoff()).alias("sector"),
        geo.ride_km().alias("distance_km"),
    )
    city_route = F.when(geo.is_ride_within(), route).alias("course")
    messages = union_ride_messages(
        events, start=["event_time", city_route], end=["event_time"]
    )
    city_rides = track_first_arrivals(messages, "ride_id", run).filter(
        F.isnotnull("start.course")
    )
    stream = city_rides.select(
        "ride_id", "start.course.*", "start_is_new", duration_ms()
    )
    return run.start(stream, process_batch, mode="update", state=model)


def _compute_moments(examples: DataFrame) -> DataFrame:
    km = F.col("distance_km")
    minutes = F.col("duration_ms") / millis(MINUTE)
    moments = _struct(
        count=F.count("*"),
        km=F.avg(km),
        minutes=F.avg(minutes),
        km_km=F.regr_sxx(minutes, km),
        km_minutes=F.regr_sxy(minutes, km),
        least_km=F.min(km),
        most_km=F.max(km),
    )
    return examples.groupBy("sector").agg(moments.alias("moments"))


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two samples (Chan, Golub and LeVeque, 1979). Return null if either input is null."""
    count = left["count"] + right["count"]
    right_weight = right["count"] / count
    delta_km = right.km - left.km
    delta_minutes = right.minutes - left.minutes
    moments = _struct(
        count=count,
        km=left.km + delta_km * right_weight,
        minutes=left.minutes + delta_minutes * right_weight,
        km_km=left.km_km
        + right.km_km
        + delta_km * delta_km * left["count"] * right_weight,
        km_minutes=left.km_minutes
        + right.km_minutes
        + delta_km * delta_minutes * left["count"] * right_weight,
        least_km=F.least(left.least_km, right.least_km),
        most_km=F.greatest(left.most_km, right.most_km),
    )
    return F.when(count.isNotNull(), moments)


def _predict_durations(rides: DataFrame, min_examples: int) -> DataFrame:
    moments = F.col("moments")
    can_predict = (moments["count"] >= min_examples) & (
        moments.least_km < moments.most_km
    )
    minutes = moments.minutes + F.try_divide(moments.km_minutes, moments.km_km) * (
        F.col("distance_km") - moments.km
    )
    return rides.select(
        "ride_id",
        "sector",
        "distance_km",
        F.zeroifnull(moments["count"]).alias("example_cnt"),
        F.when(can_predict, minutes).alias("predicted_minutes"),
    )


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
