"""Fleet revenue aggregations by day, driver and pickup location."""

from __future__ import annotations

from datetime import datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import date_of, to_epoch_ms, millis
from curbflow.functions.numbers import amount_or_zero, is_finite
from curbflow.operators.arrival import ARRIVAL_ORDER, get_last_per_key
from curbflow.operators.rides import (
    LONG_RIDE_THRESHOLD,
    duration_ms,
    get_first_messages,
    union_ride_messages,
)

PAYMENT_TYPES = ("CASH", "CARD")

_ROLLUP_LABEL = "ALL"


def filter_fares_before(
    fares: DataFrame, origin: datetime, duration: timedelta
) -> DataFrame:
    """Keep fares that start before ``origin + duration``, for a bounded run. The filter is pushed down to the file scan."""
    return fares.filter(
        F.col("start_time")
        < F.timestamp_millis(F.lit(to_epoch_ms(origin) + millis(duration)))
    )


def get_latest_fares(fares: DataFrame) -> DataFrame:
    """Return each ride's latest fare by arrival order, which includes any adjustment."""
    return get_last_per_key(
        fares, ["ride_id"], fares.drop("ride_id", *ARRIVAL_ORDER).columns
    ).drop(*ARRIVAL_ORDER)


def upsert_depot_fares(current_fares: DataFrame, depot_fares: DataFrame) -> DataFrame:
    """Upsert each ride's last depot record into the current fares, recording the action taken in ``outcome``."""
    fields = depot_fares.drop("ride_id", "line_id").columns
    existing = current_fares.select(
        "ride_id", *fields, F.lit(None).cast("long").alias("line_id")
    )
    merged = (
        existing.unionByName(depot_fares)
        .groupBy("ride_id")
        .agg(
            F.max(F.struct("line_id", *fields)).alias("fare"),
            F.bool_or(F.isnull("line_id")).alias("was_stored"),
        )
    )
    outcome = (
        F.when(F.isnull("fare.line_id"), "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    return merged.select(
        "ride_id", *(f"fare.{name}" for name in fields), outcome.alias("outcome")
    )


def payment_kind() -> Column:
    """Normalize the payment type to CASH, CARD or OTHER, ignoring case and surrounding spaces."""
    normalized = F.translate(F.trim("payment_type"), ascii_lowercase, ascii_uppercase)
    return F.when(normalized.isin(*PAYMENT_TYPES), normalized).otherwise("OTHER")


def build_revenue_rollup(fares: DataFrame) -> DataFrame:
    """Sum each ride's latest fare, tip and tolls by day and payment kind, with subtotals and a grand total labeled ALL."""
    sum_cols = {"tip_sum": "tip", "tolls_sum": "tolls", "fare_sum": "total_fare"}
    labeled = fares.select(
        "ride_id",
        *ARRIVAL_ORDER,
        date_of("start_time").alias("day"),
        payment_kind().alias("payment_kind"),
        *sum_cols.values(),
    )
    # Pre-aggregate before the cube to avoid replicating every fare once per grouping set.
    daily_totals = (
        get_latest_fares(labeled)
        .groupBy("day", "payment_kind")
        .agg(
            F.count("*").alias("fare_cnt"),
            *(
                F.sum(amount_or_zero(column)).alias(name)
                for name, column in sum_cols.items()
            ),
        )
        .withColumn("fare_day", F.col("day").cast("string"))
    )
    cubed = daily_totals.cube("fare_day", "payment_kind").agg(
        *(F.sum(name).alias(name) for name in ("fare_cnt", *sum_cols))
    )
    return cubed.fillna(_ROLLUP_LABEL, ["fare_day", "payment_kind"])


def long_ride_revenue(
    events: DataFrame, fares: DataFrame, threshold: timedelta = LONG_RIDE_THRESHOLD
) -> DataFrame:
    """Aggregate ride counts and fare totals for each driver with at least one long or unfinished ride."""
    messages = union_ride_messages(
        events,
        fares,
        start=["event_time", "driver_id"],
        end=["event_time"],
        fare=["total_fare"],
    )
    is_long = duration_ms() > millis(threshold)
    is_unfinished = F.isnull("end")
    fare_amount = amount_or_zero("fare.total_fare")
    return (
        get_first_messages(messages)
        .filter(F.isnotnull("start"))
        .groupBy(F.col("start.driver_id").alias("driver_id"))
        .agg(
            F.count("*").alias("ride_cnt"),
            F.count_if(is_long).alias("long_cnt"),
            F.count_if(is_unfinished).alias("unfinished_cnt"),
            F.sum(F.when(is_long | is_unfinished, fare_amount).otherwise(0.0)).alias(
                "flagged_fare_sum"
            ),
            F.sum(fare_amount).alias("fare_sum"),
        )
        .filter(F.col("long_cnt") + F.col("unfinished_cnt") > 0)
    )


def aggregate_tips_by_pickup(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Compute the mean tip and tip share of revenue per pickup cell, for city rides with a valid fare."""
    city_cell = F.when(geo.is_ride_within(), geo.grid_cell(geo.pickup())).alias(
        "start_cell"
    )
    rides = get_first_messages(
        union_ride_messages(
            events, fares, start=[city_cell], fare=["tip", "total_fare"]
        )
    )
    is_valid_fare = (
        is_finite("tip")
        & (F.col("tip") >= 0)
        & is_finite("total_fare")
        & (F.col("total_fare") > 0)
    )
    return (
        rides.select("start.start_cell", "fare.tip", "fare.total_fare")
        .filter(F.isnotnull("start_cell") & is_valid_fare)
        .groupBy("start_cell")
        .agg(
            F.count("*").alias("ride_cnt"),
            F.avg("tip").alias("mean_tip"),
            (F.sum("tip") / F.sum("total_fare")).alias("tip_share"),
        )
    )
