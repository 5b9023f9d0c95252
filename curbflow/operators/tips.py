"""Tip totals and driver rankings per time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import HOUR, ceil_ms, window_end_ms
from curbflow.functions.numbers import amount_or_zero
from curbflow.operators.arrival import (
    ARRIVAL_ORDER,
    delivery_date,
    get_last_per_key,
    message,
)
from curbflow.operators.ordered import GREATEST, TOTAL, order_within_keys
from curbflow.operators.ranking import get_top_n_per_group
from curbflow.storage import materialize

DRIVER_WINDOW_KEYS = ("window_end_ms", "driver_id")


def tip_sum() -> Column:
    return F.sum(amount_or_zero("tip")).alias("tip_sum")


def fare_window_end(length: timedelta = HOUR) -> Column:
    """Return the end of the window in which a fare's ride started."""
    return window_end_ms("start_time", length).alias("window_end_ms")


def select_driver_tips(fares: DataFrame) -> DataFrame:
    """Select each fare's message id, driver id and tip, with the tip normalized as it is for totals."""
    return fares.select("msg_id", "driver_id", amount_or_zero("tip").alias("tip"))


def tip_totals(fares: DataFrame, length: timedelta = HOUR, *more: Column) -> DataFrame:
    """Sum tips per driver and window, with any extra aggregates in ``more``. Supports batch and streaming input."""
    return fares.groupBy(fare_window_end(length), "driver_id").agg(tip_sum(), *more)


def winners(totals: DataFrame) -> DataFrame:
    """Return the driver with the highest tip total in each window."""
    top_per_window = totals.groupBy("window_end_ms").agg(
        F.max(_ranking_key()).alias("best")
    )
    return top_per_window.select("window_end_ms", "best.driver_id", "best.tip_sum")


def top_drivers(totals: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` drivers by tip total in each window."""
    ranked = get_top_n_per_group(
        totals, ["window_end_ms"], [F.desc("tip_sum"), "driver_id"], count
    )
    return ranked.select(
        "window_end_ms", "rank_no", *totals.drop("window_end_ms").columns
    )


def compute_rolling_leaders(fares: DataFrame, length: timedelta = HOUR) -> DataFrame:
    """Number each window's totals by the arrival of each driver's first fare, and add the running leader."""
    totals = tip_totals(fares, length, F.min(message()).alias("first")).select(
        *DRIVER_WINDOW_KEYS, "tip_sum", "first.*"
    )
    running_leaders = order_within_keys(
        materialize(totals), ["window_end_ms"], ARRIVAL_ORDER
    ).running(step_no=TOTAL(F.lit(1)), best=GREATEST(_ranking_key()))
    return running_leaders.rows.select(
        *DRIVER_WINDOW_KEYS,
        "tip_sum",
        "step_no",
        F.col("best.driver_id").alias("best_driver_id"),
        F.col("best.tip_sum").alias("best_tip_sum"),
    )


def best_driver_hours(totals: DataFrame, length: timedelta) -> DataFrame:
    """Roll up totals into longer windows, each with its top driver-hour. Ties go to the lowest id, then earliest hour."""
    sort_key = F.struct(
        _ranking_key().alias("total"), (-F.col("window_end_ms")).alias("earliness")
    )
    rolled_up = totals.groupBy(
        ceil_ms(F.col("window_end_ms"), length).alias("outer_end_ms")
    ).agg(
        F.count("*").alias("driver_hour_cnt"),
        F.sum("tip_sum").alias("tip_sum"),
        F.max(sort_key).alias("best"),
    )
    return rolled_up.select(
        F.col("outer_end_ms").alias("window_end_ms"),
        "driver_hour_cnt",
        "tip_sum",
        F.col("best.total.driver_id").alias("best_driver_id"),
        (-F.col("best.earliness")).alias("best_hour_end_ms"),
        F.col("best.total.tip_sum").alias("best_tip_sum"),
    )


def restate_winners(fares: DataFrame, length: timedelta = HOUR) -> DataFrame:
    """Compare the window winners published by the streaming job with those recomputed from each ride's latest fare."""
    latest_fares = get_last_per_key(
        fares, ["ride_id"], ["driver_id", "start_time", "tip"]
    )
    published = winners(_compute_published_totals(fares, length))
    restated = winners(tip_totals(latest_fares, length))
    joined = published.toDF(
        "window_end_ms", "published_driver_id", "published_tip_sum"
    ).join(
        restated.toDF("window_end_ms", "settled_driver_id", "settled_tip_sum"),
        "window_end_ms",
        "full",
    )
    return joined.withColumn(
        "winner_changed",
        ~F.col("published_driver_id").eqNullSafe(F.col("settled_driver_id")),
    )


def _compute_published_totals(fares: DataFrame, length: timedelta) -> DataFrame:
    """Compute tip totals, excluding late fares whose window was closed by an earlier delivery."""
    delivery_totals = materialize(
        fares.groupBy(
            F.unix_date(delivery_date()).alias("delivery"),
            fare_window_end(length),
            "driver_id",
        ).agg(tip_sum(), F.unix_millis(F.max("start_time")).alias("newest_ms"))
    )
    # Windows are sorted ascending within a delivery, so only an earlier delivery can move the watermark past a window's end.
    watermarked = (
        order_within_keys(delivery_totals, [], ["delivery", *DRIVER_WINDOW_KEYS])
        .running(seen_ms=GREATEST("newest_ms"))
        .rows
    )
    on_time = watermarked.filter(F.col("seen_ms") < F.col("window_end_ms"))
    return on_time.groupBy(*DRIVER_WINDOW_KEYS).agg(F.sum("tip_sum").alias("tip_sum"))


def _ranking_key() -> Column:
    """Return a struct whose maximum is the highest tip total, with ties broken by the lowest driver id."""
    return F.struct(
        "tip_sum", F.bitwise_not("driver_id").alias("precedence"), "driver_id"
    )
