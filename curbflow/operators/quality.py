"""Data quality checks for the validity, completeness and lateness of the feeds."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import MINUTE, SECOND, millis
from curbflow.functions.numbers import is_unknown
from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.combine import union_with_label
from curbflow.operators.ordered import GREATEST, order_within_keys
from curbflow.operators.revenue import PAYMENT_TYPES
from curbflow.operators.rides import duration_ms, union_ride_messages

CANDIDATE_DELAYS_S = (0, 20, 60, 120, 3600, 86400)

_AMOUNT_COLUMNS = ("tip", "tolls", "total_fare")
_MESSAGE_TYPES = ("start", "end", "fare")


def build_quality_report(
    events: DataFrame, fares: DataFrame, max_lag: timedelta = MINUTE
) -> DataFrame:
    """Count the rows that violate each quality rule, per feed. Each feed is scanned once."""

    def is_delayed(time_col: str) -> Column:
        return F.unix_millis("arrived_at") - F.unix_millis(time_col) > millis(max_lag)

    missing_coordinates = _any_of(map(is_unknown, geo.COORDINATES))
    ride_rules = {
        "no_position": missing_coordinates,
        "outside_box": ~missing_coordinates & ~geo.is_ride_within(),
        "bad_passengers": F.isnull("passenger_cnt") | (F.col("passenger_cnt") < 1),
        "delayed": is_delayed("event_time"),
    }
    fare_rules = {
        "bad_payment": F.isnull("payment_type")
        | ~F.col("payment_type").isin(*PAYMENT_TYPES),
        "no_amount": _any_of(map(is_unknown, _AMOUNT_COLUMNS)),
        "negative_amount": _any_of(F.col(name) < 0 for name in _AMOUNT_COLUMNS),
        "delayed": is_delayed("start_time"),
    }
    ride_violations = _count_violations(events, ["ride_id", "is_start"], ride_rules)
    return union_with_label(
        "feed",
        {
            "ride": ride_violations,
            "fare": _count_violations(fares, ["ride_id"], fare_rules),
        },
    )


def find_unreconciled_rides(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Find rides that do not have exactly one START, END and fare, or whose first messages are inconsistent."""
    id_cols = ["driver_id", "taxi_id"]
    messages = union_ride_messages(
        events,
        fares,
        start=["event_time", *id_cols],
        end=["event_time", *id_cols],
        fare=["start_time", *id_cols],
    )
    rides = messages.groupBy("ride_id").agg(
        *(F.count(kind).alias(f"{kind}_cnt") for kind in _MESSAGE_TYPES),
        *(F.min(kind).alias(kind) for kind in _MESSAGE_TYPES),
    )

    def has_mismatch(name: str) -> Column:
        values = [f"{kind}.{name}" for kind in _MESSAGE_TYPES]
        return F.least(*values) != F.greatest(*values)

    flags = {
        "time_differs": F.col("fare.start_time") != F.col("start.event_time"),
        "driver_differs": has_mismatch("driver_id"),
        "taxi_differs": has_mismatch("taxi_id"),
        "ends_before_start": duration_ms() < 0,
    }
    flagged = rides.withColumns(flags).drop(*_MESSAGE_TYPES).fillna(False, list(flags))
    return flagged.filter(
        _any_of(F.col(f"{kind}_cnt") != 1 for kind in _MESSAGE_TYPES)
        | _any_of(map(F.col, flags))
    )


def count_late_rows_by_delay(
    events: DataFrame, fares: DataFrame, delays_s: Sequence[int] = CANDIDATE_DELAYS_S
) -> DataFrame:
    """Count late rows per feed for each watermark delay, assuming the watermark advances after every row."""
    feeds = union_with_label(
        "feed",
        {"ride": events, "fare": fares.withColumnRenamed("start_time", "event_time")},
    )
    event_times = feeds.select(
        "feed", *ARRIVAL_ORDER, F.unix_millis("event_time").alias("time_ms")
    )
    with_max_time = (
        order_within_keys(event_times, ["feed"], ARRIVAL_ORDER)
        .running(newest_ms=GREATEST("time_ms"))
        .rows
    )
    lateness_ms = F.col("newest_ms") - F.col("time_ms")
    late_counts = (
        F.struct(
            F.lit(delay).alias("delay_s"),
            F.count_if(lateness_ms > delay * millis(SECOND)).alias("late_cnt"),
        )
        for delay in delays_s
    )
    summary = with_max_time.groupBy("feed").agg(
        F.array(*late_counts).alias("delays"),
        F.count("*").alias("row_cnt"),
        F.max(lateness_ms).alias("max_disorder_ms"),
    )
    return summary.select("feed", F.inline("delays"), "row_cnt", "max_disorder_ms")


def _count_violations(
    df: DataFrame, key_cols: Sequence[str], rules: dict[str, Column]
) -> DataFrame:
    counts = df.agg(
        F.count("*").alias("row_cnt"),
        (F.count("*") - F.count_distinct(*key_cols)).alias("repeat"),
        *(F.count_if(is_violation).alias(name) for name, is_violation in rules.items()),
    )
    return counts.unpivot("row_cnt", None, "rule_name", "bad_cnt").select(
        "rule_name", "bad_cnt", "row_cnt"
    )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
