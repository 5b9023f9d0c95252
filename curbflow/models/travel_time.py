"""Predict a ride's duration, and its risk of exceeding the long-ride threshold, from its START event.

Both models are trained on groups of similar rides, weighted by group size. The number of groups is bounded, so
training scans the individual rides only once, regardless of the number of iterations.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import MINUTE, hour_of, to_epoch_ms, millis
from curbflow.models.linear import FeatureSpec
from curbflow.operators.rides import (
    LONG_RIDE_THRESHOLD,
    cleanse,
    get_timed_city_trips,
    trips,
)
from curbflow.storage import cached, materialize

# Fallback predictions when there is no training data.
_DEFAULT_MINUTES = 15.0
_DEFAULT_RISK = 0.01

_DURATION_RIDGE = 1e-3
# Regularizes the risk toward the fleet average, more strongly when there are fewer rides.
_RISK_PRIOR_RIDES = 100.0

_DAY_PART_HOURS = 3
_RISK_FEATURES = FeatureSpec(
    (),
    {
        "zone": geo.ZONE_COUNT,
        "day_part": 24 // _DAY_PART_HOURS,
        "party": 8,
        "length": 7,
    },
)


def predict_minutes(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict minutes for all city rides of plausible duration, training on those that started before ``cutoff``.

    Rush hour, direction and zone have multiplicative effects on duration, so the model is linear in log minutes.
    This also targets the median, which suits an absolute error metric.
    """
    route_features = _build_route_features()
    features = FeatureSpec(list(route_features), {"hour": 24, "zone": geo.ZONE_COUNT})
    rides = materialize(
        get_timed_city_trips(events).select(
            "ride_id",
            _is_held_out(cutoff),
            (F.col("duration_ms") / millis(MINUTE)).alias("actual_minutes"),
            geo.ride_km().alias("km"),
            geo.bearing(geo.pickup(), geo.dropoff()).alias("bearing"),
            geo.zone(geo.pickup()).alias("zone"),
            hour_of("start_time").alias("hour"),
        )
    ).withColumns(route_features)
    groups = (
        rides.filter(~F.col("held_out"))
        .withColumn("label", F.log("actual_minutes"))
        .groupBy(
            *features.categories,
            F.floor(4 * F.col("log_km")),
            F.floor(4 * F.col("bearing")),
        )
        .agg(
            F.count("*").alias("weight"),
            *(F.avg(name).alias(name) for name in ("label", *route_features)),
        )
    )

    predicted = F.lit(_DEFAULT_MINUTES)
    with cached(groups):
        if groups.count():
            estimator = LinearRegression(
                solver="normal", weightCol="weight", regParam=_DURATION_RIDGE
            )
            minutes = F.exp(
                features.score(
                    estimator.fit(groups.withColumn("features", features.vector()))
                )
            )
            predicted = _clip(minutes, 1.0, LONG_RIDE_THRESHOLD / MINUTE)
    return rides.select(
        "ride_id", "held_out", "actual_minutes", predicted.alias("predicted_minutes")
    )


def predict_long_ride_risk(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit a logistic regression on completed city rides that started before ``cutoff``, and score all city rides."""
    feature_exprs = {
        "zone": geo.zone(geo.pickup()),
        "day_part": hour_of("start_time") / _DAY_PART_HOURS,
        "party": F.col("passenger_cnt"),
        "length": F.log2(1 + geo.ride_km()),
    }
    rides = materialize(
        cleanse(trips(events, *geo.COORDINATES, "passenger_cnt")).select(
            "ride_id",
            _is_held_out(cutoff),
            (F.col("duration_ms") > millis(LONG_RIDE_THRESHOLD)).alias("is_long"),
            *(
                _clip(feature_exprs[name], 0, count - 1).cast("int").alias(name)
                for name, count in _RISK_FEATURES.categories.items()
            ),
        )
    )
    labeled = rides.filter(~F.col("held_out") & F.isnotnull("is_long"))
    with cached(
        labeled.groupBy(
            *feature_exprs, F.col("is_long").cast("int").alias("label")
        ).count()
    ) as groups:
        totals = (
            F.zeroifnull(F.sum(expr))
            for expr in (F.col("count"), F.col("count") * F.col("label"))
        )
        ride_cnt, long_cnt = groups.agg(*totals).first()
        risk = F.lit((long_cnt + _DEFAULT_RISK) / (ride_cnt + 1))
        if 0 < long_cnt < ride_cnt:
            estimator = LogisticRegression(
                weightCol="count", regParam=_RISK_PRIOR_RIDES / ride_cnt
            )
            model = estimator.fit(
                groups.withColumn("features", _RISK_FEATURES.vector())
            )
            risk = 1 / (1 + F.exp(-_RISK_FEATURES.score(model)))
    return rides.select("ride_id", "held_out", "is_long", risk.alias("risk"))


def _is_held_out(cutoff: datetime) -> Column:
    return (F.unix_millis("start_time") >= to_epoch_ms(cutoff)).alias("held_out")


def _build_route_features() -> dict[str, Column]:
    km = F.col("km")
    # Downweight direction for short rides, where boarding time dominates the duration.
    harmonics = {
        f"{trig_fn.__name__}_{frequency}": trig_fn(F.col("bearing") * frequency)
        * km
        / (km + 1)
        for frequency in (1, 2, 4)
        for trig_fn in (F.sin, F.cos)
    }
    return {
        "log_km": F.log1p(km),
        "log_km_squared": F.log1p(km) ** 2,
        "root_km": F.sqrt(km),
        **harmonics,
    }


def _clip(value: Column, lower: float, upper: float) -> Column:
    """Clip ``value`` to ``[lower, upper]``. Null becomes ``lower``."""
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
