"""Estimate the tariff from observed fares and flag overcharges."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.functions.clock import MINUTE, millis
from curbflow.functions.numbers import finite_or_null
from curbflow.operators.rides import (
    duration_ms,
    get_first_messages,
    is_plausible_duration,
    union_ride_messages,
)
from curbflow.storage import materialize

# Features within this tolerance of perfect correlation are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-12


def score_fares(
    events: DataFrame, fares: DataFrame, overcharge_factor: float = 1.5
) -> DataFrame:
    """Fit ``metered = a + b * minutes + c * km`` on all valid city rides and compare each fare to its fitted value."""
    metered = (
        finite_or_null("total_fare") - finite_or_null("tip") - finite_or_null("tolls")
    )
    messages = union_ride_messages(
        events,
        fares,
        start=["event_time", F.when(geo.is_ride_within(), geo.ride_km()).alias("km")],
        end=["event_time"],
        fare=[F.when(F.col("total_fare") > 0, metered).alias("metered")],
    )
    rides = materialize(
        get_first_messages(messages)
        .filter(is_plausible_duration(duration_ms()))
        .select(
            "ride_id",
            "fare.metered",
            "start.km",
            (duration_ms() / millis(MINUTE)).alias("minutes"),
        )
        .dropna()
    )
    fitted = rides.select(
        "ride_id",
        "metered",
        fit_least_squares(rides, ["minutes", "km"], "metered").alias("expected"),
    )
    return fitted.withColumn(
        "overcharged", F.col("metered") > overcharge_factor * F.col("expected")
    )


def fit_least_squares(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit OLS with an intercept from a single pass of means and covariances, and return the prediction column.

    Constant or collinear features are allowed: the coefficients are then not unique, but the fitted values are.
    """
    columns = [*feature_cols, label_col]
    means, covariances = df.agg(
        F.array(*map(F.avg, columns)),
        F.array(*(F.covar_pop(a, b) for a in feature_cols for b in columns)),
    ).first()
    if means[0] is None:
        return F.lit(None).cast("double")
    cov_matrix = np.reshape(covariances, (len(feature_cols), len(columns)))
    stddevs = np.sqrt(np.diag(cov_matrix))
    stddevs[stddevs == 0] = 1
    correlations = cov_matrix[:, :-1] / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.lstsq(
            correlations, cov_matrix[:, -1] / stddevs, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / stddevs
    )
    terms = (
        float(slope) * (F.col(name) - mean)
        for name, mean, slope in zip(feature_cols, means, slopes)
    )
    return sum(terms, F.lit(means[-1]))
