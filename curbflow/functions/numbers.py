"""Numeric helpers for measurements and amounts that may be null, NaN or infinite."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(as_double(value)) < math.inf


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_double(value))


def amount_or_zero(value: Column | str) -> Column:
    """Cast a monetary amount to double for aggregation, replacing null and non-finite values with zero."""
    return finite_or_null(value).otherwise(0.0)


def is_unknown(value: Column | str) -> Column:
    """Check whether a value is null or NaN."""
    return F.isnull(value) | F.isnan(value)
