"""Format rides, fares and ride-fare pairs as unquoted comma-separated fields, with nulls as empty strings."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.clock import iso_instant
from curbflow.functions.geo import COORDINATES
from curbflow.functions.numbers import as_double, is_finite

# Nine significant digits are enough to round-trip any 32-bit float.
_FLOAT_DIGITS = 9


def ride_line(is_start: Column | None = None) -> Column:
    return _join_fields(
        F.col("ride_id"),
        F.when(F.col("is_start") if is_start is None else is_start, "START").otherwise(
            "END"
        ),
        iso_instant("event_time"),
        *(format_float(F.col(name)) for name in COORDINATES),
        F.col("passenger_cnt"),
        F.col("taxi_id"),
        F.col("driver_id"),
    )


def fare_line(crew_prefix: str = "") -> Column:
    return _join_fields(
        F.col("ride_id"),
        F.col(f"{crew_prefix}taxi_id"),
        F.col(f"{crew_prefix}driver_id"),
        iso_instant("start_time"),
        F.col("payment_type"),
        *(format_float(F.col(name)) for name in ("tip", "tolls", "total_fare")),
    )


def pair_line(ride: Column, fare: Column) -> Column:
    return F.concat(F.lit("<"), ride, F.lit(" / "), fare, F.lit(">"))


def completed_pair_line() -> Column:
    """Format a flattened output row of the pairing job."""
    return pair_line(ride_line(is_start=F.lit(True)), fare_line(crew_prefix="fare_"))


def winner_line() -> Column:
    return tuple_line(
        [("window_end_ms", "bigint"), ("driver_id", "bigint"), ("tip_sum", "float")]
    )


def ride_id_line() -> Column:
    return _format_field(F.col("ride_id"))


def driver_count_line() -> Column:
    return tuple_line([("driver_id", "bigint"), ("event_cnt", "bigint")])


def tuple_line(columns: Sequence[tuple[str, str]]) -> Column:
    """Format columns, given as ``(name, output type)`` pairs, as a parenthesized tuple."""
    formatters = {
        "float": lambda value: format_float(value.cast("float")),
        "timestamp": iso_instant,
    }
    return F.concat(
        F.lit("("),
        _join_fields(
            *(
                formatters.get(dtype, _format_field)(F.col(name))
                for name, dtype in columns
            )
        ),
        F.lit(")"),
    )


def enriched_ride_line() -> Column:
    return F.concat(
        ride_line(),
        F.lit(",startCell="),
        _format_field(F.col("start_cell")),
        F.lit(", endCell="),
        _format_field(F.col("end_cell")),
    )


def format_float(value: Column) -> Column:
    """Return the shortest round-trip representation of a 32-bit float, e.g. ``5.0``, ``2.35`` or ``2.5E-4``.

    A plain cast is sufficient except in scientific notation, where Java 17 prints extra digits.
    """
    magnitude = F.abs(value)
    needs_exponent = (
        is_finite(magnitude)
        & (magnitude > 0)
        & ((as_double(magnitude) < 1e-3) | (as_double(magnitude) >= 1e7))
    )
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(
        needs_exponent, F.concat(sign, _format_scientific(magnitude))
    ).otherwise(value.cast("string"))


def _format_scientific(magnitude: Column) -> Column:
    """Round the mantissa at increasing precision and return the first string that round-trips to ``magnitude``."""

    def find_shortest(parts: Column) -> Column:
        mantissa = parts[0].cast("decimal(19,17)")
        exponent = parts[1].cast("int")
        # Float spacing doubles above a power of two, so rounding up can round-trip when rounding to nearest does not.
        candidates = [
            round_fn(mantissa, scale)
            for scale in range(_FLOAT_DIGITS)
            for round_fn in (F.bround, F.ceil)
        ]
        formatted = F.transform(
            F.array(*candidates),
            lambda candidate: _with_exponent(as_double(candidate), exponent),
        )
        return F.get(
            F.filter(formatted, lambda text: text.cast("float") == magnitude), 0
        )

    return _evaluate_once(
        F.split(F.format_string("%.16e", as_double(magnitude)), "e"), find_shortest
    )


def _with_exponent(mantissa: Column, exponent: Column) -> Column:
    next_power_of_ten = F.concat(F.lit("1.0E"), (exponent + 1).cast("string"))
    return F.when(mantissa == 10, next_power_of_ten).otherwise(
        F.concat_ws("E", mantissa, exponent)
    )


def _evaluate_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Apply ``function`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), function)[0]


def _format_field(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _join_fields(*fields: Column) -> Column:
    return F.concat_ws(",", *map(_format_field, fields))
