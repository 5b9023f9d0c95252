"""Parse, validate and write rides and fares as text lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbflow.functions.geo import COORDINATES
from curbflow.functions.numbers import is_finite
from curbflow.functions.printing import completed_pair_line, fare_line, ride_line
from curbflow.functions.text import is_full_match
from curbflow.operators.combine import union_all, union_with_label
from curbflow.operators.rides import get_first_messages, union_ride_messages
from curbflow.session import configured
from curbflow.sources.feeds import FARE_FIELDS, LINE_FIELDS, RIDE_FIELDS
from curbflow.storage import materialize

OK = "ok"

# Validation regex for each data type. Spark's casts alone would also accept padding, signs and other formats.
_INTEGER = "-?[0-9]+"
_PATTERNS = {
    "bigint": _INTEGER,
    "smallint": _INTEGER,
    "float": rf"NaN|{_INTEGER}(?:\.[0-9]+)?(?:E{_INTEGER})?",
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{3})?Z",
    "boolean": "START|END",
}

# Concurrent writers keep one file open per kind, avoiding a per-task sort by kind that would spill to disk.
_UNSORTED_WRITE = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


@dataclass(frozen=True)
class LineFormat:
    """Ordered schema of an unquoted, comma-delimited line. Only ``optional`` fields may be empty."""

    fields: dict[str, str]
    optional: tuple[str, ...]

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add a ``status`` (ok, field_count or bad_value) and the typed fields, which are null for invalid lines."""
        raw_fields = {
            name: F.get("texts", index) for index, name in enumerate(self.fields)
        }
        parsed_fields = {
            name: _parse_field(raw_fields[name], data_type)
            for name, data_type in self.fields.items()
        }
        status = F.when(
            ~F.array_size("texts").eqNullSafe(len(self.fields)), "field_count"
        )
        for name, raw_value in raw_fields.items():
            expects_value = raw_value != "" if name in self.optional else F.lit(True)
            status = status.when(F.isnull(name) & expects_value, "bad_value")
        parsed_df = lines_df.withColumn("texts", F.split("line", ",")).withColumns(
            parsed_fields
        )
        return parsed_df.withColumn("status", status.otherwise(OK)).select(
            *lines_df.columns,
            "status",
            *(
                F.when(F.col("status") == OK, F.col(name)).alias(name)
                for name in self.fields
            ),
        )

    def accepted(self, parsed_df: DataFrame) -> DataFrame:
        """Return the valid lines as typed rows."""
        return parsed_df.filter(F.col("status") == OK).select("line_id", *self.fields)

    def rejected(self, parsed_df: DataFrame) -> DataFrame:
        """Return the raw invalid lines with their source file and error status."""
        return parsed_df.filter(F.col("status") != OK).select(*LINE_FIELDS, "status")

    def outcomes(self, accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
        """Union a load's accepted and rejected rows, returning each line's status and typed fields."""
        return union_all(
            [accepted_df.withColumn("status", F.lit(OK)), rejected_df]
        ).select("line_id", "status", *self.fields)

    def load(self, lines_df: DataFrame, table_path: str, quarantine_path: str) -> None:
        """Parse lines once, writing valid ones to a new typed table and invalid ones to a new quarantine table."""
        parsed_df = self.parse(lines_df)
        parsed_df = materialize(
            parsed_df.withColumn("line", F.when(F.col("status") != OK, F.col("line")))
        )
        self.accepted(parsed_df).write.parquet(table_path)
        self.rejected(parsed_df).write.parquet(quarantine_path)


RIDE_FORMAT = LineFormat(RIDE_FIELDS, optional=(*COORDINATES, "passenger_cnt"))
FARE_FORMAT = LineFormat(
    FARE_FIELDS, optional=("payment_type", "tip", "tolls", "total_fare")
)


def _parse_field(raw_value: Column, data_type: str) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == "string":
        return F.when(raw_value != "", raw_value)
    value = (
        raw_value == "START"
        if data_type == "boolean"
        else raw_value.try_cast(data_type)
    )
    is_valid = is_full_match(raw_value, _PATTERNS[data_type])
    if data_type == "float":
        is_valid &= is_finite(value) | (raw_value == "NaN")
    return F.when(is_valid, value)


def format_lines(events_df: DataFrame, fares_df: DataFrame) -> DataFrame:
    """Format a text line for each ride event, each fare, and each ride's first START joined to its first fare.

    A line is several times larger than its fields, so formatting runs last to avoid shuffling or materializing it.
    """
    pairs_df = materialize(
        _join_first_start_and_fare(events_df, fares_df), compression="zstd"
    )
    inputs_by_kind = {
        "ride": (events_df, ride_line()),
        "fare": (fares_df, fare_line()),
        "pair": (pairs_df, completed_pair_line()),
    }
    lines_by_kind = {
        kind: df.select("msg_id", line.alias("line"))
        for kind, (df, line) in inputs_by_kind.items()
    }
    return union_with_label("kind", lines_by_kind)


def _join_first_start_and_fare(events_df: DataFrame, fares_df: DataFrame) -> DataFrame:
    """Join each ride's first START and first fare into one flat row, using the pairing job's column names."""
    start_columns = [
        name for name in RIDE_FIELDS if name not in ("ride_id", "is_start")
    ]
    fare_columns = [name for name in FARE_FIELDS if name != "ride_id"]
    first_messages_df = get_first_messages(
        union_ride_messages(events_df, fares_df, start=start_columns, fare=fare_columns)
    )
    return first_messages_df.filter(F.isnotnull("start") & F.isnotnull("fare")).select(
        "ride_id",
        *(f"start.{name}" for name in ("msg_id", *start_columns)),
        *(
            F.col("fare")[name].alias(f"fare_{name}" if name in start_columns else name)
            for name in fare_columns
        ),
    )


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write formatted lines to a new directory as UTF-8 text files, partitioned by ``kind``."""
    with configured(lines_df.sparkSession, _UNSORTED_WRITE):
        lines_df.select("kind", "line").write.partitionBy("kind").text(path)
