"""A table with one current row per ride, updated from the ride event and fare feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.operators.rides import get_last_messages, union_ride_messages
from curbflow.sources.versioned import KeyedTable, read_table
from curbflow.streaming.run import JobRun


def start_trip_table(
    events: DataFrame, fares: DataFrame, *, path: str, run: JobRun
) -> StreamingQuery:
    """Merge each delivery into a table of every ride's latest START, END and fare.

    The table is merge-on-read: writes append without reading it, and reads select the latest message of each type.
    Messages keep their arrival time, so a duplicate or out-of-order delivery never overwrites newer data.
    """
    table = KeyedTable(run.spark, path, ["ride_id"], "greatest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(get_last_messages(batch_df), batch_id)

    event_cols = ["event_time", "driver_id"]
    messages_df = union_ride_messages(
        events,
        fares,
        start=event_cols,
        end=event_cols,
        fare=["driver_id", "payment_type", "tip", "total_fare"],
    )
    return run.start(messages_df, process_batch, state=table)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Return the current rows of a trip table."""
    return read_table(spark, path).select(
        "ride_id",
        F.coalesce("start.driver_id", "end.driver_id", "fare.driver_id").alias(
            "driver_id"
        ),
        F.col("start.event_time").alias("start_time"),
        F.col("end.event_time").alias("end_time"),
        "fare.payment_type",
        "fare.tip",
        "fare.total_fare",
        (F.isnotnull("start") & F.isnotnull("end") & F.isnotnull("fare")).alias(
            "is_complete"
        ),
        _updated_at().alias("updated_at"),
    )


def _updated_at() -> Column:
    return F.greatest("start.arrived_at", "end.arrived_at", "fare.arrived_at")
