"""Ingest text files from remote depots into typed tables.

``start_line_intake`` assigns a ``line_id`` to each line of the incoming files. Downstream jobs read these numbered
lines, where a higher ``line_id`` means a more recent record for a ride.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions import geo
from curbflow.functions.clock import date_of
from curbflow.operators.combine import union_all, union_with_label
from curbflow.operators.ordered import TOTAL, order_within_keys
from curbflow.operators.rides import cleanse, duration_ms, get_last_messages, with_cells
from curbflow.sources.feeds import ReadLimit, resolve_stream_path
from curbflow.sources.lines import FARE_FORMAT, RIDE_FORMAT, LineFormat
from curbflow.sources.sinks import Sink
from curbflow.sources.versioned import KeyedTable
from curbflow.storage import cached
from curbflow.streaming.run import JobRun

# Each micro-batch assigns line IDs from its own non-overlapping range.
_LINE_IDS_PER_BATCH = 2**40


def read_line_stream(
    spark: SparkSession, path: str, read_limit: ReadLimit = ReadLimit()
) -> DataFrame:
    """Stream the lines of existing and newly arriving text files in a directory."""
    files = spark.readStream.options(**read_limit.options).text(
        resolve_stream_path(spark, path)
    )
    return files.select(
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.xxhash64("_metadata.file_path").alias("file_key"),
        "_metadata.file_block_start",
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("value").alias("line"),
    )


def start_line_intake(lines: DataFrame, *, sink: Sink, run: JobRun) -> StreamingQuery:
    """Assign a ``line_id`` to each line of the incoming text files, in arrival order."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_with_read_order(batch)) as indexed_lines:
            ordered = order_within_keys(
                indexed_lines,
                [],
                ["landed_at", "file_key", "file_block_start", "read_no"],
            )
            line_id = F.col("place") + batch_id * _LINE_IDS_PER_BATCH
            numbered = ordered.running(place=TOTAL(F.lit(1))).rows
            sink(
                numbered.select(line_id.alias("line_id"), "file_name", "line"), batch_id
            )

    return run.start(lines, process_batch)


def start_line_tracing(
    ride_lines: DataFrame, fare_lines: DataFrame, *, sink: Sink, run: JobRun
) -> StreamingQuery:
    """Append every incoming line with its lineage: feed, file name and 1-based ``line_no`` within the file.

    A large file is read and numbered by multiple tasks, but all of its lines arrive in the same micro-batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_with_read_order(batch)) as indexed_lines:
            ordered = order_within_keys(
                indexed_lines, ["feed", "file_key"], ["file_block_start", "read_no"]
            )
            sink(
                ordered.running(line_no=TOTAL(F.lit(1))).rows.select(
                    "feed", "file_name", "line_no", "line"
                ),
                batch_id,
            )

    return run.start(
        union_with_label("feed", {"ride": ride_lines, "fare": fare_lines}),
        process_batch,
    )


def start_ride_load(
    lines: DataFrame, *, sink: Sink, quarantine_sink: Sink, run: JobRun
) -> StreamingQuery:
    """Append valid ride lines to a typed table and quarantine the rest."""
    return _start_load(lines, RIDE_FORMAT, sink, quarantine_sink, run)


def start_fare_load(
    lines: DataFrame, *, sink: Sink, quarantine_sink: Sink, run: JobRun
) -> StreamingQuery:
    """Append valid fare lines to a typed table and quarantine the rest."""
    return _start_load(lines, FARE_FORMAT, sink, quarantine_sink, run)


def start_depot_trips(
    ride_lines: DataFrame,
    fare_lines: DataFrame,
    *,
    path: str,
    quarantine_sink: Sink,
    run: JobRun,
) -> StreamingQuery:
    """Maintain a table of depot rides within the city bounds, each with its trip date, fare and grid cells.

    Each ride uses its latest valid START, END and fare lines; the END is optional. A later line can move a trip
    to another date or out of the city, so the latest lines of all rides are retained in the checkpoint.
    """
    key_cols = ["ride_id"]
    state_table = run.keyed_table("last_lines", key_cols, "greatest")
    trips = KeyedTable(run.spark, path, key_cols)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        rides, fares = (
            batch.filter(F.col("feed") == feed).drop("feed")
            for feed in ("ride", "fare")
        )
        with cached(RIDE_FORMAT.parse(rides)) as rides, cached(
            FARE_FORMAT.parse(fares)
        ) as fares:
            rejected = {
                "ride": RIDE_FORMAT.rejected(rides),
                "fare": FARE_FORMAT.rejected(fares),
            }
            quarantine_sink(union_with_label("feed", rejected), batch_id)

            with cached(
                get_last_messages(
                    _parse_ride_parts(
                        RIDE_FORMAT.accepted(rides), FARE_FORMAT.accepted(fares)
                    )
                )
            ) as parts:
                with cached(
                    state_table.matching(parts, key_cols, like=parts)
                ) as stored_parts:
                    updated_trips = _build_trips(
                        get_last_messages(parts.unionByName(stored_parts))
                    )
                    trips.append(
                        updated_trips, batch_id, removed=stored_parts.select(*key_cols)
                    )
                state_table.append(parts, batch_id)

    return run.start(
        union_with_label("feed", {"ride": ride_lines, "fare": fare_lines}),
        process_batch,
        state=state_table,
    )


def _with_read_order(lines: DataFrame) -> DataFrame:
    """Add ``read_no`` to order lines within a file block. One task reads each block sequentially, even on retry."""
    return lines.withColumn("read_no", F.monotonically_increasing_id())


def _start_load(
    lines: DataFrame,
    line_format: LineFormat,
    sink: Sink,
    quarantine_sink: Sink,
    run: JobRun,
) -> StreamingQuery:
    def process_batch(parsed: DataFrame, batch_id: int) -> None:
        with cached(parsed):
            sink(line_format.accepted(parsed), batch_id)
            quarantine_sink(line_format.rejected(parsed), batch_id)

    return run.start(line_format.parse(lines), process_batch)


def _parse_ride_parts(events: DataFrame, fares: DataFrame) -> DataFrame:
    """Pack each line into a ``start``, ``end`` or ``fare`` struct. The structs sort by their first field, ``line_id``."""
    event_struct, fare_struct = (
        F.struct(*df.drop("ride_id", "is_start").columns) for df in (events, fares)
    )
    is_start = F.col("is_start")
    event_parts = events.select(
        "ride_id",
        F.when(is_start, event_struct).alias("start"),
        F.when(~is_start, event_struct).alias("end"),
    )
    return union_all([event_parts, fares.select("ride_id", fare_struct.alias("fare"))])


def _build_trips(rides: DataFrame) -> DataFrame:
    paid_rides = rides.filter(F.isnotnull("fare")).select(
        date_of("start.event_time").alias("trip_date"),
        "ride_id",
        F.col("start.event_time").alias("start_time"),
        F.col("end.event_time").alias("end_time"),
        duration_ms(),
        *(
            f"start.{name}"
            for name in (*geo.COORDINATES, "passenger_cnt", "taxi_id", "driver_id")
        ),
        *(f"fare.{name}" for name in ("payment_type", "tip", "tolls", "total_fare")),
    )
    return with_cells(cleanse(paid_rides))
