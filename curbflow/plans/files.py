"""Queries that load, merge, archive and export files."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbflow.functions import printing
from curbflow.operators.arrival import ARRIVAL_ORDER
from curbflow.operators.combine import union_with_label
from curbflow.operators.revenue import filter_fares_before, get_latest_fares
from curbflow.plans import sql_parts as sql
from curbflow.sources.backfill import merge_fare_lines
from curbflow.sources.feeds import FARE_EVENTS, FARE_LINES, RIDE_EVENTS, RIDE_LINES
from curbflow.sources.lines import FARE_FORMAT, RIDE_FORMAT, format_lines, write_lines
from curbflow.sources.sinks import FolderSink, with_line_format
from curbflow.sources.versioned import VersionedTable, read_table
from curbflow.storage import new_scratch_path
from curbflow.streaming.alerts import ALERT_FIELDS, start_long_ride_alerts
from curbflow.streaming.archive import describe_archive, read_archive, start_archive
from curbflow.streaming.cleansing import start_cleansing
from curbflow.streaming.depot import start_depot_trips, start_fare_load
from curbflow.streaming.pairing import start_pairing
from curbflow.streaming.replay import replay
from curbflow.streaming.run import JobRun, run_single_batch, run_concurrently
from curbflow.streaming.tips import TIP_FIELDS, start_closed_winners

_FIELD_SQL = {
    "id": "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN TRY_CAST(@ AS BIGINT) END",
    "count?": "CASE WHEN regexp_full_match(@, '-?[0-9]+') THEN TRY_CAST(@ AS SMALLINT) END",
    "flag": "CASE @ WHEN 'START' THEN true WHEN 'END' THEN false END",
    "text?": "nullif(@, '')",
    "number?": r"""CASE WHEN @ = 'NaN' OR regexp_full_match(@, '-?\d+(\.\d+)?(E-?\d+)?')
                        AND isfinite(TRY_CAST(@ AS FLOAT)) THEN TRY_CAST(@ AS FLOAT) END""",
    "time": r"""CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?Z')
                     AND NOT starts_with(@, '0000') THEN TRY_CAST(@ AS TIMESTAMPTZ) END""",
}


def _parse_lines_sql(table: str, columns: str, dtypes: str) -> str:
    """Build SQL that parses each line into a status and typed fields. A type ending in ``?`` allows empty values."""
    fields = [
        (f"f[{n}]", *field)
        for n, field in enumerate(zip(columns.split(", "), dtypes.split()), start=1)
    ]
    parse_exprs = ", ".join(
        f"{_FIELD_SQL[dtype].replace('@', raw)} AS {name}"
        for raw, name, dtype in fields
    )
    is_invalid = " OR ".join(
        f"{name} IS NULL AND {raw} <> ''" if "?" in dtype else f"{name} IS NULL"
        for raw, name, dtype in fields
    )
    return f"""(
    SELECT line_id, CASE WHEN len(f) IS DISTINCT FROM {len(fields)} THEN 'field_count'
                         WHEN {is_invalid} THEN 'bad_value' ELSE 'ok' END AS status,
           {", ".join(f"CASE WHEN status = 'ok' THEN {name} END AS {name}" for _, name, _ in fields)}
    FROM (SELECT line_id, string_split(line, ',') AS f, {parse_exprs} FROM {table}))"""


def _last_line_sql(parsed: str, condition: str = "true") -> str:
    return f"""(
    SELECT * FROM {parsed} WHERE status = 'ok' AND {condition}
    QUALIFY line_id = max(line_id) OVER (PARTITION BY ride_id))"""


_PARSED_RIDE_LINES = _parse_lines_sql(
    "ride_lines",
    sql.RIDE_COLUMNS,
    "id flag time number? number? number? number? count? id id",
)
_PARSED_FARE_LINES = _parse_lines_sql(
    "fare_lines", sql.FARE_COLUMNS, "id id id time text? number? number? number?"
)


def scan_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ride lines into a typed table, quarantine invalid ones, and return each line's outcome."""
    table_path = new_scratch_path(spark, "rides")
    quarantine_path = new_scratch_path(spark, "quarantine")
    RIDE_FORMAT.load(RIDE_LINES.table(spark, data_dir), table_path, quarantine_path)
    return RIDE_FORMAT.outcomes(
        spark.read.parquet(table_path), spark.read.parquet(quarantine_path)
    )


SCAN_RIDES_SQL = f"SELECT * FROM {_PARSED_RIDE_LINES}"


def scan_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream fare lines into a typed table, quarantine invalid ones, and return each line's outcome."""
    sink = FolderSink(spark)
    quarantine_sink = FolderSink(spark)
    run_single_batch(
        start_fare_load,
        FARE_LINES.stream(spark, data_dir),
        sink=sink,
        quarantine_sink=quarantine_sink,
    )
    return FARE_FORMAT.outcomes(sink.read(), quarantine_sink.read())


SCAN_FARES_SQL = f"SELECT * FROM {_PARSED_FARE_LINES}"


def scan_fares_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fares that start before a cutoff of 60 hours after 2025-05-05 00:00 UTC."""
    origin = datetime(2025, 5, 5, tzinfo=timezone.utc)
    return filter_fares_before(
        FARE_EVENTS.table(spark, data_dir), origin, timedelta(hours=60)
    ).drop("arrived_at")


SCAN_FARES_BOUNDED_SQL = f"""
SELECT msg_id, {sql.FARE_COLUMNS} FROM fare_events WHERE {sql.utc("start_time")} < TIMESTAMP '2025-05-07 12:00:00'"""


def fare_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the depot fare lines into a table of each ride's latest fare, and return the merged table."""
    table = VersionedTable(spark, new_scratch_path(spark, "fares"))
    table.replace(get_latest_fares(FARE_EVENTS.table(spark, data_dir)), version=0)
    merge_fare_lines(
        table, FARE_LINES.table(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return table.read()


FARE_BACKFILL_MERGE_SQL = f"""
WITH depot AS {_last_line_sql(_PARSED_FARE_LINES)}
SELECT {sql.FARE_COLUMNS}, 'kept' AS outcome FROM {sql.LAST_FARES} WHERE ride_id NOT IN (SELECT ride_id FROM depot)
UNION ALL
SELECT {sql.FARE_COLUMNS}, CASE WHEN ride_id IN (SELECT ride_id FROM fare_events) THEN 'replaced' ELSE 'inserted' END
FROM depot"""


def depot_files_to_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of city rides by trip date from the depot files, enriched with fares and grid cells."""
    path = new_scratch_path(spark, "depot-trips")
    ride_lines = RIDE_LINES.stream(spark, data_dir)
    fare_lines = FARE_LINES.stream(spark, data_dir)
    run_single_batch(
        start_depot_trips,
        ride_lines,
        fare_lines,
        path=path,
        quarantine_sink=FolderSink(spark),
    )
    return read_table(spark, path)


DEPOT_FILES_TO_TRIPS_SQL = f"""
SELECT {sql.day("s.event_time")} AS trip_date, ride_id, s.event_time AS start_time, end_time,
       epoch_ms(end_time) - epoch_ms(s.event_time) AS duration_ms, start_lon, start_lat, end_lon, end_lat,
       passenger_cnt, s.taxi_id, s.driver_id, payment_type, tip, tolls, total_fare,
       {sql.cell("start_")} AS start_cell, {sql.cell("end_")} AS end_cell
FROM {_last_line_sql(_PARSED_RIDE_LINES, "is_start")} s
JOIN {_last_line_sql(_PARSED_FARE_LINES)} f USING (ride_id)
LEFT JOIN (SELECT ride_id, event_time AS end_time FROM {_last_line_sql(_PARSED_RIDE_LINES, "NOT is_start")}) e USING (ride_id)
WHERE {sql.IN_CITY}"""


def archive_ride_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ride stream as Parquet, JSON and CSV, and return control totals per format and date."""
    events = RIDE_EVENTS.stream(spark, data_dir)
    paths = {
        file_format: new_scratch_path(spark, "archive")
        for file_format in ("parquet", "json", "csv")
    }
    queries = [
        start_archive(
            events, path=path, run=JobRun(spark, every=None), file_format=file_format
        )
        for file_format, path in paths.items()
    ]
    for query in queries:
        query.awaitTermination()
    totals = {
        file_format: describe_archive(read_archive(spark, path, file_format))
        for file_format, path in paths.items()
    }
    return union_with_label("file_format", totals)


ARCHIVE_RIDE_STREAM_SQL = f"""
SELECT unnest(['parquet', 'json', 'csv']) AS file_format, * FROM (
    SELECT {sql.day("event_time")} AS event_date, count(*) AS event_cnt, count(*) FILTER (is_start) AS start_cnt,
           count(*) FILTER (start_lon IS NULL) AS null_lon_cnt, count(*) FILTER (isnan(start_lon)) AS nan_lon_cnt,
           epoch_ms(min(event_time)) AS first_ms, epoch_ms(max(event_time)) AS last_ms
    FROM ride_events GROUP BY ALL)"""


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rides, fares and ride-fare pairs to text files, and return the formatted lines."""
    lines = format_lines(
        RIDE_EVENTS.table(spark, data_dir), FARE_EVENTS.table(spark, data_dir)
    )
    write_lines(lines, new_scratch_path(spark, "lines"))
    return lines


def printed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each line in the text output of the cleansing, pairing, hourly winner and long ride jobs."""
    job_names = (
        "ride_cleansing",
        "rides_and_fares",
        "hourly_max_tips",
        "long_ride_alerts",
    )
    sinks = {name: FolderSink(spark, file_format="text") for name in job_names}
    ride_sink, pair_sink, winner_sink, alert_sink = sinks.values()
    events = RIDE_EVENTS.stream(spark, data_dir)
    fares = FARE_EVENTS.stream(spark, data_dir)
    historical_events = RIDE_EVENTS.table(spark, data_dir).select(
        *ARRIVAL_ORDER, *ALERT_FIELDS
    )
    historical_fares = FARE_EVENTS.table(spark, data_dir).select(
        "arrived_at", *TIP_FIELDS
    )
    run_concurrently(
        spark,
        lambda: run_single_batch(
            start_cleansing,
            events,
            sink=with_line_format(ride_sink, printing.ride_line),
        ),
        lambda: run_single_batch(
            start_pairing,
            events,
            fares,
            sink=with_line_format(pair_sink, printing.completed_pair_line),
        ),
        lambda: replay(
            start_closed_winners,
            historical_fares,
            sink=with_line_format(winner_sink, printing.winner_line),
        ),
        lambda: replay(
            start_long_ride_alerts,
            historical_events,
            sink=with_line_format(alert_sink, printing.ride_id_line),
        ),
    )
    lines = union_with_label(
        "job", {name: sink.read().toDF("line") for name, sink in sinks.items()}
    )
    return lines.groupBy("job", "line").agg(F.count("*").alias("line_cnt"))
