"""Date-partitioned archive of the raw ride stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from curbflow.functions.clock import date_of
from curbflow.sources.feeds import RIDE_EVENTS, get_format_options
from curbflow.streaming.run import JobRun

# Uncompressed JSON and CSV are many times larger than Parquet and ORC, which have built-in compression. Gzip files
# are not splittable, so cap the records per file to spread a large daily partition over several files.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}
_COMPRESSION_OPTIONS = {"json": _GZIP_OPTIONS, "csv": _GZIP_OPTIONS}


def start_archive(
    events: DataFrame, *, path: str, run: JobRun, file_format: str = "parquet"
) -> StreamingQuery:
    """Write all events, partitioned by UTC event date. JSON and CSV files are compressed with gzip.

    Spark's file sink logs the files of each committed batch, so a restart neither loses nor duplicates rows.
    """
    options = get_format_options(file_format) | _COMPRESSION_OPTIONS.get(
        file_format, {}
    )
    writer = events.withColumn(
        "event_date", date_of("event_time")
    ).writeStream.partitionBy("event_date")
    return run.launch(writer.format(file_format).options(path=path, **options))


def read_archive(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the archived events with their ``event_date``. Filtering on that column enables partition pruning."""
    reader = spark.read.schema(f"{RIDE_EVENTS.schema}, event_date date").options(
        **get_format_options(file_format)
    )
    return reader.load(path, file_format)


def describe_archive(archive: DataFrame) -> DataFrame:
    """Compute control totals per date to verify that rows, nulls, NaNs and millisecond precision are preserved."""
    return archive.groupBy("event_date").agg(
        F.count("*").alias("event_cnt"),
        F.count_if("is_start").alias("start_cnt"),
        F.count_if(F.isnull("start_lon")).alias("null_lon_cnt"),
        F.count_if(F.isnan("start_lon")).alias("nan_lon_cnt"),
        F.unix_millis(F.min("event_time")).alias("first_ms"),
        F.unix_millis(F.max("event_time")).alias("last_ms"),
    )
