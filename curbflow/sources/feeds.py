"""Schemas and batch and streaming readers for the fleet's input feeds."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from curbflow.storage import Folder

INGESTION_FIELDS = {"msg_id": "bigint", "arrived_at": "timestamp"}
RIDE_FIELDS = {
    "ride_id": "bigint",
    "is_start": "boolean",
    "event_time": "timestamp",
    "start_lon": "float",
    "start_lat": "float",
    "end_lon": "float",
    "end_lat": "float",
    "passenger_cnt": "smallint",
    "taxi_id": "bigint",
    "driver_id": "bigint",
}
FARE_FIELDS = {
    "ride_id": "bigint",
    "taxi_id": "bigint",
    "driver_id": "bigint",
    "start_time": "timestamp",
    "payment_type": "string",
    "tip": "float",
    "tolls": "float",
    "total_fare": "float",
}
LINE_FIELDS = {"line_id": "bigint", "file_name": "string", "line": "string"}

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}

# Per-format read and write options that preserve nulls, NaN, surrounding whitespace and fractional seconds.
FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "escape": '"',
        "nullValue": r"\N",
    },
}

# By default, file streams skip files modified over a week before the newest one, which can drop copied files.
_FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


@dataclass(frozen=True)
class ReadLimit:
    """Maximum bytes or files read per micro-batch, oldest first. The rest is deferred to later batches."""

    max_bytes: int | None = None
    max_files: int | None = None

    @property
    def options(self) -> dict[str, str]:
        limits = {
            "maxBytesPerTrigger": self.max_bytes,
            "maxFilesPerTrigger": self.max_files,
        }
        return _FILE_STREAM_OPTIONS | {
            name: str(limit) for name, limit in limits.items() if limit is not None
        }


@dataclass(frozen=True)
class Feed:
    """An input dataset, defined by its table name and schema."""

    name: str
    fields: dict[str, str]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.fields.items()
        )

    def read(
        self,
        spark: SparkSession,
        path: str | os.PathLike[str],
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a file or directory as a batch DataFrame."""
        reader = spark.read.schema(self.schema).options(**self._options(file_format))
        return reader.load(str(path), file_format).select(*self.fields)

    def follow(
        self,
        spark: SparkSession,
        path: str | os.PathLike[str],
        file_format: str = "parquet",
        pace: ReadLimit = ReadLimit(),
    ) -> DataFrame:
        """Read a file, or all existing and new files in a directory, as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).options(
            **pace.options, **self._options(file_format)
        )
        return reader.load(resolve_stream_path(spark, path), file_format)

    def check(
        self,
        spark: SparkSession,
        path: str | os.PathLike[str],
        file_format: str = "parquet",
    ) -> None:
        """Validate that Parquet or ORC files have this feed's columns, since Spark reads missing ones as nulls."""
        if file_format not in ("parquet", "orc"):
            return
        try:
            actual_columns = spark.read.load(
                str(path), file_format, recursiveFileLookup=True
            ).columns
        except AnalysisException as exc:
            is_empty_source = exc.getCondition() == "UNABLE_TO_INFER_SCHEMA"
            if is_empty_source:
                return
            raise
        if missing_columns := self.fields.keys() - actual_columns:
            raise ValueError(
                f"{path} does not hold {self.name}: it lacks {', '.join(sorted(missing_columns))}"
            )

    def path_in(self, data_dir: str) -> str:
        """Return this feed's table path under ``data_dir``, which contains one table per feed."""
        return f"{data_dir}/{self.name}.parquet"

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, self.path_in(data_dir))

    def stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.follow(spark, self.path_in(data_dir))

    def _options(self, file_format: str) -> dict[str, str]:
        # Quoted strings may span lines. multiLine makes files unsplittable, so only feeds with strings enable it.
        is_multiline = file_format == "csv" and "string" in self.fields.values()
        return {
            **get_format_options(file_format),
            **({"multiLine": "true"} if is_multiline else {}),
        }


RIDE_EVENTS = Feed("ride_events", INGESTION_FIELDS | RIDE_FIELDS)
FARE_EVENTS = Feed("fare_events", INGESTION_FIELDS | FARE_FIELDS)
RIDE_LINES = Feed("ride_lines", LINE_FIELDS)
FARE_LINES = Feed("fare_lines", LINE_FIELDS)
KEYED_EVENTS = Feed(
    "keyed_events", INGESTION_FIELDS | {"event_key": "string", "ts": "timestamp"}
)
WORD_EVENTS = Feed(
    "word_events", INGESTION_FIELDS | {"taxi_id": "bigint", "word": "string"}
)
CONTROL_WORDS = Feed("control_words", INGESTION_FIELDS | {"word": "string"})
LANDMARKS = Feed(
    "landmarks",
    {
        "landmark_id": "bigint",
        "title": "string",
        "lon": "float",
        "lat": "float",
        "radius_km": "double",
    },
)


def get_format_options(file_format: str) -> dict[str, str]:
    if file_format not in FORMAT_OPTIONS:
        raise ValueError(
            f"unknown file format {file_format!r}; choose from {', '.join(FORMAT_OPTIONS)}"
        )
    return FORMAT_OPTIONS[file_format]


def resolve_stream_path(spark: SparkSession, path: str | os.PathLike[str]) -> str:
    """Convert a single-file path to an exact-match glob, since file streams require a directory or glob."""
    parent, separator, name = str(path).rpartition("/")
    parent_dir = Folder(spark, parent if separator else ".")
    if not parent_dir.has_file(name):
        return str(path)
    escaped_name = re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", name)
    return parent_dir / f"{{{escaped_name}}}"
