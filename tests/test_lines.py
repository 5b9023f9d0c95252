from __future__ import annotations

import math
import os
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from curbflow.functions.clock import EPOCH
from curbflow.functions.printing import format_float
from curbflow.operators.revenue import get_latest_fares
from curbflow.sources.backfill import merge_fare_lines
from curbflow.sources.feeds import (
    FARE_EVENTS,
    FARE_FIELDS,
    FARE_LINES,
    RIDE_EVENTS,
    RIDE_FIELDS,
    RIDE_LINES,
)
from curbflow.sources.lines import RIDE_FORMAT, format_lines, write_lines
from curbflow.sources.sinks import FolderSink
from curbflow.sources.versioned import VersionedTable
from curbflow.storage import materialize
from curbflow.streaming.depot import (
    read_line_stream,
    start_line_intake,
    start_line_tracing,
)
from curbflow.streaming.run import JobRun
from tests.comparing import as_tuples, assert_same_rows
from tests.rows import fare, read_rows, start, make_feed_df


def shortest(value: float) -> str:
    if not math.isfinite(value):
        return "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return np.format_float_positional(np.float32(value), trim="0")
    mantissa, exponent = np.format_float_scientific(np.float32(value), trim="0").split(
        "e"
    )
    return f"{mantissa}E{int(exponent)}"


def format_expected_line(row: dict, fields: dict[str, str]) -> str:
    def format_timestamp(epoch_ms: int) -> str:
        timestamp = EPOCH + timedelta(milliseconds=epoch_ms)
        return timestamp.isoformat(
            timespec="milliseconds" if epoch_ms % 1000 else "seconds"
        ).replace("+00:00", "Z")

    formatters = {
        "float": shortest,
        "timestamp": format_timestamp,
        "boolean": lambda flag: "START" if flag else "END",
    }
    return ",".join(
        "" if row[name] is None else formatters.get(dtype, str)(row[name])
        for name, dtype in fields.items()
    )


def test_format_float_uses_shortest_representation(spark):
    random_floats = (
        np.random.default_rng(0)
        .integers(0, 0x7F800000, 20_000, dtype=np.uint32)
        .view(np.float32)
    )
    boundaries = np.concatenate(
        [2.0 ** np.arange(-149, 128), 10.0 ** np.arange(-45, 39)]
    ).astype(np.float32)
    neighbors = [
        np.nextafter(boundaries, np.float32(direction)) for direction in (0, np.inf)
    ]
    ties = (np.arange(1, 200, 2) / 2.0 ** np.arange(10, 20)[:, None]).ravel()
    special = [0.0, -0.0, np.nan, np.inf, -np.inf, 5.0, 2.35]
    values = np.concatenate(
        [random_floats, boundaries, -boundaries, *neighbors, ties, special]
    ).astype(np.float32)

    formatted_df = spark.createDataFrame(pa.table({"value": values})).select(
        "value", format_float(F.col("value"))
    )
    assert [
        (value, text)
        for value, text in as_tuples(formatted_df)
        if text != shortest(value)
    ] == []


def test_exported_lines_and_files_match_expected_format(spark, awkward_dir, tmp_path):
    events = read_rows(RIDE_EVENTS, awkward_dir)
    fares = read_rows(FARE_EVENTS, awkward_dir)
    first_starts = {
        event["ride_id"]: event for event in reversed(events) if event["is_start"]
    }
    first_fares = {fare_row["ride_id"]: fare_row for fare_row in reversed(fares)}
    expected = [
        ("ride", event["msg_id"], format_expected_line(event, RIDE_FIELDS))
        for event in events
    ]
    expected += [
        ("fare", fare_row["msg_id"], format_expected_line(fare_row, FARE_FIELDS))
        for fare_row in fares
    ]
    expected += [
        (
            "pair",
            event["msg_id"],
            f"<{format_expected_line(event, RIDE_FIELDS)} / {format_expected_line(first_fares[ride_id], FARE_FIELDS)}>",
        )
        for ride_id, event in first_starts.items()
        if ride_id in first_fares
    ]

    lines_df = format_lines(
        RIDE_EVENTS.table(spark, awkward_dir), FARE_EVENTS.table(spark, awkward_dir)
    )
    assert_same_rows(lines_df, expected)
    write_lines(lines_df, str(tmp_path / "lines"))
    assert_same_rows(
        spark.read.text(str(tmp_path / "lines")),
        [(line, kind) for kind, _, line in expected],
    )


def test_export_pairs_once_without_materializing_formatted_lines(
    spark, monkeypatch, capsys
):
    materialized_dfs = []

    def materialize_spy(df, **options):
        materialized_dfs.append(materialize(df, **options))
        return materialized_dfs[-1]

    monkeypatch.setattr("curbflow.sources.lines.materialize", materialize_spy)
    lines_df = format_lines(
        make_feed_df(spark, RIDE_EVENTS, [start(1), start(2)]),
        make_feed_df(spark, FARE_EVENTS, [fare(1)]),
    )
    lines_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [
        name
        for df in materialized_dfs
        for name, dtype in df.dtypes
        if dtype == "string"
    ] == ["payment_type"]
    assert_same_rows(
        lines_df.groupBy("kind").count(), [("ride", 2), ("fare", 1), ("pair", 1)]
    )


def test_ride_events_round_trip_through_format_and_parse(spark, data_root):
    events_df, fares_df = (
        feed.table(spark, str(data_root / "sf0.001"))
        for feed in (RIDE_EVENTS, FARE_EVENTS)
    )
    lines_df = format_lines(events_df, fares_df).filter(F.col("kind") == "ride")
    assert_same_rows(
        RIDE_FORMAT.parse(lines_df).select("msg_id", *RIDE_FIELDS),
        events_df.drop("arrived_at"),
    )


def test_load_quarantines_malformed_lines_unchanged_and_does_not_overwrite(
    spark, tmp_path
):
    valid = "1,START,2025-05-07T08:07:07Z,-73.9,40.7,,NaN,2,4,9"
    # These malformed lines are synthetic test data.
    malformed = [
        (None, "field_count"),
        (valid + ",", "field_count"),
        (" " + valid, "bad_value"),
        (valid + "\n", "bad_value"),
    ]
    rows = [
        {"line_id": n, "file_name": "a.txt", "line": text}
        for n, text in enumerate([*dict(malformed), valid])
    ]
    paths = str(tmp_path / "table"), str(tmp_path / "quarantine")
    RIDE_FORMAT.load(make_feed_df(spark, RIDE_LINES, rows), *paths)
    with pytest.raises(AnalysisException, match="already exists"):
        RIDE_FORMAT.load(make_feed_df(spark, RIDE_LINES, []), *paths)

    assert_same_rows(
        spark.read.parquet(paths[0]).select("line_id", "ride_id", "end_lon"),
        [(4, 1, None)],
    )
    assert_same_rows(
        spark.read.parquet(paths[1]),
        [(n, "a.txt", *line) for n, line in enumerate(malformed)],
    )


def test_merge_fare_lines_is_idempotent(spark, awkward_dir, tmp_path):
    table = VersionedTable(spark, tmp_path / "fares")
    lines_df = FARE_LINES.table(spark, awkward_dir)
    table.replace(get_latest_fares(FARE_EVENTS.table(spark, awkward_dir)), 0)
    merge_fare_lines(table, lines_df, str(tmp_path / "first"))
    after_first_merge = as_tuples(table.read().drop("outcome"))
    merge_fare_lines(table, lines_df, str(tmp_path / "second"))
    assert_same_rows(table.read().drop("outcome"), after_first_merge)


def test_intake_assigns_unique_line_ids_in_arrival_order(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    sink = FolderSink(spark)
    run = JobRun(spark, every=None)
    input_dir.mkdir()
    expected = []
    for file_names in (["z.txt", "m.txt"], ["a.txt"]):
        for name in file_names:
            lines = [f"{name} {line_no}" for line_no in range(500)]
            (input_dir / name).write_text("\n".join(lines))
            os.utime(input_dir / name, (0, 1_700_000_000 + len(expected)))
            expected += [(name, line) for line in lines]
        start_line_intake(
            read_line_stream(spark, str(input_dir)), sink=sink, run=run
        ).awaitTermination()

    sorted_rows = sorted(as_tuples(sink.read()))
    assert [row[1:] for row in sorted_rows] == expected
    assert len({row[0] for row in sorted_rows}) == len(expected)


def test_line_tracing_records_source_file_and_loads_exactly_once_across_restarts(
    spark, tmp_path
):
    sink = FolderSink(spark)
    run = JobRun(spark, every=None)
    for feed in ("ride", "fare"):
        (tmp_path / feed).mkdir()
    for name, content in (
        ("ride/a.txt", "\ufeffone\r\n\rthree\n"),
        ("fare/a b é%.txt", " x \n\ufeffy"),
    ):
        (tmp_path / name).write_bytes(content.encode())
        streams = (
            read_line_stream(spark, str(tmp_path / feed)) for feed in ("ride", "fare")
        )
        start_line_tracing(*streams, sink=sink, run=run).awaitTermination()
    ride_rows = [
        ("ride", "a.txt", line_no, line)
        for line_no, line in enumerate(["one", "", "three"], 1)
    ]
    assert_same_rows(
        sink.read(),
        [
            *ride_rows,
            ("fare", "a b é%.txt", 1, " x "),
            ("fare", "a b é%.txt", 2, "\ufeffy"),
        ],
    )
