"""Compare results ignoring row order, with a tolerance for floating-point sums."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(sql).arrow())


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to plain tuples, with timestamps as epoch milliseconds."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if not isinstance(rows, pa.Table):
        return [tuple(row) for row in rows]
    return list(
        zip(*(_normalize_column(column).to_pylist() for column in rows.columns))
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _rows_match(actual_row, expected_row, tolerance)
    ]
    assert (
        len(actual) == len(expected) and not mismatches
    ), f"{len(actual)} rows for {len(expected)}; differing: {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.dtypes == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual, expected)


def _type_name(arrow_type: pa.DataType) -> str:
    return from_arrow_type(arrow_type).simpleString().removesuffix("_ntz")


def _normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray:
    if not pa.types.is_timestamp(column.type):
        return column
    return pc.cast(column, pa.timestamp("ms", column.type.tz)).cast(pa.int64())


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]


def _rows_match(actual: tuple, expected: tuple, tolerance: float) -> bool:
    return (
        actual == expected
        or len(actual) == len(expected)
        and all(_values_match(a, b, tolerance) for a, b in zip(actual, expected))
    )


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isnan(actual)
            and math.isnan(expected)
            or math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12)
        )
    return actual == expected
