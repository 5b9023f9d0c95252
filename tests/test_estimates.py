"""Check that sketch-based estimates stay within their stated error bounds relative to exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from curbflow.plans import sql_parts as sql
from curbflow.plans.geography import approx_drivers_per_cell
from curbflow.plans.pulses import approx_distinct_keys_rollup
from curbflow.plans.rides import approx_duration_quantiles
from curbflow.plans.words import frequent_words
from tests.comparing import as_tuples, run_sql


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


def assert_last_column_is_close(estimated, exact) -> None:
    estimates, exact_counts = (
        {row[:-1]: row[-1] for row in as_tuples(rows)} for rows in (estimated, exact)
    )
    assert estimates.keys() == exact_counts.keys()
    for key, exact_count in exact_counts.items():
        assert estimates[key] >= 1 and abs(estimates[key] - exact_count) <= max(
            2, exact_count / 20
        )


def test_approx_drivers_per_cell_within_error_bounds(spark, data_dir):
    exact_sql = f"""SELECT {sql.cell("start_")}, count(*), count(DISTINCT driver_id)
                FROM ride_events WHERE is_start AND {sql.IN_CITY} GROUP BY ALL"""
    assert_last_column_is_close(
        approx_drivers_per_cell(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_distinct_keys_within_error_bounds_at_every_grain(spark, data_dir):
    exact_sql = f"""
        SELECT grain, label, count(*), count(DISTINCT event_key) FROM (
            SELECT event_key, unnest(['hour', 'day', 'all']) AS grain,
                   unnest([strftime({sql.utc("ts")}, '%Y-%m-%dT%H'), {sql.day("ts")}::VARCHAR, 'all']) AS label
            FROM keyed_events WHERE event_key IS NOT NULL) GROUP BY ALL"""
    assert_last_column_is_close(
        approx_distinct_keys_rollup(spark, data_dir), run_sql(exact_sql, data_dir)
    )


def test_approx_duration_quantiles_within_error_bounds(spark, data_dir):
    exact_sql = f"""SELECT hour({sql.utc("event_time")}), list(duration_ms ORDER BY duration_ms)
                FROM {sql.TRIPS} WHERE duration_ms >= 0 GROUP BY ALL"""
    durations_by_hour = dict(as_tuples(run_sql(exact_sql, data_dir)))
    estimated = as_tuples(approx_duration_quantiles(spark, data_dir))
    assert {row[:2] for row in estimated} == {
        (hour, len(durations)) for hour, durations in durations_by_hour.items()
    }
    for hour, count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in durations_by_hour[hour]
            assert (
                bisect_right(durations_by_hour[hour], value)
                >= (probability - 0.002) * count - 1
            )
            assert (
                bisect_left(durations_by_hour[hour], value)
                <= (probability + 0.002) * count + 1
            )


def test_frequent_words_within_error_bounds(spark, data_dir):
    exact_sql = (
        "SELECT word, count(*) FROM word_events WHERE word IS NOT NULL GROUP BY ALL"
    )
    counts = dict(as_tuples(run_sql(exact_sql, data_dir)))
    total = sum(counts.values())
    estimated = as_tuples(frequent_words(spark, data_dir))
    assert {word for word, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in estimated
    }
    for word, estimate, total_cnt in estimated:
        assert (
            counts[word] >= 0.004 * total
            and abs(estimate - counts[word]) <= 0.001 * total
            and total_cnt == total
        )
