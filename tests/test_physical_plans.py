"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re

import pytest

from curbflow.catalog import discover_queries


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(name: str) -> str:
        discover_queries()[name](spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("enrich_grid_cells", 0),
        ("split_words", 0),
        ("rides_near_point", 0),
        ("hourly_tips", 1),
        ("ride_durations", 1),
        ("ride_fare_reconciliation", 1),
        ("custom_flat_map_hour_slices", 1),
        ("rides_and_fares_batch", 2),
        ("tips_by_start_cell", 2),
        ("long_ride_revenue", 2),
        ("route_cell_traffic", 3),
        ("nearest_free_taxis", 3),
    ],
)
def test_plan_limits_shuffles_and_avoids_python_udfs_and_cross_joins(
    plan_of, name, shuffles
):
    plan = plan_of(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= shuffles
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    assert "LessThan(start_time," in plan_of("scan_fares_bounded")
    assert "StringStartsWith(word,D)" in plan_of("filter_prefix")
    assert "EqualTo(is_start,true)" in plan_of("trip_distances")
    assert (
        "ReadSchema: struct<driver_id:bigint,start_time:timestamp,tip:float>"
        in plan_of("hourly_tips")
    )


def test_window_group_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("nearest_free_taxis"))
