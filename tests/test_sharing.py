from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbflow.operators import sharing
from curbflow.plans.fleet import SHAREABLE_RIDES_SQL, shareable_rides
from curbflow.sources.feeds import RIDE_EVENTS
from curbflow.storage import materialize
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import PENN_STATION, make_arrow_table, start, make_feed_df


def test_partners_match_all_pairs_reference_at_mixed_densities(spark, tmp_path):
    rng = random.Random(0)

    def make_ride(ride_id: int) -> dict:
        spread = rng.choice((0, 0.00001, 0.0001, 0.001, 0.01))
        locations = (
            tuple(degrees + rng.uniform(-spread, spread) for degrees in PENN_STATION)
            for _ in range(2)
        )
        return start(ride_id, rng.randrange(40), *locations)

    rides = map(make_ride, rng.sample(range(-1000, 1000), 1200))
    pq.write_table(make_arrow_table(RIDE_EVENTS, rides), RIDE_EVENTS.path_in(tmp_path))
    assert_matches_sql(
        shareable_rides(spark, str(tmp_path)), SHAREABLE_RIDES_SQL, str(tmp_path)
    )


def test_avoids_pairwise_comparison_of_rides_with_same_route_and_time(spark):
    partners_df = sharing.shareable_rides(
        make_feed_df(spark, RIDE_EVENTS, map(start, range(50_000)))
    )
    assert_same_rows(
        partners_df.groupBy("partner_ride_id").agg(F.count("*")), [(0, 49_999), (1, 1)]
    )


@pytest.fixture
def scattered_dir(tmp_path):
    """Write 2,000 rides with distinct routes, in clusters of five across several spatiotemporal regions."""
    rng = random.Random(1)

    def jitter(location: tuple, spread: float) -> tuple:
        return tuple(degrees + rng.uniform(-spread, spread) for degrees in location)

    centers = [
        (rng.uniform(0, 100), jitter(PENN_STATION, 0.04), jitter(PENN_STATION, 0.04))
        for _ in range(400)
    ]
    rides = (
        start(
            ride_id,
            minute + rng.uniform(0, 9),
            jitter(pickup, 0.002),
            jitter(dropoff, 0.003),
        )
        for ride_id, (minute, pickup, dropoff) in enumerate(centers * 5)
    )
    pq.write_table(make_arrow_table(RIDE_EVENTS, rides), RIDE_EVENTS.path_in(tmp_path))
    return str(tmp_path)


def test_avoids_tile_shuffle_and_limits_materialized_rows(
    spark, scattered_dir, monkeypatch, capsys
):
    materialized_dfs = []

    def materialize_spy(df):
        df.explain()
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(sharing, "materialize", materialize_spy)
    assert_matches_sql(
        shareable_rides(spark, scattered_dir), SHAREABLE_RIDES_SQL, scattered_dir
    )
    assert not re.search("Exchange .*tile", capsys.readouterr().out)
    assert sum(df.count() for df in materialized_dfs) <= 2 * 2000


def test_finds_partners_across_dense_region_boundaries(
    spark, scattered_dir, monkeypatch
):
    monkeypatch.setattr(sharing, "_MAX_REGION_RIDES", 100)
    assert_matches_sql(
        shareable_rides(spark, scattered_dir), SHAREABLE_RIDES_SQL, scattered_dir
    )
