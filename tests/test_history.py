from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from curbflow.plans.fleet import TAXI_DRIVER_HISTORY_SQL
from curbflow.sources import versioned
from curbflow.sources.feeds import RIDE_EVENTS
from curbflow.sources.versioned import KeyedTable, read_table
from curbflow.streaming.history import start_driver_history
from curbflow.streaming.replay import replay
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.rows import DAY_MS, NOON, make_arrow_table, start


def test_clock_skew_in_one_taxi_does_not_reprocess_history_of_other_taxis(
    spark, tmp_path, monkeypatch
):
    rides = [
        start(ride_id, minute=ride_id, driver_id=ride_id % 2) for ride_id in range(200)
    ]
    for day in (1, 2):
        arrived_at = NOON + day * DAY_MS
        rides.append(start(200 + day, event_time=arrived_at, arrived_at=arrived_at))
        rides.append(start(300 + day, event_time=0, taxi_id=1, arrived_at=arrived_at))
    pq.write_table(make_arrow_table(RIDE_EVENTS, rides), RIDE_EVENTS.path_in(tmp_path))
    original_fold = KeyedTable._fold
    change_counts = []

    def fold_spy(table, changes):
        change_counts.append(changes.count())
        return original_fold(table, changes)

    monkeypatch.setattr(KeyedTable, "_fold", fold_spy)
    replay(
        start_driver_history,
        RIDE_EVENTS.table(spark, str(tmp_path)),
        path=str(tmp_path / "history"),
    )
    assert max(change_counts) < 10
    assert_matches_sql(
        read_table(spark, tmp_path / "history"), TAXI_DRIVER_HISTORY_SQL, str(tmp_path)
    )


@pytest.mark.parametrize("few_keys_bytes", [0, 1000], ids=["many found", "few found"])
def test_key_lookup_on_large_table_returns_current_rows(
    spark, tmp_path, monkeypatch, few_keys_bytes
):
    monkeypatch.setattr(versioned, "_LARGE_BYTES", 0)
    monkeypatch.setattr(versioned, "_FEW_KEYS_BYTES", few_keys_bytes)

    def make_df(values: str):
        return spark.sql(f"VALUES {values}").toDF("key", "total")

    table = KeyedTable(spark, tmp_path, ["key"])
    table.append(make_df("(1, 10), (2, 20), (3, 30), (NULL, 40)"), 0)
    table.append(make_df("(1, 11)"), 1, removed=make_df("(2, 20)"))
    matched_df = table.matching(
        make_df("(1, 0), (1, 0), (2, 0), (9, 0), (NULL, 0)"), ["key"]
    )
    assert_same_rows(matched_df, [(1, 11), (None, 40)])
