"""Boundary and tie-breaking tests for the built-in queries, using small inputs with hand-computed results."""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from curbflow.catalog import discover_queries
from curbflow.sources.feeds import (
    FARE_EVENTS,
    KEYED_EVENTS,
    LANDMARKS,
    RIDE_EVENTS,
    WORD_EVENTS,
)
from tests.comparing import assert_same_rows
from tests.concurrently import submit_selected_cases
from tests.rows import (
    DAY_MS,
    HOUR_MS,
    NOON,
    NORTH_POLE,
    make_arrow_table,
    at,
    cell_point,
    end,
    fare,
    make_message,
    start,
)

FEED_BY_FIELD = {
    "is_start": RIDE_EVENTS,
    "tip": FARE_EVENTS,
    "ts": KEYED_EVENTS,
    "word": WORD_EVENTS,
    "lon": LANDMARKS,
}
NEXT_DAY = NOON + DAY_MS
PENN_STATION_CELL = 49789


class Case(NamedTuple):
    given: list[dict]
    columns: str
    expected: list[tuple]


def make_word_events(*words: str | None) -> list[dict]:
    return [
        make_message(msg_id=msg_id, taxi_id=0, word=word)
        for msg_id, word in enumerate(words)
    ]


CASES = {
    "overlapping_rides": Case(
        [
            start(1, 0),
            end(1, 10),
            start(2, 10),
            end(2, 20),
            start(3, 9),
            end(3, 11),
            start(4, 5),
            end(4, 5),
        ]
        + [start(5, 0, driver_id=1), end(5, 20), start(2, 0), start(6, 1)],
        "ride_id bigint, driver_id bigint, overlap_cnt bigint",
        [(1, 0, 1), (2, 0, 1), (3, 0, 2)],
    ),
    "taxi_empty_legs": Case(
        [
            start(2, 0, pickup=(-74.0, 41.0)),
            start(1, 0, dropoff=(-74.0, 40.5)),
            end(1, 3),
            start(3, 9, NORTH_POLE),
        ],
        "ride_id bigint, taxi_id bigint, previous_ride_id bigint, idle_ms bigint, empty_km double",
        [(2, 0, 1, -180_000, 55.125), (3, 0, 2, None, None)],
    ),
    "rides_in_progress": Case(
        [
            start(1, 0, passenger_cnt=3),
            end(1, 2),
            start(2, 0.5, passenger_cnt=-1),
            end(2, 1.5),
        ]
        + [start(3, 5.1), end(3, 5.9), start(4, 200, passenger_cnt=None)],
        "minute_ms bigint, ride_cnt bigint, passenger_sum bigint",
        [
            (at(0), 1, 3),
            (at(1), 2, 3),
            *((at(minute), 1, 0) for minute in range(200, 320)),
        ],
    ),
    "daily_revenue_rollup": Case(
        [
            fare(1, tip=9.0),
            fare(1, payment_type=" cAsh ", tip=1.0, tolls=math.nan, total_fare=4.0),
        ]
        + [fare(2, 720, payment_type="CASH\t", tip=-2.0, total_fare=None)],
        "fare_day string, payment_kind string, fare_cnt bigint, tip_sum double, tolls_sum double, fare_sum double",
        [
            (*group, 1, 1.0, 0.0, 4.0)
            for group in (
                ("2020-01-01", "CASH"),
                ("2020-01-01", "ALL"),
                ("ALL", "CASH"),
            )
        ]
        + [
            (*group, 1, -2.0, 0.0, 0.0)
            for group in (
                ("2020-01-02", "OTHER"),
                ("2020-01-02", "ALL"),
                ("ALL", "OTHER"),
            )
        ]
        + [("ALL", "ALL", 2, -1.0, 0.0, 4.0)],
    ),
    "long_ride_revenue": Case(
        [
            start(1),
            end(1, 120),
            start(2),
            end(2, event_time=at(120) + 1),
            start(3),
            end(4, 500),
        ]
        + [
            start(5, driver_id=1),
            end(5, 120),
            *(fare(ride, total_fare=2.0**ride) for ride in (1, 2, 3, 4)),
            fare(3),
        ],
        "driver_id bigint, ride_cnt bigint, long_cnt bigint, unfinished_cnt bigint, flagged_fare_sum double, "
        "fare_sum double",
        [(0, 3, 1, 1, 12.0, 14.0)],
    ),
    "tips_by_start_cell": Case(
        [
            *map(start, (1, 2, 3, 4, 5)),
            start(6, dropoff=NORTH_POLE),
            fare(1, tip=3.0, total_fare=10.0),
        ]
        + [
            fare(2, total_fare=2.0),
            fare(3, tip=-1.0, total_fare=5.0),
            fare(4, tip=1.0),
            fare(6, total_fare=1.0),
        ]
        + [fare(4, tip=1.0, total_fare=5.0)],
        "start_cell int, ride_cnt bigint, mean_tip double, tip_share double",
        [(PENN_STATION_CELL, 2, 1.5, 0.25)],
    ),
    "ride_fare_reconciliation": Case(
        [
            start(1),
            end(1),
            fare(1),
            start(2, 1),
            end(2, 0, taxi_id=5),
            fare(2, 0),
            fare(2, 1, driver_id=3),
            fare(3),
        ],
        "ride_id bigint, start_cnt bigint, end_cnt bigint, fare_cnt bigint, time_differs boolean, "
        "driver_differs boolean, taxi_differs boolean, ends_before_start boolean",
        [
            (2, 1, 1, 2, True, False, True, True),
            (3, 0, 0, 1, False, False, False, False),
        ],
    ),
    "watermark_bounded": Case(
        [
            start(1),
            *(
                start(2, event_time=NOON - ms, arrived_at=NEXT_DAY)
                for ms in (60_001, 60_000, 1, 0)
            ),
        ]
        + [
            fare(),
            fare(start_time=NOON - 1, arrived_at=NEXT_DAY),
            make_message(event_key=None, ts=NOON),
        ],
        "feed string, delivery_date date, watermark_ms bigint, row_cnt bigint, late_cnt bigint, tolerated_cnt bigint",
        [(feed, date(2020, 1, 1), None, 1, 0, 0) for feed in ("ride", "fare", "keyed")]
        + [
            ("ride", date(2020, 1, 2), NOON - 60_001, 4, 1, 2),
            ("fare", date(2020, 1, 2), NOON - 1, 1, 1, 0),
        ],
    ),
    "watermark_delay_tradeoff": Case(
        [start(1, event_time=NOON - ms) for ms in (5, 0, 20_000, 60_001)],
        "feed string, delay_s int, late_cnt bigint, row_cnt bigint, max_disorder_ms bigint",
        [
            ("ride", *late, 4, 60_001)
            for late in ((0, 2), (20, 1), (60, 1), (120, 0), (3600, 0), (86400, 0))
        ],
    ),
    "hourly_winner_restatement": Case(
        [
            fare(1, driver_id=2, tip=1.0),
            fare(2, driver_id=1, tip=1.0),
            fare(3, 60, driver_id=3),
        ]
        + [fare(1, 59, driver_id=2, tip=5.0, arrived_at=NEXT_DAY)],
        "window_end_ms bigint, published_driver_id bigint, published_tip_sum double, settled_driver_id bigint, "
        "settled_tip_sum double, winner_changed boolean",
        [(at(60), 1, 1.0, 2, 5.0, True), (at(120), 3, 0.0, 3, 0.0, False)],
    ),
    "rolling_max_by": Case(
        [
            fare(driver_id=driver, tip=tip)
            for driver, tip in ((5, 1.0), (9, None), (3, 2.0), (5, 1.0))
        ],
        "window_end_ms bigint, driver_id bigint, tip_sum double, step_no bigint, best_driver_id bigint, "
        "best_tip_sum double",
        [
            (at(60), 5, 2.0, 1, 5, 2.0),
            (at(60), 9, 0.0, 2, 5, 2.0),
            (at(60), 3, 2.0, 3, 3, 2.0),
        ],
    ),
    "top_destinations_by_cell": Case(
        [
            start(ride, 0, cell_point(1, 0), cell_point(x, 0))
            for ride, x in [*enumerate((9, 9, 4, 3, 1)), (0, 4)]
        ],
        "start_cell int, rank_no int, end_cell int, ride_cnt bigint, origin_ride_cnt bigint",
        [(1, 1, 9, 2, 5), (1, 2, 1, 1, 5), (1, 3, 3, 1, 5)],
    ),
    "minutes_by_start_cell": Case(
        [
            start(1),
            end(1, event_time=NOON + 119_000),
            start(2),
            end(2, -0.5),
            start(3),
            end(3, -1),
            start(4),
        ],
        "ride_id bigint, start_cell int, ride_minutes bigint, cell_max_minutes bigint",
        [
            (1, PENN_STATION_CELL, 1, 1),
            (2, PENN_STATION_CELL, 0, 1),
            (3, PENN_STATION_CELL, -1, 1),
        ],
    ),
    "order_ride_events": Case(
        [
            end(1, msg_id=1),
            start(3, msg_id=2),
            start(2, msg_id=4, driver_id=7),
            start(2, msg_id=3),
        ]
        + [end(9, -1, msg_id=5)],
        "msg_id bigint, ride_id bigint, is_start boolean, event_time timestamp, driver_id bigint, overall_pos bigint, "
        "driver_pos bigint",
        [
            (5, 9, False, at(-1), 0, 1, 1),
            (3, 2, True, NOON, 0, 2, 2),
            (4, 2, True, NOON, 7, 3, 1),
        ]
        + [(2, 3, True, NOON, 0, 4, 3), (1, 1, False, NOON, 0, 5, 4)],
    ),
    "event_time_columns": Case(
        [
            start(1, msg_id=1),
            end(1, msg_id=2, event_time=-1),
            fare(1, msg_id=3, start_time=NOON - 1),
        ],
        "feed string, msg_id bigint, ride_id bigint, event_ms bigint, window_last_ms bigint, deadline_ms bigint",
        [("ride", 1, 1, NOON, at(60) - 1, at(120)), ("ride", 2, 1, -1, -1, None)]
        + [("fare", 3, 1, NOON - 1, NOON - 1, None)],
    ),
    "rides_near_point": Case(
        [
            start(1, 0, (-74.0, 41.0), (-74.0, 40.5), msg_id=1),
            end(1, dropoff=(-74.0, 40.5), msg_id=2),
        ]
        + [
            dict(landmark_id=n, lon=-74.0, lat=40.5, radius_km=km)
            for n, km in enumerate((0, 55.125, math.inf))
        ],
        "landmark_id bigint, msg_id bigint, ride_id bigint, is_start boolean, distance_km double",
        [(0, 2, 1, False, 0.0), (1, 2, 1, False, 0.0), (1, 1, 1, True, 55.125)],
    ),
    "split_words": Case(
        make_word_events("a,,b,,", ",,,", "", None, ", "),
        "msg_id bigint, piece_no int, piece string",
        [(0, 1, "a"), (0, 2, ""), (0, 3, "b"), (2, 1, ""), (4, 1, ""), (4, 2, " ")],
    ),
    "filter_length": Case(
        make_word_events("abc", "abc ", "😀😀", "😀a", None),
        "msg_id bigint, word string, unit_cnt int",
        [(1, "abc ", 4), (2, "😀😀", 4)],
    ),
    "side_output_split": Case(
        make_word_events(" a", None),
        "tag string, msg_id bigint, payload string",
        [
            ("main", 0, " a"),
            ("side", 0, "sideout- a"),
            ("main", 1, None),
            ("side", 1, "sideout-null"),
        ],
    ),
    "custom_flat_map_hour_slices": Case(
        [start(1, 59), end(1, 120), start(2, 5), end(2, 5), start(3)],
        "ride_id bigint, window_end_ms bigint, taxi_id bigint, occupied_ms bigint",
        [(1, at(60), 0, 60_000), (1, at(120), 0, HOUR_MS)],
    ),
    "shareable_rides": Case(
        [
            start(5, 0),
            start(7, 5),
            start(3, 5),
            start(1, event_time=at(10) + 1),
            start(2, 5, dropoff=cell_point(0, 0)),
        ],
        "ride_id bigint, partner_ride_id bigint, pickup_km double, dropoff_km double, gap_ms bigint",
        [(5, 3, 0.0, 0.0, 300_000), (7, 3, 0.0, 0.0, 0), (3, 5, 0.0, 0.0, -300_000)],
    ),
    "taxi_driver_history": Case(
        [
            start(1, 0, driver_id=1),
            start(2, 10, driver_id=2),
            start(3, 20, driver_id=1),
            start(5, 30, driver_id=3),
        ]
        + [
            start(2, 10, taxi_id=9, arrived_at=NEXT_DAY),
            start(4, 30, driver_id=4, arrived_at=NEXT_DAY),
        ],
        "taxi_id bigint, first_ride_id bigint, driver_id bigint, ride_cnt bigint, valid_from timestamp, "
        "valid_to timestamp",
        [
            (0, 1, 1, 2, at(0), at(30)),
            (0, 4, 4, 1, at(30), at(30)),
            (0, 5, 3, 1, at(30), None),
        ]
        + [(9, 2, 0, 1, at(10), None)],
    ),
    "tip_payout_ledger": Case(
        [fare(1, tip=7.0), fare(1, tip=2.0), fare(2, tip=None, driver_id=2)]
        + [
            fare(1, tip=2.0, driver_id=1, arrived_at=NEXT_DAY),
            fare(2, tip=-0.0, driver_id=2, arrived_at=NEXT_DAY),
        ],
        "delivery_date date, driver_id bigint, service_date date, booked_cnt bigint, reversed_cnt bigint, "
        "tip_change double, tip_balance double",
        [
            (date(2020, 1, day), driver, date(2020, 1, 1), *ledger_values)
            for day, driver, *ledger_values in [
                (1, 0, 1, 0, 2.0, 2.0),
                (1, 2, 1, 0, 0.0, 0.0),
                (2, 0, 0, 1, -2.0, 0.0),
            ]
            + [(2, 1, 1, 0, 2.0, 2.0)]
        ],
    ),
    "printed_results": Case(
        [start(1, 0, (-74.0, 41.0), (-74.0, 40.5)) for _ in range(2)]
        + [fare(1, payment_type="a\r\nb", tip=0.1)],
        "job string, line string, line_cnt bigint",
        [
            (
                "ride_cleansing",
                "1,START,2020-01-01T12:00:00Z,-74.0,41.0,-74.0,40.5,1,0,0",
                2,
            ),
            (
                "rides_and_fares",
                "<1,START,2020-01-01T12:00:00Z,-74.0,41.0,-74.0,40.5,1,0,0 / 1,0,0,2020-01-01T12:00:00Z,a\r",
                1,
            ),
            ("rides_and_fares", "b,0.1,0.0,0.0>", 1),
            ("hourly_max_tips", f"({at(60)},0,0.1)", 1),
            ("long_ride_alerts", "1", 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edges")

    def run_case(name: str) -> None:
        case = CASES[name]
        (root / name).mkdir()
        for field, feed in FEED_BY_FIELD.items():
            pq.write_table(
                make_arrow_table(feed, (row for row in case.given if field in row)),
                feed.path_in(root / name),
            )
        result_df = discover_queries()[name](spark, str(root / name))
        assert ", ".join(map(" ".join, result_df.dtypes)) == case.columns
        assert_same_rows(result_df, case.expected)

    yield from submit_selected_cases(request, run_case)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_schema_and_rows(request, results, name):
    results[request.node.name].result()
