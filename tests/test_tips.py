from __future__ import annotations

from datetime import timedelta

import pytest

from curbflow.sources.feeds import FARE_EVENTS
from curbflow.streaming import tips
from tests.comparing import assert_same_rows
from tests.landing import RecordingSink, land
from tests.rows import at, fare


def make_fare_with_tip(driver_id: int, minute: float, tip: float) -> dict:
    return fare(minute=minute, driver_id=driver_id, tip=tip)


@pytest.mark.parametrize(
    ("paid", "expected"),
    [
        ([(1, 0, 1.0)], [(at(60), 1, 1.0)]),
        (
            [(1, 0, 1.0), (1, 15, 5.0), (1, 90, 10.0)],
            [(at(60), 1, 6.0), (at(120), 1, 10.0)],
        ),
        (
            [(1, 0, 6.0), (1, 90, 10.0), (2, 90, 20.0), (3, 70, 0.0)],
            [(at(60), 1, 6.0), (at(120), 2, 20.0)],
        ),
        ([(9, 60, 2.0), (8, 60, 2.0), (7, 60, None)], [(at(120), 8, 2.0)]),
    ],
    ids=[
        "labeled by its end",
        "summed per hour",
        "largest of the drivers",
        "tie on the hour",
    ],
)
def test_computes_hourly_top_driver(spark, tmp_path, paid, expected):
    land(tmp_path, FARE_EVENTS, (make_fare_with_tip(*row) for row in paid))
    assert_same_rows(
        tips.compute_top_drivers(spark, str(tmp_path / FARE_EVENTS.name), "batch"),
        expected,
    )


def test_hourly_window_is_emitted_once_on_close(live):
    live.start(tips.start_closed_winners, FARE_EVENTS)
    assert (
        live.send(
            FARE_EVENTS, make_fare_with_tip(1, 0, 1.0), make_fare_with_tip(2, 59, 4.0)
        )
        == []
    )
    assert live.send(
        FARE_EVENTS, make_fare_with_tip(1, 15, 5.0), make_fare_with_tip(3, 60, 2.0)
    ) == [(at(60), 1, 6.0)]
    assert live.state_rows() == 1
    assert live.send(FARE_EVENTS, make_fare_with_tip(2, 59, 100.0)) == []
    assert live.end_input() == [(at(120), 3, 2.0)]


def test_fare_behind_watermark_goes_to_late_sink_even_in_open_window(live):
    late_sink = RecordingSink()
    live.start(tips.start_on_time_totals, FARE_EVENTS, late_sink=late_sink)
    assert (
        live.send(
            FARE_EVENTS, make_fare_with_tip(1, 0, 1.0), make_fare_with_tip(1, 30, 5.0)
        )
        == []
    )

    late_fare = make_fare_with_tip(1, 10, 50.0)
    assert live.send(
        FARE_EVENTS,
        late_fare,
        make_fare_with_tip(1, 30, 2.0),
        make_fare_with_tip(2, 60, 3.0),
    ) == [(at(60) - 1, 1, 8.0)]
    assert [(row[0], row[-1]) for row in late_sink.take()] == [
        (late_fare["msg_id"], at(30) - 1)
    ]
    assert live.held("open_totals") == 1
    assert live.end_input() == [(at(120) - 1, 2, 3.0)]
    assert late_sink.take() == []


def test_late_fare_updates_only_its_own_window(live):
    live.start(tips.start_revised_winners, FARE_EVENTS)
    first_batch = live.send(
        FARE_EVENTS,
        make_fare_with_tip(1, 0, 3.0),
        make_fare_with_tip(2, 0, 2.0),
        make_fare_with_tip(1, 200, 1.0),
    )
    assert first_batch == [(at(60), 1, 3.0), (at(240), 1, 1.0)]
    assert live.send(FARE_EVENTS, make_fare_with_tip(1, 5, -2.0)) == [(at(60), 2, 2.0)]


@pytest.mark.parametrize(
    "outer", [timedelta(minutes=90), timedelta(minutes=30), timedelta(0)]
)
def test_outer_window_must_be_multiple_of_inner_window(live, outer):
    with pytest.raises(ValueError, match="multiple"):
        live.start(tips.start_cascade, FARE_EVENTS, outer=outer)
