from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import pytest

from curbflow.operators.rides import find_long_rides
from curbflow.plans.alerts import long_ride_alerts_expiring
from curbflow.sources.feeds import RIDE_EVENTS
from curbflow.streaming.alerts import (
    start_expiring_alerts,
    start_long_ride_alerts,
    start_missing_event_notices,
)
from tests.comparing import assert_same_rows
from tests.rows import (
    HOUR_MS,
    at,
    group_by_arrival_day,
    end,
    read_rows,
    start,
    make_feed_df,
)


def make_watermark_event(time_ms: int) -> dict:
    return end(-1, event_time=time_ms + 60_001)


def test_alerts_only_on_rides_over_two_hours_regardless_of_event_order(live):
    live.start(start_long_ride_alerts, RIDE_EVENTS)
    assert live.send(RIDE_EVENTS, start(1, 0), end(2, 1)) == []
    assert live.held("open_rides") == 2
    assert live.send(RIDE_EVENTS, end(1, 1), start(2, 0)) == []
    assert live.held("open_rides") == 0

    boundary_events = (
        start(5, 0),
        end(5, 120),
        start(6, 0),
        end(6, event_time=at(120) + 1),
    )
    alerts = live.send(
        RIDE_EVENTS, start(3, 0), end(3, 180), end(4, 180), *boundary_events
    )
    assert alerts == [(3, at(120), "end"), (6, at(120), "end")]
    assert live.send(RIDE_EVENTS, start(4, 0), start(1, 0), start(3, 0)) == [
        (4, at(120), "end")
    ]
    assert live.held("open_rides") == 0


def test_timer_fires_when_watermark_reaches_deadline(live):
    live.start(start_long_ride_alerts, RIDE_EVENTS)
    assert (
        live.send(
            RIDE_EVENTS, start(1, 0), start(2, 60), make_watermark_event(at(120) - 1)
        )
        == []
    )
    assert live.send(RIDE_EVENTS, make_watermark_event(at(120))) == [
        (1, at(120), "timer")
    ]
    assert live.send(RIDE_EVENTS, end(1, 5), start(3, -600)) == [(3, at(-480), "timer")]
    assert live.end_input() == [(2, at(180), "timer")]


def test_expiring_alerts_evict_all_ride_state(live):
    live.start(start_expiring_alerts, RIDE_EVENTS, retention=timedelta(hours=3))
    unmatched_start = start(1, 0)
    assert (
        live.send(RIDE_EVENTS, unmatched_start, end(2, 0), start(3, 0), end(3, 0)) == []
    )
    assert live.send(RIDE_EVENTS, make_watermark_event(at(180))) == [
        (unmatched_start["msg_id"], 1, "timer")
    ]
    assert live.held("open_rides") == 1
    assert live.end_input() == []
    assert live.held("open_rides") == 0


def test_rejects_retention_shorter_than_duration_limit(live):
    with pytest.raises(ValueError, match="retention"):
        live.start(start_expiring_alerts, RIDE_EVENTS, retention=timedelta(hours=1))


def test_expiring_alerts_match_reference_implementation(spark, awkward_dir):
    expected = []
    state = {}
    max_event_time = -math.inf
    for batch in [*group_by_arrival_day(read_rows(RIDE_EVENTS, awkward_dir)), []]:
        max_event_time = max(
            max_event_time,
            max((event["event_time"] for event in batch), default=math.inf),
        )
        watermark = max_event_time - 60_001
        for event in batch:
            state.setdefault(event["ride_id"], {}).setdefault(event["is_start"], event)
        for ride_id, ride in list(state.items()):
            start_event = ride.get(True)
            end_event = ride.get(False)
            if start_event and not start_event.get("alerted"):
                deadline = start_event["event_time"] + 2 * HOUR_MS
                if (
                    end_event["event_time"] > deadline
                    if end_event
                    else watermark >= deadline
                ):
                    start_event["alerted"] = True
                    expected.append(
                        (
                            start_event["msg_id"],
                            ride_id,
                            "end" if end_event else "timer",
                        )
                    )
            if (
                max(event["event_time"] for event in ride.values()) + 6 * HOUR_MS
                <= watermark
            ):
                del state[ride_id]

    assert_same_rows(long_ride_alerts_expiring(spark, awkward_dir), expected)


def test_missing_event_notice_is_emitted_only_after_timeout(live):
    live.start(start_missing_event_notices, RIDE_EVENTS)
    unmatched_end = end(2, arrived_at=at(0))
    assert (
        live.send(
            RIDE_EVENTS,
            start(1, arrived_at=at(0)),
            unmatched_end,
            end(2, arrived_at=at(360)),
        )
        == []
    )
    notices = live.send(
        RIDE_EVENTS, end(1, arrived_at=at(360)), end(1, arrived_at=at(360) + 1)
    )
    assert notices == [(2, "START", unmatched_end["msg_id"], 0, at(360))]
    assert live.send(RIDE_EVENTS, start(2, arrived_at=at(400))) == []
    assert live.end_input() == []


def test_find_long_rides_accepts_duration_limit_and_as_of_time(spark):
    rows = [
        start(1, 0),
        start(2, 0),
        start(3, 1),
        start(4, 60),
        end(4, 120),
        end(2, 0),
        end(3, 180),
    ]
    events = make_feed_df(spark, RIDE_EVENTS, rows)
    assert_same_rows(
        find_long_rides(events).select("ride_id", "status"),
        [(1, "open"), (3, "finished")],
    )
    snapshot = find_long_rides(
        events,
        timedelta(minutes=30),
        as_of=datetime(2020, 1, 1, 12, 29, tzinfo=timezone.utc),
    )
    assert_same_rows(
        snapshot.select("ride_id", "status"), [(3, "finished"), (4, "finished")]
    )
