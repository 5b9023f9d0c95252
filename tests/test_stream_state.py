"""Tests for output timing and state eviction in the counting and deduplication jobs."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import functions as F

from curbflow.sources.feeds import KEYED_EVENTS, RIDE_EVENTS
from curbflow.streaming.counts import start_driver_counts
from curbflow.streaming.firsts import start_first_events, start_resend_filter
from curbflow.streaming.sessions import start_active_counts, start_timed_out_bursts
from curbflow.streaming.windows import start_keyed_counts
from tests.rows import NOON, at, end, make_message, start


def make_keyed_event(key: str | None, offset_ms: int) -> dict:
    return make_message(event_key=key, ts=NOON + offset_ms)


def test_emits_only_changed_counts_and_preserves_session_conf(spark, live):
    original_conf = spark.conf.getAll
    live.start(start_driver_counts, RIDE_EVENTS)
    assert live.send(RIDE_EVENTS, start(1, driver_id=1), start(2, driver_id=2)) == [
        (1, 1),
        (2, 1),
    ]
    assert live.send(RIDE_EVENTS, end(1, driver_id=1)) == [(1, 2)]
    assert spark.conf.getAll == original_conf


def test_dedup_keeps_first_by_arrival_order_not_event_time(live):
    first = make_keyed_event("a", 900)
    live.start(start_first_events, KEYED_EVENTS)
    assert live.send(
        KEYED_EVENTS, make_keyed_event("a", 100), make_keyed_event(None, 0), first
    ) == [("a", first["msg_id"], NOON + 900)]
    assert live.send(KEYED_EVENTS, first, make_keyed_event("a", 0)) == []


def test_restart_with_backward_clock_skew_emits_no_duplicate_keys(live, monkeypatch):
    live.start(start_first_events, KEYED_EVENTS)
    assert len(live.send(KEYED_EVENTS, make_keyed_event("a", 0))) == 1
    live.stop()
    real_timestamp = F.current_timestamp()
    monkeypatch.setattr(
        F, "current_timestamp", lambda: real_timestamp - timedelta(hours=1)
    )
    live.start(start_first_events, KEYED_EVENTS)
    assert [
        row[0]
        for row in live.send(
            KEYED_EVENTS, make_keyed_event("a", 1), make_keyed_event("b", 1)
        )
    ] == ["b"]


def test_resend_filter_preserves_signed_zeros(live):
    live.start(start_resend_filter, RIDE_EVENTS)
    (output_row,) = live.send(
        RIDE_EVENTS, start(1, pickup=(-0.0, 0.0)), start(1, pickup=(-0.0, 0.0))
    )
    assert repr(output_row[3:5]) == "(-0.0, 0.0)"


def test_resend_filter_state_expires_after_one_day(live):
    event = start(1, pickup=(math.nan, None))
    live.start(start_resend_filter, RIDE_EVENTS)
    assert len(live.send(RIDE_EVENTS, event, event | make_message())) == 1
    assert [
        row[0]
        for row in live.send(RIDE_EVENTS, event | make_message(), start(2, 24 * 60))
    ] == [2]
    assert live.state_rows() == 1
    assert [row[0] for row in live.send(RIDE_EVENTS, start(3, 0), start(4, 1))] == [4]


def test_window_closes_when_watermark_reaches_window_end(live):
    live.start(start_keyed_counts, KEYED_EVENTS)
    assert (
        live.send(
            KEYED_EVENTS,
            make_keyed_event("a", 0),
            make_keyed_event("b", 24_999),
            make_keyed_event(None, 99_000),
        )
        == []
    )
    assert live.send(
        KEYED_EVENTS, make_keyed_event("a", 4_999), make_keyed_event("b", 25_000)
    ) == [("a", NOON + 5_000, 2)]
    assert live.state_rows() == 2


def test_timeout_emits_burst_and_resets_count(live):
    live.start(start_timed_out_bursts, KEYED_EVENTS, delay=timedelta(0))
    assert (
        live.send(
            KEYED_EVENTS, make_keyed_event("a", 1000), make_keyed_event("a", 1100)
        )
        == []
    )
    assert live.send(KEYED_EVENTS, make_keyed_event("a", 1201)) == [
        ("a", NOON + 1000, NOON + 1200, 2)
    ]
    assert live.end_input() == [("a", NOON + 1201, NOON + 1301, 1)]
    assert live.held("running_bursts") == 0


def test_inactive_driver_is_evicted_from_state_and_output(live):
    live.start(start_active_counts, RIDE_EVENTS, expiry=timedelta(hours=1))
    counts = live.send(
        RIDE_EVENTS,
        start(1, driver_id=1, arrived_at=at(0)),
        start(2, driver_id=2, arrived_at=at(60)),
    )
    assert [row[:2] for row in counts] == [(1, 1), (2, 1)]
    assert live.send(RIDE_EVENTS, end(2, driver_id=2, arrived_at=at(60) + 1)) == [
        (2, 2, at(60), at(60) + 1)
    ]
    assert live.held("active_counts") == 1
