from __future__ import annotations

import random
from datetime import timedelta

from pyspark.sql import functions as F

from curbflow.operators.pairing import (
    find_skewed_rides,
    salt_skewed_rides,
    match_all,
    pair_once,
)
from curbflow.sources.feeds import FARE_EVENTS, RIDE_EVENTS
from curbflow.storage import materialize
from curbflow.streaming.matching import start_bounded_matching
from curbflow.streaming.pairing import start_pairing, read_pending_rows
from tests.comparing import assert_same_rows
from tests.landing import RecordingSink
from tests.rows import MINUTE_MS, at, end, fare, start, make_feed_df


def ids(*messages: dict) -> tuple[int, ...]:
    return tuple(message["msg_id"] for message in messages)


def test_pairing_handles_either_arrival_order_and_clears_state(live):
    live.start(start_pairing, RIDE_EVENTS, FARE_EVENTS)
    end_event = end(2)
    ride_1 = start(1)
    fare_1 = fare(1)
    fare_2 = fare(2)
    ride_2 = start(2)
    assert live.send(RIDE_EVENTS, end_event, ride_1) == []
    assert_same_rows(
        read_pending_rows(live.run), [(1, "ride", ride_1["msg_id"], 0, at(0))]
    )
    assert live.send(FARE_EVENTS, fare_1, fare_2) == []
    assert [
        pair[:2]
        for pair in live.send(RIDE_EVENTS, end(9, arrived_at=fare_1["arrived_at"] + 1))
    ] == [ids(ride_1, fare_1)]

    live.stop()
    assert_same_rows(
        read_pending_rows(live.run), [(2, "fare", fare_2["msg_id"], 0, at(0))]
    )
    live.start(start_pairing, RIDE_EVENTS, FARE_EVENTS)
    assert live.declare("fares", ride_2["arrived_at"]) == []
    assert [pair[:2] for pair in live.send(RIDE_EVENTS, ride_2)] == [
        ids(ride_2, fare_2)
    ]
    assert read_pending_rows(live.run).isEmpty()


def test_pair_once_matches_out_of_order_rides_and_fares(spark):
    rides = {n: start(n) for n in (1, 4, 3, 2)}
    fares = {n: fare(n) for n in (2, 4, 1, 3)}
    pairs_df = pair_once(
        make_feed_df(spark, RIDE_EVENTS, rides.values()),
        make_feed_df(spark, FARE_EVENTS, fares.values()),
    )
    assert_same_rows(
        pairs_df.select("ride_msg_id", "fare_msg_id"),
        [ids(rides[n], fares[n]) for n in rides],
    )


def test_pair_once_with_hot_key_matches_single_slot_buffer_reference(spark):
    rng = random.Random(3)
    messages = [
        rng.choice((start, fare))(rng.choice((0, 0, rng.randrange(200))))
        for _ in range(3000)
    ]
    expected, pending_by_ride = [], {}
    for message in messages:
        pending = pending_by_ride.pop(message["ride_id"], None)
        if pending and ("tip" in pending) != ("tip" in message):
            expected.append(
                ids(pending, message) if "tip" in message else ids(message, pending)
            )
        else:
            pending_by_ride[message["ride_id"]] = message

    events_df = make_feed_df(
        spark, RIDE_EVENTS, (message for message in messages if "tip" not in message)
    )
    fares_df = make_feed_df(
        spark, FARE_EVENTS, (message for message in messages if "tip" in message)
    )
    assert_same_rows(
        pair_once(events_df, fares_df).select("ride_msg_id", "fare_msg_id"), expected
    )


def test_match_all_emits_each_combination_once_for_skewed_rides(spark):
    counts = {1: (1100, 600), 2: (1, 1600), 3: (1600, 2), 4: (2, 2), 5: (700, 0)}
    events_df = make_feed_df(
        spark,
        RIDE_EVENTS,
        (start(ride) for ride, (count, _) in counts.items() for _ in range(count)),
    )
    fares_df = make_feed_df(
        spark,
        FARE_EVENTS,
        (fare(ride) for ride, (_, count) in counts.items() for _ in range(count)),
    )
    match_counts_df = (
        match_all(events_df, fares_df)
        .groupBy("ride_id", "match_cnt")
        .agg(F.count("*"), F.count_distinct("ride_msg_id", "fare_msg_id"))
    )
    assert_same_rows(
        match_counts_df,
        [(ride, a * b, a * b, a * b) for ride, (a, b) in counts.items() if b],
    )


def test_salting_covers_all_skewed_rides_regardless_of_count(spark):
    df = spark.range(10_050 * 501).select(
        (F.col("id") % 10_050).alias("ride_id"), F.col("id").alias("msg_id")
    )
    messages_df = df.withColumn("is_fare", F.lit(False))
    salted_df = salt_skewed_rides(
        messages_df, materialize(find_skewed_rides(messages_df))
    )
    assert salted_df.select("ride_id", "ride_lane").distinct().count() == 2 * 10_050


def test_bounded_matching_evicts_state_when_idle_feed_is_declared_up_to_date(live):
    unmatched = RecordingSink()
    live.start(
        start_bounded_matching, RIDE_EVENTS, FARE_EVENTS, unmatched_sink=unmatched
    )
    live.send(RIDE_EVENTS, start(1, arrived_at=at(0)), end(1, arrived_at=at(200)))
    live.declare("fares", at(200))
    assert [row[:2] for row in unmatched.take()] == [(1, "no_fare")]
    assert live.held("recent_rows") == 0


def test_bounded_matching_emits_unmatched_rows_after_both_feeds_pass_time_bound(live):
    unmatched = RecordingSink()
    live.start(
        start_bounded_matching,
        RIDE_EVENTS,
        FARE_EVENTS,
        unmatched_sink=unmatched,
        bound=timedelta(hours=1),
    )
    live.send(
        RIDE_EVENTS,
        start(1, arrived_at=at(0)),
        start(2, arrived_at=at(0)),
        start(3, arrived_at=at(70)),
    )
    matched = live.send(
        FARE_EVENTS, fare(1, arrived_at=at(60)), fare(2, arrived_at=at(70))
    )
    assert [row[:2] for row in matched] == [(1, "matched")]
    assert [row[:2] for row in unmatched.take()] == [(2, "no_fare")]
    assert live.end_input() == []
    assert [row[:2] for row in unmatched.take()] == [(2, "no_start"), (3, "no_fare")]


def test_bounded_matching_reports_matched_and_unmatched_rows_for_salted_ride(live):
    rides = [start(1, arrived_at=at(10 * n)) for n in range(1200)]
    fares = [fare(1, arrived_at=at(7 * n)) for n in range(1200)]
    expected = [
        ids(r, f)
        for r in rides
        for f in fares
        if abs(r["arrived_at"] - f["arrived_at"]) <= 2 * MINUTE_MS
    ]
    matched_ids = {msg_id for pair in expected for msg_id in pair}

    unmatched = RecordingSink()
    live.start(
        start_bounded_matching,
        RIDE_EVENTS,
        FARE_EVENTS,
        unmatched_sink=unmatched,
        bound=timedelta(minutes=2),
    )
    matched = (
        live.send(RIDE_EVENTS, *rides)
        + live.send(FARE_EVENTS, *fares)
        + live.end_input()
    )
    assert_same_rows([row[2:4] for row in matched], expected)
    assert sorted(row[2] or row[3] for row in unmatched.take()) == sorted(
        set(ids(*rides, *fares)) - matched_ids
    )
