from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.operators import custom, recipes
from curbflow.plans.custom import (
    CUSTOM_SETUP_NEAREST_LANDMARK_SQL,
    CUSTOM_TWO_STREAM_UNPAID_RIDES_SQL,
    custom_map_geohash,
)
from curbflow.sources.feeds import FARE_EVENTS, KEYED_EVENTS, LANDMARKS, RIDE_EVENTS
from curbflow.sources.sinks import FolderSink
from curbflow.streaming.co_process import start_unpaid_rides
from curbflow.streaming.keyed_process import process_keyed, start_silent_taxis
from curbflow.streaming.run import run_to_completion
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.landing import RecordingSink
from tests.rows import at, fare, read_rows, make_message, start, make_feed_df


def reference_geohash(lon: float, lat: float) -> str:
    ranges, bits = [[-180.0, 180.0], [-90.0, 90.0]], ""
    for step in range(30):
        bounds = ranges[step % 2]
        is_upper = (lon, lat)[step % 2] >= sum(bounds) / 2
        bounds[not is_upper] = sum(bounds) / 2
        bits += str(int(is_upper))
    return "".join(
        geo.GEOHASH_ALPHABET[int(bits[index : index + 5], 2)]
        for index in range(0, 30, 5)
    )


def test_geohash_counts_match_bisection_reference(spark, awkward_dir):
    passengers = defaultdict(list)
    for event in read_rows(RIDE_EVENTS, awkward_dir):
        lon, lat = event["start_lon"], event["start_lat"]
        if (
            event["is_start"]
            and None not in (lon, lat)
            and -180 <= lon < 180
            and -90 <= lat < 90
        ):
            passengers[reference_geohash(lon, lat)].append(event["passenger_cnt"] or 0)
    assert "s00000" in passengers
    expected = [(key, len(counts), sum(counts)) for key, counts in passengers.items()]
    assert_same_rows(custom_map_geohash(spark, awkward_dir), expected)


def test_filter_key_and_flat_map_accept_python_udfs(spark):
    df = spark.range(5)
    is_odd = F.udf(lambda row: row.id % 2 == 1, "boolean")
    label = F.udf(lambda row: f"n{row.id}", "string")
    assert_same_rows(
        custom.filter_and_key(df, is_odd, label, "label").count(),
        [("n1", 1), ("n3", 1)],
    )
    expand_row = F.udf(
        lambda row: [(row.id, n) for n in range(row.id - 2)],
        "array<struct<a: int, b: int>>",
    )
    assert_same_rows(
        custom.flat_map(df, expand_row, "id bigint, step int"), [(3, 0), (4, 0), (4, 1)]
    )


def test_setup_runs_once_per_task(spark):
    def count_calls(calls: list, batch):
        calls.append(len(batch))
        return batch.assign(id=len(calls))

    mapped = custom.map_with_setup(
        spark.range(0, 50_000, numPartitions=2), list, count_calls, "id bigint"
    )
    assert_same_rows(
        mapped.groupBy("id").count(), [(1, 20_000), (2, 20_000), (3, 10_000)]
    )


def test_row_level_operators_support_streaming(live):
    def repeat_per_passenger(event):
        return F.array_repeat(F.struct(event.ride_id), event.passenger_cnt.cast("int"))

    def start_job(events, *, sink, run):
        passengers = custom.flat_map(events, repeat_per_passenger, "id bigint")
        shifted = custom.map_with_setup(
            passengers, lambda: 10, lambda offset, batch: batch + offset, "id bigint"
        )
        counts = custom.filter_and_key(
            shifted, lambda row: row.id > 11, lambda row: row.id, "id"
        ).count()
        return run.start(counts, sink, mode="update")

    live.start(start_job, RIDE_EVENTS)
    assert live.send(
        RIDE_EVENTS, start(1), start(2, passenger_cnt=3), start(3, passenger_cnt=0)
    ) == [(12, 3)]


def test_nearest_landmarks_by_join_match_sql(spark, awkward_dir):
    events = RIDE_EVENTS.table(spark, awkward_dir)
    landmarks = LANDMARKS.table(spark, awkward_dir)
    labeled = recipes.find_nearest_landmarks_by_join(events, landmarks)
    assert_matches_sql(labeled, CUSTOM_SETUP_NEAREST_LANDMARK_SQL, awkward_dir)


def test_nearest_landmarks_uses_map_in_pandas_with_thousands_of_landmarks(
    spark, capsys
):
    landmarks = [
        {"landmark_id": n, "lon": -74 + n / 10_000, "lat": 40.75} for n in range(2001)
    ]
    labeled = recipes.find_nearest_landmarks(
        make_feed_df(spark, RIDE_EVENTS, [start(1)]),
        make_feed_df(spark, LANDMARKS, landmarks),
    )
    labeled.explain()
    assert "MapInPandas" in capsys.readouterr().out
    assert_same_rows(labeled.select("landmark_id"), [(53,)])


def test_high_cardinality_window_aggregates_without_collect_list(spark, capsys):
    driver_id = F.when(F.col("id") > 2, 7).cast("long").alias("driver_id")
    fares = spark.range(1_000_004).select(driver_id, F.col("id").alias("tip"))
    spreads = recipes.TIP_SPREAD.apply(
        fares.withColumn("start_time", F.timestamp_millis(F.lit(0)))
    )
    spreads.explain()
    assert "collect_list" not in capsys.readouterr().out
    assert_same_rows(
        spreads.drop("window_end_ms"),
        [(None, 3, 1.0, 1.0), (7, 1_000_001, 500_003.0, 250_000.0)],
    )


def test_handlers_clear_state_regardless_of_arrival_order(live):
    live.start(start_unpaid_rides, RIDE_EVENTS, FARE_EVENTS)
    ride_1 = start(1, taxi_id=1)
    fare_2 = fare(2, taxi_id=2)
    fare_1 = fare(1, taxi_id=1)
    ride_2 = start(2, taxi_id=2)
    assert live.send(RIDE_EVENTS, ride_1, ride_2) + live.send(FARE_EVENTS, fare_2) == []
    assert live.held("key_state") == 2
    assert live.send(FARE_EVENTS, fare_1) == [
        ("ride", ride_1["msg_id"], 1, 1, "paid", fare_1["msg_id"], 2)
    ]
    assert live.end_input() == [
        ("fare", fare_2["msg_id"], 2, 2, "paid", ride_2["msg_id"], 2)
    ]
    assert live.held("key_state") == 0


def test_splitting_hot_key_into_chunks_preserves_results(spark, awkward_dir):
    streams = (feed.stream(spark, awkward_dir) for feed in (RIDE_EVENTS, FARE_EVENTS))
    sink = FolderSink(spark)
    run_to_completion(start_unpaid_rides, *streams, sink=sink, stretch_rows=3)
    assert_matches_sql(sink.read(), CUSTOM_TWO_STREAM_UNPAID_RIDES_SQL, awkward_dir)


def test_pickups_are_unlabeled_without_landmarks(spark):
    labeled = recipes.find_nearest_landmarks(
        make_feed_df(spark, RIDE_EVENTS, [start(1)]), make_feed_df(spark, LANDMARKS, [])
    )
    assert_same_rows(labeled.drop("msg_id"), [(1, None, None)])


def test_timers_fire_between_rows_and_on_watermark_advance(live):
    def on_event(ctx, event):
        count, due_ms = ctx.state or (0, None)
        ctx.cancel_timer(due_ms)
        ctx.set_timer(event.time_ms + 100)
        ctx.state = (count + 1, event.time_ms + 100)

    def on_timeout(ctx, due_ms):
        yield ctx.key, ctx.state[0], due_ms - at(0)
        ctx.clear_state()

    def start_job(events, *, sink, run):
        watermarked = (
            events.withWatermark("ts", "0 seconds")
            .withColumn("time_ms", F.unix_millis("ts"))
            .drop("ts")
        )
        counts = process_keyed(
            [(watermarked, on_event)],
            "event_key",
            state_schema="count int, due_ms bigint",
            output_schema="key string, count int, due_ms bigint",
            on_timer=on_timeout,
        )
        return run.start(counts, sink)

    def make_events(key: str, *offsets_ms: int):
        return (make_message(event_key=key, ts=at(0) + ms) for ms in offsets_ms)

    live.start(start_job, KEYED_EVENTS)
    assert live.send(
        KEYED_EVENTS, *make_events("a", 1201, 1000, 1100), *make_events("b", 1301)
    ) == [("a", 2, 1200)]
    assert live.send(
        KEYED_EVENTS, *make_events("a", 1301), *make_events("late", 5)
    ) == [("late", 1, 105)]
    assert live.send(KEYED_EVENTS, *make_events("c", 1402)) == [
        ("a", 2, 1401),
        ("b", 1, 1401),
    ]


def test_two_inputs_share_keyed_state(live):
    def on_fare(ctx, fare_event):
        ctx.state = (fare_event.tip,)

    def on_event(ctx, event):
        return [(ctx.key, ctx.state[0] if ctx.state else None)]

    def start_job(events, fares, *, sink, run):
        events, fares = (
            df.withColumn("time_ms", F.unix_millis("arrived_at"))
            for df in (events, fares)
        )
        inputs = [(events, on_event), (fares, on_fare)]
        labeled = process_keyed(
            inputs,
            "ride_id",
            state_schema="tip float",
            output_schema="id long, tip float",
        )
        return run.start(labeled, sink)

    live.start(start_job, RIDE_EVENTS, FARE_EVENTS)
    assert live.send(FARE_EVENTS, fare(1, tip=1.0), fare(1, tip=2.0)) == []
    assert live.send(RIDE_EVENTS, start(1), start(2)) == [(1, 2.0), (2, None)]


def test_message_in_open_time_step_suppresses_inactivity_report(live):
    live.start(start_silent_taxis, RIDE_EVENTS, late_sink=RecordingSink())
    assert (
        live.send(RIDE_EVENTS, start(1, arrived_at=at(5)), start(2, arrived_at=at(64)))
        == []
    )
    assert live.send(RIDE_EVENTS, start(3, arrived_at=at(70), taxi_id=9)) == []
    reports = live.send(RIDE_EVENTS, start(4, arrived_at=at(143), taxi_id=8))
    assert [row[1:] for row in reports] == [(0, at(124), True, 2)]


def test_out_of_order_message_is_counted_or_routed_to_late_sink(live):
    late_sink = RecordingSink()
    live.start(start_silent_taxis, RIDE_EVENTS, late_sink=late_sink)
    late_event = start(2, arrived_at=at(14))
    reports = live.send(RIDE_EVENTS, start(1, arrived_at=at(19)))
    reports += (
        live.send(RIDE_EVENTS, late_event, start(3, arrived_at=at(15)))
        + live.end_input()
    )
    assert [row[-1] for row in reports] == [2]
    assert [row[2] for row in late_sink.take()] == [late_event["msg_id"]]
