"""Generate three days of synthetic feeds with schema-valid edge cases: ties, duplicates, hot keys and extreme values."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from curbflow.sources import feeds
from tests.rows import DAY_MS, HOUR_MS, MINUTE_MS, make_arrow_table, cell_point

# 2025-05-07 00:00:00 UTC.
START_MS = 1_746_576_000_000
LAST_ARRIVAL_MS = START_MS + 3 * DAY_MS - 1

IDS = (7, 7, 7, 7, 1, 2, 3, 4, 0, -5, 2**63 - 1, -(2**63))
EDGE_CASE_FLOATS = (
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    999.0,
    90.0,
    -180.0,
    180.0,
    1e-30,
    -1e-30,
    3e38,
    73.9,
)
BOUNDARY_POINTS = (
    (-73.7, 40.7),
    (-74.05, 40.7),
    (-73.9, 40.5),
    (-73.9, 41.0),
    (-73.70001, 40.5),
    (-74.04999, 41.0),
)
AMOUNTS = (
    0.0,
    1.0,
    1.0,
    2.5,
    2.5,
    3.35,
    12.0,
    40.0,
    -2.5,
    -0.0,
    None,
    math.nan,
    math.inf,
    -math.inf,
)
PAYMENTS = (
    "CASH",
    "CASH",
    "CASH",
    "CARD",
    "CARD",
    " cash ",
    "Card",
    "CASH\t",
    "caſh",
    "",
    None,
    'no, "really"',
)
LAGS = (
    0,
    0,
    0,
    0,
    0,
    1,
    MINUTE_MS,
    MINUTE_MS + 1,
    2 * HOUR_MS,
    2 * HOUR_MS + 1,
    6 * HOUR_MS,
    DAY_MS,
    2 * DAY_MS,
)
DURATIONS = (
    -30_000,
    0,
    59_999,
    MINUTE_MS,
    7 * MINUTE_MS,
    20 * MINUTE_MS,
    HOUR_MS,
    2 * HOUR_MS,
    2 * HOUR_MS + 1,
)
TEXTS = (
    *(
        "hot",
        "hot",
        "hot",
        "hot",
        "hot",
        "hot",
        "Hot",
        "hot ",
        "ZORP",
        "zorp",
        "VEXU",
        "ZORP,ta",
        "",
        None,
    ),
    *(
        "D",
        "Dovu",
        "D́o",
        "Ｄo",
        "é",
        "é",
        "😀😀",
        "😀a",
        "a,,b,,",
        ",,,",
        ",a",
        " , ",
        "a\nb,\n",
    ),
    *(
        "12",
        "+7",
        "-0",
        "0" * 40 + "5",
        "2147483647",
        "2147483648",
        "-2147483648",
        "9" * 30,
        " 1",
        "1\n",
        "1.0",
        "١٢",
    ),
)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    chance = random.Random(seed)
    events, fares = _generate_rides(chance)
    keyed_events = _assign_message_ids(chance, _generate_keyed_events(chance))
    control_words = _assign_message_ids(
        chance,
        [
            {"arrived_at": _random_time_ms(chance), "word": word}
            for word in chance.choices(TEXTS, k=12)
        ],
    )
    words = [
        {
            "arrived_at": _random_time_ms(chance),
            "taxi_id": chance.choice(IDS),
            "word": word,
        }
        for word in (*TEXTS * 8, "x," * 9000)
    ]
    tables = [
        (feeds.RIDE_EVENTS, _assign_message_ids(chance, events)),
        (feeds.FARE_EVENTS, _assign_message_ids(chance, fares)),
        (feeds.KEYED_EVENTS, keyed_events + keyed_events[:30]),
        (feeds.WORD_EVENTS, _assign_message_ids(chance, words)),
        (feeds.CONTROL_WORDS, control_words + control_words[:3]),
        (feeds.RIDE_LINES, _generate_lines(chance, _random_ride_fields)),
        (feeds.FARE_LINES, _generate_lines(chance, _random_fare_fields)),
        (feeds.LANDMARKS, _generate_landmarks(chance)),
    ]
    for feed, rows in tables:
        pq.write_table(
            make_arrow_table(feed, rows), output_dir / f"{feed.name}.parquet"
        )


def _random_time_ms(chance: random.Random) -> int:
    return (
        START_MS
        + chance.randrange(3 * 48) * 30 * MINUTE_MS
        + chance.choice((0, 0, 0, 1, 29 * MINUTE_MS + 59_999))
    )


def _assign_message_ids(chance: random.Random, rows: list[dict]) -> list[dict]:
    ids = chance.sample(range(-len(rows), len(rows)), len(rows))
    return [row | {"msg_id": msg_id * (2**50 + 1)} for row, msg_id in zip(rows, ids)]


def _random_location(chance: random.Random) -> tuple:
    valid_point = cell_point(
        chance.choice((0, 1, 2, 40, 41, 249)), chance.choice((0, 1, 3, 200, 201, 399))
    )
    edge_value = chance.choice(EDGE_CASE_FLOATS)
    edge_case_points = (
        chance.choice(BOUNDARY_POINTS),
        (edge_value, valid_point[1]),
        (valid_point[0], edge_value),
        (edge_value, edge_value),
    )
    return valid_point if chance.random() < 0.85 else chance.choice(edge_case_points)


def _generate_rides(chance: random.Random) -> tuple[list[dict], list[dict]]:
    events, fares = [], []
    for ride_id in (*range(-3, 300), 2**63 - 1, *[5] * 150):
        ride_start_ms = _random_time_ms(chance)
        clock_offset_ms = (
            chance.choice((-ride_start_ms, -ride_start_ms - 5 * HOUR_MS))
            if ride_id % 40 == 1
            else 0
        )
        taxi_driver_ids = {
            "taxi_id": chance.choice(IDS),
            "driver_id": chance.choice(IDS),
        }
        for is_start in (True, False):
            for _ in range(chance.choice((0, 1, 1, 1, 1, 1, 1, 2, 3))):
                event_time_ms = ride_start_ms + (
                    0 if is_start else chance.choice((*DURATIONS, 6 * HOUR_MS))
                )
                event = dict(
                    zip(
                        ("start_lon", "start_lat", "end_lon", "end_lat"),
                        (*_random_location(chance), *_random_location(chance)),
                    )
                )
                event |= taxi_driver_ids | {
                    "ride_id": ride_id,
                    "is_start": is_start,
                    "event_time": event_time_ms + clock_offset_ms,
                }
                event["passenger_cnt"] = chance.choice((1, 1, 2, 6, 0, -1, 32767, None))
                for lag_ms in chance.choices(LAGS, k=chance.choice((1, 1, 1, 2))):
                    events.append(
                        event
                        | {
                            "arrived_at": min(
                                max(event_time_ms + lag_ms, START_MS), LAST_ARRIVAL_MS
                            )
                        }
                    )
        for _ in range(chance.choice((0, 1, 1, 1, 1, 2, 3))):
            fare = {
                name: chance.choice(AMOUNTS) for name in ("tip", "tolls", "total_fare")
            }
            fare |= taxi_driver_ids | {
                "ride_id": ride_id,
                "payment_type": chance.choice(PAYMENTS),
            }
            fare["start_time"] = (
                ride_start_ms + clock_offset_ms + chance.choice((0, 0, 0, 0, 1))
            )
            fare["driver_id"] = chance.choice(
                (taxi_driver_ids["driver_id"],) * 9 + (99,)
            )
            fares.append(
                fare
                | {
                    "arrived_at": min(
                        ride_start_ms + chance.choice(LAGS), LAST_ARRIVAL_MS
                    )
                }
            )
    return events, fares


def _generate_keyed_events(chance: random.Random) -> list[dict]:
    events = []
    for _ in range(120):
        key = chance.choice(TEXTS[:20])
        event_time_ms = (
            chance.choice(
                (START_MS + DAY_MS, START_MS + 2 * DAY_MS, _random_time_ms(chance), 0)
            )
            + chance.randrange(-6, 2) * 5000
        )
        for _ in range(chance.randrange(1, 8)):
            arrival_ms = min(
                max(event_time_ms, START_MS) + chance.choice((0, 0, 0, 26_000, DAY_MS)),
                LAST_ARRIVAL_MS,
            )
            events.append(
                {"event_key": key, "ts": event_time_ms, "arrived_at": arrival_ms}
            )
            event_time_ms += chance.choice((0, 1, 99, 100, 100, 101, 4999))
    return events


def _random_ride_fields(chance: random.Random) -> list[str]:
    coordinates = [
        f"{degrees:.5f}"
        for _ in range(2)
        for degrees in cell_point(chance.randrange(-20, 250), 200)
    ]
    return [
        str(chance.randrange(280, 340)),
        chance.choice(("START", "END")),
        _random_iso_timestamp(chance),
        *coordinates,
        "2",
        "4",
        "9",
    ]


def _random_fare_fields(chance: random.Random) -> list[str]:
    ride_id = str(chance.randrange(280, 340))
    return [
        ride_id,
        "4",
        "9",
        _random_iso_timestamp(chance),
        "CASH",
        f"{chance.randrange(9)}.35",
        "0.0",
        "20",
    ]


def _random_iso_timestamp(chance: random.Random) -> str:
    return f"2025-05-0{chance.randrange(7, 10)}T{chance.randrange(24):02d}:07:07{chance.choice(('', '.250'))}Z"


def _generate_lines(chance: random.Random, make_fields) -> list[dict]:
    # The corruption in these lines is synthetic, created for the tests.
    replacements = (
        *(
            "",
            " 1",
            "+1",
            "-007",
            "1.",
            ".5",
            "1E3",
            "1e3",
            "1.5E-60",
            "1E39",
            "NaN",
            "nan",
            "Infinity",
            "1f",
            "1\n",
        ),
        *(
            "32768",
            str(2**63 - 1),
            str(2**63),
            "start",
            "2025-02-30T00:00:00Z",
            "2025-05-07T24:00:00Z",
        ),
        *(
            "2024-02-29T23:59:59.999Z",
            "2025-05-07T08:07:60Z",
            "2025-05-07T08:07:07",
            "2025-05-07T08:07:07.5Z",
            "a,b",
        ),
    )
    lines = [None, "", *(",".join(make_fields(chance)) for _ in range(200))]
    for index in range(len(make_fields(chance))):
        for replacement in replacements:
            fields = make_fields(chance)
            fields[index] = replacement
            lines.append(",".join(fields))
    chance.shuffle(lines)
    lines += lines[:9]
    return [
        {"line_id": n - 9, "file_name": f"depot-{n % 3}.txt", "line": line}
        for n, line in enumerate(lines)
    ]


def _generate_landmarks(chance: random.Random) -> list[dict]:
    points = [
        cell_point(chance.randrange(45), chance.choice((0, 2, 199))) for _ in range(6)
    ]
    points += [
        cell_point(40, 200),
        cell_point(40, 200),
        (0.0, 0.0),
        (10.0, 90.0),
        (999.0, 999.0),
        (math.nan, 40.7),
    ]
    points += [
        (-73.9, math.inf),
        (-71.3, 38.2),
        (-73.9, 40.7),
        (-73.9, 40.7),
        (-73.9, 40.7),
    ]
    radii = (
        0.2,
        0.5,
        1.0,
        5.0,
        30.0,
        0.01,
        0.0,
        0.12,
        0.001,
        0.001,
        1.0,
        5.0,
        5.0,
        1e6,
        math.inf,
        math.nan,
        -1.0,
    )
    return [
        {
            "landmark_id": 2**60 - index,
            "title": None,
            "lon": lon,
            "lat": lat,
            "radius_km": radius,
        }
        for index, ((lon, lat), radius) in enumerate(zip(points, radii, strict=True))
    ]
