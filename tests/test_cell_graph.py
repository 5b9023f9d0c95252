from __future__ import annotations

import heapq
import random
import statistics
from collections import Counter, defaultdict

import numpy as np

from curbflow.operators.cell_graph import (
    compute_flow_pagerank,
    find_hotspot_regions,
    travel_times,
)
from curbflow.sources.feeds import RIDE_EVENTS
from tests.comparing import assert_same_rows
from tests.rows import MINUTE_MS, NORTH_POLE, cell_point, end, start, make_feed_df


def make_ride_events(spark, trips: list[tuple[int, int, int]]):
    """Build ride events from (pickup cell, drop-off cell, minutes) tuples, plus events that must be ignored."""
    events = []
    for ride_id, (*cells, minutes) in enumerate(trips):
        events += [
            start(ride_id, 0, *(cell_point(cell % 250, cell // 250) for cell in cells)),
            end(ride_id, minutes),
        ]
    ignored = [
        start(0),
        start(0),
        end(0, 3),
        start(-1, pickup=NORTH_POLE),
        start(-2, dropoff=(None, None)),
        end(-3),
    ]
    return make_feed_df(spark, RIDE_EVENTS, events + ignored)


def test_hotspot_regions_match_flood_fill(spark):
    rng = random.Random(2)
    zigzag_cells = [
        x + 250 * y
        for y in range(100, 121)
        for x in range(30)
        if y % 2 == 0 or x == (0 if y % 4 == 1 else 29)
    ]
    opposite_edges = [249 + 250 * 300, 250 * 301]
    random_cells = [rng.randrange(40) + 250 * rng.randrange(40) for _ in range(2000)]
    pickups = Counter((zigzag_cells + opposite_edges) * 2 + random_cells)

    unvisited, expected = {cell for cell, count in pickups.items() if count >= 2}, []
    while unvisited:
        region = [unvisited.pop()]
        for cell in region:
            neighbors = {
                c
                for c in unvisited
                if abs(c % 250 - cell % 250) <= 1 and abs(c // 250 - cell // 250) <= 1
            }
            unvisited -= neighbors
            region += neighbors
        expected += [
            (
                cell,
                pickups[cell],
                min(region),
                len(region),
                sum(map(pickups.get, region)),
            )
            for cell in region
        ]

    assert_same_rows(
        find_hotspot_regions(
            make_ride_events(spark, [(cell, 0, 5) for cell in pickups.elements()])
        ),
        expected,
    )


def test_hotspot_cell_requires_minimum_share_of_rides(spark):
    events = make_ride_events(
        spark, [(0, 0, 5)] * 15 + [(1, 0, 5)] * 3 + [(2, 0, 5)] * 6
    )
    assert_same_rows(
        find_hotspot_regions(events, one_ride_in=4),
        [(0, 15, 0, 1, 15), (2, 6, 2, 1, 6)],
    )


def test_flow_pagerank_matches_linear_system_solution(spark):
    rng = random.Random(4)
    edges = [(rng.randrange(40), rng.randrange(60)) for _ in range(150)] + [
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    cells = sorted({cell for edge in edges for cell in edge})
    out_degree = Counter(origin for origin, _ in edges)
    transitions = np.array(
        [[0.0 if out_degree[origin] else 1 / len(cells) for origin in cells]]
        * len(cells)
    )
    for origin, target in edges:
        transitions[cells.index(target), cells.index(origin)] += 1 / out_degree[origin]
    scores = np.linalg.solve(
        np.eye(len(cells)) - 0.85 * transitions, np.full(len(cells), 0.15 / len(cells))
    )

    ranked = compute_flow_pagerank(
        make_ride_events(spark, [(*edge, 5) for edge in edges])
    )
    assert_same_rows(
        ranked,
        [(cell, out_degree[cell], score) for cell, score in zip(cells, scores)],
        tolerance=1e-7,
    )


def test_travel_times_match_dijkstra(spark):
    rng = random.Random(6)
    trips = [
        (rng.randrange(30), rng.randrange(35), rng.choice((0, 1, 2, 3, 120, 121)))
        for _ in range(300)
    ]
    trips += [(5, 50, minutes) for minutes in (1, 2, 9, 9)] + [(90, 91, 5)]
    durations = defaultdict(list)
    for origin, target, minutes in trips:
        if 1 <= minutes <= 120:
            durations[origin, target].append(minutes * MINUTE_MS)
    pickups = Counter(
        origin
        for (origin, _), edge_durations in durations.items()
        for _ in edge_durations
    )
    busiest_cell = min(pickups, key=lambda cell: (-pickups[cell], cell))

    shortest_paths, queue = {}, [(0, 0, busiest_cell)]
    while queue:
        time_ms, hops, cell = heapq.heappop(queue)
        if cell not in shortest_paths:
            shortest_paths[cell] = (cell, busiest_cell, time_ms, hops)
            for (origin, target), edge_durations in durations.items():
                if origin == cell:
                    heapq.heappush(
                        queue,
                        (
                            time_ms + statistics.median_low(edge_durations),
                            hops + 1,
                            target,
                        ),
                    )

    assert_same_rows(
        travel_times(make_ride_events(spark, trips)), shortest_paths.values()
    )
