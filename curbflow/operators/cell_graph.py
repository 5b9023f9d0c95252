"""Graph algorithms on the city grid, implemented as message passing along the edges between cells.

The edge table grows with the rides, up to ten billion rows. It is partitioned once by destination cell and never
reshuffled. The vertex state is one row per cell. The grid has 100,250 cells at any scale, so the state is broadcast
and an iteration needs no shuffle. The state is checkpointed every few iterations to truncate the lineage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions import geo
from curbflow.operators.combine import union_with_label
from curbflow.operators.maps import count_flows
from curbflow.operators.ordered import TOTAL, order_within_keys
from curbflow.operators.rides import get_city_starts, get_timed_city_trips, with_cells
from curbflow.session import get_shuffle_partitions
from curbflow.storage import IterationCheckpointer, cached, materialize

_ITERATIONS_PER_WRITE = 6


def find_hotspot_regions(
    events: DataFrame, min_pickups: int = 2, one_ride_in: int = 10_000
) -> DataFrame:
    """Group adjacent hotspot cells into regions (connected components).

    A hotspot cell has at least ``min_pickups`` pickups and at least ``1 / one_ride_in`` of all pickups.
    """
    pickups = F.col("pickup_cnt")
    by_cell = get_city_starts(events).groupBy(F.col("start_cell").alias("cell"))
    counts = materialize(by_cell.agg(F.count("*").alias("pickup_cnt")))
    hotspots = counts.filter(
        (pickups >= min_pickups)
        & (pickups * one_ride_in >= counts.agg(F.sum(pickups)).scalar())
    )

    region_window = Window.partitionBy("region_id")
    cells = hotspots.withColumn("region_id", F.col("cell"))
    checkpointer = IterationCheckpointer(events.sparkSession)
    with _message_passing(_build_adjacency_edges(hotspots)) as propagate:
        while True:
            cells = checkpointer.materialize(
                propagate(cells, lowest=F.min("region_id"))
            )
            if cells.filter(F.col("lowest") < F.col("region_id")).isEmpty():
                break
            # Pointer jumping halves each chain: a region takes its minimum adjacent label, then that cell's label.
            relabeled = cells.select(
                "cell",
                "pickup_cnt",
                F.min("lowest").over(region_window).alias("leader"),
            )
            parents = relabeled.select(
                F.col("cell").alias("leader"), F.col("leader").alias("region_id")
            )
            cells = relabeled.join(F.broadcast(parents), "leader").drop("leader")

    sizes = {
        "region_cell_cnt": F.count("*").over(region_window),
        "region_pickup_cnt": F.sum(pickups).over(region_window),
    }
    return cells.drop("lowest").withColumns(sizes)


def compute_flow_pagerank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each cell's PageRank in the ride flow graph, with edges weighted by ride count.

    Every cell starts with a residual of 1, which is damped and propagated on each iteration; a cell's score is
    the sum of its residuals. Dangling cells (no outgoing rides) redistribute uniformly, just like teleportation.
    That only scales the scores, so it is omitted and the scores are normalized to sum to 1 at the end.
    """
    links = materialize(count_flows(events))
    endpoints = links.select(F.col("start_cell").alias("cell"), "ride_cnt").union(
        links.select("end_cell", F.lit(0))
    )
    cells = endpoints.groupBy("cell").agg(F.sum("ride_cnt").alias("out_cnt"))
    residual_cols = [f"wave_{i}" for i in range(_ITERATIONS_PER_WRITE + 1)]
    cells = cells.withColumns({"score": F.lit(0.0), residual_cols[0]: F.lit(1.0)})
    mean_residual = 1.0

    edge_weight = damping * F.try_divide("ride_cnt", "out_cnt")
    checkpointer = IterationCheckpointer(events.sparkSession)
    with _message_passing(links) as propagate:
        while mean_residual > tolerance:
            for prev_col, next_col in zip(residual_cols, residual_cols[1:]):
                cells = propagate(
                    cells,
                    **{next_col: F.zeroifnull(F.sum(F.col(prev_col) * edge_weight))},
                )
            cells, mean_residual = _accumulate_residuals(
                checkpointer.materialize(cells), residual_cols
            )
    return cells.select(
        "cell",
        "out_cnt",
        (F.col("score") / cells.agg(F.sum("score")).scalar()).alias("flow_score"),
    )


def travel_times(events: DataFrame) -> DataFrame:
    """Compute shortest paths, by median ride duration, from the busiest pickup cell to every reachable cell."""
    links = materialize(_build_median_duration_edges(events))
    pickups = links.groupBy(F.col("start_cell").alias("cell")).agg(
        F.sum("ride_cnt").alias("pickup_cnt")
    )
    origin = materialize(
        pickups.orderBy(F.desc("pickup_cnt"), "cell").limit(1).select("cell")
    )

    # Pack (travel time, hop count) into one sortable cost. A shortest path has fewer hops than there are cells.
    cost = F.col("cost")
    candidate_cost = F.col("offer")
    cost_per_ms = F.lit(geo.CITY_CELL_COUNT)
    cells = origin.withColumns({"cost": F.lit(0).cast("long"), "improved": F.lit(True)})
    checkpointer = IterationCheckpointer(events.sparkSession)
    with _message_passing(links) as propagate:
        while not cells.filter(F.col("improved")).isEmpty():
            for _ in range(_ITERATIONS_PER_WRITE):
                candidates = propagate(
                    cells.drop("improved"),
                    offer=F.min(cost + F.col("median_ms") * cost_per_ms + 1),
                )
                improved = cost.isNull() | (candidate_cost < cost)
                cells = candidates.select(
                    "cell",
                    F.least(cost, candidate_cost).alias("cost"),
                    improved.alias("improved"),
                )
            cells = checkpointer.materialize(cells)
    return cells.select(
        "cell",
        origin.scalar().alias("origin_cell"),
        F.call_function("div", cost, cost_per_ms).alias("travel_ms"),
        (cost % cost_per_ms).cast("int").alias("link_cnt"),
    )


@contextmanager
def _message_passing(links: DataFrame) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function ``propagate(cells, name=aggregate)`` that runs one message-passing iteration.

    Each reached cell gets the aggregate over its incoming edges and their source cells. Its other columns are
    preserved through an added self-loop, on which the edge attributes are null.
    """
    vertices = links.select(
        F.explode(F.array("start_cell", "end_cell")).alias("start_cell")
    ).distinct()
    edges = union_with_label(
        "stays",
        {False: links, True: vertices.withColumn("end_cell", F.col("start_cell"))},
    )
    with cached(
        edges.repartition(get_shuffle_partitions(links.sparkSession), "end_cell")
    ) as cached_edges:

        def propagate(cells: DataFrame, **aggregates: Column) -> DataFrame:
            passthrough = {
                name: F.max(F.when(F.col("stays"), F.col(name)))
                for name in cells.drop("cell").columns
            }
            messages = cached_edges.join(
                F.broadcast(cells), F.col("start_cell") == F.col("cell")
            ).groupBy("end_cell")
            columns = (
                expr.alias(name) for name, expr in (passthrough | aggregates).items()
            )
            return messages.agg(*columns).withColumnRenamed("end_cell", "cell")

        yield propagate


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build edges from each cell to itself and to its neighbors in ``cells``, including diagonal ones."""
    offsets = F.explode(F.lit([-1, 0, 1]))
    start = F.col("start_cell")
    return (
        cells.select(F.col("cell").alias("start_cell"), offsets.alias("across"))
        .filter((geo.cell_x(start) + F.col("across")).between(0, geo.GRID_COLUMNS - 1))
        .withColumn("down", offsets)
        .select(
            start,
            (start + F.col("across") + F.col("down") * geo.GRID_COLUMNS).alias(
                "end_cell"
            ),
        )
        .join(cells.select(F.col("cell").alias("end_cell")), "end_cell", "left_semi")
    )


def _build_median_duration_edges(events: DataFrame) -> DataFrame:
    """Return the ride count and exact lower median duration for each pair of cells."""
    edge_keys = ["start_cell", "end_cell"]
    rides = materialize(
        with_cells(get_timed_city_trips(events)).select(
            *edge_keys, "duration_ms", "ride_id"
        )
    )
    ranked = order_within_keys(rides, edge_keys, ["duration_ms", "ride_id"]).running(
        place=TOTAL(F.lit(1)), ride_cnt=TOTAL.overall(F.lit(1))
    )
    medians = ranked.rows.filter(F.col("place") == F.ceil(F.col("ride_cnt") / 2))
    return medians.select(
        *edge_keys, "ride_cnt", F.col("duration_ms").alias("median_ms")
    )


def _accumulate_residuals(
    cells: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, float]:
    """Add the successive residuals in ``columns`` to the scores.

    Return the cells with the remaining residual in the first of ``columns``, and its mean absolute value.

    Stopping after any iteration leaves the next residual still to be propagated, and any weighted mean of those
    stopping points is also valid. The mean that minimizes the residual (reduced rank extrapolation) saves most
    of the iterations. It is used only if it beats the last iterate, which is guaranteed to converge.
    """
    (gram,) = cells.agg(
        F.array(
            *(
                F.zeroifnull(F.sum(F.col(a) * F.col(b)))
                for a in columns
                for b in columns
            )
        )
    ).first()
    baseline = np.eye(len(columns))[-1]
    directions = (np.eye(len(columns)) - baseline)[:-1]
    projected = directions @ np.reshape(gram, (len(columns), -1))
    extrapolated = (
        baseline
        + np.linalg.lstsq(projected @ directions.T, -projected @ baseline, rcond=None)[
            0
        ]
        @ directions
    )

    def weighted_sum(weights: np.ndarray) -> Column:
        return sum(
            F.col(name) * float(weight) for name, weight in zip(columns, weights)
        )

    candidates = (baseline, extrapolated)
    residuals = cells.agg(
        *(F.zeroifnull(F.avg(F.abs(weighted_sum(weights)))) for weights in candidates)
    ).first()
    weights = candidates[np.argmin(residuals)]
    score = F.col("score") + weighted_sum(1 - weights.cumsum())
    return cells.select(
        "cell", "out_cnt", score.alias("score"), weighted_sum(weights).alias(columns[0])
    ), min(residuals)
