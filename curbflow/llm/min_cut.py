"""Binary labelling of a sparse graph using a minimum s-t cut."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import pairwise


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties go to the smallest source side.

    A positive terminal capacity is a node's capacity from the source, and a negative one its capacity to the sink.
    Edges are undirected ``(node, node, capacity)`` tuples. Flow is pushed along shortest augmenting paths. When a
    search cannot reach the sink, all nodes it visited are assigned to the source side and skipped in later searches.
    """
    excess = list(terminal_capacities)
    residual = [Counter() for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] += capacity
        residual[v][u] += capacity
    on_source_side = [False] * len(excess)
    for node in range(len(excess)):
        while excess[node] > 0 and not on_source_side[node]:
            path, visited = _find_augmenting_path(
                node, excess, residual, on_source_side
            )
            if path:
                _push_flow(path, excess, residual)
            for visited_node in () if path else visited:
                on_source_side[visited_node] = True
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[Counter[int]],
    on_source_side: list[bool],
) -> tuple[list[int], list[int]]:
    """Return the shortest residual path to a node with spare sink capacity (empty if none) and the visited nodes."""
    parent, visited = {start: start}, [start]
    for node in visited:
        if excess[node] < 0:
            path = [node]
            while path[-1] != start:
                path.append(parent[path[-1]])
            return path[::-1], visited
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parent and not on_source_side[neighbour]:
                parent[neighbour] = node
                visited.append(neighbour)
    return [], visited


def _push_flow(
    path: list[int], excess: list[int], residual: list[Counter[int]]
) -> None:
    flow = min(
        excess[path[0]], -excess[path[-1]], *(residual[u][v] for u, v in pairwise(path))
    )
    excess[path[0]] -= flow
    excess[path[-1]] += flow
    for u, v in pairwise(path):
        residual[u][v] -= flow
        residual[v][u] += flow
