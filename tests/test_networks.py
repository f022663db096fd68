"""Tests comparing the graph algorithms and graph-based reports with in-memory reference implementations."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import numpy as np
import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tripmill.analytics import queries
from tripmill.analytics.duckdb_sql import (
    DENSE_CELLS,
    ROUTE_TRAVEL_TIMES,
    TRIPS_BY_ROUTE,
)
from tripmill.toolkit import joins
from tripmill.toolkit.frames import create_local_df
from tripmill.toolkit.graph import connected_components, page_rank, shortest_paths


def flood_fill(edges: list[tuple]) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for source, target in edges:
        neighbours[source].add(target)
        neighbours[target].add(source)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def dijkstra(edges: list[tuple], origin) -> dict:
    out_edges = defaultdict(list)
    distances = {}
    queue = [(0, 0, origin)]
    for source, target, cost in edges:
        out_edges[source].append((target, cost))
    while queue:
        cost, hops, node = heapq.heappop(queue)
        if node not in distances:
            distances[node] = cost, hops
            for target, edge_cost in out_edges[node]:
                heapq.heappush(queue, (cost + edge_cost, hops + 1, target))
    return distances


def solve_page_rank(edges: list[tuple]) -> dict:
    node_index = {
        node: i for i, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    if not node_index:
        return {}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target, weight in edges:
        adjacency[node_index[target], node_index[source]] = weight
    adjacency[:, ~adjacency.any(axis=0)] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ).tolist(),
            strict=True,
        )
    )


def test_connected_components_handles_long_chains_in_any_node_order(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(1000)),
        *pairwise(rng.sample(range(-3000, -1000), 2000)),
        *((rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(220)),
        (9999, 9999),
    ]
    components = connected_components(
        create_local_df(spark, edges, "source bigint, target bigint")
    )
    assert_same_rows(components, flood_fill(edges).items())


@pytest.mark.parametrize("max_broadcast_bytes", [0, 64_000])
def test_shortest_paths_prefers_lowest_cost_then_fewest_hops(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    edges = [
        *((node, node + 1, 1) for node in range(16)),
        (0, 16, 17),
        (0, 3, 3),
        (5, 5, 0),
        (9, 0, 1),
        (40, 0, 1),
    ]
    edges_df = create_local_df(
        spark, edges, "source bigint, target bigint, cost bigint"
    )
    paths = shortest_paths(edges_df, create_local_df(spark, [[0]], "node bigint"))
    assert_same_rows(
        paths, [(node, *path) for node, path in dijkstra(edges, 0).items()]
    )


@pytest.mark.parametrize(
    "edges",
    [
        [(1, 1, 5)],
        [(1, 2, 3), (1, 3, 1), (2, 2, 4), (2, 3, 1), (3, 4, 1), (5, 5, 2)],
        [(1, 2, 1), (2, 1, 1), (3, 1, 1), *((4, leaf, 1) for leaf in range(5, 40))],
    ],
    ids=["one loop", "loops and a dead end", "a trap and a star"],
)
def test_page_rank_solves_the_linear_system(spark, edges):
    scores = page_rank(
        create_local_df(spark, edges, "source bigint, target bigint, weight bigint")
    )
    assert_same_rows(scores, solve_page_rank(edges).items())


def test_hotspot_regions(spark, data_dir):
    dense_cells = {
        (y, x): trip_count
        for y, x, trip_count in collect_rows(run_sql(data_dir, DENSE_CELLS))
    }
    neighbour_pairs = [
        ((y, x), (y + dy, x + dx))
        for y, x in dense_cells
        for dy, dx in product((-1, 0, 1), repeat=2)
    ]
    region_by_cell = flood_fill(
        [pair for pair in neighbour_pairs if pair[1] in dense_cells]
    )
    region_counts = defaultdict(list)
    for cell, trip_count in dense_cells.items():
        region_counts[region_by_cell[cell]].append(trip_count)
    expected = [
        (
            *cell,
            dense_cells[cell],
            *region,
            len(region_counts[region]),
            sum(region_counts[region]),
        )
        for cell, region in region_by_cell.items()
    ]
    assert_same_rows(queries.hotspot_regions(spark, data_dir), expected)


def test_fastest_travel_times(spark, data_dir):
    routes = collect_rows(run_sql(data_dir, ROUTE_TRAVEL_TIMES))
    pickups = Counter()
    for route in routes:
        pickups[route[:2]] += route[4]
    edges = [(route[:2], route[2:4], route[5]) for route in routes]
    paths = (
        dijkstra(edges, min(pickups, key=lambda cell: (-pickups[cell], cell)))
        if routes
        else {}
    )
    assert_same_rows(
        queries.fastest_travel_times(spark, data_dir),
        [(*cell, *path) for cell, path in paths.items()],
    )


def test_cell_flow_rank(spark, data_dir):
    flows = [
        (route[:2], route[2:4], route[4])
        for route in collect_rows(run_sql(data_dir, TRIPS_BY_ROUTE))
    ]
    departures, arrivals = Counter(), Counter()
    for source, target, trip_count in flows:
        departures[source] += trip_count
        arrivals[target] += trip_count
    expected = [
        (*cell, departures[cell], arrivals[cell], score)
        for cell, score in solve_page_rank(flows).items()
    ]
    assert_same_rows(queries.cell_flow_rank(spark, data_dir), expected)
