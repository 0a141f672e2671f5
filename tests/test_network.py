"""Test graph algorithms against reference implementations and known results."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations
from statistics import median_low

import numpy as np
import pytest

from spokehouse.analytics import network
from spokehouse.analytics.communities import assign_service_zones
from spokehouse.model.star import DIM_STATION, FACT_TRIP
from spokehouse.queries.network import station_components
from tests.support import fact_row, collect_sorted_rows, make_trip_df, write_tables


def make_trips_on_routes(spark, routes):
    return make_trip_df(
        spark, [fact_row(trip_id, route=route) for trip_id, route in enumerate(routes)]
    )


def random_routes(station_count, route_count):
    rng = random.Random(station_count)
    return [
        (rng.choice([0, rng.randrange(station_count)]), rng.randrange(station_count))
        for _ in range(route_count)
    ]


@pytest.mark.parametrize(
    "routes",
    [
        pytest.param(
            [*random_routes(30, 90), (40, 41), (41, 40), (50, 50)],
            id="hub, island and loner",
        ),
        pytest.param([(1, 2), (2, 3)], id="dead end"),
    ],
)
def test_pagerank_matches_exact_solution(spark, routes):
    stations = sorted({station for route in routes for station in route})
    size = len(stations)
    weights = np.zeros((size, size))
    for source, target in routes:
        weights[stations.index(source), stations.index(target)] += source != target
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(size) - 0.85 * transition_matrix, np.full(size, 0.15 / size)
    )
    scores = dict(
        collect_sorted_rows(
            network.compute_pagerank(make_trips_on_routes(spark, routes))
        )
    )
    assert scores == pytest.approx(dict(zip(stations, expected)), rel=1e-8)


def test_connected_components_converge_on_long_chains(spark, tmp_path):
    chain = random.Random(2).sample(range(100, 250), 150)
    routes = [*pairwise(chain), (7, 8), (9, 8), (5, 5)]
    tables = {
        FACT_TRIP: [
            fact_row(trip_id, route=route) for trip_id, route in enumerate(routes)
        ],
        DIM_STATION: [(1, "No trips"), (7, "Alpha")],
    }
    expected = [(1, 1, 1), (5, 5, 1), (7, 7, 3), (8, 7, 3), (9, 7, 3)]
    expected += [(station, 100, 150) for station in sorted(chain)]
    assert (
        collect_sorted_rows(station_components(spark, write_tables(tmp_path, tables)))
        == expected
    )


def test_fastest_paths_match_dijkstra(spark):
    rng = random.Random(4)
    routes = [*random_routes(25, 150), *pairwise([3, *range(30, 41)]), (60, 0)]
    rides = [
        (route, rng.choice([-5, 0, 10, 20, 30, 90]) if max(route) < 30 else 10)
        for route in routes
    ]
    durations = defaultdict(list)
    for route, seconds in rides:
        durations[route] += [seconds] * (seconds > 0)

    shortest, queue = {}, [(0, 0, 0)]
    while queue:
        seconds, hops, station = heapq.heappop(queue)
        if shortest.setdefault(station, (seconds, hops)) == (seconds, hops):
            for (source, target), route_durations in durations.items():
                if source == station and route_durations and target not in shortest:
                    heapq.heappush(
                        queue, (seconds + median_low(route_durations), hops + 1, target)
                    )

    trips = make_trip_df(
        spark,
        [fact_row(n, route=route, seconds=s) for n, (route, s) in enumerate(rides)],
    )
    stations = sorted({station for route in routes for station in route})
    expected = [(station, *shortest.get(station, (None, None))) for station in stations]
    assert collect_sorted_rows(network.find_fastest_paths_from_hub(trips)) == expected


def test_service_zones_recover_well_separated_communities(spark):
    communities = [range(10, 16), range(20, 25), range(30, 37), range(40, 42)]
    routes = [
        route for community in communities for route in permutations(community, 2)
    ] * 2
    routes += [(10, 20), (21, 30), (31, 11), (50, 50)]
    zones = collect_sorted_rows(
        assign_service_zones(make_trips_on_routes(spark, routes))
    )
    departures = Counter(source for source, _ in routes)
    intra_zone_trips = Counter(
        source for source, target in routes if source // 10 == target // 10
    )
    assert zones == [
        (
            station,
            community[0],
            len(community),
            departures[station],
            intra_zone_trips[station],
        )
        for community in (*communities, [50])
        for station in community
    ]


def test_service_zones_have_high_modularity_on_ring_graph(spark):
    ring = [(station, (station + 1) % 36) for station in range(36)]
    zones = collect_sorted_rows(
        assign_service_zones(make_trips_on_routes(spark, ring)),
        "community_id",
        "staying_trips",
    )
    sizes = Counter(zone for zone, _ in zones).values()
    modularity = sum(intra_zone_trips for _, intra_zone_trips in zones) / 36 - sum(
        (size / 36) ** 2 for size in sizes
    )
    assert modularity > 0.6


def test_detects_low_volume_community_alongside_high_volume_communities(spark):
    low_volume = make_trips_on_routes(spark, permutations(range(30, 38), 2))
    high_volume = (
        make_trips_on_routes(spark, [(10, 11), (20, 21)])
        .selectExpr("*", "explode(sequence(1, 100000)) AS copy")
        .drop("copy")
    )
    zones = collect_sorted_rows(
        assign_service_zones(low_volume.unionByName(high_volume))
        .select("community_id", "community_size")
        .distinct()
    )
    assert zones == [(10, 2), (20, 2), (30, 8)]
