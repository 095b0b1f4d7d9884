"""Tests that check the zone graph algorithms against their mathematical definitions."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict

import pytest

from cabstand.graphs import queries
from cabstand.graphs.communities import detect_communities
from cabstand.graphs.flow_rank import compute_flow_rank
from cabstand.graphs.paths import find_fastest_paths
from tests.builders import trip, create_trips_df, values
from tests.comparing import database


def get_route_stats(data_dir):
    """Return (origin, destination, trip count, sorted positive durations) for each route."""
    routes = database(data_dir).sql("""
        SELECT pulocationid, dolocationid, count(*),
               coalesce(list(seconds::BIGINT ORDER BY seconds) FILTER (seconds > 0), [])
        FROM (SELECT *, floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))
                            AS seconds FROM trips)
        WHERE pulocationid BETWEEN 1 AND 263 AND dolocationid BETWEEN 1 AND 263
        GROUP BY 1, 2
        """)
    return routes.fetchall()


def create_route_trips_df(spark, *routes):
    """Create a trips DataFrame from (origin, destination, seconds, trip count) tuples."""
    trips = [
        trip(0, seconds, pulocationid=origin, dolocationid=destination)
        for origin, destination, seconds, count in routes
        for _ in range(count)
    ]
    return create_trips_df(spark, trips)


def test_flow_scores_satisfy_pagerank_equations(spark, data_dir):
    scores = dict(
        values(queries.zone_flow_rank(spark, data_dir), "locationid", "flow_score")
    )
    routes = get_route_stats(data_dir)
    assert set(scores) == {zone for route in routes for zone in route[:2]}

    out_weights = Counter()
    incoming_scores = Counter()
    for origin, _, trip_count, _ in routes:
        out_weights[origin] += trip_count
    for origin, destination, trip_count, _ in routes:
        incoming_scores[destination] += (
            scores[origin] * trip_count / out_weights[origin]
        )
    dangling_mass = sum(
        score for zone, score in scores.items() if zone not in out_weights
    )
    for zone, score in scores.items():
        base_score = (0.15 + 0.85 * dangling_mass) / len(scores)
        assert score == pytest.approx(base_score + 0.85 * incoming_scores[zone])


def test_dangling_node_score_is_redistributed_to_all_zones(spark, zones):
    ranks_df = compute_flow_rank(create_route_trips_df(spark, (1, 9, 60, 2)), zones)
    assert values(ranks_df, "locationid", "zone_name", "flow_score") == [
        (1, "Pier", pytest.approx(1 / 2.85)),
        (9, None, pytest.approx(1.85 / 2.85)),
    ]


def test_fastest_paths_match_dijkstra(spark, data_dir):
    adjacency = defaultdict(dict)
    for origin, destination, _, durations in get_route_stats(data_dir):
        if origin != destination and len(durations) >= 3:
            adjacency[origin][destination] = durations[(len(durations) - 1) // 2]

    expected = []
    for origin in list(adjacency):
        shortest, frontier = {}, [(0, 0, origin)]
        while frontier:
            seconds, hops, zone = heapq.heappop(frontier)
            if zone not in shortest:
                shortest[zone] = seconds, hops
                for neighbor, edge_seconds in adjacency[zone].items():
                    heapq.heappush(
                        frontier, (seconds + edge_seconds, hops + 1, neighbor)
                    )
        del shortest[origin]
        expected += [
            (origin, zone, *path, adjacency[origin].get(zone))
            for zone, path in shortest.items()
        ]

    paths_df = queries.zone_fastest_paths(spark, data_dir)
    assert values(paths_df, *paths_df.columns) == sorted(expected)


def test_fastest_paths_break_ties_by_fewest_hops(spark):
    trips = create_route_trips_df(
        spark, (1, 2, 10, 3), (2, 3, 10, 3), (1, 3, 20, 3), (3, 4, 5, 3), (4, 1, 1, 2)
    )
    paths_df = find_fastest_paths(trips).filter("from_location IN (1, 4)")
    assert values(
        paths_df, "to_location", "path_seconds", "legs", "direct_seconds"
    ) == [
        (2, 10, 1, 10),
        (3, 20, 1, 20),
        (4, 25, 2, None),
    ]


def test_modularity_is_locally_optimal_and_meets_borough_baseline(spark, data_dir):
    edge_weights = defaultdict(Counter)
    for origin, destination, trip_count, _ in get_route_stats(data_dir):
        if origin != destination:
            edge_weights[origin][destination] += trip_count
            edge_weights[destination][origin] += trip_count
    degrees = {zone: neighbors.total() for zone, neighbors in edge_weights.items()}
    total_degree = sum(degrees.values())

    def modularity_term(a, b):
        return (
            edge_weights[a][b] - degrees[a] * degrees[b] / total_degree
        ) / total_degree

    def modularity(labels):
        return sum(
            modularity_term(a, b)
            for a in labels
            for b in labels
            if labels[a] == labels[b]
        )

    communities_df = queries.zone_communities(spark, data_dir)
    community_by_zone = dict(values(communities_df, "locationid", "community"))
    assert dict(values(communities_df, "locationid", "trip_ends")) == degrees
    assert all(
        community_by_zone[label] == label <= zone
        for zone, label in community_by_zone.items()
    )
    assert (
        modularity(community_by_zone)
        >= modularity(dict(values(communities_df, "locationid", "borough"))) - 0.03
    )
    for zone, current_community in community_by_zone.items():
        modularity_gains = Counter()
        for other_zone in community_by_zone.keys() - {zone}:
            modularity_gains[community_by_zone[other_zone]] += modularity_term(
                zone, other_zone
            )
        assert (
            2 * (max(modularity_gains.values()) - modularity_gains[current_community])
            <= 1e-9
        )


def test_loosely_connected_cliques_form_separate_communities(spark, zones):
    clique_routes = [
        (a, b, 60, 5)
        for clique in ((1, 3, 5), (2, 4, 6))
        for a in clique
        for b in clique
    ]
    communities_df = detect_communities(
        create_route_trips_df(spark, *clique_routes, (1, 2, 60, 1)), zones
    )
    assert dict(values(communities_df, "locationid", "community")) == {
        1: 1,
        3: 1,
        5: 1,
        2: 2,
        4: 2,
        6: 2,
    }
