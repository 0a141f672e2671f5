"""Community detection for service zones: groups of stations where most trips start and end in the same group.

Zones maximize modularity using the Louvain method (Blondel et al., 2008), updating all nodes synchronously
in each iteration. When local moves stop improving modularity, each zone is collapsed into a single node.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, when, xxhash64

from spokehouse.analytics.network import (
    is_self_loop,
    build_self_loops,
    build_route_graph,
    get_graph_stations,
)
from spokehouse.runtime.scratch import materialize

# Modularity differences below this are treated as floating-point error.
MODULARITY_TOLERANCE = 1e-12


def _with_endpoint_zone(edges: DataFrame, zones: DataFrame, endpoint: str) -> DataFrame:
    """Add an ``<endpoint>_zone`` column to the edges."""
    return edges.join(
        zones.select(
            col("node").alias(endpoint), col("zone").alias(f"{endpoint}_zone")
        ),
        endpoint,
    )


def _reassign_nodes(
    edges: DataFrame, zones: DataFrame, scale: float, seed: int
) -> DataFrame:
    """Move every node to the neighbouring zone with the highest modularity gain.

    ``fit`` is the node's modularity contribution *before* the move, times the total weight. When two
    singleton nodes would just swap zones, a seeded hash breaks the tie so that only one moves.
    """
    zone_totals = zones.groupBy(col("zone").alias("target_zone")).agg(
        F.sum("degree").alias("zone_degree"), F.count("*").alias("size")
    )
    candidates = (
        _with_endpoint_zone(edges, zones, "target")
        .groupBy(col("source").alias("node"), "target_zone")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(when(is_self_loop(), col("weight"))).alias("loop"),
        )
        .join(zone_totals, "target_zone")
        .join(zones, "node")
    )
    degree = col("degree")
    is_current_zone = col("target_zone") == col("zone")
    contribution = col("weight") - scale * degree * col("zone_degree")
    gain = when(
        is_current_zone, contribution - col("loop") + scale * degree * degree
    ).otherwise(contribution)
    tiebreaker = xxhash64("target_zone", lit(seed)).alias("luck")
    best_moves = candidates.groupBy("node", "zone", "degree").agg(
        F.max(struct(gain, is_current_zone, tiebreaker, "target_zone", "size")).alias(
            "best"
        ),
        F.max(
            when(is_current_zone, struct(contribution.alias("fit"), tiebreaker, "size"))
        ).alias("home"),
    )
    skip_move = (greatest("best.size", "home.size") == 1) & (
        col("best.luck") < col("home.luck")
    )
    new_zone = when(skip_move, col("zone")).otherwise(col("best.target_zone"))
    return materialize(
        best_moves.select("node", new_zone.alias("zone"), "degree", "home.fit")
    )


def _optimize_modularity(
    edges: DataFrame, total_weight: int, resolution: float
) -> DataFrame | None:
    """Return the zone assignments for one Louvain level, or None if they do not improve on singleton zones."""
    degrees = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    zones = degrees.withColumn("zone", col("node"))
    history: list[tuple[float, DataFrame]] = []
    for iteration in count():
        reassigned = _reassign_nodes(edges, zones, resolution / total_weight, iteration)
        history.append((reassigned.agg(F.sum("fit")).first()[0] / total_weight, zones))
        if iteration and history[-1][0] < history[-2][0] + MODULARITY_TOLERANCE:
            break
        zones = reassigned
    modularity, best_zones = max(history, key=lambda entry: entry[0])
    return best_zones if modularity >= history[0][0] + MODULARITY_TOLERANCE else None


def _with_edge_zones(edges: DataFrame, zones: DataFrame) -> DataFrame:
    return _with_endpoint_zone(
        _with_endpoint_zone(edges, zones, "source"), zones, "target"
    )


def _sum_edge_weights(edges: DataFrame, source_col: str, target_col: str) -> DataFrame:
    return materialize(
        edges.groupBy(source_col, target_col)
        .sum("weight")
        .toDF("source", "target", "weight")
    )


def _detect_communities(graph: DataFrame, resolution: float) -> DataFrame:
    stations = get_graph_stations(graph)
    directed = graph.filter(~is_self_loop())
    undirected = directed.union(directed.select("target", "source", "weight")).union(
        build_self_loops(stations)
    )
    edges = _sum_edge_weights(undirected, "source", "target")
    total_weight = edges.agg(F.sum("weight")).first()[0]

    assignments = stations.select(
        col("station_id").alias("node"), col("station_id").alias("zone")
    )
    while (
        total_weight
        and (zones := _optimize_modularity(edges, total_weight, resolution)) is not None
    ):
        edges = _sum_edge_weights(
            _with_edge_zones(edges, zones), "source_zone", "target_zone"
        )
        reassigned = _with_endpoint_zone(
            assignments.toDF("node", "group"), zones, "group"
        )
        assignments = reassigned.select("node", col("group_zone").alias("zone"))
    return materialize(assignments)


def assign_service_zones(trips: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Assign each station to a zone, identified by its lowest station id. Higher resolution gives smaller zones.

    ``staying_trips`` counts the station's ``departures`` that end in the same zone.
    """
    graph = build_route_graph(trips)
    assignments = _detect_communities(graph, resolution)
    communities = assignments.groupBy("zone").agg(
        F.min("node").alias("community_id"), F.count("*").alias("community_size")
    )
    intra_zone_weight = when(col("source_zone") == col("target_zone"), col("weight"))
    traffic = (
        _with_edge_zones(graph, assignments)
        .groupBy(col("source").alias("node"))
        .agg(
            F.sum("weight").alias("departures"),
            F.sum(intra_zone_weight).alias("staying_trips"),
        )
    )
    enriched = (
        assignments.join(communities, "zone").join(traffic, "node", "left").fillna(0)
    )
    return enriched.select(
        col("node").alias("station_id"),
        "community_id",
        "community_size",
        "departures",
        "staying_trips",
    )
