"""Graph algorithms on the station network, with stations as nodes and ridden routes as edges.

Trips are aggregated into an edge list in one scan. Each algorithm then iterates joins and aggregations
on it until convergence, materializing its state to scratch storage after every pass.
"""

from itertools import combinations_with_replacement, count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from spokehouse.analytics.durations import compute_route_medians
from spokehouse.functions.arithmetic import weighted_sum
from spokehouse.operators.stacking import stack
from spokehouse.operators.star import ROUTE_COLUMNS, StarSchema
from spokehouse.operators.summaries import tally_routes, tally_stations
from spokehouse.runtime.scratch import materialize

DAMPING = 0.85
RANK_STEPS_PER_PASS = 12
EXTRAPOLATED_PASSES = 12
LEGS_PER_PASS = 4


def build_route_graph(trips: DataFrame) -> DataFrame:
    """Build an edge list of ``source``, ``target`` and ``weight`` (trip count), including round trips."""
    return materialize(
        tally_routes(trips)
        .select(*ROUTE_COLUMNS, "trip_count")
        .toDF("source", "target", "weight")
    )


def get_graph_stations(graph: DataFrame) -> DataFrame:
    return graph.select(
        explode(array("source", "target")).alias("station_id")
    ).distinct()


def is_self_loop() -> Column:
    return col("source") == col("target")


def build_self_loops(stations: DataFrame, weight: int | float = 0) -> DataFrame:
    """Build a self-loop for each station, which preserves its state across a message-passing step."""
    station = col("station_id")
    return stations.select(
        station.alias("source"), station.alias("target"), lit(weight).alias("weight")
    )


def _join_source_state(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Join each edge to the state of its source station."""
    return state.withColumnRenamed("station_id", "source").join(edges, "source")


def _with_inflow(
    state: DataFrame, transitions: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: the weighted sum of the last state column over each station's incoming ``transitions``."""
    value_cols = state.columns[1:]
    passthrough = (
        expr(f"sum(if(source = target, {col_name}, 0)) AS {col_name}")
        for col_name in value_cols
    )
    inflow = F.sum(col("weight") * col(value_cols[-1])).alias(output_col)
    return (
        _join_source_state(transitions, state)
        .groupBy(col("target").alias("station_id"))
        .agg(*passthrough, inflow)
    )


def _solve_extrapolation_weights(gram_matrix: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the weight of each successive correction and the resulting squared residual.

    ``gram_matrix`` holds the mean pairwise products of the corrections. This is reduced rank
    extrapolation: it finds the weighted average of the iterates that minimizes the residual.
    """
    scale = np.sqrt(gram_matrix.diagonal())
    correlations = gram_matrix / np.outer(scale, scale) + 1e-13 * np.eye(len(scale))
    weights = np.linalg.solve(correlations, 1 / scale) / scale
    return np.cumsum(weights[::-1])[::-1] / weights.sum(), 1 / abs(weights.sum())


def _compute_gram_matrix(state: DataFrame, columns: list[str]) -> np.ndarray:
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    means = state.selectExpr(
        *(f"avg({columns[i]} * {columns[j]})" for i, j in pairs)
    ).first()
    gram_matrix = np.zeros((len(columns), len(columns)))
    for (i, j), mean in zip(pairs, means):
        gram_matrix[i, j] = gram_matrix[j, i] = mean or 0.0
    return gram_matrix


def compute_pagerank(
    trips: DataFrame, damping: float = DAMPING, tolerance: float = 1e-10
) -> DataFrame:
    """Compute each station's weighted PageRank ``score``. Round trips carry no weight.

    The scores are proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no
    global term for dangling nodes (stations without departures). Fixed-point iteration converges in
    about 150 steps; extrapolating after each pass cuts that to about a third. In case extrapolation
    stalls, later passes fall back to fixed-point iteration, which always converges.
    """
    graph = build_route_graph(trips)
    edges = graph.filter(~is_self_loop())
    outflow = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transition_weight = (damping * col("weight") / col("outflow")).alias("weight")
    scores = materialize(get_graph_stations(graph).withColumn("score", lit(1.0)))
    transitions = materialize(
        edges.join(outflow, "source")
        .select("source", "target", transition_weight)
        .union(build_self_loops(scores, 0.0))
    )

    correction_cols = [f"step_{step}" for step in range(RANK_STEPS_PER_PASS)]
    first_col = correction_cols[0]
    for pass_no in count():
        state = _with_inflow(scores, transitions, first_col)
        state = state.withColumn(first_col, 1 + col(first_col) - col("score"))
        for col_name in correction_cols[1:]:
            state = _with_inflow(state, transitions, col_name)
        state = materialize(state)

        gram_matrix = _compute_gram_matrix(state, correction_cols)
        step_sizes = np.ones(len(correction_cols))
        squared_residual = gram_matrix[-1, -1]
        if squared_residual > tolerance**2 and pass_no < EXTRAPOLATED_PASSES:
            step_sizes, squared_residual = _solve_extrapolation_weights(gram_matrix)
        updated_score = col("score") + weighted_sum(correction_cols, step_sizes)
        scores = state.select("station_id", updated_score.alias("score"))
        if squared_residual <= tolerance**2:
            total = scores.agg(F.sum("score")).first()[0]
            return scores.withColumn("score", col("score") / lit(total))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least`` to each edge from ``node`` to ``other``: the lowest id among the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("other")).alias("least")
    )
    return edges.join(min_neighbours, "node")


def _run_star_contraction_step(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from higher ids to lower ones."""
    undirected = edges.union(edges.select("other", "node"))
    large_star = _with_min_neighbour(undirected).filter(col("other") > col("node"))
    large_star = materialize(
        large_star.select("other", "least").toDF("node", "other").distinct()
    )
    small_star = _with_min_neighbour(large_star).select(
        explode(array("node", "other")), "least"
    )
    return materialize(
        small_star.toDF("node", "other").filter(col("node") != col("other")).distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        stack(station_id=[col("node"), col("other")], points=[True, False])
    )
    is_unconverged = bool_or("points") & (F.count("*") > 1)
    return (
        endpoints.groupBy("station_id")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(star: StarSchema) -> DataFrame:
    """Return each station's connected component, identified by its lowest station id, and the component's size.

    Edges are rewired until each component is a star around that station (Kiveris et al., "Connected
    Components in MapReduce and Beyond"). Even a long chain needs only a logarithmic number of passes.
    """
    graph = build_route_graph(star.trips)
    endpoints = ("source", "target")
    edges = graph.filter(~is_self_loop()).select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("other")
    )
    edges = _run_star_contraction_step(edges)
    while not _is_star_forest(edges):
        edges = _run_star_contraction_step(edges)

    stations = (
        get_graph_stations(graph)
        .union(star.stations.select("dim_station_id"))
        .distinct()
    )
    assignments = materialize(
        stations.join(edges.toDF("station_id", "centre"), "station_id", "left").select(
            "station_id", coalesce("centre", "station_id").alias("component_id")
        )
    )
    sizes = assignments.groupBy("component_id").agg(
        F.count("*").alias("component_size")
    )
    return assignments.join(sizes, "component_id").select(
        "station_id", "component_id", "component_size"
    )


def _relax_edges(distances: DataFrame, edges: DataFrame) -> DataFrame:
    """Relax the outgoing edges of stations that improved in the last step, keeping each station's shortest path."""
    candidate = struct(
        (col("total_seconds") + col("weight")).alias("total_seconds"),
        (col("leg_count") + (~is_self_loop()).cast("int")).alias("leg_count"),
        (~is_self_loop()).alias("improved"),
    )
    active_edges = _join_source_state(edges, distances).filter(
        col("improved") | is_self_loop()
    )
    shortest = active_edges.groupBy(col("target").alias("station_id")).agg(
        F.min(candidate).alias("best")
    )
    return shortest.select("station_id", "best.*")


def find_fastest_paths_from_hub(trips: DataFrame) -> DataFrame:
    """Compute shortest riding times from the station with the most departures, breaking ties by fewest legs.

    A leg is a ridden route, weighted by its lower median duration. Unreachable stations get nulls.
    """
    stations = materialize(tally_stations(trips))
    one_way_trips = trips.filter(
        (col("trip_duration") > 0) & (col(ROUTE_COLUMNS[0]) != col(ROUTE_COLUMNS[1]))
    )
    edges = materialize(
        build_self_loops(stations).union(
            compute_route_medians(one_way_trips).select(*ROUTE_COLUMNS, "lower_median")
        )
    )

    hub = stations.orderBy(desc("trip_count_by_start"), "station_id").limit(1)
    distances = hub.select("station_id").withColumns(
        {
            "total_seconds": lit(0).cast("long"),
            "leg_count": lit(0),
            "improved": lit(True),
        }
    )
    while not distances.filter("improved").isEmpty():
        for _ in range(LEGS_PER_PASS):
            distances = _relax_edges(distances, edges)
        distances = materialize(distances)
    return stations.join(distances, "station_id", "left").select(
        "station_id", "total_seconds", "leg_count"
    )
