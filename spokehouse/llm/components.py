"""Compute connected components of arbitrarily large graphs by randomised contraction.

Each iteration hashes the node IDs, reduces each task's edges to star graphs, and merges each node
into its minimum neighbour. Every iteration removes a constant fraction of the nodes, so even a long
chain converges in O(log n) iterations. Each task processes a bounded number of edges at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, xxhash64

from spokehouse.llm.tasks import Columns, map_batches
from spokehouse.runtime.scratch import materialize

EDGE_SCHEMA = "a long, b long"
EDGES_PER_TASK = 250_000


def union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return each node's root (its component's minimum node) after adding edges from ``src`` to ``dst``."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _compute_star_edges(batches: list[pa.RecordBatch]) -> Columns:
    edges = pa.concat_batches(batches)
    nodes, endpoint_indexes = np.unique(
        np.concatenate([edges["a"], edges["b"]]), return_inverse=True
    )
    roots = nodes[
        union_components(np.arange(len(nodes)), *np.split(endpoint_indexes, 2))
    ]
    return nodes[nodes != roots], roots[nodes != roots]


def _reduce_to_stars(edges_df: DataFrame, buffer_size: int) -> DataFrame:
    """Rewrite edges to link each node ``a`` to a smaller root ``b``, preserving the components."""

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= buffer_size:
                yield _compute_star_edges(buffer)
                buffer = []
        if buffer:
            yield _compute_star_edges(buffer)

    return map_batches(edges_df, reduce_partition, EDGE_SCHEMA)


def _hash_node_id(node_col: str) -> Column:
    """Hash a node ID. XXH64 is bijective on 64-bit integers, so distinct nodes never collide."""
    return xxhash64(node_col)


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        joined_df = edges_df.join(
            leaders_df.withColumnRenamed("node", endpoint), endpoint
        )
        edges_df = joined_df.withColumn(endpoint, col("leader")).drop("leader")
    return edges_df.filter(col("a") != col("b")).distinct()


def _iter_merge_steps(edges_df: DataFrame, edges_per_task: int) -> Iterator[DataFrame]:
    """Yield each iteration's mapping from hashed ``node`` to its ``leader`` until no edges remain."""
    while edge_count := edges_df.count():
        hashed_df = edges_df.select(
            *(_hash_node_id(endpoint).alias(endpoint) for endpoint in ("a", "b"))
        )
        star_edges_df = materialize(
            _reduce_to_stars(
                hashed_df.coalesce(math.ceil(edge_count / edges_per_task)),
                edges_per_task,
            )
        )
        endpoints_df = star_edges_df.select(explode(array("a", "b")).alias("node"), "b")
        leaders_df = materialize(
            endpoints_df.groupBy("node").agg(F.min("b").alias("leader"))
        )
        yield leaders_df
        edges_df = materialize(_contract_edges(star_edges_df, leaders_df))


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign an opaque ``component`` label to each ``node`` in the edges (``a``, ``b``), ignoring self-loops.

    Each component is labelled by its final leader, and labels are propagated back through the steps.
    """
    edges_df = materialize(edges_df.select("a", "b").filter(col("a") != col("b")))
    nodes_df = edges_df.select(explode(array("a", "b")).alias("node")).distinct()
    steps = [
        nodes_df.withColumn("leader", col("node")),
        *_iter_merge_steps(edges_df, edges_per_task),
    ]
    labels_df = None
    for step, leaders_df in reversed(list(enumerate(steps))):
        component = struct(lit(step).alias("step"), "leader")
        if labels_df is not None:
            leaders_df = leaders_df.join(
                labels_df.toDF("next", "component"),
                _hash_node_id("leader") == col("next"),
                "left",
            )
            component = coalesce("component", component)
        labels_df = materialize(leaders_df.select("node", component.alias("component")))
    return labels_df
