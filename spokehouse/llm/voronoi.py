"""Exact top-k inner product search, implemented as a k-nearest-neighbour join over Voronoi cells.

An extra coordinate maps all vectors onto a sphere, where maximizing the inner product is equivalent
to minimizing distance. Queries and candidates are assigned to the cell of their nearest pivot.
Per-cell statistics give an upper bound on the distance from any query in a cell to its k nearest
neighbours. Queries in neighbouring cells are grouped, and each candidate is replicated only to the
groups where it could be in a query's top k.

Each group is scored exactly, with integer results, against blocks of its candidates, and the
per-block top-k results are merged. Group and block sizes are bounded regardless of cell skew, and
only the pivot sample and the summary statistics are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    desc,
    explode,
    floor,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    shiftleft,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from spokehouse.llm.tasks import (
    Columns,
    iter_groups,
    slice_by_weight,
    apply_columns_udf,
    map_groups,
    lengths_to_offsets,
)
from spokehouse.runtime.scratch import materialize

PIVOTS = 256

# Approximate number of vector components per group or block, so task memory is independent of dimension.
SIDE_NUMBERS = 1 << 21

_SAMPLE_PER_PIVOT = 16
_LLOYD_STEPS = 5
_SCORES_PER_BATCH = 1 << 21
_STRIPES_PER_NEIGHBOUR = 16
_BLOCK_BITS = 32

# Margin added to every bound to allow for floating-point error in distances on the unit sphere.
_TOLERANCE = 1e-5


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors of up to ``width`` components onto the unit sphere. ``radius`` bounds the candidate norms."""

    width: int
    radius: float

    def candidates(self, vectors: pa.Array) -> np.ndarray:
        scaled = _to_matrix(vectors, self.width) / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
        )

    def queries(self, vectors: pa.Array) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1).astype(float)
        return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)


def _choose_pivots(
    candidates: DataFrame, row_count: int, sphere: _SphereTransform, pivot_count: int
) -> np.ndarray:
    """Return k-means centroids of a bounded sample. Pivots affect shuffle volume but never the result."""
    sample_size = pivot_count * _SAMPLE_PER_PIVOT
    sample_key = pmod(xxhash64("vec_id"), lit(row_count))
    sample = (
        candidates.filter(sample_key < sample_size)
        .orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    points = np.vstack(
        [
            sphere.candidates(sample["vector"].combine_chunks()),
            np.zeros(sphere.width + 1),
        ]
    )
    pivots = points[: min(pivot_count, -(-len(points) // _SAMPLE_PER_PIVOT))]
    for _ in range(_LLOYD_STEPS):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _with_cells(df: DataFrame, to_sphere, pivots: np.ndarray) -> DataFrame:
    def find_nearest_pivot(vectors: pa.Array) -> pa.Array:
        distances = _pairwise_distances(to_sphere(vectors), pivots)
        return pa.StructArray.from_arrays(
            [distances.argmin(axis=1), distances.min(axis=1)], ["cell", "distance"]
        )

    assignment = apply_columns_udf(
        find_nearest_pivot, "struct<cell: int, distance: double>", "vector"
    )
    return df.withColumn("home", assignment).select("vec_id", "vector", "home.*")


def _order_cells_by_proximity(distances: np.ndarray) -> np.ndarray:
    """Order the cells by greedy nearest-neighbour traversal."""
    order = [0]
    unvisited = list(range(1, len(distances)))
    while unvisited:
        order.append(unvisited.pop(int(distances[order[-1], unvisited].argmin())))
    return np.array(order)


@dataclass(frozen=True)
class _QueryRouting:
    """Routes queries and candidates to groups.

    The ``cells`` containing queries are ordered so that each group is a contiguous range of about
    ``group_size`` queries. ``reaches`` holds each cell's upper bound on the k-nearest-neighbour distance.
    """

    pivots: np.ndarray
    cells: np.ndarray
    starts: np.ndarray
    radii: np.ndarray
    reaches: np.ndarray
    group_size: int

    @classmethod
    def from_summaries(
        cls, queries: DataFrame, candidates: DataFrame, pivots, k: int, group_size: int
    ):
        cell_stats = (
            queries.groupBy("cell")
            .agg(F.count("*"), F.max("distance"))
            .toArrow()
            .sort_by("cell")
        )
        cells, counts, radii = (column.to_numpy() for column in cell_stats)
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
        # Keep k + 1 candidates per cell, since one of them may be the query itself.
        nearest = (
            candidates.select("cell", "distance", rank.alias("place"))
            .filter(col("place") <= k + 1)
            .toArrow()
        )
        pivot_distances = _pairwise_distances(pivots[cells], pivots)
        upper_bounds = (
            radii[:, None]
            + pivot_distances[:, nearest["cell"].to_numpy()]
            + nearest["distance"].to_numpy()
        )
        knn_bounds = (
            np.sort(upper_bounds, axis=1)[:, k]
            if nearest.num_rows > k
            else np.full(len(cells), 2.0)
        )
        order = _order_cells_by_proximity(pivot_distances[:, cells])
        return cls(
            pivots,
            cells[order],
            lengths_to_offsets(counts[order]),
            radii[order],
            knn_bounds[order] + _TOLERANCE,
            group_size,
        )

    def group_of_query(self) -> Column:
        starts = np.zeros(len(self.pivots), int)
        counts = np.ones(len(self.pivots), int)
        starts[self.cells], counts[self.cells] = self.starts[:-1], np.diff(self.starts)
        start, count = (get(lit(values), col("cell")) for values in (starts, counts))
        return floor((start + pmod(xxhash64("vec_id"), count)) / self.group_size)

    def groups_served(self, points: np.ndarray) -> pa.Array:
        """Return each candidate's ranges of groups, after pruning cells by bounding ball and bisector."""
        distances = _pairwise_distances(points, self.pivots)
        nearest = distances.argmin(axis=1)
        cell_distances = distances[:, self.cells]
        squared_diff = (
            np.square(cell_distances) - np.square(distances.min(axis=1))[:, None]
        )
        max_diff = (
            2
            * self.reaches
            * _pairwise_distances(self.pivots[nearest], self.pivots[self.cells])
            + _TOLERANCE
        )
        rows, cells = np.nonzero(
            (cell_distances - self.radii <= self.reaches) & (squared_diff <= max_diff)
        )
        first = self.starts[cells] // self.group_size
        last = (self.starts[cells + 1] - 1) // self.group_size
        is_start = (np.diff(rows, prepend=-1) > 0) | (first > np.roll(last, 1) + 1)
        group_ranges = pa.StructArray.from_arrays(
            [first[is_start], last[np.roll(is_start, -1)]], ["first", "last"]
        )
        return pa.LargeListArray.from_arrays(
            np.searchsorted(rows[is_start], np.arange(len(points) + 1)), group_ranges
        )


def _inner_products(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield exact inner products per batch of queries, using floats where the norms rule out rounding."""
    query_norms, candidate_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates)
    )
    dtype = (
        np.float32 if query_norms.max() * candidate_norms.max() < 2**23 else np.float64
    )
    candidates_t = candidates.T.astype(dtype)
    for query_slice in slice_by_weight(
        np.full(len(queries), len(candidates)), _SCORES_PER_BATCH
    ):
        scores = queries[query_slice].astype(dtype) @ candidates_t
        if (
            may_lose_precision := query_norms[query_slice].max() * candidate_norms
            >= 2**52
        ).any():
            exact_scores = (
                queries[query_slice].astype(object)
                @ candidates[may_lose_precision].astype(object).T
            )
            scores = np.where(may_lose_precision, 0, scores).astype(np.int64)
            scores[:, may_lose_precision] = np.clip(exact_scores, 1 - 2**63, 2**63 - 1)
        yield query_slice, scores


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column.

    The maxima of column stripes give a lower bound on the k-th highest score, so few scores need sorting.
    """
    stripe_starts = np.arange(
        0, scores.shape[1], max(scores.shape[1] // (_STRIPES_PER_NEIGHBOUR * k), 1)
    )
    thresholds = np.sort(np.maximum.reduceat(scores, stripe_starts, axis=1), axis=1)[
        :, [-k]
    ]
    rows, columns = np.divmod(np.flatnonzero(scores >= thresholds), scores.shape[1])
    top_k = np.lexsort([-scores[rows, columns], rows])[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    return rows[top_k], columns[top_k]


def _top_k_for_tile(tile: pa.RecordBatch, k: int) -> Iterator[Columns]:
    tile, dim = tile.sort_by("vec_id"), tile["vector"].value_lengths().to_numpy().max()
    is_query = tile["is_query"].to_numpy(zero_copy_only=False)
    if is_query.all() or not is_query.any():
        return
    ids = tile["vec_id"].to_numpy()
    vectors = _to_matrix(tile["vector"], dim)
    query_ids, ids = ids[is_query], ids[~is_query]
    for query_slice, scores in _inner_products(vectors[is_query], vectors[~is_query]):
        rows, columns = _top_k_indices(scores, min(k + 1, len(ids)))
        yield query_ids[query_slice][rows], ids[columns], scores[rows, columns].astype(
            np.int64
        )


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    non_null_df = df.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    ).dropna()
    valid_df = non_null_df.filter(forall("vector", isnotnull))
    return materialize(valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector")))


def _get_vector_dimension(df: DataFrame) -> int | None:
    return df.agg(F.max(size("vector"))).first()[0]


def assign_groups(
    queries: DataFrame, candidates: DataFrame, k: int, pivot_count: int, group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each query to one ``group``, and each candidate to every ``group`` where it could be in the top k."""
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    row_count, dim, max_norm = candidates.agg(
        F.count("*"), F.max(size("vector")), sqrt(F.max(squared_norm))
    ).first()
    sphere = _SphereTransform(
        max(dim, _get_vector_dimension(queries)), max(max_norm, 1.0)
    )
    pivots = _choose_pivots(candidates, row_count, sphere, pivot_count)
    queries = _with_cells(queries, sphere.queries, pivots)
    candidates_with_cells = _with_cells(candidates, sphere.candidates, pivots)
    routing = _QueryRouting.from_summaries(
        queries, candidates_with_cells, pivots, k, group_size
    )
    group_ranges = apply_columns_udf(
        lambda vectors: routing.groups_served(sphere.candidates(vectors)),
        "array<struct<first: bigint, last: bigint>>",
        "vector",
    )
    routed_df = candidates.withColumn("stretches", group_ranges).select(
        "vec_id", "vector", inline("stretches")
    )
    return (
        queries.select("vec_id", "vector", routing.group_of_query().alias("group")),
        routed_df.select(
            "vec_id", "vector", explode(sequence("first", "last")).alias("group")
        ),
    )


def assign_tiles(
    queries: DataFrame, candidates: DataFrame, block_size: int
) -> DataFrame:
    """Split each group's candidates into blocks, and pair each block with the group's queries in a ``tile``.

    Blocks are counted per group after pruning, so a query is replicated only as often as its group needs.
    """
    block_counts = materialize(
        candidates.groupBy("group").agg(ceil(F.count("*") / block_size).alias("blocks"))
    )
    union_df = queries.withColumn("is_query", lit(True)).unionByName(
        candidates.withColumn("is_query", lit(False))
    )
    all_blocks = sequence(lit(0), col("blocks") - 1)
    hashed_block = array(pmod(F.hash("vec_id"), "blocks"))
    block = explode(when(col("is_query"), all_blocks).otherwise(hashed_block))
    tile = (shiftleft("group", _BLOCK_BITS) + col("block")).alias("tile")
    return (
        union_df.join(block_counts, "group")
        .withColumn("block", block)
        .select(tile, "is_query", "vec_id", "vector")
    )


def find_top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    pivots: int = PIVOTS,
    group_queries: int | None = None,
    block_candidates: int | None = None,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``. A query never matches its own id, and ties
    are broken by lowest id. Rows with a null id, vector or component are dropped, and ids are
    deduplicated by keeping the greatest vector. Shorter vectors are zero-padded. Scores that overflow
    64 bits are clamped. Group and block sizes don't affect the result, and by default are derived
    from the vector dimension.
    """
    queries = _get_valid_vectors(queries)
    candidates = _get_valid_vectors(candidates)
    dims = _get_vector_dimension(queries), _get_vector_dimension(candidates)
    if None in dims:
        return queries.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    default_size = -(-SIDE_NUMBERS // (max(dims) + 1))
    tiles = assign_tiles(
        *assign_groups(queries, candidates, k, pivots, group_queries or default_size),
        block_candidates or default_size,
    )

    def search_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for tile in iter_groups(batch, "tile"):
            yield from _top_k_for_tile(tile, k)

    matches = map_groups(
        tiles, "tile", search_tiles, "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    non_self_matches = matches.filter(col("query_id") != col("vec_id"))
    return non_self_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
