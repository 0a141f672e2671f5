"""Tests that the pruned nearest-neighbour search matches a brute-force search."""

from operator import mul

import numpy as np
import pytest

from spokehouse.llm.queries import nearest_embeddings
from spokehouse.llm.queries_sql import NEAREST_EMBEDDINGS
from spokehouse.llm.voronoi import (
    assign_tiles,
    assign_groups,
    find_top_k_by_inner_product,
)
from tests.support import assert_matches_sql, make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_knn(queries, candidates, k):
    neighbours_by_query = {
        query_id: sorted(
            (-sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for query_id, query in sorted(queries)
    }
    return [
        (query_id, rank, vec_id, -negated_score)
        for query_id, neighbours in neighbours_by_query.items()
        for rank, (negated_score, vec_id) in enumerate(neighbours[:k], 1)
    ]


def clustered(rng):
    centroids = rng.normal(size=(12, 8))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return np.repeat(centroids, 60, axis=0) + rng.normal(scale=8, size=(720, 8))


def tied(rng):
    """Generate vectors with many score ties: few are distinct, a third are identical, and some are zero."""
    return np.vstack([rng.integers(-1, 2, size=(400, 3)), np.ones((200, 3))])[
        rng.permutation(600)
    ]


def of_all_lengths(rng):
    return rng.normal(size=(600, 2)) * 10 ** rng.uniform(0, 9, size=(600, 1))


def make_vector_rows(generate_vectors):
    return list(
        enumerate(generate_vectors(np.random.default_rng(4)).astype(int).tolist())
    )


@pytest.mark.parametrize("vectors", [clustered, tied, of_all_lengths])
def test_top_k_matches_brute_force_with_small_groups_and_blocks(
    spark, many_partitions, vectors
):
    rows = make_vector_rows(vectors)
    queries_df = make_df(spark, VECTOR_SCHEMA, rows[::7])
    candidates_df = make_df(spark, VECTOR_SCHEMA, rows)
    top_k_df = find_top_k_by_inner_product(
        queries_df, candidates_df, 5, pivots=24, group_queries=9, block_candidates=250
    )
    assert collect_sorted_rows(top_k_df) == brute_force_knn(rows[::7], rows, 5)


def test_candidates_are_not_assigned_to_distant_groups(spark):
    rows = make_vector_rows(clustered)
    query_groups_df, candidate_groups_df = assign_groups(
        make_df(spark, VECTOR_SCHEMA, rows[::6]),
        make_df(spark, VECTOR_SCHEMA, rows),
        5,
        36,
        10,
    )
    assert query_groups_df.select("group").distinct().count() == 12
    assert candidate_groups_df.count() < 0.4 * 12 * len(rows)


def test_query_replication_is_bounded_by_group_block_count(spark):
    rows = make_vector_rows(clustered)
    group_assignments = assign_groups(
        make_df(spark, VECTOR_SCHEMA, rows[::6]),
        make_df(spark, VECTOR_SCHEMA, rows),
        5,
        36,
        10,
    )
    num_query_replicas = (
        assign_tiles(*group_assignments, block_size=30).filter("is_query").count()
    )
    assert len(rows[::6]) <= num_query_replicas < 0.5 * len(rows[::6]) * len(rows) / 30


@pytest.mark.parametrize("size", [2**11, 2**12, 2**25, 2**27, 2**31])
def test_scores_are_exact_beyond_float_precision(spark, size):
    rows = [(vec_id, [size, vec_id % 7]) for vec_id in range(1, 300)]
    top_k_df = find_top_k_by_inner_product(
        make_df(spark, VECTOR_SCHEMA, rows[:1]), make_df(spark, VECTOR_SCHEMA, rows), 3
    )
    assert collect_sorted_rows(top_k_df) == brute_force_knn(rows[:1], rows, 3)


def test_top_k_handles_edge_case_vectors(spark):
    valid_rows = [(1, [3, 4]), (2, []), (3, [1, 1, 9]), (4, [2**31, 1])]
    edge_case_df = make_df(
        spark,
        VECTOR_SCHEMA,
        [*valid_rows, (1, [3, 4]), (1, [0]), (None, [9, 9]), (5, None), (6, [9, None])],
    )
    edge_case_df = edge_case_df.selectExpr("*", "'extra' AS score", "'extra' AS cell")
    assert collect_sorted_rows(
        find_top_k_by_inner_product(edge_case_df, edge_case_df, 5)
    ) == brute_force_knn(valid_rows, valid_rows, 5)
    assert (
        find_top_k_by_inner_product(edge_case_df, edge_case_df.limit(0), 5).isEmpty()
        and find_top_k_by_inner_product(
            edge_case_df.limit(0), edge_case_df, 5
        ).isEmpty()
    )
    overflow_df = make_df(spark, VECTOR_SCHEMA, [(9, [2**62])])
    assert collect_sorted_rows(
        find_top_k_by_inner_product(overflow_df, edge_case_df, 1)
    ) == [(9, 1, 1, 2**63 - 1)]


def test_nearest_embeddings_floors_components_and_drops_invalid_vectors(
    spark, tmp_path
):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    rows = [
        (0, [0.5, -0.001]),
        (1, [0.999, 1.0]),
        (2, [-0.25, 0.0]),
        *zip((50, 3, 100, 4), invalid_vectors),
    ]
    make_df(spark, "vec_id long, embedding array<float>", rows).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert collect_sorted_rows(nearest_embeddings(spark, str(tmp_path))) == [
        (0, 1, 1, 128 * 255 - 256),
        (0, 2, 2, -128 * 64),
    ]


def test_nearest_embeddings_matches_reference_sql(spark, medium_dir):
    assert_matches_sql(
        nearest_embeddings(spark, medium_dir), medium_dir, NEAREST_EMBEDDINGS
    )
