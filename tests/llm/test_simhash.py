"""Tests for SimHash fingerprints, edges and near-duplicate groups against reference implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from spokehouse.llm.components import connected_components
from spokehouse.llm.queries import simhash_groups
from spokehouse.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
    shard_positions,
)
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_rows, collect_sorted_rows, sql_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(edges):
    components = {}
    for a, b in edges:
        if b not in components.get(a, ()):
            merged = components.get(a, frozenset([a])) | components.get(
                b, frozenset([b])
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def reference_near_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_any_four_matching_bytes_cover_a_shard_key(width):
    shard_keys = shard_positions(width, 4)
    assert all(
        any(set(key) <= set(matching_positions) for key in shard_keys)
        for matching_positions in combinations(range(8), 4)
    )


@pytest.mark.parametrize("distance, block_size", [(4, 1024), (4, 16), (1, 16), (7, 64)])
def test_fingerprint_edges_yield_same_components_as_brute_force(
    spark, many_partitions, distance, block_size
):
    rng, fingerprints = random.Random(distance), []
    for cluster_size in [300, *[3] * 200]:
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), rng.randint(0, 6))
            )
            fingerprints.append((centre ^ flip_mask) - 2**63)
    edges_df = build_fingerprint_edges(
        make_df(spark, "fingerprint long", zip(fingerprints)), distance, block_size
    )
    assert reference_components(collect_rows(edges_df)) == reference_components(
        reference_near_pairs(fingerprints, distance)
    )


def test_connected_components_resolves_chain_and_star_with_few_edges_per_task(
    spark, many_partitions, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(-1, -leaf) for leaf in range(2, 300)]
        + [(700, 701)] * 2
    )
    random.Random(1).shuffle(edges)
    nodes_by_component = {}
    for node, component in connected_components(
        make_df(spark, "a long, b long", edges), edges_per_task=50
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, set(reference_components(edges).values()))
    )


def test_simhash_groups_match_brute_force(spark, small_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in sql_rows(small_dir, "SELECT doc_id, text FROM documents")
    }
    components = reference_components(
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(components[doc_id]))
        for doc_id, fingerprint in sorted(fingerprints.items())
    ]
    assert collect_sorted_rows(simhash_groups(spark, small_dir)) == expected


def test_groups_and_deduplicates_edge_case_rows(spark):
    edge_cases = edge_case_rows()
    rows = [
        *edge_cases,
        (30, edge_cases[4][1] + " more"),
        (31, edge_cases[5][1]),
        (32, "Two WORDS"),
        (33, "two\twords"),
    ]
    docs_df = make_documents_df(spark, rows)
    grouped_rows = collect_rows(find_near_duplicate_groups(docs_df))
    assert sort_rows(
        (doc_id, fingerprint % 2**64) for doc_id, fingerprint, _ in grouped_rows
    ) == sort_rows((doc_id, reference_simhash(text)) for doc_id, text in rows)
    assert {
        doc_id: component_id
        for doc_id, _, component_id in grouped_rows
        if doc_id != component_id
    } == {2: 1, 3: 1, 30: 5, None: 31, 33: 32}
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduped_df, "doc_id")] == [
        -7,
        -7,
        1,
        4,
        5,
        8,
        31,
        32,
    ]


@pytest.mark.parametrize("count", [0, 3])
def test_documents_without_near_duplicates_form_singleton_groups(spark, count):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 40)) for doc_id in range(count)]
    )
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [(n, n) for n in range(count)]
