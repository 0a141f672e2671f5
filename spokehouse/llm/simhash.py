"""Group near-duplicates by SimHash, using an inverted index on byte position and value.

Two 64-bit fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The
index has one posting list per byte position and value. Pairs that share enough posting lists are
verified by exact Hamming distance, and the resulting edges are grouped into connected components.
No matching pair is missed, and fingerprints are deduplicated before indexing.

Global posting lists would grow with the corpus, so the index is sharded by the values at a few
positions, chosen so that every matching pair shares at least one shard. An oversized shard is split
into blocks, and each pair of blocks is indexed as a tile. Tasks emit only a spanning forest of edges.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spokehouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    union_components,
)
from spokehouse.llm.groups import identity_key, with_part_count
from spokehouse.llm.tasks import (
    Columns,
    slice_by_weight,
    apply_text_udf,
    map_groups,
    concat_ranges,
)
from spokehouse.runtime.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BLOCK_FINGERPRINTS = 1024

_BYTES = 8
_SHINGLES_PER_BATCH = 0xFFFF
_HITS_PER_BATCH = 1 << 18


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(8 * _BYTES, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, len(bit_counts)).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash as a signed long, keeping bits set in over half of the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with too few words
    forms a single shingle, and null or blank text has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> np.ndarray:
        return np.frombuffer(
            b"".join(_fingerprint(value, shingle_words) for value in texts.to_pylist()),
            "<i8",
        )

    return apply_text_udf(compute_fingerprints, "long", text)


def shard_positions(width: int, min_shared: int) -> list[tuple[int, ...]]:
    """Greedily select sets of ``width`` byte positions so that any ``min_shared`` positions contain one of them."""
    selected, uncovered = [], [
        set(positions) for positions in combinations(range(_BYTES), min_shared)
    ]
    while uncovered:
        best = max(
            combinations(range(_BYTES), width),
            key=lambda key: sum(map(set(key).issubset, uncovered)),
        )
        selected.append(best)
        uncovered = [
            positions for positions in uncovered if not positions.issuperset(best)
        ]
    return selected


def _mask(positions: tuple[int, ...]) -> Column:
    mask_bytes = bytes(
        0xFF if position in positions else 0 for position in range(_BYTES)
    )
    return lit(int.from_bytes(mask_bytes, "little", signed=True)).cast("long")


def _build_postings(
    tiles: np.ndarray, values: np.ndarray, is_indexed: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build posting lists of row indexes keyed by tile, byte position and value.

    Also returns, per row and position, the offset and count of the later entries in the same list.
    """
    keys = ((tiles[:, None] * _BYTES + np.arange(_BYTES)) * 256 + values).ravel()
    order = np.argsort(keys, kind="stable")
    starts = np.empty_like(order)
    ends = np.empty_like(order)
    starts[order] = np.arange(1, len(order) + 1)
    ends[order] = np.searchsorted(keys[order], keys[order], "right")
    return (
        order // _BYTES,
        starts.reshape(values.shape),
        (ends - starts).reshape(values.shape) * is_indexed,
    )


def _link_tiles(
    entries: pa.RecordBatch, max_distance: int, min_matches: int
) -> Iterator[Columns]:
    fingerprints = entries["fingerprint"].to_numpy()
    rows = np.arange(entries.num_rows)
    values, masks = (
        entries[name].to_numpy().view(np.uint8).reshape(-1, _BYTES)
        for name in ("fingerprint", "mask")
    )
    tiles = np.unique(entries["tile"], return_inverse=True)[1]
    postings, starts, counts = _build_postings(tiles, values, masks == 0)
    hits, roots = counts.sum(axis=1), rows.copy()
    for chunk in slice_by_weight(hits, _HITS_PER_BATCH):
        candidates = postings[
            concat_ranges(starts[chunk].ravel(), counts[chunk].ravel())
        ]
        pairs, match_counts = np.unique(
            np.repeat(rows[chunk] << 32, hits[chunk]) | candidates, return_counts=True
        )
        pairs = pairs[match_counts >= min_matches]
        a, b = pairs >> 32, pairs & 0xFFFFFFFF
        within_distance = (
            np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
            <= max_distance
        )
        roots = union_components(roots, a[within_distance], b[within_distance])
    yield fingerprints[roots != rows], fingerprints[roots[roots != rows]]


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_FINGERPRINTS,
) -> DataFrame:
    """Build edges ``a``, ``b`` with the same connected components as all pairs within ``max_distance`` bits."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError("a shared byte is guaranteed only for distances from 0 to 7")
    distinct = materialize(fingerprints.select("fingerprint").distinct())
    min_shared = _BYTES - max_distance
    # Use enough byte positions to keep shards of unrelated fingerprints well below the block size.
    width = min(
        math.ceil(math.log(max(16 * distinct.count() / block_size, 2), 256)), min_shared
    )
    # Shard key bytes count as matches without being indexed, but at least one match must come from the index.
    implied_matches = min(width, min_shared - 1)
    masks = [
        struct(
            _mask(positions).alias("selector"),
            _mask(positions[:implied_matches]).alias("mask"),
        )
        for positions in shard_positions(width, min_shared)
    ]
    shard = xxhash64("selector", col("fingerprint").bitwiseAND(col("selector")))
    entries = distinct.select("fingerprint", inline(array(*masks))).withColumn(
        "shard", shard
    )

    n_blocks = col("blocks")
    other_block = col("other")
    block = pmod(xxhash64("fingerprint"), n_blocks)
    other_blocks = F.filter(
        sequence(lit(0), n_blocks - 1), lambda x: (x != block) | (n_blocks == 1)
    )
    tile = xxhash64("shard", least(block, other_block), greatest(block, other_block))
    tiled = (
        with_part_count(entries, ["shard"], block_size, "blocks")
        .withColumn("other", explode(other_blocks))
        .select(tile.alias("tile"), "mask", "fingerprint")
    )
    min_matches = min_shared - implied_matches
    return map_groups(
        tiled,
        "tile",
        lambda tiles: _link_tiles(tiles, max_distance, min_matches),
        EDGE_SCHEMA,
    ).distinct()


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Map each document ``identity`` to its ``fingerprint``, and each fingerprint to its representative, ``first``."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = materialize(
        docs.select(identity_key("text").alias("identity"), fingerprint)
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    )
    sort_key = struct(isnull("identity.doc_id").alias("nameless"), "identity")
    first_docs = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("own"))
    joined = materialize(
        first_docs.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
    )
    isolated = joined.filter(isnull("component"))
    connected = joined.filter(isnotnull("component"))
    representatives = materialize(
        connected.groupBy("component").agg(F.min("own").alias("own"))
    )
    resolved = connected.drop("own").join(representatives, "component")
    return fingerprints, isolated.unionByName(resolved).select(
        "fingerprint", col("own.identity").alias("first")
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its component.

    Null and blank texts have the fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. ``component_id`` is null only if every id in the group is null.
    """
    fingerprints, representatives = _group_by_fingerprint(
        docs, shingle_words, max_distance
    )
    return fingerprints.join(representatives, "fingerprint").select(
        "identity.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, also dropping its exact duplicates."""
    _, representatives = _group_by_fingerprint(docs, shingle_words, max_distance)
    distinct_docs = docs.select(
        identity_key("text").alias("first"), struct("*").alias("row")
    ).dropDuplicates(["first"])
    return distinct_docs.join(
        representatives.select("first").distinct(), "first"
    ).select("row.*")
