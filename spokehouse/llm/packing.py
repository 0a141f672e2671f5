"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, document pieces, and attention cost (the sum of its squared
piece lengths). Pieces are placed longest first, each into the open sequence that satisfies all
three limits and has the smallest weighted norm of remaining capacity afterwards.

Pieces are partitioned, randomly or in training order, into fixed-size pools packed independently.
Each pool covers the full length distribution and leaves about one sequence unfilled, at any corpus size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from spokehouse.functions.arithmetic import quotient
from spokehouse.llm.tasks import (
    Columns,
    split_bytes,
    iter_groups,
    map_batches,
    map_groups,
    concat_ranges,
    split_text_batches,
    encode_utf8,
)
from spokehouse.llm.tokens import ENCODE_BYTES, encoder
from spokehouse.operators.ordered import with_row_number
from spokehouse.runtime.scratch import materialize

POOL_PIECES = 4096

# A sequence id holds the pool number in its high bits and the index within the pool in this many low bits.
_SEQUENCE_BITS = 24

_PIECE_SCHEMA = "piece int, start long, length long, ids binary"


@dataclass(frozen=True)
class SequenceCapacity:
    """Capacity limits for one sequence, and the weight of each dimension in the best-fit score."""

    tokens: int = 2048
    pieces: int = 256
    attention: int = 2048**2
    weights: tuple[float, float, float] = (1.0, 0.002, 0.002)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 2048,
    end_id: int = 0,
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of at most ``max_tokens`` tokens.

    Returns the passthrough columns in ``carry``, a zero-based ``piece`` index, the ``start`` offset in
    the document, ``length``, and ``ids`` as little-endian 32-bit integers. A null or empty text yields
    one piece containing only ``end_id``. Duplicate rows and rows with null ids each yield their own pieces.
    """

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_text_batches(batches, ENCODE_BYTES):
            ids, offsets = encoder(tokenizer_path).encode(batch["text"], end_id)
            counts = -(-np.diff(offsets) // max_tokens)
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            piece_indices = concat_ranges(np.zeros_like(counts), counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * max_tokens, len(ids)
            )
            token_bytes = split_bytes(ids.astype("<u4", copy=False), bounds)
            passthrough_columns = batch.drop_columns("text").take(doc_indices).columns
            yield *passthrough_columns, piece_indices, piece_indices * max_tokens, np.diff(
                bounds
            ), token_bytes

    schema = StructType(
        [*docs.select(*carry).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    return map_batches(
        docs.select(*carry, encode_utf8("text").alias("text")), tokenize_batches, schema
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order and return each one's sequence and offset. Ties go to the earliest sequence."""
    limits = np.array([capacity.tokens, capacity.pieces, capacity.attention], float)
    scale = (np.array(capacity.weights) / limits) ** 2
    demands = np.column_stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]
    )
    available = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences = np.empty(len(lengths), np.int64)
    offsets = np.empty(len(lengths), np.int64)
    n_open = 0
    for piece, demand in enumerate(demands):
        residual = available[:, :n_open] - demand[:, None]
        candidates = np.flatnonzero(residual.min(axis=0) >= 0)
        best_fit = (
            candidates[np.argmin(scale @ np.square(residual[:, candidates]))]
            if len(candidates)
            else n_open
        )
        n_open = max(n_open, best_fit + 1)
        sequences[piece], offsets[piece] = (
            best_fit,
            capacity.tokens - available[0, best_fit],
        )
        available[:, best_fit] -= demand
    return sequences, offsets


def pack(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    order: Sequence[str] = (),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and the ``offset`` of its ``length`` tokens within that sequence.

    If ``order`` columns are given, pools are contiguous ranges of that order and sequence ids follow it.
    Other columns pass through; existing ``sequence_id`` and ``offset`` columns are replaced. A null
    length counts as 0, and a piece that exceeds a capacity by itself gets its own sequence. Ties are
    broken by row hash, and duplicate rows are packed separately.
    """
    sort_keys = [
        *(col(name).alias(f"key_{index}") for index, name in enumerate(order)),
        xxhash64("*"),
    ]
    materialized = materialize(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            zeroifnull("length").cast("long").alias("length"),
            struct(*sort_keys, monotonically_increasing_id()).alias("lot"),
        )
    )
    numbered = with_row_number(materialized, ["lot"], "turn", after=-1)
    pooled = numbered.select(
        quotient("turn", pool_pieces).alias("pool"), "turn", "length", "row"
    )

    def pack_pools(batch: pa.RecordBatch) -> Iterator[Columns]:
        for pool in iter_groups(batch, "pool"):
            pool = pool.take(
                np.lexsort([pool["turn"].to_numpy(), -pool["length"].to_numpy()])
            )
            sequences, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
            yield pool["row"], (
                pool["pool"].to_numpy() << _SEQUENCE_BITS
            ) + sequences, offsets

    schema = (
        StructType([pooled.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return map_groups(pooled, "pool", pack_pools, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )
