"""Tests that packing includes each token once, respects capacity limits and uses a near-minimal sequence count."""

import math
import random
from collections import Counter
from itertools import accumulate, groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from spokehouse.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    tokenize_and_split,
    pack,
)
from spokehouse.llm.queries import packed_sequences
from spokehouse.llm.tokens import resolve_tokenizer_path
from tests.llm.support import make_documents_df, edge_case_rows
from tests.support import make_df, collect_rows, collect_sorted_rows, sql_rows

TOKENIZER_NAME = "word_bpe_49k.json"


def reference_chunks(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_NAME))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(token_ids), 2048):
            yield doc_id, start, np.array(
                token_ids[start : start + 2048], "<u4"
            ).tobytes()


def assemble_contiguous_sequences(packed_df):
    sequences = []
    for _, rows in groupby(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), itemgetter(0)
    ):
        _, offsets, lengths = zip(*rows)
        assert offsets == tuple(accumulate(lengths[:-1], initial=0))
        sequences.append(lengths)
    return sequences


@pytest.mark.parametrize(
    "lengths, capacity, sequences",
    [
        ([6, 7, 3], SequenceCapacity(10, 9, 100), [0, 1, 1]),
        ([2, 2, 2], SequenceCapacity(10, 2, 100), [0, 0, 1]),
        ([5, 5, 3], SequenceCapacity(10, 9, 40), [0, 1, 0]),
        ([12, 7, 1], SequenceCapacity(10, 9, 40), [0, 1, 2]),
        ([9, 4, 4, 1], SequenceCapacity(10, 3, 100, weights=(1, 0, 0)), [0, 1, 1, 0]),
        ([9, 4, 4, 1], SequenceCapacity(10, 3, 100, weights=(1, 1, 0)), [0, 1, 1, 1]),
    ],
)
def test_best_fit_assigns_expected_sequences(lengths, capacity, sequences):
    assert pack_best_fit(np.array(lengths), capacity)[0].tolist() == sequences


def test_respects_capacity_limits_across_pools_with_many_duplicates(
    spark, many_partitions
):
    rng = random.Random(2)
    rows = [(doc_id, rng.randint(1, 60)) for doc_id in range(1000)] + [(-1, 7)] * 500
    chunks_df = (
        make_documents_df(spark, rows, "doc_id long, tokens long")
        .drop("length")
        .withColumnRenamed("tokens", "length")
    )
    packed_df = pack(
        chunks_df,
        SequenceCapacity(tokens=100, pieces=5, attention=4000),
        pool_pieces=200,
    )
    assert collect_sorted_rows(packed_df, "doc_id", "length") == sorted(rows)
    for lengths in assemble_contiguous_sequences(packed_df):
        assert (
            sum(lengths) <= 100
            and len(lengths) <= 5
            and sum(length**2 for length in lengths) <= 4000
        )
    assert (
        max(
            Counter(
                sequence_id >> 24
                for (sequence_id,) in collect_rows(packed_df, "sequence_id")
            ).values()
        )
        == 200
    )


def test_sequence_ids_preserve_sort_order_across_pools(spark, many_partitions):
    chunks_df = make_df(
        spark, "due long, length long", [(i, 1 + i % 9) for i in range(300)]
    )
    packed_df = pack(
        chunks_df.repartition(3),
        SequenceCapacity(tokens=20),
        order=["due"],
        pool_pieces=100,
    )
    assert [
        sort_key // 100
        for _, sort_key in collect_sorted_rows(packed_df, "sequence_id", "due")
    ] == [0] * 100 + [1] * 100 + [2] * 100


def test_edge_case_rows_round_trip_through_packing(spark):
    packed_df = pack(
        tokenize_and_split(
            make_documents_df(spark, edge_case_rows()),
            resolve_tokenizer_path(TOKENIZER_NAME),
        )
    )
    actual = Counter(
        (doc_id, ids[4 * start : end and 4 * end])
        for ids, doc_ids, offsets in collect_rows(
            assemble_sequences(packed_df), "ids", "doc_ids", "offsets"
        )
        for doc_id, start, end in zip(doc_ids, offsets, [*offsets[1:], None])
    )
    assert actual == Counter(
        (doc_id, ids) for doc_id, _, ids in reference_chunks(edge_case_rows())
    )


def test_handles_empty_input_and_null_lengths(spark):
    assert pack(
        tokenize_and_split(
            make_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER_NAME)
        )
    ).isEmpty()
    assert collect_sorted_rows(
        pack(make_df(spark, "length long, offset string", [(None, "old"), (5, "old")]))
    ) == [
        (None, 0, 5),
        (5, 0, 0),
    ]


def test_packs_sample_dataset_into_near_minimal_sequence_count(spark, small_dir):
    packed_df = packed_sequences(spark, small_dir)
    chunks = reference_chunks(sql_rows(small_dir, "SELECT doc_id, text FROM documents"))
    expected = [
        (doc_id, start // 2048, start, len(ids) // 4, crc32(ids))
        for doc_id, start, ids in chunks
    ]
    assert collect_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    sequence_lengths = list(map(sum, assemble_contiguous_sequences(packed_df)))
    assert max(sequence_lengths) <= 2048 and len(sequence_lengths) <= math.ceil(
        1.02 * sum(sequence_lengths) / 2048
    )
