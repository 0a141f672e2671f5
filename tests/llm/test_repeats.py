"""Tests that repeat detection via prefix-free parsing matches a brute-force count of every window."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm.phrases import PhraseParser
from spokehouse.llm.queries import repeated_passages
from spokehouse.llm.repeats import remove_repeats
from spokehouse.llm.tasks import flatten_bytes
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_rows, collect_sorted_rows, sql_rows


def remove_repeats_brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        text[offset : offset + length]
        for _, text in texts
        for offset in range(len(text) - length + 1)
    )
    for doc_id, text in texts:
        removed_mask = np.zeros(len(text), bool)
        for offset in range(len(text) - length + 1):
            if window_counts[text[offset : offset + length]] > 1:
                removed_mask[offset : offset + length] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        yield doc_id, len(text), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_bytes


def remove_repeats_with_spark(spark, rows, *args):
    results = collect_rows(remove_repeats(make_documents_df(spark, rows), *args))
    return sort_rows(
        (*row[:2], [tuple(span.values()) for span in row[2]], row[3]) for row in results
    )


@settings(deadline=None)
@given(st.text("ab", min_size=40, max_size=200), st.integers(1, 40))
def test_every_window_contains_a_trigger_and_phrase_suffixes_are_prefix_free(
    text, window_size
):
    parser = PhraseParser(window_size)
    trigger_positions = parser.triggers(*flatten_bytes(pa.array([text.encode()])))[
        0
    ].tolist()
    assert all(
        any(0 <= pos - offset <= parser.max_lead for pos in trigger_positions)
        for offset in range(len(text) - window_size + 1)
    )
    suffixes = {
        text[offset : end + parser.trigger]
        for start, end in pairwise(trigger_positions)
        for offset in range(start, end)
    }
    assert not any(
        longer.startswith(shorter) for shorter, longer in pairwise(sorted(suffixes))
    )


@settings(deadline=None)
@given(
    st.text("ab", min_size=24, max_size=24),
    st.lists(st.text("ab", max_size=40), min_size=1, max_size=20),
)
def test_phrase_rank_order_matches_lexicographic_order(prefix, endings):
    data, offsets = flatten_bytes(
        pa.array([(prefix + ending).encode() for ending in endings])
    )
    order, triggers = PhraseParser(24).parse_suffix_order(data, offsets)
    suffixes = [
        data[pos : offsets[text_index + 1]].tobytes()
        for text_index, pos in zip(order, triggers)
    ]
    assert suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "length, shard_contexts", [(3, 1024), (14, 1024), (31, 1024), (31, 2)]
)
def test_highly_repetitive_texts_match_brute_force(
    spark, many_partitions, configure, length, shard_contexts
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    rng = random.Random(length)
    alphabet = "ab\0é" if length > 3 else [chr(code) for code in range(200)]
    blocks = ["".join(rng.choices(alphabet, k=rng.randint(1, 22))) for _ in range(12)]
    texts = (
        "".join(rng.choices([*blocks, *alphabet], k=rng.randint(0, 25)))
        for _ in range(150)
    )
    rows = list(enumerate(texts))
    assert remove_repeats_with_spark(spark, rows, length, shard_contexts) == sort_rows(
        remove_repeats_brute_force(rows, length)
    )


def test_edge_case_rows_and_repeats_at_length_threshold_match_brute_force(spark):
    short_text, exact_text, split_text = (
        generate_text(seed, 99).encode("ascii", "ignore").decode() for seed in "abc"
    )
    texts = [
        f"<{short_text[:199]}>",
        f"[{short_text[:199]}]",
        f"<{exact_text[:200]}>",
        f"[{exact_text[:200]}]",
        "x" * 200,
        "y" * 201,
    ]
    texts += [
        split_text[:150],
        split_text[150:300],
        split_text[:300],
        "é" + "no " * 30_000 + "è",
    ]
    rows = [*edge_case_rows(), *enumerate(texts, 10)]
    assert remove_repeats_with_spark(spark, rows) == sort_rows(
        remove_repeats_brute_force(rows, 200)
    )


def test_empty_input_has_no_repeats(spark):
    assert remove_repeats_with_spark(spark, []) == []


def test_repeated_passages_digests_match_brute_force(spark, small_dir):
    reference_rows = remove_repeats_brute_force(
        sql_rows(small_dir, "SELECT doc_id, text FROM documents"), 200
    )
    expected = [
        (doc_id, n, n - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, n, spans, remaining in reference_rows
    ]
    assert collect_sorted_rows(repeated_passages(spark, small_dir)) == sorted(expected)
