"""Tests for the Feistel permutation and the shard files, which are verified by reading them without Spark."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, udf
from tokenizers import Tokenizer

from spokehouse.llm.feistel import permute_indexes
from spokehouse.llm.queries import training_shards
from spokehouse.llm.shards import read_index, read_shards, write_shards
from spokehouse.llm.tokens import resolve_tokenizer_path
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import collect_rows, collect_sorted_rows, sql_rows

NAME, END = "byte_bpe_50k.json", 50256


def write(docs_df, output_dir, key="first", **size_options):
    size_options = {"sequence_length": 64, "shard_sequences": 300, **size_options}
    return write_shards(
        docs_df, str(output_dir), resolve_tokenizer_path(NAME), END, key, **size_options
    )


def read_stored_sequences(shard_dir):
    return np.concatenate(
        [np.fromfile(path, "<u2") for path in sorted(shard_dir.glob("*.bin"))]
    ).reshape(-1, 64)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective(size):
    assert sorted(permute_indexes(np.arange(size), size, "key")) == list(range(size))


def test_permutation_is_pseudorandom_per_key_and_needs_no_lookup_table():
    permutation_a, permutation_b = (
        permute_indexes(np.arange(10_000), 10_000, key) for key in "ab"
    )
    assert (
        abs(
            np.corrcoef(
                [
                    np.arange(10_000),
                    permutation_a,
                    permutation_b,
                    np.roll(permutation_a, 1),
                ]
            )
            - np.eye(4)
        ).max()
        < 0.05
    )
    assert permute_indexes(np.array([77]), 10_000, "a")[0] == permutation_a[77]
    assert permute_indexes(np.array([2**50 - 2]), 2**50 - 1, "a")[0] < 2**50 - 1


def test_shards_contain_all_tokens_and_reader_resumes_from_any_slot(
    spark, tmp_path, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    layout = write(make_documents_df(spark, edge_case_rows()).coalesce(1), tmp_path)
    sequences = read_stored_sequences(tmp_path)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(NAME))
    assert [path.stat().st_size for path in sorted(tmp_path.glob("*.bin"))][:-1] == [
        300 * 128
    ] * (layout.shards - 1)

    encoded_docs = [
        (doc_id, [*tokenizer.encode(text or "").ids, END])
        for doc_id, text in sort_rows(edge_case_rows())
    ]
    token_ids = [token for _, tokens in encoded_docs for token in tokens]
    unshuffled = sequences[
        permute_indexes(np.arange(layout.sequences), layout.sequences, "first")
    ]
    assert unshuffled.ravel().tolist() == token_ids + [END] * (-len(token_ids) % 64)

    token_doc_indexes = [
        i for i, (_, tokens) in enumerate(encoded_docs) for _ in tokens
    ]
    chunks = [
        token_doc_indexes[start : start + 64] for start in range(0, len(token_ids), 64)
    ]
    index_rows = collect_sorted_rows(
        read_index(spark, str(tmp_path)), "sequence_no", "n_tokens", "doc_ids"
    )
    assert index_rows == [
        (n, len(chunk), [encoded_docs[i][0] for i in sorted(set(chunk))])
        for n, chunk in enumerate(chunks)
    ]

    for slot in (450, layout.sequences):
        resumed_rows = collect_rows(read_shards(spark, str(tmp_path), slot))
        assert resumed_rows == [
            (n, sequences[n].tobytes()) for n in range(slot, layout.sequences)
        ]


def test_sequence_order_across_partitions_depends_only_on_key(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, generate_text(doc_id, 90)) for doc_id in range(60)]
    )
    for name, key, input_df in (
        ("a", "first", docs_df),
        ("b", "first", docs_df.repartition(7)),
        ("c", "second", docs_df),
    ):
        write(input_df.repartition(5, "doc_id"), tmp_path / name, key)
    baseline, with_same_key, with_other_key = (
        read_stored_sequences(tmp_path / name).tolist() for name in "abc"
    )
    assert baseline == with_same_key != with_other_key and sorted(baseline) == sorted(
        with_other_key
    )
    with pytest.raises(FileExistsError):
        write(docs_df, tmp_path / "a")


def test_write_fails_when_documents_change_between_passes(spark, tmp_path):
    marker_file = tmp_path / "seen"

    @udf("string", useArrow=False)
    def generate_nondeterministic_text(doc_id):
        num_words = 10 if marker_file.exists() else 500
        marker_file.touch()
        return "word " * num_words

    docs_df = spark.range(1, numPartitions=1).select(
        col("id").alias("doc_id"), generate_nondeterministic_text("id").alias("text")
    )
    with pytest.raises(PythonException, match="changed between counting and writing"):
        write(docs_df, tmp_path / "shards")
    assert not (tmp_path / "shards" / "layout.json").exists()


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert write(make_documents_df(spark, []), tmp_path).shards == 0
    assert (
        read_shards(spark, str(tmp_path)).isEmpty()
        and read_index(spark, str(tmp_path)).isEmpty()
    )


def test_training_shards_lists_every_slot_and_document(spark, small_dir):
    slots, doc_ids = zip(
        *collect_sorted_rows(training_shards(spark, small_dir), "slot", "doc_ids")
    )
    assert list(slots) == list(range(len(slots)))
    assert {(doc_id,) for ids in doc_ids for doc_id in ids} == set(
        sql_rows(small_dir, "SELECT doc_id FROM documents")
    )
