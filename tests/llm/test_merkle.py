"""Tests for Merkle tree root hashes, changed span detection and similarity."""

import pytest
from pyspark.sql.functions import lit

from spokehouse.llm.merkle import TREE_TYPE, changed_spans, tree_similarity, merkle_tree
from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from tests.support import make_df, collect_rows


def compare_text_pairs(spark, pairs):
    trees = make_df(spark, "a string, b string", pairs).select(
        *(merkle_tree(name).alias(name) for name in "ab")
    )
    results = collect_rows(
        trees.select(
            changed_spans("a", "b").alias("spans"),
            tree_similarity("a", "b").alias("likeness"),
        )
    )
    return [
        ([text[span["start"] : span["end"]] for span in spans], similarity)
        for (text, _), (spans, similarity) in zip(pairs, results)
    ]


def test_root_hashes_match_iff_texts_are_equal(spark):
    similar_texts = [
        "a\nb",
        "a\nb\n",
        "a\n\nb",
        "b\na",
        "a\r\nb",
        "\na\nb",
        "ab",
        "\n",
        "\n\n",
        "a\n\r\nb",
        "a\n\rb",
    ]
    docs = make_documents_df(spark, [*edge_case_rows(), *enumerate(similar_texts)])
    roots = collect_rows(
        docs.withColumn("root", merkle_tree("text")["root"]), "text", "root"
    )
    pairs = {(text or "", root) for text, root in roots}
    assert len(pairs) == len(dict(pairs)) == len({root for _, root in pairs}) == 19
    assert docs.limit(0).select(merkle_tree("text")).isEmpty()


def test_changed_spans_ignores_shifted_unchanged_lines(spark):
    lines = [
        f"{i} {generate_text(i, 9)}".replace("\n", " ") + "\n" for i in range(3000)
    ]
    edited_lines = ["new 🚲\n", *lines[:1500], "changed\n", "twice\n", *lines[1501:]]
    (forward_spans, forward_similarity), (reverse_spans, reverse_similarity) = (
        compare_text_pairs(
            spark,
            [
                ("".join(edited_lines), "".join(lines)),
                ("".join(lines), "".join(edited_lines)),
            ],
        )
    )
    assert (forward_spans, reverse_spans) == (
        ["new 🚲\n", "changed\ntwice\n"],
        [lines[1500]],
    )
    assert 0.999 < forward_similarity == reverse_similarity < 1


def test_similarity_matches_expected_values(spark):
    pairs = [
        (None, ""),
        ("a\n", None),
        ("a\nb\n", "b\na\n"),
        ("a\na\na\n", "a\n"),
        ("abc\nd", "abc\nxyz"),
    ]
    assert compare_text_pairs(spark, pairs) == [
        ([], 1),
        (["a\n"], 0),
        ([], 1),
        (["a\na\n"], 0.5),
        (["d"], pytest.approx(8 / 12)),
    ]


def test_null_tree_is_treated_as_empty_text(spark):
    tree = merkle_tree(lit(""))
    assert (
        spark.range(1)
        .select(tree_similarity(lit(None).cast(TREE_TYPE), tree))
        .first()[0]
        == 1
    )


def test_changed_spans_detects_edit_within_single_line(spark):
    assert compare_text_pairs(spark, [("One. Two?! ...Six", "One. Ten?! ...Six")]) == [
        (["Two?! "], pytest.approx(11 / 17))
    ]
