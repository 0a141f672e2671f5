"""Tests for curriculum mixing: source targets, epoch limits and training order."""

import re
from collections import Counter

import pytest

from spokehouse.llm.corpus import build_curriculum_plan, read_table
from spokehouse.llm.mixing import sort_in_training_order, plan_mix
from spokehouse.runtime.scratch import materialize
from tests.llm.support import make_documents_df, edge_case_rows
from tests.support import executed_plan, make_df, collect_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def test_caps_small_sources_at_two_epochs_and_redistributes_excess(
    spark, many_partitions
):
    sources = ["Z"] * 10 + ["a"] * 100 + ["é"] * 50 + [None] * 40
    docs = make_documents_df(
        spark,
        [(doc_id, "w " * 10, source) for doc_id, source in enumerate(sources)],
        DOCUMENT_SCHEMA,
    )
    plan = build_curriculum_plan(docs)
    totals = (
        plan.groupBy("source", "source_size", "target")
        .sum("taken")
        .toDF("source", "size", "target", "taken")
    )
    assert collect_sorted_rows(totals) == [
        (None, 400, 800, 800),
        ("Z", 100, 200, 200),
    ] + [
        ("a", 1000, pytest.approx(4000 / 3), 1330),
        ("é", 500, pytest.approx(2000 / 3), 670),
    ]
    assert {sampled_size for (sampled_size,) in collect_rows(plan, "taken")} == {10, 20}
    assert not re.search("Python|Arrow|Pandas", executed_plan(plan))
    repartitioned_plan = build_curriculum_plan(docs.repartition(3))
    assert collect_sorted_rows(
        repartitioned_plan, "doc_id", "positions"
    ) == collect_sorted_rows(plan, "doc_id", "positions")


def test_positions_follow_inverse_cdf_of_schedule(spark, many_partitions):
    docs = make_documents_df(
        spark,
        [(doc_id, "w", "rise" if doc_id % 2 else "fall") for doc_id in range(400)],
        DOCUMENT_SCHEMA,
    )
    plan = plan_mix(
        docs,
        make_df(
            spark, SCHEDULE_SCHEMA, [("rise", [0.0, 1.0, 2.0]), ("fall", [2.0, 0.0])]
        ),
        budget=1,
    )
    quantiles = [(rank + 0.5) / 200 for rank in range(200)]
    positions = [
        position for _, (position,) in collect_sorted_rows(plan, "source", "positions")
    ]
    assert positions == pytest.approx(
        [1 - (1 - q) ** 0.5 for q in quantiles] + [q**0.5 for q in quantiles]
    )
    source_order = [
        source
        for (source,) in collect_rows(sort_in_training_order(docs, plan), "source")
    ]
    assert (source_order[:200].count("rise"), source_order[200:].count("rise")) == (
        50,
        150,
    )


def test_handles_edge_case_rows_and_schedules(spark):
    rows = [(*row, "kept") for row in edge_case_rows()] + [
        (20, "w", "unlisted"),
        (21, "w", "off"),
        (22, "w", "blank"),
    ]
    schedules = [
        ("kept", [1.0]),
        ("kept", [0.5]),
        ("off", [-1.0, None]),
        ("blank", []),
        ("absent", None),
    ]
    docs = make_documents_df(spark, rows, DOCUMENT_SCHEMA)
    plan = plan_mix(docs, make_df(spark, SCHEDULE_SCHEMA, schedules), budget=9)
    assert plan.count() == len(rows)
    mixed_df = sort_in_training_order(docs, plan)
    assert mixed_df.columns == docs.columns
    assert Counter(collect_rows(mixed_df, "doc_id", "text")) == Counter(
        edge_case_rows()[3:] * 2
    )


def test_shuffles_texts_once_for_join_and_once_for_sort(spark, small_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = read_table(spark, small_dir, "documents")
    mixed_df = sort_in_training_order(docs, materialize(build_curriculum_plan(docs)))
    assert re.findall(r"Exchange (\w+)partitioning", executed_plan(mixed_df)) == [
        "range",
        "hash",
        "hash",
    ]


def test_empty_corpus_produces_empty_mix(spark):
    docs = make_documents_df(spark, [], DOCUMENT_SCHEMA)
    assert sort_in_training_order(docs, build_curriculum_plan(docs)).isEmpty()
