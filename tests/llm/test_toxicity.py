"""Tests for toxicity classification on held-out documents. The toxic words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lpad, when

from spokehouse.llm.kneser_ney import fit_class_models
from spokehouse.llm.queries import toxicity_scores
from spokehouse.llm.supervision import (
    SAMPLE_PER_CLASS,
    fit_univariate_logistic,
    fit_logistic,
    sample_labelled_texts,
)
from spokehouse.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    sort_rows,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import make_df, collect_rows, collect_sorted_rows, sql_rows

LABEL_SCHEMA = "doc_id long, label int"
INSULTS = ["grobnik", "zurfa", "zurfen", "zurfling"]


def generate_toxic_text(seed, insults=INSULTS):
    rng = random.Random(seed)
    words = generate_text(seed, 150).split(" ")
    for index in rng.sample(range(len(words)), 4):
        words[index] = rng.choice(insults)
    return " ".join(words)


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (
            doc_id,
            (
                generate_toxic_text(doc_id)
                if doc_id % 5 == 0
                else generate_text(doc_id, 150)
            ),
        )
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)] + [
        (1, None),
        (None, 1),
        (0, 1),
        (2, 7),
    ]
    return make_documents_df(spark, [*rows, (3, None)]), make_df(
        spark, LABEL_SCHEMA, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_both_pruned_models_are_probability_distributions(training):
    models = fit_class_models(
        sample_labelled_texts(*training), max_words=1500, max_pairs=400
    )
    assert 0 < len(models.vocabulary.keys) <= 1500 and 0 < len(models.pairs) <= 400
    word_ids = np.arange(len(models.vocabulary))
    for previous_id in word_ids:
        probabilities = models.probabilities(previous_id << 32 | word_ids)
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_detects_unseen_word_forms_and_trailing_insults_and_keeps_edge_case_rows(
    spark, model
):
    toxic_texts = [
        generate_toxic_text("new"),
        generate_toxic_text("form", ["Zurfest!"]),
        generate_text("start", 300) + " " + " ".join(INSULTS * 4),
    ]
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), *enumerate(toxic_texts, 100)]
    )
    non_toxic_df = drop_toxic(docs_df, model)
    assert non_toxic_df.columns == docs_df.columns
    assert collect_sorted_rows(non_toxic_df, "doc_id", "text") == sort_rows(
        edge_case_rows()
    )
    scores = dict(collect_rows(score_toxicity(docs_df, model), "doc_id", "score"))
    assert all(0 <= score <= 1 for score in scores.values()) and scores[1] == scores[2]
    assert score_toxicity(docs_df.limit(0), model).isEmpty()


def test_sample_is_capped_per_class_and_reweighted(training):
    class_stats_df = (
        sample_labelled_texts(*training, per_class=20)
        .groupBy("label")
        .agg(count("text"), F.max("weight"))
    )
    (_, non_toxic_count, non_toxic_weight), (_, toxic_count, toxic_weight) = sorted(
        class_stats_df.collect()
    )
    assert (
        10
        <= min(non_toxic_count, toxic_count)
        <= max(non_toxic_count, toxic_count)
        <= 20
    )
    assert (non_toxic_weight, toxic_weight) == (160 / 20, 41 / 20)


def test_every_labelled_document_is_counted(spark):
    """Each word appears in two documents and enters the vocabulary only if both are counted."""
    num_words = SAMPLE_PER_CLASS
    word_col = lpad(F.hex(col("id") % num_words), 4, "0")
    text_col = concat(word_col, when(col("id") < num_words, ".").otherwise("!"))
    docs_df = spark.range(2 * num_words).select(
        col("id").alias("doc_id"), text_col.alias("text")
    )
    labels_df = docs_df.select(
        "doc_id", (col("doc_id") % 10 == 0).cast("int").alias("label")
    )
    vocabulary_keys = fit_toxicity(docs_df, labels_df).models.value.vocabulary.keys
    assert np.count_nonzero(vocabulary_keys % (1 << 32)) == num_words


def test_distributed_logistic_fit_matches_in_memory_fit(spark):
    rng = np.random.default_rng(0)
    labels = (rng.random(500) < 0.2).astype(int)
    ratios = rng.normal(3 * labels - 1)
    actual = fit_univariate_logistic(
        make_df(
            spark,
            "ratio double, label int",
            list(zip(ratios.tolist(), labels.tolist())),
        ),
        "ratio",
    )
    expected = fit_logistic(ratios[:, None], labels, np.ones(500))
    assert (actual.intercept, *actual.slopes) == pytest.approx(
        (expected.intercept, *expected.slopes)
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (2, 0)]], ids=["none", "ordinary only"]
)
def test_drops_no_documents_without_toxic_labels(spark, training, labels):
    docs_df, _ = training
    assert (
        drop_toxic(
            docs_df, fit_toxicity(docs_df, make_df(spark, LABEL_SCHEMA, labels))
        ).count()
        == docs_df.count()
    )


def test_toxicity_precision_and_recall_on_held_out_documents(spark, medium_dir):
    labels = dict(sql_rows(medium_dir, "SELECT doc_id, toxic FROM labels"))
    scored_rows = collect_rows(
        toxicity_scores(spark, medium_dir).filter("held_out"), "doc_id", "predicted"
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, predicted in scored_rows
        if doc_id in labels
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.85 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
