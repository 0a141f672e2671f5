"""Tests for text quality scores and their combination with site-level evidence."""

import random

import pytest
from pyspark.sql.functions import col

from spokehouse.llm.quality import (
    combine_evidence,
    fit_quality,
    score_quality,
    url_levels,
)
from spokehouse.llm.queries import page_quality, site_quality
from tests.llm.support import make_documents_df, edge_case_rows, generate_text
from tests.support import make_df, collect_rows, collect_sorted_rows, sql_rows

EVIDENCE_SCHEMA = "doc_id long, host string, path string, log_odds double"
LABEL_SCHEMA = "doc_id long, label int"


def make_site_rows(host, path, num_good, num_bad):
    return [(0, host, path, 40.0)] * num_good + [(0, host, path, -40.0)] * num_bad


def test_host_posteriors_match_hand_computed_values(spark):
    """The variance is 1/10 within hosts and 31/100 between them, so the corpus prior has a weight of 10/31 documents."""
    scored_df = combine_evidence(
        make_df(
            spark,
            EVIDENCE_SCHEMA,
            make_site_rows("a", "", 9, 1) + make_site_rows("b", "", 1, 9),
        ),
        ["host"],
    )
    posteriors = collect_sorted_rows(
        scored_df.filter("host = 'a'")
        .select("classifier_score", "host_posterior")
        .distinct()
    )
    assert posteriors == [
        (doc_score, pytest.approx((9 - doc_score + 5 / 31) / (9 + 10 / 31)))
        for doc_score in (0, 1)
    ]


def test_uncertain_documents_use_path_prior_and_sparse_sites_use_parent_prior(spark):
    background_rows = (
        make_site_rows("good", "news", 95, 5)
        + make_site_rows("good", "blog", 90, 10)
        + make_site_rows("good", "ads", 10, 30)
    )
    background_rows += (
        make_site_rows("spam", "news", 3, 97)
        + make_site_rows("spam", "blog", 5, 95)
        + make_site_rows(None, None, 30, 30)
    )
    host_paths = [
        ("good", "news"),
        ("good", "ads"),
        ("good", "new"),
        ("spam", "news"),
        ("new", "new"),
    ]
    rows = background_rows + [
        (doc_id, *host_path, 0.0) for doc_id, host_path in enumerate(host_paths, 1)
    ]
    scored_df = combine_evidence(
        make_df(spark, EVIDENCE_SCHEMA, rows), ["host", "path"]
    )
    news, ads, new_path, spam, new_host = (
        scored_df.filter("doc_id > 0").orderBy("doc_id").collect()
    )
    assert news.score > new_path.score > 0.5 > ads.score > spam.score
    assert new_path.path_posterior == pytest.approx(new_path.host_posterior)
    assert new_host.score == pytest.approx(0.5)
    assert scored_df.filter("doc_id = 0 AND keep <> (classifier_score > 0.5)").isEmpty()


def test_uninformative_sites_have_little_effect_on_scores(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, f"h{doc_id % 40}", f"p{doc_id % 7}", rng.gauss(0, 2))
        for doc_id in range(4000)
    ]
    scored_df = combine_evidence(
        make_df(spark, EVIDENCE_SCHEMA, rows), ["host", "path"]
    )
    assert scored_df.filter("abs(score - classifier_score) > 0.06").isEmpty()


def test_url_levels_extracts_host_and_path(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=/y/",
        "http://example.org/page",
        "not an address",
        None,
    ]
    levels_df = make_df(spark, "url string", [(url,) for url in urls]).withColumns(
        url_levels("url")
    )
    assert collect_rows(levels_df, "host", "path") == [
        ("example.org", "en"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]


@pytest.mark.parametrize("labelled", [60, 0])
def test_scores_edge_case_rows_with_and_without_labels(spark, labelled):
    rows = [
        (100 + n, generate_text(n, 50 + 9 * n) if n % 3 else "BUY!! " * (20 + n))
        for n in range(60)
    ]
    docs_df = make_documents_df(spark, rows + edge_case_rows())
    classifier = fit_quality(
        docs_df,
        make_df(
            spark, LABEL_SCHEMA, [(100 + n, int(n % 3 > 0)) for n in range(labelled)]
        ),
    )
    levels = {"host": col("doc_id") % 2}
    scored_rows = collect_rows(
        score_quality(docs_df, classifier, levels), "doc_id", "score", "keep"
    )
    assert len(scored_rows) == docs_df.count() and all(
        0 <= score <= 1 for _, score, _ in scored_rows
    )
    dropped_ids = {
        doc_id for doc_id, _, keep in scored_rows if not keep and (doc_id or 0) >= 100
    }
    assert dropped_ids == set(range(100, 100 + labelled, 3))
    assert score_quality(docs_df.limit(0), classifier, levels).isEmpty()


def test_site_quality_accuracy_on_held_out_documents(spark, medium_dir):
    labels = dict(sql_rows(medium_dir, "SELECT doc_id, quality FROM labels"))
    scored_rows = collect_rows(
        site_quality(spark, medium_dir).filter("held_out"), "doc_id", "keep"
    )
    is_correct = [
        labels[doc_id] == keep for doc_id, keep in scored_rows if doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_page_quality_scores_every_page_with_its_host(spark, medium_dir):
    page_ids, hosts, keep_flags = zip(
        *collect_sorted_rows(page_quality(spark, medium_dir), "page_id", "host", "keep")
    )
    assert list(zip(page_ids)) == sql_rows(
        medium_dir, "SELECT page_id FROM pages ORDER BY page_id"
    )
    assert all(hosts) and 0.5 < sum(keep_flags) / len(keep_flags) < 1
