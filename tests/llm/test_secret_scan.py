"""Tests for secret detection and redaction. All credentials are synthetic."""

import math
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm.queries import secret_findings
from spokehouse.llm.secret_scan import (
    SecretScanner,
    redact_secrets,
    scan_secrets,
    window_entropies,
)
from tests.llm.support import sort_rows, make_documents_df, edge_case_rows
from tests.support import collect_sorted_rows

ACCESS = "AKIA" + "Q7ZP2M4XW9RT5VB3"
HEX = "3f9a1c7e5b2d8046" * 2
RANDOM = "q8Zr2LxV0mKp7TnB4wYc9HsD"


def scan_text(text, scanner=SecretScanner()):
    return [(span.kind, text[span.start : span.end]) for span in scanner.spans(text)]


@given(st.text("abc012", max_size=60), st.integers(1, 20))
def test_incremental_entropy_matches_brute_force(text, window_size):
    windows = [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )
        for window in windows
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-9
    )


@pytest.mark.parametrize(
    "text, spans",
    [
        ("🚲 My_API_Key\" : 'abc.de'", [("assign", "abc.de")]),
        ("password=short", []),
        ("token=token: hidden-by-the-failed-match", []),
        ("toKen=abcdefgh", []),
        (f"token={HEX}", [("assign", HEX), ("hex", HEX)]),
        (f"secret:{ACCESS}", [("assign", ACCESS), ("access", ACCESS)]),
        (f"{ACCESS[:19]} {'0' * 23} {'0' * 24}", [("hex", "0" * 24)]),
        (f"use {RANDOM}== here", [("entropy_base64", RANDOM)]),
        ("9F3A39C7E5B2D80A6F1C7E55", [("entropy_hex", "9F3A39C7E5B2D80A6F1C7E55")]),
        (
            "z" * 500 + RANDOM + "z" * 500,
            [("entropy_base64", "z" * 500 + RANDOM + "z" * 500)],
        ),
    ],
)
def test_scanner_returns_expected_spans(text, spans):
    assert scan_text(text) == spans


@pytest.mark.parametrize(
    "harmless",
    [
        "3f9a1c7e-5b2d-4046-9c1e-7a5d3b8f2e60",
        f"sha384-{RANDOM}",
        "QuickBrownFoxJumpsOverTheLazyDog",
        "org/blog/2021/quick-zebras-jump",
        "0123456789ABCDEFghijklmnop",
    ],
)
def test_allow_list_suppresses_entropy_false_positives(harmless):
    assert scan_text(harmless, SecretScanner(allow_list=())) and not scan_text(harmless)


def test_allow_list_does_not_suppress_pattern_matches():
    assert scan_text("token=changeme") == [("assign", "changeme")]


def test_redaction_masks_only_secrets_and_preserves_rows_and_columns(spark):
    docs_df = make_documents_df(
        spark, [*edge_case_rows(), (9, f"é token='{HEX}' and {RANDOM}.")]
    )
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [*edge_case_rows(), (9, "é token='[REDACTED]' and [REDACTED].")]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(expected)
    assert collect_sorted_rows(scan_secrets(redacted_df), "spans") == [([],)] * len(
        expected
    )
    assert scan_secrets(docs_df.limit(0)).isEmpty()


def test_secret_findings_reports_counts_and_code_point_offsets(spark, tmp_path):
    rows = [(1, f"🚲 token={HEX} {RANDOM}"), (2, None)]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pattern_spans = "assign:2:40,hex:8:40"
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},entropy_base64:41:65",
        ),
        (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]


def test_secret_findings_starts_assignment_spans_at_keyword_and_checks_only_value_length(
    spark, tmp_path
):
    rows = [
        (1, "My_API_Key\" : 'abc.de' password=short"),
        (2, f"{HEX} secret:{ACCESS}"),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    doc1_spans = "assign:3:21"
    doc2_spans = "hex:0:32,assign:33:60,access:40:60"
    assert collect_sorted_rows(secret_findings(spark, str(tmp_path))) == [
        (1, 1, 0, 0, sha256(doc1_spans.encode()).hexdigest(), doc1_spans),
        (2, 1, 1, 1, sha256(doc2_spans.encode()).hexdigest(), doc2_spans),
    ]
