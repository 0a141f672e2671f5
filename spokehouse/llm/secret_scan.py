"""Detect credentials in text using known patterns and sliding-window entropy.

Patterns match assignments to a password, secret, token or API key, access keys and long hexadecimal
strings. The entropy check detects random strings with no known format: each candidate is split into
runs of one character class, and a run is flagged if any window reaches that class's Shannon entropy
threshold. The allow list only suppresses entropy findings; pattern matches are always reported.

Each text is scanned independently and in full, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from spokehouse.llm.tasks import decode_texts, apply_text_udf

PATTERN_KINDS = ("assign", "access", "hex")
MASK = "[REDACTED]"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_LONG_HEX = re.compile("[0-9a-f]{24,}")
_CANDIDATE_CHARACTER = "[A-Za-z0-9+/_-]"

_WORD_OR_NUMBER = "(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)"

# Common high-entropy false positives: UUIDs, integrity hashes, placeholders, sequential characters,
# camel-case identifiers, and paths or identifiers made of words and numbers.
ALLOW_LIST = (
    "(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    "sha(?:1|256|384|512)-.*",
    "(?i).*(?:example|placeholder|changeme).*",
    "(?i).*(?:0123456789|abcdefghij).*",
    "(?:[A-Z]?[a-z]|[+/_-])+",
    f"[+/_-]*{_WORD_OR_NUMBER}(?:[+/_-]+{_WORD_OR_NUMBER})*[+/_-]*",
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class CharacterClass(NamedTuple):
    """Rule that flags a run of ``character`` if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    character: str
    window: int
    min_bits: float


CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", _CANDIDATE_CHARACTER, 20, 3.85),
    CharacterClass("entropy_hex", "[0-9A-Fa-f]", 20, 3.0),
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy in bits of each sliding window, computed incrementally."""
    entropy_terms = [count * math.log2(count or 1) for count in range(window + 1)]
    counts, total = Counter(), 0.0
    for index, incoming in enumerate(text):
        counts[incoming] += 1
        total += entropy_terms[counts[incoming]] - entropy_terms[counts[incoming] - 1]
        if index >= window - 1:
            yield math.log2(window) - total / window
            outgoing = text[index - window + 1]
            counts[outgoing] -= 1
            total += (
                entropy_terms[counts[outgoing]] - entropy_terms[counts[outgoing] + 1]
            )


def _find_pattern_spans(text: str, whole_assignments: bool) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH:
            yield Span("assign", *match.span(0 if whole_assignments else 2))
    for kind, pattern in (("access", _ACCESS_KEY), ("hex", _LONG_HEX)):
        yield from (Span(kind, *match.span()) for match in pattern.finditer(text))


@dataclass(frozen=True)
class SecretScanner:
    """Detect and redact secrets in a single text.

    For each entropy candidate, the first of ``classes`` with a finding determines the spans and their
    kind. Candidates that fully match a regular expression in ``allow_list`` are skipped.
    An assignment's span covers only its value, so redaction keeps the name. With ``whole_assignments``
    it covers the whole match, from the keyword to the end of the value.
    """

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST
    whole_assignments: bool = False

    def _random_runs(self, candidate: re.Match) -> list[Span]:
        for kind, character, window, min_bits in self.classes:
            runs = re.compile(f"{character}{{{window},}}").finditer(
                candidate.string, *candidate.span()
            )
            spans = [
                Span(kind, *run.span())
                for run in runs
                if any(
                    entropy >= min_bits for entropy in window_entropies(run[0], window)
                )
            ]
            if spans:
                return spans
        return []

    def _entropy_spans(self, text: str) -> Iterator[Span]:
        min_window = min(
            (char_class.window for char_class in self.classes), default=len(text) + 1
        )
        for candidate in re.finditer(f"{_CANDIDATE_CHARACTER}{{{min_window},}}", text):
            if not any(
                re.fullmatch(pattern, candidate[0]) for pattern in self.allow_list
            ):
                yield from self._random_runs(candidate)

    def spans(self, text: str) -> list[Span]:
        """Return secret spans sorted by start, then kind, omitting entropy spans contained in an earlier span."""
        spans, max_end = [], 0
        findings = [
            *_find_pattern_spans(text, self.whole_assignments),
            *self._entropy_spans(text),
        ]
        for span in sorted(findings, key=lambda span: span.start):
            if span.kind in PATTERN_KINDS or span.end > max_end:
                spans.append(span)
                max_end = max(max_end, span.end)
        return spans

    def redacted(self, text: str, mask: str) -> str:
        parts, max_end = [], 0
        for span in self.spans(text):
            if span.start >= max_end:
                parts += [text[max_end : span.start], mask]
            max_end = max(max_end, span.end)
        return "".join([*parts, text[max_end:]])


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner()
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` with ``kind``, ``start`` and exclusive ``end``, in code points.

    The scanner controls where an assignment's span starts. Spans of different kinds may overlap;
    ties on start are ordered by ``PATTERN_KINDS``. Null and empty texts have no spans. Every input
    row produces one output row, including duplicates and rows with a null id.
    """
    spans = apply_text_udf(
        lambda texts: [scanner.spans(text) for text in decode_texts(texts)],
        "array<struct<kind: string, start: bigint, end: bigint>>",
        "text",
    )
    return docs.select("doc_id", spans.alias("spans"))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = SecretScanner(), mask: str = MASK
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, using a single mask for overlapping secrets.

    All rows and other columns are preserved, and null text stays null.
    """
    redacted = apply_text_udf(
        lambda texts: [scanner.redacted(text, mask) for text in decode_texts(texts)],
        "string",
        "text",
    )
    return docs.withColumn("text", when(isnotnull("text"), redacted))
