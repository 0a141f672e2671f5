"""Score document quality from text features and site-level priors, using hierarchical empirical Bayes.

A classifier on text statistics gives each document's evidence. Aggregating that evidence by host
gives a host posterior, shrunk toward the corpus mean; aggregating by path gives a path posterior,
shrunk toward its host. Each level's shrinkage is estimated from the corpus by comparing between-site
and within-site variance, so a sparse site stays near its parent and an uninformative level is
ignored. The path posterior is then the document's prior in Bayes' rule. Site aggregates are
leave-one-out, so each document's evidence counts only once.

The texts are read once and never shuffled; all later steps work on a few numbers per document.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_parse_url,
)

from spokehouse.llm.supervision import (
    SAMPLE_PER_CLASS,
    LogisticModel,
    fit_logistic,
    sample_labelled_texts,
    sigmoid,
)
from spokehouse.llm.tasks import apply_text_udf
from spokehouse.runtime.scratch import materialize, scratch_scope

THRESHOLD = 0.5

# Clip site probabilities away from 0 and 1, so strong document evidence can always outweigh the prior.
_PROBABILITY_EPSILON = 1e-3
_KNOT_QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)

# Byte categories whose proportions in a text are features; all other bytes form a final category.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, members in enumerate(_BYTE_KINDS) if byte in members),
        len(_BYTE_KINDS),
    )
    for byte in range(256)
)


def text_features(text: bytes) -> list[float]:
    """Extract features for text length, word length, byte categories, and word, bigram and line repetition."""
    words = text.split()
    lines = text.splitlines()
    kinds = text.translate(_KIND_OF_BYTE)
    n_bytes = max(len(text), 1)
    n_words = max(len(words), 1)
    counts = Counter(words)
    return [
        math.log(n_words),
        math.log(n_bytes / n_words),
        len(counts) / n_words,
        max(counts.values(), default=0) / n_words,
        len(set(pairwise(words))) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        sum(map(len, set(lines))) / n_bytes,
        *(kinds.count(kind) / n_bytes for kind in range(len(_BYTE_KINDS) + 1)),
    ]


def _extract_batch_features(texts: pa.Array) -> list[list[float]]:
    return [text_features(text) for text in texts.to_pylist()]


def _add_hinge_features(features: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.hstack([features, *(np.maximum(features - knot, 0) for knot in knots)])


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model that is piecewise linear in each feature, since either extreme can indicate low quality."""

    knots: np.ndarray
    model: LogisticModel

    def log_odds(self, text: Column | str) -> Column:
        def score_batch(texts: pa.Array) -> np.ndarray:
            return self.model.log_odds(
                _add_hinge_features(
                    np.array(_extract_batch_features(texts)), self.knots
                )
            )

        return apply_text_udf(score_batch, "double", text)


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS
) -> QualityClassifier:
    """Fit a classifier on the full text of up to ``sample_per_class`` documents per ``label``; 1 is high quality.

    Null labels are ignored. With no labels, every text gets log-odds of 0.
    """
    with scratch_scope(docs.sparkSession):
        sample = sample_labelled_texts(docs, labels, sample_per_class)
        rows = (
            sample.withColumn(
                "features",
                apply_text_udf(_extract_batch_features, "array<double>", "text"),
            )
            .drop("text")
            .toArrow()
        )
    features = (
        rows["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(text_features(b"")))
    )
    knots = (
        np.quantile(features, _KNOT_QUANTILES, axis=0) if len(features) else features
    )
    model = fit_logistic(
        _add_hinge_features(features, knots),
        rows["label"].to_numpy(),
        rows["weight"].to_numpy(),
    )
    return QualityClassifier(knots, model)


def url_levels(url: Column | str) -> dict[str, Column]:
    """Extract a URL's host and top-level directory as levels for :func:`score_quality`; null if unparseable."""
    host, path = (try_parse_url(url, lit(part)) for part in ("HOST", "PATH"))
    return {
        "host": regexp_replace(lower(host), r"^www\.", ""),
        "path": regexp_extract(path, "^/([^/]*)/", 1),
    }


def _variance_components(
    site_stats: DataFrame, parent_stats: DataFrame, sum_squares: float
) -> tuple[float, float]:
    """Estimate the variance between sibling sites and the within-site variance by the method of moments."""
    n, total = col("n"), col("total")
    joined = site_stats.join(
        parent_stats.select("site", "n", "total").toDF(
            "parent", "parent_n", "parent_total"
        ),
        "parent",
    )
    site_fraction = n / col("parent_n")
    explained_ss, within_dof, between_ss, between_dof, effective_n = joined.agg(
        F.sum(total * total / n),
        F.sum(n - 1),
        F.sum(n * F.pow(total / n - col("parent_total") / col("parent_n"), 2)),
        F.sum(1 - site_fraction),
        F.sum(n * (1 - site_fraction)),
    ).first()
    if not within_dof or not effective_n:
        return 0.0, 1.0
    within_var = max((sum_squares - explained_ss) / within_dof, _PROBABILITY_EPSILON**2)
    return max((between_ss - between_dof * within_var) / effective_n, 0.0), within_var


def _logit(probability: Column) -> Column:
    clipped = least(
        greatest(probability, lit(_PROBABILITY_EPSILON)), lit(1 - _PROBABILITY_EPSILON)
    )
    return log(clipped / (1 - clipped))


def combine_evidence(
    evidence: DataFrame, levels: list[str], threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the output of :func:`score_quality` from ``doc_id``, any classifier's ``log_odds``, and ``levels``."""
    doc_score = col("classifier_score")
    result = scored_docs = materialize(
        evidence.withColumn("classifier_score", sigmoid(col("log_odds")))
    )
    count, total, sum_squares = scored_docs.agg(
        F.count("*"), F.sum(doc_score), F.sum(doc_score * doc_score)
    ).first()
    prior = corpus_prior = lit(total / count if count else 0.5)
    parent_key = lit("corpus")
    corpus_stats = {
        "site": parent_key,
        "n": lit(count or 1),
        "total": lit(total or 0.0),
    }
    parent_stats = scored_docs.sparkSession.range(1).withColumns(corpus_stats)
    for depth, level in enumerate(levels, 1):
        site_key = struct(*levels[:depth])
        grouped = scored_docs.groupBy(
            site_key.alias("site"), parent_key.alias("parent")
        )
        site_stats = materialize(
            grouped.agg(F.count("*").alias("n"), F.sum(doc_score).alias("total"))
        )
        between_var, within_var = _variance_components(
            site_stats, parent_stats, sum_squares
        )
        posterior = (between_var * (col("total") - doc_score) + within_var * prior) / (
            between_var * (col("n") - 1) + within_var
        )
        joined = result.withColumn("site", site_key).join(site_stats, "site")
        result = joined.select(*result.columns, posterior.alias(f"{level}_posterior"))
        prior = col(f"{level}_posterior")
        parent_key = site_key
        parent_stats = site_stats
    score = sigmoid(col("log_odds") + (_logit(prior) - _logit(corpus_prior)))
    return (
        result.withColumn("score", score)
        .withColumn("keep", col("score") >= threshold)
        .drop("log_odds")
    )


def score_quality(
    docs: DataFrame,
    classifier: QualityClassifier,
    levels: Mapping[str, Column],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score every row. ``levels`` defines the site hierarchy from coarsest to finest, such as host and path.

    Returns ``doc_id``, the levels, ``classifier_score``, a ``<level>_posterior`` for each level, the
    combined ``score``, and ``keep``, which is true when ``score >= threshold``. A null text is treated
    as empty, and a null site as a separate site. Duplicate rows count separately and get the same score.
    """
    level_columns = [column.alias(level) for level, column in levels.items()]
    evidence = docs.select(
        "doc_id", *level_columns, classifier.log_odds("text").alias("log_odds")
    )
    return combine_evidence(evidence, list(levels), threshold)
