"""Shared classifier utilities for selecting or sampling labelled texts and fitting logistic regressions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log1p,
    max_by,
    pmod,
    stddev_pop,
    tanh,
    xxhash64,
)

from spokehouse.runtime.scratch import materialize
from spokehouse.runtime.sieve import split_by_bloom_filter

SAMPLE_PER_CLASS = 20_000

_RIDGE_PENALTY = 0.1
_NEWTON_STEPS = 100
_CONVERGENCE_TOLERANCE = 1e-9
_SATURATED_LOG_ODDS = 20.0

# The loss, gradient and Hessian at a given parameter vector.
_Loss = tuple[float, np.ndarray, np.ndarray]


def _known(labels: DataFrame) -> DataFrame:
    return (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .dropna()
    )


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``text`` and ``label`` for all labelled documents, applying a Bloom filter before the join.

    ``labels`` has ``doc_id`` and ``label``; rows with a null or a label other than 0 and 1 are
    ignored. Texts are deduplicated, and conflicting labels resolve to 1.
    """
    valid_labels = _known(labels)
    candidates, _ = split_by_bloom_filter(
        docs.select("doc_id", "text"),
        valid_labels.select("doc_id"),
        valid_labels.count(),
    )
    return materialize(
        candidates.join(valid_labels, "doc_id")
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Sample at most ``per_class`` documents per class, returning ``text``, ``label`` and ``weight``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null or a label other than 0 and 1 are
    ignored. Documents are sampled by a hash of their id, and ``weight`` is the inverse sampling rate.
    Texts are deduplicated, and conflicting labels resolve to 1.
    """
    valid_labels = _known(labels)
    samples = [valid_labels.limit(0).withColumn("weight", lit(1.0))]
    for label, count in valid_labels.groupBy("label").count().collect():
        bucket = pmod(xxhash64("doc_id"), lit(count))
        sample = (
            valid_labels.filter((col("label") == label) & (bucket < per_class))
            .orderBy(bucket, "doc_id")
            .limit(per_class)
        )
        samples.append(sample.withColumn("weight", lit(max(count / per_class, 1.0))))
    texts = docs.select("doc_id", "text").join(
        broadcast(reduce(DataFrame.unionByName, samples)), "doc_id"
    )
    label = F.max("label").alias("label")
    weight = max_by("weight", "label").alias("weight")
    return materialize(texts.groupBy("text").agg(label, weight))


def sigmoid(log_odds: Column) -> Column:
    return (1 + tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LogisticModel:
    intercept: float
    slopes: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return self.intercept + features @ self.slopes


def _fit_by_newton(
    data_loss: Callable[[np.ndarray], _Loss], mean: np.ndarray, std: np.ndarray
) -> LogisticModel:
    """Minimize the ridge-penalized loss over the intercept and standardized slopes with damped Newton steps."""
    penalty = np.append(0.0, np.full(len(mean), _RIDGE_PENALTY))

    def penalized_loss(params: np.ndarray) -> _Loss:
        loss, gradient, hessian = data_loss(params)
        return (
            loss + penalty @ params**2 / 2,
            gradient + penalty * params,
            hessian + np.diag(penalty + 1e-9),
        )

    params = np.zeros(len(penalty))
    loss, gradient, hessian = penalized_loss(params)
    for _ in range(_NEWTON_STEPS):
        step = np.linalg.solve(hessian, gradient)
        while (
            gradient @ step >= _CONVERGENCE_TOLERANCE
            and (trial := penalized_loss(params - step))[0] > loss
        ):
            step /= 2
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            break
        params, (loss, gradient, hessian) = params - step, trial
    return LogisticModel(float(params[0] - params[1:] @ (mean / std)), params[1:] / std)


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> LogisticModel:
    """Fit ridge logistic regression with damped Newton steps. With only one class, always predict that class."""
    if len(np.unique(labels)) < 2:
        return LogisticModel(
            _SATURATED_LOG_ODDS * np.sign(np.sum(labels - 0.5)),
            np.zeros(features.shape[1]),
        )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-6
    design = np.column_stack([np.ones(len(labels)), (features - mean) / std])

    def data_loss(params: np.ndarray) -> _Loss:
        probabilities = (1 + np.tanh(design @ params / 2)) / 2
        return (
            weights @ np.logaddexp(0, (1 - 2 * labels) * (design @ params)),
            design.T @ (weights * (probabilities - labels)),
            (design.T * (weights * probabilities * (1 - probabilities))) @ design,
        )

    return _fit_by_newton(data_loss, mean, std)


def fit_univariate_logistic(df: DataFrame, feature_col: str) -> LogisticModel:
    """Fit ``label`` on one feature, as a distributed version of :func:`fit_logistic`.

    Each loss evaluation runs one aggregation, so pass a materialized DataFrame. Only the aggregates
    are collected to the driver. Empty input gives a model that always predicts 0.
    """
    label = col("label")
    min_label, max_label, mean, std = df.agg(
        F.min(label), F.max(label), avg(feature_col), stddev_pop(feature_col) + 1e-6
    ).first()
    if min_label == max_label:
        return LogisticModel(
            _SATURATED_LOG_ODDS if max_label else -_SATURATED_LOG_ODDS, np.zeros(1)
        )
    design = (lit(1.0), (col(feature_col) - mean) / std)

    def data_loss(params: np.ndarray) -> _Loss:
        log_odds = float(params[0]) + float(params[1]) * design[1]
        probability = sigmoid(log_odds)
        negative_margin = (1 - 2 * label) * log_odds
        sums = df.agg(
            F.sum(
                greatest(negative_margin, lit(0.0))
                + log1p(exp(-F.abs(negative_margin)))
            ),
            *(F.sum((probability - label) * column) for column in design),
            *(
                F.sum(probability * (1 - probability) * row * column)
                for row in design
                for column in design
            ),
        ).first()
        return sums[0], np.array(sums[1:3]), np.reshape(sums[3:], (2, 2))

    return _fit_by_newton(data_loss, np.array([mean]), np.array([std]))
