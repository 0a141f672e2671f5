"""Score document toxicity by the log-likelihood ratio of toxic and non-toxic language models.

Both are Kneser-Ney models (see :mod:`spokehouse.llm.kneser_ney`). Logistic regression maps the
difference in their per-word log-likelihoods to a probability. The models are bounded in size and
broadcast, so scoring reads each full text once and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spokehouse.llm.kneser_ney import (
    MAX_PAIRS,
    MAX_WORDS,
    ClassModels,
    fit_class_models,
)
from spokehouse.llm.supervision import (
    LogisticModel,
    fit_univariate_logistic,
    get_labelled_texts,
    sigmoid,
)
from spokehouse.llm.tasks import apply_text_udf
from spokehouse.runtime.scratch import materialize, shuffle_cleanup, scratch_scope

THRESHOLD = 0.3


def _log_likelihood_ratio(models: Broadcast[ClassModels], text: Column | str) -> Column:
    def compute_ratios(texts: pa.Array) -> np.ndarray:
        non_toxic, toxic = models.value.mean_log_likelihoods(texts)
        return toxic - non_toxic

    return apply_text_udf(compute_ratios, "double", text)


@dataclass(frozen=True)
class ToxicityModel:
    models: Broadcast[ClassModels]
    curve: LogisticModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is toxic, treating null as an empty string."""
        ratio = _log_likelihood_ratio(self.models, text)
        return sigmoid(
            float(self.curve.intercept) + float(self.curve.slopes[0]) * ratio
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_words: int = MAX_WORDS,
    max_pairs: int = MAX_PAIRS
) -> ToxicityModel:
    """Fit the language models and logistic calibration on the full text of every labelled document.

    A ``label`` of 1 means toxic, and null labels are ignored. Without toxic examples, all scores are near 0.
    """
    spark = docs.sparkSession
    with scratch_scope(spark), shuffle_cleanup(spark):
        labelled_df = get_labelled_texts(docs, labels)
        models = spark.sparkContext.broadcast(
            fit_class_models(labelled_df, max_words, max_pairs)
        )
        ratios_df = materialize(
            labelled_df.select(
                _log_likelihood_ratio(models, "text").alias("ratio"), "label"
            )
        )
        return ToxicityModel(models, fit_univariate_logistic(ratios_df, "ratio"))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted`` (1 if the score is at least ``threshold``).

    Scores depend only on the text, so duplicate rows get the same score, as do null and empty texts.
    """
    scored_df = docs.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score below ``threshold``, keeping all columns."""
    return docs.filter(model.score("text") < threshold)
