"""An additive model with one effect per group, for keys whose cardinality is too high to one-hot encode.

Effects are fitted sequentially, each as the mean residual of the previous terms, with shrinkage
toward 0 for small groups. They are stored as DataFrames, so the model can be of any size. Groups not
seen in training get an effect of 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from spokehouse.runtime.scratch import materialize


@dataclass(frozen=True)
class EffectTerm:
    """An effect's grouping keys and prior strength: the group size at which the effect is shrunk by half."""

    keys: tuple[str, ...]
    prior_rows: float


def _with_effect(df: DataFrame, effect: DataFrame) -> DataFrame:
    return df.join(effect, effect.columns[:-1], "left").fillna(0.0, ["effect"])


def fit_effects(
    df: DataFrame, target: Column, terms: Sequence[EffectTerm]
) -> list[DataFrame]:
    """Return a DataFrame of keys and ``effect`` per term. The input is pre-aggregated by all keys in one scan."""
    keys = dict.fromkeys(key for term in terms for key in term.keys)
    aggregates = materialize(
        df.groupBy(*keys).agg(count("*").alias("rows"), F.sum(target).alias("left"))
    )
    effects = []
    for term in terms:
        shrunk_mean = F.sum("left") / (F.sum("rows") + term.prior_rows)
        effects.append(
            materialize(aggregates.groupBy(*term.keys).agg(shrunk_mean.alias("effect")))
        )
        residual = col("left") - col("rows") * col("effect")
        aggregates = (
            _with_effect(aggregates, effects[-1])
            .withColumn("left", residual)
            .drop("effect")
        )
    return effects


def add_effects(
    df: DataFrame, effects: Sequence[DataFrame], col_name: str
) -> DataFrame:
    """Add each row's effects to its value in ``col_name``."""
    for effect in effects:
        df = (
            _with_effect(df, effect)
            .withColumn(col_name, col(col_name) + col("effect"))
            .drop("effect")
        )
    return df
