"""Mix sources to target weights that change during training, using only DataFrame functions.

A schedule gives a source's weight at evenly spaced points from the start of training (0) to its
end (1), with linear interpolation in between. Its integral is the source's share of the mix, and
its cumulative integral is how much of that share should be consumed by each point. A source's
documents are shuffled into a queue that repeats each epoch. Inverting the cumulative integral at a
document's queue offset gives its training position, and sorting by position interleaves the sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    col,
    concat,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from spokehouse.llm.groups import identity_key
from spokehouse.operators.ordered import with_row_number, with_exclusive_cumsum
from spokehouse.runtime.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_cyclic_schedules(
    docs: DataFrame, cycle: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "turn", after=-1
    )
    schedules = lit([[float(weight) for weight in schedule] for schedule in cycle])
    return sources.select(
        "source",
        get(schedules, (col("turn") % len(cycle)).cast("int")).alias("schedule"),
    )


def _build_demand_curves(schedules: DataFrame) -> DataFrame:
    """Return, per ``queue``, at least two ``rates``, their cumulative integral ``demand``, and its total ``weight``."""
    schedule = transform(
        F.max("schedule"), lambda rate: greatest(rate.cast("double"), lit(0.0))
    )
    rates = schedules.groupBy(struct("source").alias("queue")).agg(
        when(size(schedule) == 1, concat(schedule, schedule))
        .otherwise(schedule)
        .alias("rates")
    )
    rate = col("rates")
    n_steps = size("rates") - 1

    def add_trapezoid(acc: Column, step: Column) -> Column:
        return array_append(
            acc, element_at(acc, -1) + (rate[step - 1] + rate[step]) / (2 * n_steps)
        )

    demand = aggregate(sequence(lit(1), n_steps), array(lit(0.0)), add_trapezoid)
    return (
        rates.filter(n_steps > 0)
        .withColumn("demand", demand)
        .withColumn("weight", element_at("demand", -1))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds ``max_epochs``."""
    weight = zeroifnull("weight")
    max_target = col("source_size") * float(max_epochs)
    budget_per_weight = 0.0
    while True:
        is_capped = max_target <= weight * budget_per_weight
        remaining_budget = F.sum("source_size") * budget - zeroifnull(
            F.sum(when(is_capped, max_target))
        )
        next_budget_per_weight = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if (
            next_budget_per_weight is None
            or not next_budget_per_weight > budget_per_weight
        ):
            return sources.withColumn(
                "target", least(max_target, weight * budget_per_weight)
            )
        budget_per_weight = next_budget_per_weight


def _inverse_demand_cdf(fraction: Column) -> Column:
    """Return the position where a source reaches ``fraction`` of its demand, solving a quadratic within one step."""
    rates = col("rates")
    demand = col("demand")
    n_steps = size("rates") - 1
    target_demand = fraction * col("weight")
    step = (
        least(
            size(F.filter(demand, lambda cumulative: cumulative <= target_demand)),
            n_steps,
        )
        - 1
    )
    remainder = (target_demand - demand[step]) * n_steps
    rate = rates[step]
    slope = rates[step + 1] - rates[step]
    sqrt_discriminant = sqrt(greatest(rate * rate + 2 * slope * remainder, lit(0.0)))
    return (
        step + zeroifnull(try_divide(2 * remainder, rate + sqrt_discriminant))
    ) / n_steps


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each document appears in training, reading every text once.

    The mix holds ``budget`` times the word count of ``docs``, and no document more than ``max_epochs``
    times. Each row has ``identity``, ``doc_id``, ``source``, ``size`` in words, its source's
    ``source_size`` and ``target``, the sampled word count ``taken``, and ascending ``positions`` from
    0 to 1. Documents are sampled whole, so a source misses its target by at most half a document.

    A null source is treated as a separate source. Texts without words and sources without a schedule
    are never sampled. Null and negative weights count as 0. If a source has several schedules, the
    greatest is used. Duplicate rows are counted separately. The result does not depend on partitioning.
    """
    word_count = zeroifnull(regexp_count("text", lit(WORD_PATTERN))).cast("long")
    doc_sizes = materialize(
        docs.select(
            identity_key("source", "text").alias("identity"),
            struct("source").alias("queue"),
            word_count.alias("size"),
        )
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        source_sizes.join(_build_demand_curves(schedules), "queue", "left")
    )
    shuffle_order = [xxhash64("identity", lit(seed)), "identity"]
    doc_offsets = with_exclusive_cumsum(
        doc_sizes, "size", shuffle_order, "before", within=["queue"]
    )

    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("before") + col("size") / 2,
    )
    sampled_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    return doc_offsets.join(_with_targets(sources, budget, max_epochs), "queue").select(
        "identity",
        "identity.doc_id",
        "queue.source",
        "size",
        "source_size",
        "target",
        (size(sampled_midpoints) * col("size")).alias("taken"),
        transform(
            sampled_midpoints,
            lambda midpoint: _inverse_demand_cdf(midpoint / col("target")),
        ).alias("positions"),
    )


def sort_in_training_order(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each position in ``plan``, globally sorted by position.

    Ties are broken by ascending id. Rows with the same id, source and text are interchangeable.
    """
    keyed_docs = docs.select(
        identity_key("source", "text").alias("identity"), struct("*").alias("row")
    )
    positions = plan.select("identity", explode("positions").alias("position"))
    return (
        keyed_docs.dropDuplicates(["identity"])
        .join(positions, "identity")
        .orderBy("position", "identity")
        .select("row.*")
    )
