"""Load trips whose dimension keys are already resolved, enforcing all star schema constraints."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from spokehouse.model.star import (
    DIGIT_LIMITS,
    DIM_TIME,
    FACT_TRIP,
    FOREIGN_KEYS,
    KEYED_FIELDS,
    QUARANTINED_TRIP,
)
from spokehouse.operators import constraints
from spokehouse.operators.cleaning import DUPLICATE
from spokehouse.operators.dimensions import build_time_dimension
from spokehouse.operators.merge import never, compute_upsert_changes
from spokehouse.operators.stacking import union_all
from spokehouse.plans import load
from spokehouse.plans.upsert import Changes, stored_matches
from spokehouse.runtime.scratch import materialize, scratch_scope
from spokehouse.sources.store import TableStore

KEYED_COLUMNS = [field.name for field in KEYED_FIELDS]

# A load inserts missing time dimension rows; all other dimension members must already exist.
_REQUIRED_FOREIGN_KEYS = {
    column: table for column, table in FOREIGN_KEYS.items() if table is not DIM_TIME
}


def _build_row_rules(digit_limits: Mapping[str, int]) -> constraints.RowRules:
    not_null = constraints.not_null_rules(KEYED_COLUMNS)
    return (
        not_null
        | constraints.digit_rules(digit_limits)
        | constraints.real_minute_rules()
    )


def load_keyed_trips(
    store: TableStore,
    keyed_df: DataFrame,
    batch_no: int,
    digit_limits: Mapping[str, int] = DIGIT_LIMITS,
) -> None:
    """Upsert the batch into the fact table, or raise ``ConstraintViolation`` listing every violated constraint.

    A rejected batch leaves all tables unchanged.
    """
    dimension_dfs = {
        table: store.read(table) for table in _REQUIRED_FOREIGN_KEYS.values()
    }
    checks = (
        constraints.check_rows(keyed_df, _build_row_rules(digit_limits)),
        constraints.check_unique_key(keyed_df, "trip_id"),
        constraints.check_references(keyed_df, dimension_dfs),
    )
    constraints.enforce_constraints(union_all(checks))
    with scratch_scope(store.spark):
        time_changes = compute_upsert_changes(
            store.read(DIM_TIME), build_time_dimension(keyed_df), DIM_TIME.key, never
        )
        existing_df = stored_matches(store, FACT_TRIP, load.select_source_ids(keyed_df))
        dim_changes = {DIM_TIME: Changes.of(DIM_TIME, time_changes)}
        load.publish_load(
            store, load.plan_fact(store, batch_no, dim_changes, existing_df, keyed_df)
        )


def validate_keyed_trips(
    store: TableStore,
    keyed_df: DataFrame,
    digit_limits: Mapping[str, int] = DIGIT_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows deduplicated by trip id, and the rejected rows with the first applicable ``reason``.

    Deduplication keeps the row with the latest start time, breaking ties by the greatest values in the
    other columns. It uses an aggregation so that a heavily skewed trip id does not overload one task.
    """
    rules = _build_row_rules(digit_limits)
    for column, table in _REQUIRED_FOREIGN_KEYS.items():
        dimension_keys = store.read(table).select(
            col(table.key[0]).alias(f"known_{column}")
        )
        keyed_df = keyed_df.join(
            dimension_keys, col(column) == col(f"known_{column}"), "left"
        )
    rules["keys", "foreign_key"] = reduce(
        or_, (isnull(f"known_{column}") for column in _REQUIRED_FOREIGN_KEYS)
    )
    reason = coalesce(
        *(when(is_violated, rule) for (_, rule), is_violated in rules.items())
    )
    checked_df = materialize(keyed_df.select(*KEYED_COLUMNS, reason.alias("reason")))

    valid_df = checked_df.filter(isnull("reason")).drop("reason")
    precedence = struct(*dict.fromkeys(["start_time_id", *KEYED_COLUMNS]))
    latest_df = valid_df.groupBy("trip_id").agg(F.max(precedence).alias("best"))
    deduplicated_df = materialize(latest_df.select("best.*").select(*KEYED_COLUMNS))
    duplicates_df = valid_df.exceptAll(deduplicated_df).withColumn(
        "reason", lit(DUPLICATE)
    )
    return deduplicated_df, checked_df.filter(isnotnull("reason")).unionByName(
        duplicates_df
    )


def load_with_quarantine(
    store: TableStore,
    keyed_df: DataFrame,
    batch_no: int,
    digit_limits: Mapping[str, int] = DIGIT_LIMITS,
) -> None:
    """Write rows that violate a constraint to the batch's ``quarantined_trip`` partition, and load the rest."""
    with scratch_scope(store.spark):
        valid_df, rejected_df = validate_keyed_trips(store, keyed_df, digit_limits)
        quarantine_df = rejected_df.withColumn("batch_no", lit(batch_no))
        store.publish(
            store.write(
                QUARANTINED_TRIP, quarantine_df, supersedes=[f"batch_no={batch_no}"]
            )
        )
        load_keyed_trips(store, valid_df, batch_no, digit_limits)
