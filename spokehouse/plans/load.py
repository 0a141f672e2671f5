"""Load a batch of typed trips into the star schema.

A load computes and validates all changes, publishes the dimensions, and then publishes the fact table
with its change log. If it fails at any point, readers see consistent tables and the load can be retried.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit

from spokehouse.model.staging import TRIP_COLUMNS
from spokehouse.model.star import (
    DIM_BIKE,
    DIM_STATION,
    DIM_TIME,
    DIM_USER_TYPE,
    DIMENSIONS,
    FACT_CHANGE,
    FACT_TRIP,
    LAST_FACT_ID,
    LAST_LOAD_NO,
    LAST_USER_TYPE_ID,
    LOAD_AUDIT,
    SIGN_COLUMN,
    STATION_CHANGE,
)
from spokehouse.model.table import Table
from spokehouse.operators import constraints
from spokehouse.operators.dimensions import (
    bike_changes,
    station_changes,
    time_changes,
    user_type_changes,
)
from spokehouse.operators.facts import fact_changes, resolve_keys, with_time_keys
from spokehouse.operators.merge import get_added_rows
from spokehouse.operators.stacking import union_all
from spokehouse.operators.star import to_fact_rows, to_keyed_trips, with_start_month
from spokehouse.plans.audit import LoadMetadata, utc_now, write_audit, write_dictionary
from spokehouse.plans.profiles import REPAIR_PROFILE, LoadProfile
from spokehouse.plans.upsert import (
    Changes,
    change_counts,
    stored_matches,
    write_changes,
)
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.runtime.scratch import scratch_scope, split_by
from spokehouse.sources.store import PendingSnapshot, TableStore

_ID_WATERMARK_KEYS = {DIM_USER_TYPE: LAST_USER_TYPE_ID, FACT_TRIP: LAST_FACT_ID}


@dataclass(frozen=True)
class LoadPlan:
    """The unpublished dimension and fact changes for one batch."""

    stamp: LoadMetadata
    dimensions: dict[Table, Changes]
    fact: Changes
    fact_log: PendingSnapshot


def dimension_changes(
    store: TableStore,
    table: Table,
    trips: DataFrame,
    profile: LoadProfile = REPAIR_PROFILE,
) -> Changes:
    """Compute the changes that ``trips`` make to one stored dimension."""
    change_builders = {
        DIM_TIME: partial(time_changes, replace=profile.replace_minutes),
        DIM_STATION: station_changes,
        DIM_BIKE: partial(bike_changes, update_models=profile.update_models),
        DIM_USER_TYPE: partial(
            user_type_changes, last_id=store.marks.get(LAST_USER_TYPE_ID, 0)
        ),
    }
    return Changes.of(table, change_builders[table](store.read(table), trips))


def _union_stored_and_new_members(store: TableStore, changes: Changes) -> DataFrame:
    """Union a dimension's stored and new rows. Updated members appear twice."""
    return store.read(changes.table).unionByName(get_added_rows(changes.rows))


def _get_id_watermarks(store: TableStore, changes: Iterable[Changes]) -> dict[str, int]:
    """Return the surrogate key high watermarks after applying ``changes``."""
    tracked_changes = (
        (_ID_WATERMARK_KEYS[entry.table], entry)
        for entry in changes
        if entry.table in _ID_WATERMARK_KEYS
    )
    return {
        key: store.marks.get(key, 0) + entry.inserted for key, entry in tracked_changes
    }


def _check_generated_ids(
    store: TableStore, changes: Changes, profile: LoadProfile
) -> None:
    """Enforce the digit limit on generated ids. They are consecutive, so counting violations needs no scan."""
    (key,) = changes.table.key
    for last_id in _get_id_watermarks(store, [changes]).values():
        if (
            overflow_count := min(
                last_id + 1 - 10 ** profile.key_digit_limits[key], changes.inserted
            )
        ) > 0:
            raise constraints.ConstraintViolation(f"{key} digits {overflow_count}")


def _next_load_metadata(store: TableStore, batch_no: int) -> LoadMetadata:
    return LoadMetadata(store.marks.get(LAST_LOAD_NO, 0) + 1, batch_no, utc_now())


def _write_change_log(
    store: TableStore, log_table: Table, metadata: LoadMetadata, changes_df: DataFrame
) -> PendingSnapshot:
    audit_columns = {
        "batch_no": lit(metadata.batch_no),
        "load_no": lit(metadata.load_no),
    }
    return store.write(
        log_table, changes_df.withColumns(audit_columns), supersedes=(), laid_out=True
    )


def load_dimension(
    store: TableStore,
    table: Table,
    trips: DataFrame,
    profile: LoadProfile = REPAIR_PROFILE,
) -> DataFrame:
    """Upsert a single dimension and return the updated table."""
    changes = dimension_changes(store, table, trips, profile)
    store.publish(
        write_changes(store, changes), marks=_get_id_watermarks(store, [changes])
    )
    return store.read(table)


def load_stations(store: TableStore, trips: DataFrame, batch_no: int) -> None:
    """Upsert the stations of one batch and log their changes, without modifying the fact table."""
    metadata = _next_load_metadata(store, batch_no)
    changes = dimension_changes(store, DIM_STATION, trips)
    log_snapshot = _write_change_log(store, STATION_CHANGE, metadata, changes.rows)
    store.publish(
        write_changes(store, changes),
        log_snapshot,
        marks={LAST_LOAD_NO: metadata.load_no},
    )


def select_source_ids(trips: DataFrame) -> DataFrame:
    return trips.select(col("trip_id").alias("fact_trip_source_id"))


def _check_batch(trips: DataFrame, profile: LoadProfile) -> None:
    """Enforce the constraints that do not depend on the warehouse."""
    keyed_df = with_time_keys(trips)
    limits = {
        name: digits
        for name, digits in profile.digit_limits.items()
        if name in keyed_df.columns
    }
    rules = constraints.not_null_rules(TRIP_COLUMNS) | constraints.digit_rules(limits)
    row_checks = constraints.check_rows(keyed_df, rules | constraints.time_key_rules())
    constraints.enforce_constraints(
        union_all([row_checks, constraints.check_unique_key(trips, "trip_id")])
    )


def _plan_dimensions(
    store: TableStore,
    trips: DataFrame,
    profile: LoadProfile,
    dimensions: Sequence[Table],
) -> dict[Table, Changes]:
    jobs = (
        partial(dimension_changes, store, table, trips, profile) for table in dimensions
    )
    dim_changes = dict(zip(dimensions, run_concurrently(store.spark, jobs)))
    _check_generated_ids(store, dim_changes[DIM_USER_TYPE], profile)
    return dim_changes


def _check_references(
    store: TableStore, incoming_df: DataFrame, dim_changes: dict[Table, Changes]
) -> None:
    """Enforce the foreign keys of the keyed trips against the dimensions, including pending changes."""
    dimension_dfs = {
        table: _union_stored_and_new_members(store, changes)
        for table, changes in dim_changes.items()
    }
    constraints.enforce_constraints(
        constraints.check_references(incoming_df, dimension_dfs)
    )


def plan_fact(
    store: TableStore,
    batch_no: int,
    dim_changes: dict[Table, Changes],
    existing_df: DataFrame,
    incoming_df: DataFrame,
    profile: LoadProfile = REPAIR_PROFILE,
) -> LoadPlan:
    """Complete the load plan with the changes that upsert the keyed trips in ``incoming_df`` into ``existing_df``."""
    metadata = _next_load_metadata(store, batch_no)
    last_id = store.marks.get(LAST_FACT_ID, 0)
    observation = Observation()
    merge = partial(
        fact_changes,
        to_keyed_trips(existing_df),
        incoming_df,
        last_id,
        profile.replace_trips,
    )
    _, changes_df = run_concurrently(
        store.spark,
        [partial(_check_references, store, incoming_df, dim_changes), merge],
    )
    log_snapshot = _write_change_log(
        store,
        FACT_CHANGE,
        metadata,
        with_start_month(changes_df).observe(observation, *change_counts(FACT_TRIP)),
    )
    logged_df = to_fact_rows(store.read_added(log_snapshot)).select(
        *FACT_TRIP.columns, SIGN_COLUMN
    )
    changes = Changes(FACT_TRIP, logged_df, **observation.get)
    _check_generated_ids(store, changes, profile)
    return LoadPlan(metadata, dim_changes, changes, log_snapshot)


def plan_load(
    store: TableStore,
    trips: DataFrame,
    batch_no: int,
    profile: LoadProfile = REPAIR_PROFILE,
    dimensions: Sequence[Table] = DIMENSIONS,
) -> LoadPlan:
    """Validate a batch and compute its changes.

    ``dimensions`` lists the dimensions to maintain and must include the user types. Only the batch's rows
    and generated ids are validated; a violation raises ``ConstraintViolation`` and leaves all tables unchanged.
    """
    _, existing_df, dim_changes = run_concurrently(
        store.spark,
        [
            partial(_check_batch, trips, profile),
            partial(stored_matches, store, FACT_TRIP, select_source_ids(trips)),
            partial(_plan_dimensions, store, trips, profile, dimensions),
        ],
    )
    incoming_df = resolve_keys(
        trips, _union_stored_and_new_members(store, dim_changes[DIM_USER_TYPE])
    )
    return plan_fact(store, batch_no, dim_changes, existing_df, incoming_df, profile)


def _build_write_tasks(
    store: TableStore, metadata: LoadMetadata, changes: Sequence[Changes]
) -> list[Callable]:
    """Return callables that write the changed tables, their audit rows and their table dictionary entries."""
    return [
        *(partial(write_changes, store, entry) for entry in changes),
        partial(write_audit, store, metadata, changes),
        partial(write_dictionary, store, metadata, changes),
    ]


def publish_dimensions(store: TableStore, plan: LoadPlan) -> None:
    """Write the changed dimensions and the station change log, and publish them together."""
    write_tasks = _build_write_tasks(store, plan.stamp, list(plan.dimensions.values()))
    if (stations := plan.dimensions.get(DIM_STATION)) and not stations.is_empty:
        write_tasks.append(
            partial(_write_change_log, store, STATION_CHANGE, plan.stamp, stations.rows)
        )
    snapshots = run_concurrently(store.spark, write_tasks)
    store.publish(*snapshots, marks=_get_id_watermarks(store, plan.dimensions.values()))


def write_fact(store: TableStore, plan: LoadPlan) -> list[PendingSnapshot]:
    """Write the changed monthly fact partitions, without publishing them or the change log."""
    return [
        plan.fact_log,
        *run_concurrently(
            store.spark, _build_write_tasks(store, plan.stamp, [plan.fact])
        ),
    ]


def publish_load(store: TableStore, plan: LoadPlan) -> None:
    """Publish the dimensions, then the fact table with its change log."""
    publish_dimensions(store, plan)
    watermarks = {
        LAST_LOAD_NO: plan.stamp.load_no,
        **_get_id_watermarks(store, [plan.fact]),
    }
    store.publish(*write_fact(store, plan), marks=watermarks)
    for table in (*plan.dimensions, FACT_TRIP, LOAD_AUDIT):
        store.compact(table)


def load_batch(
    store: TableStore,
    trips: DataFrame,
    batch_no: int,
    profile: LoadProfile = REPAIR_PROFILE,
    dimensions: Sequence[Table] = DIMENSIONS,
) -> None:
    """Load typed trips with unique trip ids. ``trips`` is scanned several times, so materialize it first."""
    with scratch_scope(store.spark):
        publish_load(store, plan_load(store, trips, batch_no, profile, dimensions))


def load_batches(
    store: TableStore,
    batches: DataFrame,
    profile: LoadProfile = REPAIR_PROFILE,
    dimensions: Sequence[Table] = DIMENSIONS,
    after_each: Callable[[TableStore], None] | None = None,
) -> None:
    """Load batches of typed trips in ascending ``batch_no`` order."""
    with scratch_scope(store.spark):
        for batch_no, trips in split_by(batches, "batch_no").items():
            load_batch(store, trips, batch_no, profile, dimensions)
            if after_each:
                after_each(store)
