"""Create, populate, register and drop a warehouse."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from spokehouse.model import staging
from spokehouse.model.star import (
    DIM_TIME,
    DIM_USER_TYPE,
    FACT_CHANGE,
    FACT_TRIP,
    LAST_FACT_ID,
    LAST_LOAD_NO,
    LAST_USER_TYPE_ID,
    LOAD_AUDIT,
    QUARANTINED_TRIP,
    STAR_TABLES,
    STATION_CHANGE,
    TABLE_DICTIONARY,
)
from spokehouse.model.table import Table
from spokehouse.operators.dimensions import build_time_dimension
from spokehouse.operators.star import StarSchema, to_fact_rows
from spokehouse.plans.audit import build_table_dictionary, utc_now
from spokehouse.plans.refresh import ALL_SUMMARIES, CORE_SUMMARIES, refresh_summaries
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.sources.store import PendingSnapshot, TableStore

# Tables created with every new warehouse.
CORE_TABLES = (
    *STAR_TABLES,
    staging.STAGING_TRIP,
    *(summary.table for summary in CORE_SUMMARIES),
)

ALL_TABLES = (
    *STAR_TABLES,
    *(summary.table for summary in ALL_SUMMARIES),
    *(summary.tally.table for summary in ALL_SUMMARIES if summary.tally),
    staging.STAGING_TRIP,
    staging.STAGING_TYPED,
    staging.STAGING_ARCHIVED,
    staging.BAD_RECORD,
    staging.BAD_ARCHIVED_RECORD,
    staging.REJECTED_TRIP,
    staging.UNREADABLE_ARCHIVE,
    QUARANTINED_TRIP,
    FACT_CHANGE,
    STATION_CHANGE,
    LOAD_AUDIT,
    TABLE_DICTIONARY,
)


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the maximum value of an id column, or 0 if there are no rows."""
    return df.agg(zeroifnull(F.max(column))).first()[0]


def _get_max_used_ids(star: StarSchema, tables: Sequence[Table]) -> dict[str, int]:
    """Return the maximum ids in use. User type ids found only in the fact table count too, to prevent reuse."""
    max_fact_id, user_type_ids = None, []
    if FACT_TRIP in tables:
        max_fact_id, *user_type_ids = star.trips.agg(
            F.max("fact_trip_id"), F.max("user_type_id")
        ).first()
    if DIM_USER_TYPE in tables:
        user_type_ids += star.user_types.agg(F.max("dim_user_type_id")).first()
    max_user_type_id = max(
        (type_id for type_id in user_type_ids if type_id is not None), default=0
    )
    return {LAST_FACT_ID: max_fact_id or 0, LAST_USER_TYPE_ID: max_user_type_id}


def _rows_to_import(star: StarSchema, table: Table) -> DataFrame:
    if table is DIM_TIME:
        return build_time_dimension(star.trips)
    return to_fact_rows(star.trips) if table is FACT_TRIP else star.read(table)


def _write_import(
    store: TableStore, star: StarSchema, tables: Sequence[Table]
) -> tuple[list[PendingSnapshot], dict]:
    write_tasks = (
        partial(store.write, table, _rows_to_import(star, table)) for table in tables
    )
    watermarks, *snapshots = run_concurrently(
        store.spark, [partial(_get_max_used_ids, star, tables), *write_tasks]
    )
    return snapshots, watermarks


def import_star(
    store: TableStore, star: StarSchema, tables: Sequence[Table] = STAR_TABLES
) -> None:
    """Copy ``tables`` from an existing star schema into a new store. ``dim_time`` is derived from the fact table."""
    snapshots, watermarks = _write_import(store, star, tables)
    store.publish(*snapshots, marks=watermarks)


def register_warehouse(store: TableStore, database: str) -> None:
    """Register the stored tables in a catalog database. Later loads and refreshes keep them in sync."""
    store.attach(database, ALL_TABLES)


def reclaim_storage(store: TableStore) -> list[str]:
    """Delete superseded or abandoned data written by this run, and return the reclaimed folders."""
    return store.reclaim(ALL_TABLES)


def _unregister_warehouse(store: TableStore) -> None:
    aggregate_marks = (
        mark
        for summary in ALL_SUMMARIES
        if summary.tally
        for mark in summary.tally.marks
    )
    store.forget(
        ALL_TABLES,
        marks=[LAST_LOAD_NO, LAST_FACT_ID, LAST_USER_TYPE_ID, *aggregate_marks],
    )


def drop_warehouse(store: TableStore) -> None:
    """Drop all tables if they exist, and delete the files written by this run."""
    _unregister_warehouse(store)
    reclaim_storage(store)


def create_warehouse(
    store: TableStore, star: StarSchema | None = None, database: str | None = None
) -> None:
    """Create or replace the warehouse, populating it from ``star`` if given.

    An existing warehouse is dropped only after the rows have been copied, so a failed import leaves it intact.
    """
    snapshots, watermarks = (
        _write_import(store, star, STAR_TABLES) if star else ([], {})
    )
    dictionary_snapshot = store.write(
        TABLE_DICTIONARY, build_table_dictionary(store.spark, utc_now())
    )
    _unregister_warehouse(store)
    store.clear(*CORE_TABLES)
    store.publish(dictionary_snapshot, *snapshots, marks=watermarks)
    if star:
        refresh_summaries(store)
    if database:
        register_warehouse(store, database)
