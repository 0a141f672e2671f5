"""Build and refresh the materialized summaries. A load leaves them stale until they are refreshed."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, xxhash64

from spokehouse.model import summaries as tables
from spokehouse.model.star import FACT_CHANGE, LAST_LOAD_NO, SIGN_COLUMN
from spokehouse.model.table import Table
from spokehouse.operators import summaries
from spokehouse.operators.star import StarSchema
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.sources.store import PendingSnapshot, TableStore, partitions_of


@dataclass(frozen=True)
class IncrementalAggregate:
    """Counts by id that back a summary and can be updated incrementally from signed changes.

    The counts are stored without names, so renaming or adding a station needs no fact table scan.
    """

    table: Table
    count: Callable[[DataFrame, Column | int], DataFrame]
    present: Callable[[DataFrame, StarSchema], DataFrame]
    names_stations: bool = True

    @property
    def mark(self) -> str:
        """The ``store.marks`` key for the last batch applied to the aggregate."""
        return f"{self.table.name}.last_batch"

    @property
    def names_mark(self) -> str:
        """The ``store.marks`` key for the checksum of the station names used in the summary."""
        return f"{self.table.name}.names"

    @property
    def marks(self) -> tuple[str, str]:
        return self.mark, self.names_mark

    def delta(self, changes_df: DataFrame) -> DataFrame:
        """Aggregate signed changes into a net delta for each count."""
        return self.count(changes_df, col(SIGN_COLUMN))


@dataclass(frozen=True)
class Summary:
    table: Table
    build: Callable[[StarSchema], DataFrame]
    tally: IncrementalAggregate | None = None


TIME_TRIP = Summary(
    tables.MV_TIME_TRIP,
    summaries.time_trip,
    IncrementalAggregate(
        tables.HOUR_TALLY,
        summaries.tally_hours,
        summaries.present_hours,
        names_stations=False,
    ),
)
STATION_TRIP = Summary(
    tables.MV_STATION_TRIP,
    summaries.station_trip,
    IncrementalAggregate(
        tables.STATION_TALLY, summaries.tally_stations, summaries.present_stations
    ),
)
STATION_ROUTE = Summary(
    tables.MV_STATION_ROUTE,
    summaries.station_route,
    IncrementalAggregate(
        tables.ROUTE_TALLY, summaries.tally_routes, summaries.present_routes
    ),
)
BIKE_TRIP_DURATION = Summary(tables.MV_BIKE_TRIP_DURATION, summaries.bike_trip_duration)
USER_SEGMENTATION = Summary(tables.MV_USER_SEGMENTATION, summaries.user_segmentation)
TIME_DURATION = Summary(tables.MV_TIME_DURATION, summaries.time_duration)
TEMPORAL_SUMMARY = Summary(tables.MV_TEMPORAL_SUMMARY, summaries.temporal_summary)
STATION_SUMMARY = Summary(tables.MV_STATION_SUMMARY, summaries.station_summary)
USER_SUMMARY = Summary(tables.MV_USER_SUMMARY, summaries.user_summary)

CORE_SUMMARIES = (
    TIME_TRIP,
    STATION_TRIP,
    STATION_ROUTE,
    BIKE_TRIP_DURATION,
    USER_SEGMENTATION,
)
TOTALS_SUMMARIES = (TEMPORAL_SUMMARY, STATION_SUMMARY, USER_SUMMARY)
INCREMENTAL_SUMMARIES = (TIME_TRIP, STATION_ROUTE)
ALL_SUMMARIES = (*CORE_SUMMARIES, TIME_DURATION, *TOTALS_SUMMARIES)


def rebuild_summary(store: TableStore, summary: Summary, star: StarSchema) -> DataFrame:
    """Rebuild the summary from all trips and return the stored result."""
    return store.replace(summary.table, summary.build(star))


def _write_summary_from_aggregate(
    store: TableStore,
    summary: Summary,
    agg_snapshot: PendingSnapshot,
    star: StarSchema,
    partitions: list[str] | None = None,
) -> PendingSnapshot:
    """Write a pending snapshot of the summary, or some of its partitions, from an aggregate with the same layout."""
    summary_df = summary.tally.present(store.read(agg_snapshot, partitions), star)
    return store.write(summary.table, summary_df, supersedes=partitions, laid_out=True)


def _write_aggregate_and_summary(
    store: TableStore, summary: Summary, star: StarSchema
) -> list[PendingSnapshot]:
    agg_snapshot = store.write(summary.tally.table, summary.tally.count(star.trips, 1))
    return [
        agg_snapshot,
        _write_summary_from_aggregate(store, summary, agg_snapshot, star),
    ]


def write_delta(
    store: TableStore,
    summary: Summary,
    delta: DataFrame,
    star: StarSchema,
    renamed: bool = True,
) -> list[PendingSnapshot]:
    """Merge ``delta`` into the aggregate and return pending snapshots of the aggregate and its summary.

    Only the affected partitions (years or groups of origin stations) are read and rewritten. Set
    ``renamed`` if stations were renamed or added, so that a summary with station names is fully rewritten.
    """
    table = summary.tally.table
    affected_partitions = partitions_of(table, delta)
    counts = summaries.merge_aggregates(
        store.read(table, affected_partitions), delta, [*table.key, *table.partition_by]
    )
    agg_snapshot = store.write(table, counts, supersedes=affected_partitions)
    stale_partitions = (
        None if renamed and summary.tally.names_stations else affected_partitions
    )
    return [
        agg_snapshot,
        _write_summary_from_aggregate(
            store, summary, agg_snapshot, star, stale_partitions
        ),
    ]


def _station_names_checksum(
    aggregate: IncrementalAggregate, star: StarSchema
) -> dict[str, int]:
    """Return the station dimension's checksum as a ``store.marks`` entry, if the summary includes station names."""
    if not aggregate.names_stations:
        return {}
    return {
        aggregate.names_mark: star.stations.agg(bit_xor(xxhash64("*"))).first()[0] or 0
    }


def _write_changes(
    store: TableStore, summary: Summary, changes_df: DataFrame, star: StarSchema
) -> tuple[list[PendingSnapshot], dict[str, int]]:
    checksum = _station_names_checksum(summary.tally, star)
    stations_changed = not checksum.items() <= store.marks.items()
    return (
        write_delta(
            store, summary, summary.tally.delta(changes_df), star, stations_changed
        ),
        checksum,
    )


def initialize_aggregate(store: TableStore, summary: Summary, star: StarSchema) -> None:
    """Build and publish the summary and its aggregate from all trips, unless the aggregate already exists."""
    if not store.has(summary.tally.table):
        store.publish(
            *_write_aggregate_and_summary(store, summary, star),
            marks=_station_names_checksum(summary.tally, star),
        )


def apply_batch(
    store: TableStore,
    summary: Summary,
    changes_df: DataFrame,
    batch_no: int,
    star: StarSchema,
) -> bool:
    """Apply one batch of signed changes to a summary; ``star`` is used only to look up names.

    The batch number is published with the counts, so a replayed batch is skipped. Returns whether
    the batch was applied. This is for external change logs; use :func:`refresh_summaries` for
    summaries of the warehouse's own fact table.
    """
    last_batch = store.marks.get(summary.tally.mark)
    if last_batch is not None and batch_no <= last_batch:
        return False
    snapshots, checksum = _write_changes(store, summary, changes_df, star)
    store.publish(*snapshots, marks={summary.tally.mark: batch_no, **checksum})
    return True


def _write_full_refresh(
    store: TableStore, summary: Summary
) -> tuple[list[PendingSnapshot], dict[str, int]]:
    star = StarSchema(store.read)
    checksum = (
        _station_names_checksum(summary.tally, star)
        if summary.tally and store.has(summary.tally.table)
        else {}
    )
    return [store.write(summary.table, summary.build(star))], checksum


def _write_incremental_refresh(
    store: TableStore, summary: Summary
) -> tuple[list[PendingSnapshot], dict[str, int]]:
    star = StarSchema(store.read)
    aggregate = summary.tally
    if aggregate.mark in store.marks:
        changes_df = store.read(FACT_CHANGE).filter(
            col("load_no") > store.marks[aggregate.mark]
        )
        snapshots, checksum = _write_changes(store, summary, changes_df, star)
    else:
        snapshots = _write_aggregate_and_summary(store, summary, star)
        checksum = _station_names_checksum(aggregate, star)
    return snapshots, {aggregate.mark: store.marks.get(LAST_LOAD_NO, 0), **checksum}


def refresh_summaries(
    store: TableStore,
    chosen: Iterable[Summary] = CORE_SUMMARIES,
    incremental: Iterable[Summary] = INCREMENTAL_SUMMARIES,
) -> None:
    """Refresh the ``chosen`` summaries and publish them together.

    Summaries in ``incremental`` scan the fact table only on their first refresh; afterwards they read
    just the changes logged since the previous one. All others are fully rebuilt.
    """
    incremental = set(incremental)
    jobs = (
        partial(
            (
                _write_incremental_refresh
                if summary in incremental
                else _write_full_refresh
            ),
            store,
            summary,
        )
        for summary in chosen
    )
    results = run_concurrently(store.spark, jobs)
    marks = {
        name: value
        for _, summary_marks in results
        for name, value in summary_marks.items()
    }
    store.publish(
        *(snapshot for snapshots, _ in results for snapshot in snapshots), marks=marks
    )
