"""Test incremental refresh of aggregate tables from change batches."""

import pytest

from spokehouse.model.star import DIM_STATION, FACT_TRIP
from spokehouse.model.summaries import ORIGIN_GROUP_COLUMN
from spokehouse.operators.star import StarSchema
from spokehouse.plans.refresh import (
    STATION_ROUTE,
    TIME_TRIP,
    apply_batch,
    initialize_aggregate,
    write_delta,
)
from tests.support import fact_row, make_df, collect_sorted_rows

CHANGE_SCHEMA = (
    "change_sign int, start_time_id long, start_station_id long, end_station_id long"
)


def make_star(spark, tables):
    return StarSchema(lambda table: make_df(spark, table, tables[table]))


def test_apply_batch_is_idempotent_across_restarts(spark, store):
    star = make_star(spark, {FACT_TRIP: [fact_row(1, "2020-12-31 23:59")]})
    changes = make_df(
        spark, CHANGE_SCHEMA, [(-1, 202012312359, 1, 2), (1, 202101010000, 1, 2)]
    )
    for is_first_attempt in (True, False):
        store = store.reopen()
        initialize_aggregate(store, TIME_TRIP, star)
        assert (
            apply_batch(store, TIME_TRIP, changes, 0, make_star(spark, {}))
            is is_first_attempt
        )
        assert collect_sorted_rows(
            store.read(TIME_TRIP.table), "dim_year", "dim_week", "trip_count"
        ) == [(2021, 53, 1)]
    assert list(store.current(TIME_TRIP.table).writes) == ["dim_year=2021"]


def test_late_arriving_station_backfills_route_counts(spark, store):
    initialize_aggregate(
        store,
        STATION_ROUTE,
        make_star(spark, {FACT_TRIP: [fact_row(1)], DIM_STATION: [(1, "Alpha")]}),
    )
    assert store.read(STATION_ROUTE.table).isEmpty()
    updated_star = make_star(spark, {DIM_STATION: [(1, "Avenue"), (2, "Beta")]})
    apply_batch(
        store,
        STATION_ROUTE,
        make_df(spark, CHANGE_SCHEMA, [(1, 202101010000, 1, 2)]),
        1,
        updated_star,
    )
    assert collect_sorted_rows(
        store.read(STATION_ROUTE.table).drop(ORIGIN_GROUP_COLUMN)
    ) == [(1, "Avenue", 2, "Beta", 2)]


@pytest.mark.parametrize(
    "summary, untouched",
    [(TIME_TRIP, "dim_year=2019"), (STATION_ROUTE, "origin_group=2")],
)
def test_batch_rewrites_only_affected_partitions(spark, store, summary, untouched):
    trips = [fact_row(1), fact_row(2, "2019-05-01 10:00", route=(2, 1))]
    star = make_star(
        spark, {FACT_TRIP: trips, DIM_STATION: [(1, "Alpha"), (2, "Beta")]}
    )
    initialize_aggregate(store, summary, star)
    before = store.reopen()
    apply_batch(
        store,
        summary,
        make_df(spark, CHANGE_SCHEMA, [(1, 202105011000, 1, 2)]),
        1,
        star,
    )
    for table in (summary.table, summary.tally.table):
        assert set(store.folders(table)) & set(before.folders(table)) == set(
            before.folders(table, [untouched])
        )
    assert collect_sorted_rows(store.read(summary.table), "trip_count") == [(1,), (2,)]


def test_station_rename_propagates_to_routes_outside_batch(spark, store):
    tables = {
        FACT_TRIP: [fact_row(1, route=(2, 1))],
        DIM_STATION: [(1, "Alpha"), (2, "Beta")],
    }
    initialize_aggregate(store, STATION_ROUTE, make_star(spark, tables))
    updated_star = make_star(spark, {DIM_STATION: [(1, "Avenue"), (2, "Beta")]})
    apply_batch(
        store, STATION_ROUTE, make_df(spark, CHANGE_SCHEMA, []), 1, updated_star
    )
    assert collect_sorted_rows(
        store.read(STATION_ROUTE.table), "start_station_name", "end_station_name"
    ) == [("Beta", "Avenue")]


def test_station_rename_does_not_rewrite_aggregate_without_station_names(spark, store):
    star = make_star(spark, {FACT_TRIP: [fact_row(1), fact_row(2, "2019-05-01 10:00")]})
    initialize_aggregate(store, TIME_TRIP, star)
    delta = TIME_TRIP.tally.delta(
        make_df(spark, CHANGE_SCHEMA, [(1, 202105011000, 1, 2)])
    )
    _, staged_summary = write_delta(store, TIME_TRIP, delta, star, renamed=True)
    assert store.folders(staged_summary, ["dim_year=2019"]) == store.folders(
        TIME_TRIP.table, ["dim_year=2019"]
    )
