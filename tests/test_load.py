"""Test end-to-end loads against hand-computed results. The invalid source records are synthetic."""

import shutil

import pytest

from spokehouse.model.staging import (
    BAD_ARCHIVED_RECORD,
    BAD_RECORD,
    REJECTED_TRIP,
    STAGING_TRIP,
    STAGING_TYPED,
)
from spokehouse.model.star import (
    DIM_BIKE,
    DIM_STATION,
    DIM_TIME,
    DIM_USER_TYPE,
    FACT_CHANGE,
    FACT_TRIP,
    LAST_FACT_ID,
    LAST_USER_TYPE_ID,
    STAR_TABLES,
    STATION_CHANGE,
    TABLE_DICTIONARY,
)
from spokehouse.model.summaries import MV_USER_SUMMARY
from spokehouse.operators.constraints import ConstraintViolation, enforce_constraints
from spokehouse.operators.star import StarSchema
from spokehouse.plans import refresh
from spokehouse.plans.audit import get_load_history
from spokehouse.plans.elt import backfill, load_archives, run_elt
from spokehouse.plans.load import load_batch
from spokehouse.plans.upsert import build_id_range_filter
from spokehouse.sources.store import TableStore
from tests.support import (
    local_path,
    collect_sorted_rows,
    make_typed_df,
    typed_row,
    write_csv,
)

FIRST_DELIVERY = """\
1,600,7000,01/01/2019 00:00,Alpha,7001,01/01/2019 00:10,"Beta, West",10,Annual Member
2,300,7000,01/31/2019 12:00,Alpha,7000,01/31/2019 12:05,Alpha,10,Casual Member
3,120,7001,12/31/2019 23:59,"Beta, West",7000,,Alpha,,
4,90.5,7000,03/10/2019 02:30,,7002,n/a,Gamma,B-1,Annual Member
5,900,7001,02/05/2024 08:00,Avenue,7003,02/05/2024 08:15,NULL,10,Annual Member,ICONIC
,60,7000,05/01/2021 10:00,Alpha,7000,05/01/2021 10:01,Alpha,10,Annual Member
7,60,7000,05/01/2021 10:00,Alpha,NULL,05/01/2021 10:01,Alpha,10,Annual Member
10,0,7000,05/01/2021 10:00,Alpha,7000,05/01/2021 10:01,Alpha,10,Annual Member
"""

# Trip 2 is redelivered unchanged, trip 5 moves to March, and trip 11 has a duplicate key.
SECOND_DELIVERY = """\
2,300,7000,01/31/2019 12:00,Alpha,7000,01/31/2019 12:05,Alpha,10,Casual Member
5,960,7001,03/05/2024 08:00,Avenue,7003,03/05/2024 08:16,Delta,10,Annual Member,
11,60,7000,03/06/2024 09:00,Alpha,7001,03/06/2024 09:01,Avenue,20,Day Pass,EBIKE
11,120,7000,03/06/2024 09:05,Alpha,7001,03/06/2024 09:07,Avenue,20,Day Pass,EBIKE
"""


def copy_store(store, target_dir):
    shutil.copytree(local_path(store.root.location), target_dir / "copy")
    return TableStore(store.spark, str(target_dir / "copy"))


def collect_tables(store, tables=(*STAR_TABLES, FACT_CHANGE, STATION_CHANGE)):
    return {table.name: collect_sorted_rows(store.read(table)) for table in tables}


def collect_audit_counts(store):
    return collect_sorted_rows(
        get_load_history(store),
        "load_no",
        "table_name",
        "inserted",
        "updated",
        "last_changed_batch",
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("source")
    write_csv(source_dir / "2023" / "Ridership-first.csv", *FIRST_DELIVERY.splitlines())
    write_csv(
        source_dir / "2024" / "Ridership-second.csv", *SECOND_DELIVERY.splitlines()
    )
    return str(source_dir)


@pytest.fixture(scope="module")
def after_first(spark, source, tmp_path_factory):
    store = run_elt(spark, source, [2022, 2023], str(tmp_path_factory.mktemp("first")))
    refresh.refresh_summaries(store)
    return store


@pytest.fixture(scope="module")
def after_second(spark, source, after_first, tmp_path_factory):
    store = copy_store(after_first, tmp_path_factory.mktemp("second"))
    return run_elt(spark, source, [2024], store.root.location)


def test_initial_load_populates_star_schema(after_first):
    assert collect_sorted_rows(StarSchema(after_first.read).trips) == [
        (1, 1, 600, 201901010000, 201901010010, 7000, 7001, 10, 1, 2019, 1),
        (2, 2, 300, 201901311200, 201901311205, 7000, 7000, 10, 2, 2019, 1),
        (3, 4, 91, 201903100230, 201903100231, 7000, 7002, -1, 1, 2019, 3),
        (4, 3, 120, 201912312359, 202001010001, 7001, 7000, -1, 3, 2019, 12),
        (5, 5, 900, 202402050800, 202402050815, 7001, 7003, 10, 1, 2024, 2),
    ]
    assert collect_tables(after_first, [DIM_STATION, DIM_BIKE, DIM_USER_TYPE]) == {
        "dim_station": [
            (7000, "Alpha"),
            (7001, "Avenue"),
            (7002, "UNKNOWN"),
            (7003, "UNKNOWN"),
        ],
        "dim_bike": [(-1, "UNKNOWN"), (10, "ICONIC")],
        "dim_user_type": [(1, "Annual Member"), (2, "Casual Member"), (3, "UNKNOWN")],
    }
    assert after_first.read(DIM_TIME).count() == 10
    assert after_first.read(REJECTED_TRIP).count() == 3


def test_load_drops_emptied_partition_without_rewriting_unchanged_partitions(
    after_first, after_second
):
    before, after = (
        dict(store.current(FACT_TRIP).writes) for store in (after_first, after_second)
    )
    del before["start_year=2024/start_month=2"], after["start_year=2024/start_month=3"]
    assert after == before


def test_reloading_year_is_idempotent(spark, source, after_second, tmp_path):
    rerun_store = run_elt(
        spark, source, [2024], copy_store(after_second, tmp_path).root.location
    )
    for table in (*STAR_TABLES, FACT_CHANGE, TABLE_DICTIONARY):
        assert rerun_store.current(table) == after_second.current(table)
    assert collect_tables(rerun_store, [REJECTED_TRIP]) == collect_tables(
        after_second, [REJECTED_TRIP]
    )
    assert {row[2:] for row in collect_audit_counts(rerun_store) if row[0] == 3} == {
        (0, 0, 2024)
    }


@pytest.mark.parametrize(
    "unpublished", [DIM_STATION, FACT_TRIP], ids=lambda table: table.name
)
def test_interrupted_load_recovers_on_rerun(
    spark, source, after_first, after_second, tmp_path, monkeypatch, unpublished
):
    store = copy_store(after_first, tmp_path)
    original_publish = TableStore.publish

    def publish_or_interrupt(self, *drafts, **kwargs):
        if any(draft.table is unpublished for draft in drafts):
            raise InterruptedError
        original_publish(self, *drafts, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "publish", publish_or_interrupt)
        run_elt(spark, source, [2024], store.root.location)
    assert store.reopen().current(FACT_TRIP) == after_first.current(FACT_TRIP)

    rerun_store = run_elt(spark, source, [2024], store.root.location)
    assert collect_tables(rerun_store) == collect_tables(after_second)
    assert collect_audit_counts(rerun_store) == collect_audit_counts(after_second)


def test_constraint_violation_aborts_load_before_any_write(spark, store):
    trips_df = make_typed_df(
        spark, [typed_row(1), typed_row(1, trip_duration=5), typed_row(2, bike_id=None)]
    )
    with pytest.raises(
        ConstraintViolation, match="bike_id not_null 1; trip_id unique 1"
    ):
        load_batch(store, trips_df, 1)
    assert not store.root.exists()


def test_summaries_are_stale_until_refreshed_from_change_log_only(
    after_first, after_second, tmp_path
):
    tables = [summary.table for summary in refresh.INCREMENTAL_SUMMARIES]
    assert collect_tables(after_second, tables) == collect_tables(after_first, tables)

    store = copy_store(after_second, tmp_path)
    store.clear(FACT_TRIP)
    for _ in range(2):
        refresh.refresh_summaries(store, refresh.INCREMENTAL_SUMMARIES)
    for summary in refresh.INCREMENTAL_SUMMARIES:
        rebuilt_df = summary.build(StarSchema(after_second.read))
        assert collect_sorted_rows(store.read(summary.table)) == collect_sorted_rows(
            rebuilt_df, *summary.table.columns
        )


def test_strict_backfill_overwrites_idempotently_and_clears_staging(
    spark, source, store
):
    initial_store = backfill(spark, source, [2023], store.root.location)
    rerun_store = backfill(spark, source, [2023], store.root.location)
    user_summary = collect_sorted_rows(rerun_store.read(MV_USER_SUMMARY))
    assert user_summary == [
        ("Annual Member", 1, 600, 600),
        ("Casual Member", 1, 300, 300),
    ]
    assert collect_tables(rerun_store, STAR_TABLES) == collect_tables(
        initial_store, STAR_TABLES
    )
    assert (2, "fact_trip", 0, 2, 2023) in collect_audit_counts(rerun_store)
    assert not rerun_store.folders(STAGING_TRIP) and not rerun_store.folders(
        STAGING_TYPED
    )
    assert not list(local_path(rerun_store.root.location).glob("staging_*/*"))
    assert rerun_store.read(TABLE_DICTIONARY).filter("updated_at IS NULL").isEmpty()


@pytest.mark.parametrize(
    "row, marks, broken",
    [
        (
            typed_row(10**10, end_station_id=10**6),
            {},
            "end_station_id digits 1; trip_id digits 1",
        ),
        (typed_row(1), {LAST_USER_TYPE_ID: 999}, "dim_user_type_id digits 1"),
        (typed_row(1), {LAST_FACT_ID: 10**10 - 1}, "fact_trip_id digits 1"),
    ],
)
def test_id_exceeding_digit_limit_aborts_load(spark, store, row, marks, broken):
    store.publish(marks=marks)
    with pytest.raises(ConstraintViolation, match=broken):
        load_batch(store, make_typed_df(spark, [row]), 1)
    assert not any(map(store.reopen().has, (*STAR_TABLES, FACT_CHANGE)))


def test_id_range_filter_stays_selective_with_late_correction(spark):
    incoming_df = spark.range(99_000, 100_000).union(spark.range(7, 8))
    assert (
        spark.range(100_000).filter(build_id_range_filter(incoming_df)).count() == 1001
    )


def test_zip_and_csv_loads_produce_same_star_schema_and_bad_records(spark, tmp_path):
    lines = FIRST_DELIVERY.splitlines()
    write_csv(
        tmp_path / "plain" / "2023" / "Ridership.csv",
        *lines[1:],
        lines[0].replace("Alpha", "é" * 51),
        'stray"',
    )
    shutil.make_archive(
        str(tmp_path / "zipped" / "2023" / "year"), "zip", tmp_path / "plain"
    )
    csv_store = run_elt(spark, str(tmp_path / "plain"), [2023], str(tmp_path / "first"))
    zip_store = load_archives(
        spark, str(tmp_path / "zipped"), [2023], str(tmp_path / "second")
    )
    assert collect_tables(zip_store, (*STAR_TABLES, REJECTED_TRIP)) == collect_tables(
        csv_store, (*STAR_TABLES, REJECTED_TRIP)
    )
    bad_records = collect_sorted_rows(csv_store.read(BAD_RECORD))
    assert [(row[1], row[3]) for row in bad_records] == [
        (9, "too_wide"),
        (10, "malformed"),
    ]
    assert collect_sorted_rows(zip_store.read(BAD_ARCHIVED_RECORD)) == [
        ("year.zip", *row) for row in bad_records
    ]
