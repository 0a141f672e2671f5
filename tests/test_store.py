"""Test table publishing, scratch storage and SQL catalog registration."""

import shutil
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from spokehouse.model.star import (
    DIM_BIKE,
    DIM_STATION,
    FACT_TRIP,
    STAR_TABLES,
    TABLE_DICTIONARY,
)
from spokehouse.operators.star import to_fact_rows
from spokehouse.plans.load import load_batch
from spokehouse.plans.setup import (
    CORE_TABLES,
    create_warehouse,
    drop_warehouse,
    reclaim_storage,
    register_warehouse,
)
from spokehouse.runtime.scratch import checkpoint_root, materialize, scratch_scope
from spokehouse.sources.inputs import input_star
from spokehouse.sources.store import RETAINED_INDEX_FILES, TableStore
from tests.support import (
    executed_plan,
    fact_row,
    make_df,
    local_path,
    collect_sorted_rows,
    make_trip_df,
    make_typed_df,
    typed_row,
)

JANUARY = "start_year=2021/start_month=1"
FEBRUARY = "start_year=2021/start_month=2"


def make_fact_df(spark, *ids_and_months):
    rows = [
        fact_row(trip_id, f"2021-{month:02d}-01 00:00")
        for trip_id, month in ids_and_months
    ]
    return to_fact_rows(make_trip_df(spark, rows))


def test_write_is_invisible_until_published(spark, store):
    staged = store.write(DIM_BIKE, make_df(spark, DIM_BIKE, [(1, "ICONIC")]))
    assert store.reopen().read(DIM_BIKE).isEmpty()
    assert store.superseded(DIM_BIKE) == store.folders(staged)

    store.publish(staged, marks={"batch": 3})
    assert collect_sorted_rows(store.reopen().read(DIM_BIKE)) == [(1, "ICONIC")]
    assert store.reopen().marks == {"batch": 3}
    assert store.superseded(DIM_BIKE) == []


def test_partition_append_and_overwrite_preserve_previous_snapshot(spark, store):
    previous_snapshot = store.replace(FACT_TRIP, make_fact_df(spark, (1, 1), (2, 2)))
    february_dirs = store.folders(FACT_TRIP, [FEBRUARY])
    store.publish(
        store.write(FACT_TRIP, make_fact_df(spark, (3, 1)), supersedes=[FEBRUARY])
    )
    assert collect_sorted_rows(
        store.read(FACT_TRIP), "fact_trip_id", "start_month"
    ) == [(1, 1), (3, 1)]
    assert store.superseded(FACT_TRIP) == february_dirs
    assert collect_sorted_rows(previous_snapshot, "fact_trip_id") == [(1,), (2,)]


def test_fact_files_are_partitioned_by_month_and_sorted_by_start_time(
    spark, store, medium_dir
):
    store.replace(
        FACT_TRIP, to_fact_rows(input_star(spark, medium_dir).trips.repartition(5))
    )
    for partition_dir in map(local_path, store.folders(FACT_TRIP)):
        for file in partition_dir.glob("*.parquet"):
            start_keys = (
                pq.ParquetFile(file).read()["fact_trip_start_time_id"].to_pylist()
            )
            months = {
                (f"start_year={key // 10**8}", f"start_month={key // 10**6 % 100}")
                for key in start_keys
            }
            assert start_keys == sorted(start_keys) and months == {
                partition_dir.parts[-2:]
            }


def test_compacts_only_partitions_exceeding_max_writes(spark, store):
    store.replace(FACT_TRIP, make_fact_df(spark, (1, 1), (2, 2)))
    for trip_id in (3, 4):
        store.publish(
            store.write(FACT_TRIP, make_fact_df(spark, (trip_id, 1)), supersedes=())
        )
    rows = collect_sorted_rows(store.read(FACT_TRIP))
    february_dirs = store.folders(FACT_TRIP, [FEBRUARY])
    store.compact(FACT_TRIP, max_writes=2)
    assert len(store.folders(FACT_TRIP, [JANUARY])) == 1
    assert (
        collect_sorted_rows(store.read(FACT_TRIP)),
        store.folders(FACT_TRIP, [FEBRUARY]),
    ) == (rows, february_dirs)


def test_stale_writer_cannot_publish(store):
    stale_writer = store.reopen()
    for _ in range(RETAINED_INDEX_FILES + 2):
        store.publish(marks={"writer": 1})
    assert len(store.root.glob("_index/*.json")) == RETAINED_INDEX_FILES
    with pytest.raises(FileExistsError):
        stale_writer.publish(marks={"writer": 2})
    assert store.reopen().marks == {"writer": 1}


def test_scratch_files_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        file = local_path(materialize(spark.range(3)).inputFiles()[0])
        assert file.exists() and file.is_relative_to(local_path(checkpoint_root(spark)))
    assert not file.exists()


def test_cluster_requires_explicit_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=sc, conf={}))


def test_catalog_exposes_descriptions_and_layout_after_repeated_setup(
    spark, store, odd_dir
):
    drop_warehouse(store)
    create_warehouse(store, database="trips")
    assert {table.name for table in spark.catalog.listTables("trips")} >= {
        t.name for t in CORE_TABLES
    }
    assert spark.table("trips.fact_trip").isEmpty()

    star = input_star(spark, odd_dir)
    create_warehouse(store, star, "trips")
    assert collect_sorted_rows(spark.table("trips.fact_trip")) == collect_sorted_rows(
        to_fact_rows(star.trips)
    )
    assert collect_sorted_rows(spark.table("trips.dim_station")) == collect_sorted_rows(
        star.stations
    )
    assert collect_sorted_rows(store.read(DIM_STATION)) == collect_sorted_rows(
        star.stations
    )
    assert (
        store.read(TABLE_DICTIONARY)
        .filter("created_at IS NOT NULL AND updated_at IS NULL")
        .count()
        == 5
    )

    assert (
        spark.catalog.getTable("trips.fact_trip").description == FACT_TRIP.description
    )
    columns = spark.catalog.listColumns("trips.fact_trip") + spark.catalog.listColumns(
        "trips.dim_station"
    )
    schema_fields = FACT_TRIP.fields + DIM_STATION.fields
    assert [column.description for column in columns] == [
        field.description for field in schema_fields
    ]
    assert [column.name for column in columns if column.isPartition] == [
        "start_year",
        "start_month",
    ]
    assert [column.name for column in columns if column.isBucket] == ["dim_station_id"]

    drop_warehouse(store)
    assert not spark.catalog.tableExists("trips.fact_trip") and not store.reopen().has(
        FACT_TRIP
    )
    assert not list(local_path(store.root.location).rglob("*.parquet"))


def test_setup_with_unreadable_input_preserves_existing_warehouse(
    spark, store, tmp_path
):
    store.replace(FACT_TRIP, make_fact_df(spark, (1, 1)))
    with pytest.raises(AnalysisException):
        create_warehouse(store, input_star(spark, str(tmp_path / "misspelt")))
    assert collect_sorted_rows(store.reopen().read(FACT_TRIP), "fact_trip_id") == [(1,)]


def test_register_warehouse_compacts_appended_partitions(spark, store):
    store.replace(FACT_TRIP, make_fact_df(spark, (1, 1), (2, 2)))
    store.publish(store.write(FACT_TRIP, make_fact_df(spark, (3, 1)), supersedes=()))
    register_warehouse(store, "appended")
    assert len(store.folders(FACT_TRIP, [JANUARY])) == 1
    registered = spark.table("appended.fact_trip")
    assert collect_sorted_rows(registered, "fact_trip_id", "start_month") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]


def test_loads_are_immediately_visible_in_sql_and_preserve_station_bucketing(
    spark, store
):
    create_warehouse(store, database="live")
    first_batch = [
        typed_row(trip_id, f"2021-0{1 + trip_id % 2}-01 00:00", end_station_id=trip_id)
        for trip_id in range(12)
    ]
    second_batch = [
        typed_row(trip_id, "2021-03-01 00:00", start_station_name="Avenue")
        for trip_id in (0, *range(1, 12, 2))
    ]
    for writer, rows in (
        (store, first_batch),
        (store, second_batch),
        (None, first_batch),
    ):
        load_batch(writer or store.reopen(), make_typed_df(spark, rows), 1)
        for table in STAR_TABLES:
            assert (
                collect_sorted_rows(spark.table(f"live.{table.name}"))
                == collect_sorted_rows(store.reopen().read(table))
                != []
            )
    stations = spark.table("live.dim_station")
    assert "Exchange" not in executed_plan(stations.groupBy("dim_station_id").count())
    buckets = stations.selectExpr(
        "pmod(hash(dim_station_id), 4) AS bucket", "_metadata.file_name"
    ).collect()
    assert all(f"_{bucket:05d}." in file_name for bucket, file_name in buckets)


def test_reclaim_storage_deletes_only_unreferenced_files_from_current_run(
    spark, store, tmp_path
):
    stale_store = store.reopen()
    store.replace(FACT_TRIP, make_fact_df(spark, (1, 1), (2, 2)))
    superseded_dirs = store.folders(FACT_TRIP, [FEBRUARY])
    store.publish(
        store.write(FACT_TRIP, make_fact_df(spark, (3, 2)), supersedes=[FEBRUARY])
    )
    unpublished_dirs = store.folders(
        store.write(DIM_BIKE, make_df(spark, DIM_BIKE, [(1, "ICONIC")]))
    )
    external_file = local_path(store.root / "fact_trip/write=foreign/notes.txt")
    external_file.parent.mkdir()
    external_file.touch()
    previous_run_store = TableStore(
        spark, str(shutil.copytree(local_path(store.root.location), tmp_path / "copy"))
    )

    assert reclaim_storage(stale_store) == unpublished_dirs + superseded_dirs
    assert (
        not any(
            local_path(path).exists() for path in unpublished_dirs + superseded_dirs
        )
        and external_file.exists()
    )
    assert reclaim_storage(store) == [] and len(store.root.glob("_index/*.json")) == 1
    assert collect_sorted_rows(store.reopen().read(FACT_TRIP), "fact_trip_id") == [
        (1,),
        (3,),
    ]
    assert (
        reclaim_storage(previous_run_store) == []
        and len(previous_run_store.superseded(FACT_TRIP)) == 1
    )
