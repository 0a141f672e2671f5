"""Check that cleaning and upserts shuffle only the rows that can change, not the whole table."""

from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_distinct, lit, sha2, when

from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import FACT_TRIP, SIGN_COLUMN
from spokehouse.operators.cleaning import clean_trips, screen_with_repairs
from spokehouse.operators.facts import fact_changes
from spokehouse.operators.star import to_fact_rows
from spokehouse.plans.upsert import write_upsert
from spokehouse.runtime.scratch import materialize
from spokehouse.sources.inputs import read_input
from tests.support import make_raw_df, raw_row, collect_sorted_rows


@pytest.fixture
def shuffled_bytes(spark):
    """Provide a function that runs an action and returns its result and the shuffle bytes written."""
    local_dirs = [
        Path(name)
        for name in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]

    def iter_shuffle_file_sizes():
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                yield file, file.stat().st_size

    def measure(action):
        existing_files = dict(iter_shuffle_file_sizes())
        return action(), sum(
            size
            for file, size in iter_shuffle_file_sizes()
            if file not in existing_files
        )

    return measure


def make_keyed_trips(spark, count):
    return spark.range(count).selectExpr(
        "id AS fact_trip_id",
        "id AS trip_id",
        "pmod(hash(id), 100000) AS trip_duration",
        "202101010000 + id % 2 * 1000000 + id % 59 AS start_time_id",
        "202112310000 AS end_time_id",
        *(
            f"id % 101 AS {name}"
            for name in (
                "start_station_id",
                "end_station_id",
                "bike_id",
                "user_type_id",
            )
        ),
    )


def test_upsert_does_not_shuffle_rewritten_partitions(
    spark, store, configure, shuffled_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    trips = make_keyed_trips(spark, 400_000)
    is_updated = col("trip_id") < 11_000
    store.replace(FACT_TRIP, to_fact_rows(trips))
    start_time_id = when(is_updated, 202103010000).otherwise(col("start_time_id"))
    expected = FACT_TRIP.conform(
        to_fact_rows(trips.withColumn("start_time_id", start_time_id))
    )
    staged, shuffle_size = shuffled_bytes(
        lambda: write_upsert(store, FACT_TRIP, expected.filter(is_updated))
    )
    assert shuffle_size < 400_000 * 10
    assert (
        store.read(staged).count() == 400_000
        and expected.exceptAll(store.read(staged)).isEmpty()
    )


def test_cleaning_does_not_shuffle_trips_without_duplicates(
    spark, odd_dir, shuffled_bytes
):
    edge_cases = read_input(spark, odd_dir, STAGING_TRIP)
    unique_columns = {
        "trip_id": (col("id") + 10**9).cast("string"),
        "model": sha2(col("id").cast("string"), 256),
    }
    template = broadcast(make_raw_df(spark, [raw_row(load_year=1990)]))
    unique_trips = spark.range(260_000).crossJoin(template).withColumns(unique_columns)
    raw = materialize(edge_cases.unionByName(unique_trips.drop("id")))
    cleaned, shuffle_size = shuffled_bytes(
        lambda: materialize(clean_trips(raw, screen_with_repairs))
    )
    assert shuffle_size < 260_000 * 20
    assert collect_sorted_rows(
        cleaned.filter("load_year = 1990").groupBy("outcome").count()
    ) == [("kept", 260_000)]
    assert collect_sorted_rows(
        cleaned.filter("load_year <> 1990"), "outcome", *STAGING_TRIP.columns
    ) == collect_sorted_rows(
        clean_trips(edge_cases, screen_with_repairs), "outcome", *STAGING_TRIP.columns
    )


def test_large_batch_updates_existing_trips_and_assigns_surrogate_keys_to_new_trips(
    spark,
):
    existing = make_keyed_trips(spark, 11_000)
    incoming = make_keyed_trips(spark, 30_000).withColumn(
        "bike_id", lit(-1).cast("long")
    )
    changes = materialize(fact_changes(existing, incoming, last_id=10_999))
    assert collect_sorted_rows(
        changes.groupBy(SIGN_COLUMN).agg(F.count("*"), count_distinct("trip_id"))
    ) == [
        (-1, 11_000, 11_000),
        (1, 30_000, 30_000),
    ]
    key_by_month_then_trip = "11000 + trip_id % 2 * 9500 + (trip_id - 11000) div 2"
    assert changes.filter(
        f"fact_trip_id <> if(trip_id < 11000, trip_id, {key_by_month_then_trip})"
    ).isEmpty()
