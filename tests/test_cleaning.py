"""Test cleaning rules, quarantine and typed staging. The invalid records are synthetic."""

from datetime import datetime
from spokehouse.model.staging import REJECTED_TRIP, STAGING_TRIP, TRIP_COLUMNS
from spokehouse.operators.cleaning import (
    clean_trips,
    screen_strictly,
    screen_with_repairs,
)
from spokehouse.operators.standardize import standardize_timestamps
from spokehouse.sources.inputs import read_input
from tests.support import collect_rows, make_raw_df, raw_row, collect_sorted_rows


def test_first_failed_rule_determines_rejection_reason(spark):
    cases = [
        (raw_row(trip_id="", end_station_id="NULL"), "null_key"),
        (raw_row(trip_id="T1", end_station_id="NULL"), "null_station"),
        (raw_row(start_time="02/30/2021 10:00", trip_duration="0"), "invalid_type"),
        (raw_row(trip_duration="-5"), "invalid_type"),
        (raw_row(trip_duration="0.0", bike_id="1000000"), "invalid_duration"),
        (raw_row(bike_id="1000000"), "invalid_bike"),
        (raw_row(trip_duration="0.4", bike_id="B-1000000"), "kept"),
    ]
    validated_df = screen_with_repairs(make_raw_df(spark, [row for row, _ in cases]))
    assert collect_rows(validated_df, "outcome") == [(outcome,) for _, outcome in cases]


def test_repairs_non_key_columns(spark):
    invalid_fields = {
        "start_station_name": "",
        "bike_id": "B-1",
        "user_type": None,
        "model": "",
    }
    record = raw_row(
        trip_duration="119.5",
        start_time="03/10/2019 01:59",
        end_time="n/a",
        **invalid_fields
    )
    start = datetime(2019, 3, 10, 1, 59)
    end = datetime(2019, 3, 10, 2, 1)
    assert collect_sorted_rows(
        screen_with_repairs(make_raw_df(spark, [record])), *TRIP_COLUMNS
    ) == [
        (1, 120, 7000, start, "UNKNOWN", 7001, end, "UNKNOWN", -1, "UNKNOWN", "UNKNOWN")
    ]


def test_strict_validation_skips_repairs_but_accepts_unpadded_timestamps(spark):
    records = [
        raw_row(end_time=None),
        raw_row(bike_id="-1"),
        raw_row(start_time="5/1/2021 9:05", model=None),
    ]
    outcomes = collect_rows(screen_strictly(make_raw_df(spark, records)), "outcome")
    assert outcomes == [("incomplete",), ("invalid_type",), ("kept",)]


def test_standardize_timestamps_is_idempotent(spark, odd_dir):
    second_pass_df = standardize_timestamps(
        standardize_timestamps(read_input(spark, odd_dir, STAGING_TRIP))
    )
    assert second_pass_df.filter(
        "NOT (start_raw <=> start_time AND end_raw <=> end_time)"
    ).isEmpty()


def test_two_stage_deduplication_matches_single_stage_for_skewed_trip_id(
    spark, odd_dir, many_partitions
):
    skewed_df = make_raw_df(
        spark, [raw_row(trip_duration=str(i % 50)) for i in range(400)]
    )
    raw_df = read_input(spark, odd_dir, STAGING_TRIP).union(skewed_df.repartition(5))
    one_stage_df, two_stage_df = (
        clean_trips(raw_df, screen_with_repairs, hot_trip_rows=limit)
        for limit in (1000, 10)
    )
    columns = ("load_year", "outcome", *TRIP_COLUMNS)
    assert collect_sorted_rows(two_stage_df, *columns) == collect_sorted_rows(
        one_stage_df, *columns
    )
    assert collect_sorted_rows(
        two_stage_df.filter("load_year = 2021 AND outcome = 'kept'"), "trip_duration"
    ) == [(49,)]
