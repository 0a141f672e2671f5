"""Test the exported CSV files by reading them without Spark."""

import csv
import random

import pytest

from spokehouse.model.exports import FACT_EXPORT, STATION_EXPORT, TIME_EXPORT
from spokehouse.operators.dimensions import get_distinct_time_keys
from spokehouse.plans import export
from spokehouse.sources.inputs import KEYED_TRIP, input_star
from tests.support import fact_row, collect_sorted_rows, make_trip_df

pytestmark = pytest.mark.usefixtures("many_partitions")

BOUNDARY_TIMESTAMPS = [
    "2020-02-01 00:00",
    "2020-02-01 00:01",
    "2020-02-28 23:59",
    "2020-02-29 00:00",
    "2020-03-08 02:30",
]


@pytest.fixture
def target(tmp_path):
    return tmp_path / "for others"


def read_exported_files(export_dir):
    """Return each file's CSV records, including the header, keyed by relative path."""

    def read_records(path):
        with path.open(newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    return {
        str(path.relative_to(export_dir)): read_records(path)
        for path in sorted(export_dir.rglob("*"))
    }


def make_trips_starting_at(spark, start_times):
    return make_trip_df(
        spark,
        [
            fact_row(fact_id, start, seconds=0)
            for fact_id, start in enumerate(start_times)
        ],
    )


def test_export_overwrites_previous_rows_with_one_sorted_file_per_month(spark, target):
    export.export_fact(
        make_trips_starting_at(spark, ["2019-07-01 12:00", "2020-02-02 12:00"]),
        str(target),
        [2019, 2020],
    )
    (target / "notes.txt").write_text("someone else's")
    export.export_fact(
        make_trips_starting_at(
            spark, [*reversed(BOUNDARY_TIMESTAMPS), "2021-01-01 00:00"]
        ),
        str(target),
        [2019, 2020],
    )
    files = read_exported_files(target)
    assert files.pop("notes.txt") == [["someone else's"]]
    assert all(rows[0] == KEYED_TRIP.columns for rows in files.values())
    assert {name: [row[2] for row in rows[1:]] for name, rows in files.items()} == {
        "fact_ridership_2019_7.csv": [],
        "fact_ridership_2020_2.csv": [
            "202002010000",
            "202002010001",
            "202002282359",
            "202002290000",
        ],
        "fact_ridership_2020_3.csv": ["202003080230"],
    }
    assert collect_sorted_rows(export.describe_export(spark, str(target))) == [
        ("fact_ridership_2019_7.csv", 0, None, None, None),
        ("fact_ridership_2020_2.csv", 4, 202002010000, 202002290000, 0),
        ("fact_ridership_2020_3.csv", 1, 202003080230, 202003080230, 0),
    ]


def test_five_year_export_writes_one_sorted_file_per_month(spark, target, medium_dir):
    trips_df = input_star(spark, medium_dir).trips.repartition(5)
    years = range(2019, 2024)
    export.export_fact(trips_df, str(target), years)
    export.export_time(get_distinct_time_keys(trips_df), str(target), years)
    for table in (FACT_EXPORT, TIME_EXPORT):
        monthly_files = [
            rows
            for name, rows in read_exported_files(target).items()
            if name.startswith(table.name)
        ]
        assert len(monthly_files) == 60
        for header, *rows in monthly_files:
            keys = [row[header.index(table.sort_by[0])] for row in rows]
            assert keys == sorted(keys) and keys[0][:6] == keys[-1][:6]


def test_legacy_bounds_exclude_first_minute_and_last_day_of_month(spark, target):
    export.export_fact(
        make_trips_starting_at(spark, BOUNDARY_TIMESTAMPS[:4]),
        str(target),
        [2020],
        legacy_bounds=True,
    )
    exported_df = export.read_export(spark, str(target), FACT_EXPORT)
    assert collect_sorted_rows(exported_df, "start_time_id") == [
        (202002010001,),
        (202002282359,),
    ]


def test_month_split_across_tasks_is_exported_as_one_sorted_file(spark, target):
    rng = random.Random(5)
    july_timestamps = [f"2020-07-{rng.randint(1, 31):02d} 08:00" for _ in range(300)]
    export.export_fact(
        make_trips_starting_at(spark, BOUNDARY_TIMESTAMPS + july_timestamps),
        str(target),
        [2020],
    )
    february, march, (_, *july_rows) = read_exported_files(target).values()
    start_keys = [int(row[2]) for row in july_rows]
    assert (len(february), len(march), len(start_keys)) == (
        5,
        2,
        300,
    ) and start_keys == sorted(start_keys)


def test_time_export_preserves_wall_clock_time(spark, target):
    export.export_time(
        get_distinct_time_keys(make_trips_starting_at(spark, BOUNDARY_TIMESTAMPS)),
        str(target),
        [2020],
    )
    _, row = read_exported_files(target)["dim_time_2020_3.csv"]
    assert row == [
        "202003080230",
        "2020-03-08 02:30:00",
        "2020",
        "3",
        "8",
        "2",
        "30",
        "1",
        "1",
    ]


def test_station_names_round_trip_through_csv_in_sorted_order(spark, target, odd_dir):
    star = input_star(spark, odd_dir)
    export.export_dimensions(star, str(target))
    expected = collect_sorted_rows(star.stations, "dim_station_name", "dim_station_id")
    assert [
        (name, int(station_id))
        for station_id, name in read_exported_files(target)["dim_station.csv"][1:]
    ] == expected
    actual = collect_sorted_rows(
        export.read_in_file_order(spark, str(target), STATION_EXPORT),
        "row_no",
        "station_id",
    )
    assert actual == [
        (row_no, station_id) for row_no, (_, station_id) in enumerate(expected, start=1)
    ]
