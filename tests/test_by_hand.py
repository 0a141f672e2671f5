"""Test KPIs, fleet analyses and reports against hand-computed results for five trips.

The trips cover a year boundary, rank ties, adjacent and overlapping intervals, and an empty month (February).
"""

from datetime import date, datetime

import pytest

from spokehouse.analytics.durations import find_duration_outliers
from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import DIM_BIKE, DIM_STATION, DIM_USER_TYPE, FACT_TRIP
from spokehouse.queries import fleet, kpis, quality, reports
from spokehouse.sources.inputs import KEYED_TRIP, SPECIAL_DAY
from tests.support import fact_row, collect_sorted_rows, make_trip_df, write_tables

EVE = date(2018, 12, 31)
NEW_YEAR = date(2019, 1, 1)
SATURDAY = date(2019, 1, 5)
MONDAY = date(2019, 3, 4)
WINTER = date(2018, 12, 1)
SPRING = date(2019, 3, 1)
LONG_MONTH_SECONDS = 31 * 86_400

FEED = [
    ("1,1200,1,12/31/2018 23:50,Alpha,2,01/01/2019 00:10,Beta,1,Annual,ICONIC", 2019),
    ("2,600,3,01/01/2019 00:05,Bétas,1,01/01/2019 00:15,Alpha,1,Annual,", 2020),
    ("7,59.5,01,02/01/2019 10:00,alpha,2,n/a,NULL,B-1,,NULL", 2020),
]

TABLES = {
    FACT_TRIP: [
        fact_row(1, "2018-12-31 23:50", 1200, (1, 2), bike=1),
        fact_row(2, "2019-01-01 00:05", 601, (3, 1), bike=1),
        fact_row(
            3,
            "2019-01-05 08:00",
            270,
            (1, 1),
            bike=2,
            user_type=2,
            end="2019-01-05 08:05",
        ),
        fact_row(4, "2019-01-05 08:05", 600, (2, 3), bike=2),
        fact_row(5, "2019-03-04 17:00", 60, (1, 2), bike=-1, user_type=2),
    ],
    DIM_STATION: [(1, "Alpha"), (2, "Beta"), (3, "Beta")],
    DIM_BIKE: [(-1, "UNKNOWN"), (1, "ICONIC"), (2, "EBIKE")],
    DIM_USER_TYPE: [(1, "Annual"), (2, "Casual")],
    SPECIAL_DAY: [
        *[(NEW_YEAR, "holiday", "New year")] * 2,
        (SATURDAY, "event", "Fair"),
    ],
    STAGING_TRIP: [(*line.split(","), year) for line, year in FEED],
    KEYED_TRIP: [
        (*prefix, *[None] * 6)
        for prefix in [(1, 5), (1, 5), (2, 5), (2, 6), (2, 6), (None, 5), (None, 6)]
    ],
}

EXPECTED = {
    kpis.trip_volume: [
        ("day", "2018-12-31", 1),
        ("day", "2019-01-01", 1),
        ("day", "2019-01-05", 2),
        ("day", "2019-03-04", 1),
        ("hour", "2018-12-31 23", 1),
        ("hour", "2019-01-01 00", 1),
        ("hour", "2019-01-05 08", 2),
        ("hour", "2019-03-04 17", 1),
        ("month", "2018-12", 1),
        ("month", "2019-01", 3),
        ("month", "2019-03", 1),
        ("total", "all", 5),
        ("year", "2018", 1),
        ("year", "2019", 4),
    ],
    kpis.ridership_trend: [
        ("month", WINTER, 1, 0, 1, None),
        ("month", NEW_YEAR, 3, 1, 2, 200),
        ("month", SPRING, 1, 0, 1, None),
        ("season", WINTER, 4, 0, 4, None),
        ("season", SPRING, 1, 4, -3, -75),
        ("year", date(2018, 1, 1), 1, 0, 1, None),
        ("year", NEW_YEAR, 4, 1, 3, 300),
    ],
    kpis.busiest_hours: [
        (0, 1, 2, 0.2),
        (8, 2, 1, 0.4),
        (17, 1, 2, 0.2),
        (23, 1, 2, 0.2),
    ],
    kpis.event_impact: [(2018, 0, 1, None, 1, None), (2019, 1, 62, 2, 2 / 62, 62)],
    kpis.station_usage_rank: [
        ("2018", 1, "Alpha", 1, 0, 1, 1),
        ("2018", 2, "Beta", 0, 1, 1, 1),
        ("2019", 1, "Alpha", 2, 2, 4, 1),
        ("2019", 2, "Beta", 1, 1, 2, 2),
        ("2019", 3, "Beta", 1, 1, 2, 2),
        ("all", 1, "Alpha", 3, 2, 5, 1),
        ("all", 2, "Beta", 1, 2, 3, 2),
        ("all", 3, "Beta", 1, 1, 2, 3),
    ],
    kpis.peak_congestion_rate: [
        (1, "Alpha", 3, 2, 200 / 3),
        (2, "Beta", 1, 1, 100),
        (3, "Beta", 1, 0, 0),
    ],
    kpis.seasonal_station_shift: [
        (WINTER, 1, 4, 1, None, None),
        (WINTER, 2, 2, 2, None, None),
        (WINTER, 3, 2, 2, None, None),
        (SPRING, 1, 1, 1, 1, 0),
        (SPRING, 2, 1, 1, 2, 1),
    ],
    kpis.average_duration: [
        (2018, 12, "Annual", 1, 1200, 1200, None),
        (2019, 1, "Annual", 2, 600.5, 601, 600),
        (2019, 1, "Casual", 1, 270, None, 270),
        (2019, 3, "Casual", 1, 60, 60, None),
    ],
    kpis.monthly_user_volume: [
        (2018, 12, "Annual", 1),
        (2019, 1, "Annual", 2),
        (2019, 1, "Casual", 1),
        (2019, 3, "Casual", 1),
    ],
    kpis.holiday_duration: [
        ("Annual", False, 2, 900),
        ("Annual", True, 1, 601),
        ("Casual", False, 2, 165),
    ],
    kpis.user_weekend_trend: [
        (2018, "Annual", False, 1),
        (2019, "Annual", False, 1),
        (2019, "Annual", True, 1),
        (2019, "Casual", False, 1),
        (2019, "Casual", True, 1),
    ],
    kpis.user_type_distribution: [
        (2018, "Annual", 1, 1),
        (2019, "Annual", 2, 0.5),
        (2019, "Casual", 2, 0.5),
    ],
    fleet.bike_relocations: [(1, 2, 1, 1, 0.5), (2, 3, 1, 1, 0)],
    fleet.bike_utilization: [
        (1, 2018, 12, 600, 600 / LONG_MONTH_SECONDS),
        (1, 2019, 1, 901, 901 / LONG_MONTH_SECONDS),
        (2, 2019, 1, 870, 870 / LONG_MONTH_SECONDS),
    ],
    fleet.overlapping_bike_trips: [(1, 1, 2, 5, False)],
    fleet.peak_bikes_in_use: [
        (EVE, 1, datetime(2018, 12, 31, 23, 50)),
        (NEW_YEAR, 2, datetime(2019, 1, 1, 0, 5)),
        (SATURDAY, 1, datetime(2019, 1, 5, 8)),
        (MONDAY, 1, datetime(2019, 3, 4, 17)),
    ],
    fleet.station_daily_imbalance: [
        (1, EVE, 1, 0, -1, 1),
        (1, NEW_YEAR, 0, 1, 1, 0),
        (1, SATURDAY, 1, 1, 0, 1),
        (1, MONDAY, 1, 0, -1, 1),
        (2, NEW_YEAR, 0, 1, 1, 0),
        (2, SATURDAY, 1, 0, -1, 1),
        (2, MONDAY, 0, 1, 1, 0),
        (3, NEW_YEAR, 1, 0, -1, 1),
        (3, SATURDAY, 0, 1, 1, 0),
    ],
    quality.feed_reconciliation: [
        (2018, 12, "equal", 1, 1200, 1200),
        (2019, 1, "different", 1, 600, 601),
        (2019, 1, "stored_only", 2, 0, 870),
        (2019, 2, "feed_only", 1, 60, 0),
        (2019, 3, "stored_only", 1, 0, 60),
    ],
    quality.observed_stations: [
        (1, "Alpha", 2, 2019, 2020, 2),
        (1, "alpha", 1, 2020, 2020, 2),
        (2, "Beta", 1, 2019, 2019, 1),
        (3, "Bétas", 1, 2020, 2020, 1),
    ],
    reports.top_routes: [
        ("all", 1, 1, "Alpha", 2, "Beta", 2),
        ("all", 2, 1, "Alpha", 1, "Alpha", 1),
        ("all", 3, 2, "Beta", 3, "Beta", 1),
        ("all", 4, 3, "Beta", 1, "Alpha", 1),
        ("between", 1, 1, "Alpha", 2, "Beta", 2),
        ("between", 2, 3, "Beta", 1, "Alpha", 1),
    ],
    reports.top_bikes: [(1, 1, 2, 900.5), (2, 2, 2, 435), (3, -1, 1, 60)],
    reports.trip_detail: [
        (
            1,
            2,
            601,
            "01/01/2019 00:05",
            "01/01/2019 00:15",
            "Beta",
            "Alpha",
            "Annual",
            "ICONIC",
        ),
        (
            2,
            3,
            270,
            "01/05/2019 08:00",
            "01/05/2019 08:05",
            "Alpha",
            "Alpha",
            "Casual",
            "EBIKE",
        ),
        (
            3,
            4,
            600,
            "01/05/2019 08:05",
            "01/05/2019 08:15",
            "Beta",
            "Beta",
            "Annual",
            "EBIKE",
        ),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("by_hand"), TABLES)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, data_dir, query):
    assert collect_sorted_rows(query(spark, data_dir)) == EXPECTED[query]


def test_rolling_totals_use_7_and_28_day_windows(spark, data_dir):
    totals_by_day = {
        day: totals
        for day, *totals in collect_sorted_rows(
            kpis.daily_rolling_trips(spark, data_dir)
        )
    }
    january_totals = [totals_by_day[date(2019, 1, day)] for day in (6, 7, 27, 28)]
    assert january_totals == [[0, 4, 4, 0], [0, 3, 4, 0], [0, 0, 4, 0], [0, 0, 3, 0]]
    assert (len(totals_by_day), totals_by_day[MONDAY]) == (64, [1, 1, 1, 0])


def test_quality_profile_distinguishes_missing_from_invalid_values(spark, data_dir):
    profile_df = quality.staging_quality_profile(spark, data_dir).filter(
        "load_year = 2020"
    )
    profile = {name: metrics for _, name, *metrics in collect_sorted_rows(profile_df)}
    assert [
        profile[name]
        for name in (
            "bike_id",
            "end_time",
            "end_station_name",
            "start_station_name",
            "model",
        )
    ] == [
        [2, 0, 0, 1, 2, 3],
        [2, 0, 0, 1, 2, 16],
        [2, 0, 1, 0, 1, 5],
        [2, 0, 0, 0, 2, 6],
        [2, 1, 1, 0, 0, None],
    ]


def test_uniqueness_check_distinguishes_exact_duplicates_from_conflicts(
    spark, data_dir
):
    checks = collect_sorted_rows(quality.check_unique(spark, data_dir))
    assert checks[-1] == ("keyed_trip", "trip_id", 2, 3, 1)
    assert [check[2:] for check in checks[:-1]] == [(0, 0, 0)] * 6


def test_outliers_exceed_three_times_median_on_routes_with_at_least_ten_trips(
    spark, many_partitions
):
    durations = [1, 2, 3, 4, 10, 12, 13, 14, 33, 34]
    rows = [
        fact_row(fact_id, seconds=duration)
        for fact_id, duration in enumerate(durations)
    ]
    rows += [fact_row(20 + i, seconds=10**i, route=(2, 1)) for i in range(9)]
    assert collect_sorted_rows(find_duration_outliers(make_trip_df(spark, rows))) == [
        (9, 1, 2, 34, 10, 11)
    ]
