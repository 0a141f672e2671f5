"""Test that approximate aggregations stay within their documented error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from spokehouse.analytics import estimates
from spokehouse.model.star import FACT_TRIP
from spokehouse.queries import estimates as queries
from spokehouse.queries.common_sql import TRIPS
from spokehouse.sources.inputs import input_trips
from tests.support import fact_row, collect_sorted_rows, sql_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write groups large enough to make the sketches approximate, plus a month with only the unknown bike."""
    rng = random.Random(6)
    rows = [
        fact_row(
            fact_id,
            rng.choice(["2020-12-01 08:00", "2021-01-01 08:00", "2021-02-01 08:00"]),
            seconds=int(rng.lognormvariate(7, 1)),
            route=(
                int(rng.paretovariate(0.3)) % 10**6,
                int(rng.paretovariate(0.3)) % 10**6,
            ),
            bike=rng.randrange(20_000),
        )
        for fact_id in range(60_000)
    ]
    unknown_bike_row = fact_row(-1, "2021-07-01 08:00", bike=-1)
    return write_tables(
        tmp_path_factory.mktemp("crowded"), {FACT_TRIP: [*rows, unknown_bike_row]}
    )


@pytest.fixture(params=["odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_durations_within_rank_error(spark, data_dir):
    groups = sql_rows(
        data_dir,
        f"""WITH {TRIPS} SELECT year(start_time), month(start_time), user_type_id,
        list(trip_duration ORDER BY trip_duration) FROM trips GROUP BY ALL ORDER BY ALL""",
    )
    results = collect_sorted_rows(queries.approx_duration_percentiles(spark, data_dir))
    for (*group_key, durations), result in zip(groups, results, strict=True):
        assert result[:4] == (*group_key, len(durations))
        for quantile, value in zip((0.5, 0.9, 0.99), result[4:], strict=True):
            assert value in durations
            assert bisect_right(durations, value) >= (quantile - 0.005) * len(durations)
            assert bisect_left(durations, value) <= (quantile + 0.005) * len(durations)


def test_distinct_bike_and_route_counts_are_within_five_percent(spark, data_dir):
    exact_rows = sql_rows(
        data_dir,
        f"""WITH {TRIPS} SELECT period, count(*), count(DISTINCT nullif(bike_id, -1)),
            count(DISTINCT (start_station_id, end_station_id))
        FROM (
            SELECT *, unnest([strftime(start_time, '%Y-%m'), strftime(start_time, '%Y'), 'all']) AS period
            FROM trips
        ) GROUP BY period ORDER BY period""",
    )
    for exact, approx in zip(
        exact_rows,
        collect_sorted_rows(queries.approx_active_fleet(spark, data_dir)),
        strict=True,
    ):
        assert approx[:2] == exact[:2]
        assert approx[2:] == pytest.approx(exact[2:], rel=0.05)


@pytest.mark.parametrize("share, error, tasks", [(0.0002, 0.0001, 1), (0.01, 0.005, 5)])
def test_finds_all_frequent_routes_and_excludes_rare_ones(
    spark, data_dir, share, error, tasks
):
    exact_counts = Counter(
        sql_rows(
            data_dir, f"WITH {TRIPS} SELECT start_station_id, end_station_id FROM trips"
        )
    )
    trips_df = input_trips(spark, data_dir).repartition(tasks)
    routes = collect_sorted_rows(estimates.find_frequent_routes(trips_df, share))
    approx_counts = {(start, end): count for start, end, count in routes}
    assert approx_counts.keys() >= {
        route
        for route, count in exact_counts.items()
        if count >= share * exact_counts.total()
    }
    for route, count in approx_counts.items():
        assert exact_counts[route] >= (share - error) * exact_counts.total()
        assert 0 <= exact_counts[route] - count <= error * exact_counts.total()
