"""Check physical plans for scalability: join strategies, pruning, shuffles and skew handling."""

import re

import pytest
from pyspark.sql import functions as F

from spokehouse.analytics.durations import find_duration_outliers
from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import DIM_STATION, FACT_TRIP
from spokehouse.operators.cleaning import (
    clean_trips,
    get_latest_start_keys,
    screen_with_repairs,
)
from spokehouse.operators.constraints import summarize_duplicates
from spokehouse.operators.star import to_fact_rows, join_either_endpoint
from spokehouse.operators.summaries import station_route
from spokehouse.queries import fleet, kpis, quality, reports
from spokehouse.sources.inputs import input_star, read_input
from tests.support import executed_plan, make_df, local_path


@pytest.fixture
def skewed_trips(spark, configure):
    """Disable automatic broadcast joins and return trips where half the rows share one route and month."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id AS fact_trip_id",
        "id AS trip_id",
        "int(id % 997) AS trip_duration",
        "202101010000 + if(id % 2 = 0, 0, id % 11) * 1000000 AS start_time_id",
        "202112310000 AS end_time_id",
        "if(id % 2 = 0, 0, id % 101) AS start_station_id",
        "if(id % 2 = 0, 0, id % 103) AS end_station_id",
        "id % 50 AS bike_id",
        "1L AS user_type_id",
    )


@pytest.mark.parametrize(
    "query",
    [
        reports.trips_by_station,
        fleet.overlapping_bike_trips,
        fleet.bike_utilization,
        kpis.daily_rolling_trips,
        kpis.event_impact,
        quality.feed_reconciliation,
        quality.check_foreign_keys,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, odd_dir, query):
    assert not re.search(
        "NestedLoop|Cartesian|Python|MapIn", executed_plan(query(spark, odd_dir))
    )


def test_time_range_query_prunes_month_partitions(spark, odd_dir):
    trips = reports.trips_in_time_range(spark, odd_dir, 201901310000, 201903000000)
    for file in map(local_path, trips.inputFiles()):
        if not re.search("start_year=2019/start_month=[12]/", str(file)):
            file.write_bytes(b"made unreadable for the test")
    assert trips.agg(F.min("start_time_id")).first()[0] == 201901310000


def test_cleaning_uses_single_shuffle(spark, odd_dir):
    cleaned = clean_trips(read_input(spark, odd_dir, STAGING_TRIP), screen_with_repairs)
    assert executed_plan(cleaned.select("trip_id", "outcome")).count("Exchange") == 1


def test_route_summary_prunes_columns_and_aggregates_before_join(
    spark, odd_dir, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = executed_plan(station_route(input_star(spark, odd_dir)))
    assert (
        "struct<fact_trip_start_station_id:bigint,fact_trip_end_station_id:bigint>"
        in plan
    )
    assert plan.rindex("Join") < plan.index("HashAggregate")


def test_full_rows_are_compared_only_for_duplicate_keys(spark, odd_dir):
    plan = executed_plan(
        summarize_duplicates(input_star(spark, odd_dir).trips, "trip_id")
    )
    assert plan.rindex("HashAggregate") < plan.index("BroadcastHashJoin")


def test_yearly_report_prunes_columns_and_avoids_sort(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    screened = screen_with_repairs(read_input(spark, odd_dir, STAGING_TRIP))
    plan = executed_plan(get_latest_start_keys(screened))
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "Sort" not in plan
    assert not re.search("name|end_time|user_type|model", read_schema)


def test_station_join_splits_skewed_partition_without_broadcast(spark, skewed_trips):
    stations = make_df(
        spark, DIM_STATION, [(station_id, "Alpha") for station_id in range(103)]
    )
    assert "skew=true" in executed_plan(join_either_endpoint(skewed_trips, stations))


def test_route_median_join_splits_skewed_partition_without_broadcast(skewed_trips):
    assert "skew=true" in executed_plan(find_duration_outliers(skewed_trips))


def test_skewed_month_partition_is_written_by_multiple_tasks(store, skewed_trips):
    store.replace(FACT_TRIP, to_fact_rows(skewed_trips))
    (january_dir,) = store.folders(FACT_TRIP, ["start_year=2021/start_month=1"])
    assert len(list(local_path(january_dir).glob("*.parquet"))) >= 4
