"""Reporting and detail queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import DIM_TIME, FACT_TRIP, START_MONTH_COLUMNS
from spokehouse.model.summaries import MV_TIME_TRIP
from spokehouse.operators import reports
from spokehouse.operators.cleaning import get_latest_start_keys, screen_with_repairs
from spokehouse.operators.dimensions import get_distinct_time_keys
from spokehouse.operators.star import (
    StarSchema,
    filter_by_key_range,
    join_either_endpoint,
    filter_by_start_range,
)
from spokehouse.operators.summaries import present_hours, tally_hours
from spokehouse.plans import refresh
from spokehouse.queries.common import create_imported_store, materialize_summary
from spokehouse.sources.inputs import input_star, input_trips, read_input
from spokehouse.sources.store import TableStore


def trips_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main report end to end: clean raw staging, aggregate by hour and roll up to yearly totals."""
    start_keys = get_latest_start_keys(
        screen_with_repairs(read_input(spark, data_dir, STAGING_TRIP))
    )
    hourly_summary = TableStore.temporary(spark).replace(
        MV_TIME_TRIP, present_hours(tally_hours(start_keys))
    )
    return reports.trips_per_year(hourly_summary)


def temporal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean duration per year, per month of the year and per hour of the day."""
    return reports.temporal_analysis(
        materialize_summary(spark, data_dir, refresh.TEMPORAL_SUMMARY)
    )


def station_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean duration per start station name, ordered by descending trip count."""
    return reports.station_analysis(
        materialize_summary(spark, data_dir, refresh.STATION_SUMMARY)
    )


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count, both overall and between differently named stations."""
    return reports.top_route_lists(
        materialize_summary(spark, data_dir, refresh.STATION_ROUTE)
    )


def top_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten bikes by trip count, with their mean trip duration."""
    return reports.top_bikes(
        materialize_summary(spark, data_dir, refresh.BIKE_TRIP_DURATION)
    )


def user_segments_for_year(
    spark: SparkSession, data_dir: str, year: int = 2019
) -> DataFrame:
    """Rank user types by descending trip count for the given year."""
    return reports.user_segments_for_year(
        materialize_summary(spark, data_dir, refresh.USER_SEGMENTATION), year
    )


def trip_detail(
    spark: SparkSession, data_dir: str, year: int = 2019, month: int = 1
) -> DataFrame:
    """Return the given month's trips, denormalized for display and ordered by start time."""
    return reports.trip_detail(input_star(spark, data_dir), year, month)


def trip_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip with its duration and its start and end timestamps."""
    timestamped_trips = reports.with_timestamps(input_trips(spark, data_dir))
    return timestamped_trips.select(
        "fact_trip_id", "trip_id", "trip_duration", "start_time", "end_time"
    )


def trips_in_time_range(
    spark: SparkSession,
    data_dir: str,
    low: int = 201901000000,
    high: int = 201902000000,
) -> DataFrame:
    """Return trips with a start time key in ``[low, high)``, pruning the fact table's monthly partitions."""
    store = create_imported_store(spark, data_dir, [FACT_TRIP])
    return filter_by_start_range(StarSchema(store.read).trips, low, high).drop(
        *START_MONTH_COLUMNS
    )


def times_in_range(
    spark: SparkSession,
    data_dir: str,
    low: int = 201901000000,
    high: int = 201902000000,
) -> DataFrame:
    """Return the stored time dimension rows with a key in ``[low, high)``, most recent first."""
    dim_time = create_imported_store(spark, data_dir, [DIM_TIME]).read(DIM_TIME)
    return filter_by_key_range(dim_time, "dim_time_id", low, high).orderBy(
        desc("dim_time_id")
    )


def trips_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each station to every trip that starts or ends there."""
    star = input_star(spark, data_dir)
    return join_either_endpoint(star.trips, star.stations).select(
        "station_id",
        "station_name",
        "fact_trip_id",
        "role",
        "start_time_id",
        "trip_duration",
    )


def latest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full time dimension, most recent minute first."""
    return reports.rank_times_by_recency(
        get_distinct_time_keys(input_trips(spark, data_dir))
    )
