"""Aggregations that build the summary tables.

Trips are aggregated by key first; calendar attributes and names are added to the aggregates, never
to individual trips. Calendar attributes come from the start time. Groups with no trips, or whose
station, bike or user type is missing from its dimension, are omitted.

Each ``tally_*`` function computes weighted counts by ID only, so it works on both the fact table
(weight 1) and the change log (weight ``change_sign``). The matching ``present_*`` function converts
those counts into the summary.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, pmod, when

from spokehouse.functions.arithmetic import (
    mean_rounded_to_two_places,
    mean_rounded_to_integer,
)
from spokehouse.functions.clock import HOUR, calendar_parts, key_year, truncate_key
from spokehouse.model.summaries import ORIGIN_GROUP_COLUMN, NUM_ORIGIN_GROUPS
from spokehouse.operators.star import (
    ROUTE_COLUMNS,
    StarSchema,
    explode_trip_endpoints,
    with_bike_model,
    with_route_names,
    with_station_name,
    with_user_type,
)

HOUR_PARTS = ("year", "quarter", "month", "day", "week", "weekday", "hour")


def aggregate_trip_totals(trips: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``total_trip`` and ``total_duration`` per group."""
    return trips.groupBy(*keys).agg(
        count("*").alias("total_trip"), F.sum("trip_duration").alias("total_duration")
    )


def roll_up(totals_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll totals up to a coarser grain. Deriving means from these totals avoids averaging averages."""
    return totals_df.groupBy(*keys).agg(
        F.sum("total_trip").alias("total_trip"),
        F.sum("total_duration").alias("total_duration"),
    )


def mean_duration() -> Column:
    """Return the mean trip duration from a row's totals, rounded to two decimal places."""
    return mean_rounded_to_two_places("total_duration", "total_trip").alias(
        "avg_trip_duration"
    )


def mean_seconds() -> Column:
    """Return the mean trip duration from a row's totals, rounded to whole seconds."""
    return mean_rounded_to_integer("total_duration", "total_trip").alias("avg_duration")


def trip_count() -> Column:
    return col("total_trip").alias("trip_count")


def _start_hour() -> Column:
    return truncate_key("start_time_id", HOUR).alias("hour_id")


def tally_hours(trips: DataFrame, weight: Column | int = 1) -> DataFrame:
    counts_df = trips.groupBy(_start_hour()).agg(F.sum(lit(weight)).alias("trip_count"))
    return counts_df.withColumn("dim_year", key_year("hour_id"))


def tally_routes(trips: DataFrame, weight: Column | int = 1) -> DataFrame:
    counts_df = trips.groupBy(*ROUTE_COLUMNS).agg(
        F.sum(lit(weight)).alias("trip_count")
    )
    return counts_df.withColumn(
        ORIGIN_GROUP_COLUMN, pmod("start_station_id", NUM_ORIGIN_GROUPS).cast("int")
    )


def tally_stations(trips: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Count trip starts and ends per station. A round trip counts as both."""
    endpoints_df = explode_trip_endpoints(
        trips, "station_id", keep=(lit(weight).alias("weight"),)
    )
    start_weight = when(col("is_start"), col("weight")).otherwise(0)
    return endpoints_df.groupBy("station_id").agg(
        F.sum(start_weight).alias("trip_count_by_start"),
        F.sum(col("weight") - start_weight).alias("trip_count_by_end"),
    )


def merge_aggregates(
    counts_df: DataFrame, delta_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum existing and delta counts by key, dropping groups whose counts are all zero.

    Negative counts are kept because a retraction may arrive before the record it cancels.
    """
    count_cols = [name for name in counts_df.columns if name not in keys]
    merged_df = (
        counts_df.unionByName(delta_df)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )
    return merged_df.filter(sum(F.abs(name) for name in count_cols) > 0)


def present_hours(counts_df: DataFrame, star: StarSchema | None = None) -> DataFrame:
    calendar_cols = calendar_parts("hour_id", *HOUR_PARTS, prefix="dim_")
    return counts_df.filter(col("trip_count") > 0).select(*calendar_cols, "trip_count")


def present_routes(counts_df: DataFrame, star: StarSchema) -> DataFrame:
    return with_route_names(counts_df.filter(col("trip_count") > 0), star.stations)


def present_stations(counts_df: DataFrame, star: StarSchema) -> DataFrame:
    active_stations_df = counts_df.filter(
        greatest("trip_count_by_start", "trip_count_by_end") > 0
    )
    return with_station_name(active_stations_df, star.stations)


def time_trip(star: StarSchema) -> DataFrame:
    return present_hours(tally_hours(star.trips))


def station_route(star: StarSchema) -> DataFrame:
    return present_routes(tally_routes(star.trips), star)


def station_trip(star: StarSchema) -> DataFrame:
    return present_stations(tally_stations(star.trips), star)


def time_duration(star: StarSchema) -> DataFrame:
    calendar_cols = calendar_parts("hour_id", *HOUR_PARTS, prefix="dim_")
    return aggregate_trip_totals(star.trips, _start_hour()).select(
        *calendar_cols, mean_duration()
    )


def bike_trip_duration(star: StarSchema) -> DataFrame:
    totals_df = with_bike_model(
        aggregate_trip_totals(star.trips, "bike_id"), star.bikes
    )
    return totals_df.select("bike_id", trip_count(), mean_duration())


def user_segmentation(star: StarSchema) -> DataFrame:
    totals_df = aggregate_trip_totals(
        star.trips, "user_type_id", key_year("start_time_id").alias("dim_year")
    )
    user_type_name = col("user_type").alias("user_type_name")
    return with_user_type(totals_df, star.user_types).select(
        "user_type_id", user_type_name, "dim_year", trip_count(), mean_duration()
    )


def temporal_summary(star: StarSchema) -> DataFrame:
    calendar_cols = calendar_parts(
        "hour_id", "year", "month", "hour", "quarter", "weekday"
    )
    return roll_up(aggregate_trip_totals(star.trips, _start_hour()), *calendar_cols)


def station_summary(star: StarSchema) -> DataFrame:
    """Aggregate trip totals by start and end station name, merging station IDs that share a name."""
    return roll_up(
        with_route_names(
            aggregate_trip_totals(star.trips, *ROUTE_COLUMNS), star.stations
        ),
        col("start_station_name").alias("start_station"),
        col("end_station_name").alias("end_station"),
    )


def user_summary(star: StarSchema) -> DataFrame:
    totals_df = with_user_type(
        aggregate_trip_totals(star.trips, "user_type_id"), star.user_types
    )
    return totals_df.select("user_type", "total_trip", "total_duration", mean_seconds())
