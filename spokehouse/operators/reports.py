"""Report queries. Most read a summary table, so their cost is independent of the number of trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from spokehouse.functions.clock import MONTH, YEAR, format_time_key, key_to_timestamp
from spokehouse.model.summaries import ORIGIN_GROUP_COLUMN
from spokehouse.operators.ordered import with_row_number
from spokehouse.operators.stacking import union_all
from spokehouse.operators.star import (
    ROUTE_COLUMNS,
    StarSchema,
    filter_by_start_range,
    with_dimension_attributes,
)
from spokehouse.operators.summaries import HOUR_PARTS, mean_seconds, roll_up

DEFAULT_TOP_N = 10


def _get_top_n(df: DataFrame, order: Sequence[Column | str], count: int) -> DataFrame:
    """Return the top ``count`` rows with ``row_no``. Each task keeps only its local top ``count``."""
    top_df = df.orderBy(*order).limit(count)
    return top_df.select(row_number().over(Window.orderBy(*order)).alias("row_no"), "*")


def trips_per_year(time_trip_df: DataFrame) -> DataFrame:
    totals_df = time_trip_df.groupBy("dim_year").agg(
        F.sum("trip_count").alias("total_trip")
    )
    return totals_df.orderBy("dim_year")


def sort_chronologically(hourly_summary_df: DataFrame) -> DataFrame:
    """Sort an hourly summary chronologically and move its calendar columns to the front."""
    calendar_cols = [f"dim_{part}" for part in HOUR_PARTS]
    measure_cols = [
        name for name in hourly_summary_df.columns if name not in calendar_cols
    ]
    report_df = hourly_summary_df.select(*calendar_cols, *measure_cols)
    return report_df.orderBy("dim_year", "dim_month", "dim_day", "dim_hour")


def period_analysis(temporal_summary_df: DataFrame, grain: str) -> DataFrame:
    """Return trip count and mean duration by ``year``, ``month`` of year or ``hour`` of day, in period order."""
    totals_df = roll_up(temporal_summary_df, col(grain).alias("period"))
    return totals_df.select("period", "total_trip", mean_seconds()).orderBy("period")


def temporal_analysis(temporal_summary_df: DataFrame) -> DataFrame:
    """Return the yearly, monthly and hourly analyses in long format, scanning the summary once."""
    periods_df = temporal_summary_df.unpivot(
        ["total_trip", "total_duration"], ["year", "month", "hour"], "grain", "period"
    )
    return roll_up(periods_df, "grain", "period").select(
        "grain", "period", "total_trip", mean_seconds()
    )


def station_analysis(station_summary_df: DataFrame) -> DataFrame:
    """Return trip count and mean duration per start station name, by descending trip count."""
    origins_df = roll_up(station_summary_df, "start_station")
    ranked_df = with_row_number(
        origins_df, [desc("total_trip"), "start_station"], "row_no"
    )
    return ranked_df.select(
        "row_no", "start_station", "total_trip", mean_seconds()
    ).orderBy("row_no")


def top_routes(
    station_route_df: DataFrame,
    count: int = DEFAULT_TOP_N,
    include_round_trips: bool = False,
) -> DataFrame:
    """Return the top routes by trip count. Round trips are identified by station name, not ID."""
    if not include_round_trips:
        station_route_df = station_route_df.filter(
            col("start_station_name") != col("end_station_name")
        )
    return _get_top_n(
        station_route_df.drop(ORIGIN_GROUP_COLUMN),
        [desc("trip_count"), *ROUTE_COLUMNS],
        count,
    )


def top_route_lists(
    station_route_df: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top routes both including (``all``) and excluding (``between``) round trips."""
    return union_all(
        top_routes(station_route_df, count, include_round_trips).select(
            lit(list_name).alias("list_name"), "*"
        )
        for list_name, include_round_trips in (("all", True), ("between", False))
    )


def top_bikes(
    bike_trip_duration_df: DataFrame, count: int = DEFAULT_TOP_N
) -> DataFrame:
    return _get_top_n(bike_trip_duration_df, [desc("trip_count"), "bike_id"], count)


def user_segments(user_segmentation_df: DataFrame) -> DataFrame:
    return user_segmentation_df.orderBy("dim_year", "user_type_name")


def user_segments_for_year(user_segmentation_df: DataFrame, year: int) -> DataFrame:
    """Rank the given year's user types by descending trip count."""
    rank_window = Window.partitionBy("dim_year").orderBy(
        desc("trip_count"), "user_type_name"
    )
    return (
        user_segmentation_df.filter(col("dim_year") == year)
        .select(row_number().over(rank_window).alias("row_no"), "*")
        .drop("user_type_id")
        .orderBy("row_no")
    )


def trip_detail(star: StarSchema, year: int, month: int) -> DataFrame:
    """Return a month's trips by start time, with formatted times, station names, user type and bike model."""
    month_start_key = year * YEAR + month * MONTH
    enriched_df = with_dimension_attributes(
        filter_by_start_range(star.trips, month_start_key, month_start_key + MONTH),
        star,
    )
    numbered_df = with_row_number(
        enriched_df, ["start_time_id", "trip_id", "fact_trip_id"], "row_no"
    )
    return numbered_df.orderBy("row_no").select(
        "row_no",
        "fact_trip_id",
        "trip_duration",
        format_time_key("start_time_id").alias("start_time"),
        format_time_key("end_time_id").alias("end_time"),
        col("start_station_name").alias("start_station"),
        col("end_station_name").alias("end_station"),
        "user_type",
        "model",
    )


def with_timestamps(trips_df: DataFrame) -> DataFrame:
    """Add minute-precision ``start_time`` and ``end_time`` timestamps derived from the time keys."""
    return trips_df.withColumns(
        {
            "start_time": key_to_timestamp("start_time_id"),
            "end_time": key_to_timestamp("end_time_id"),
        }
    )


def rank_times_by_recency(time_keys_df: DataFrame) -> DataFrame:
    """Rank already distinct ``time_id`` values, latest first, and add their timestamps."""
    ranked_df = with_row_number(time_keys_df, [desc("time_id")], "row_no").orderBy(
        "row_no"
    )
    return ranked_df.select(
        "row_no", "time_id", key_to_timestamp("time_id").alias("full_time")
    )
