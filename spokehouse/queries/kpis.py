"""Ridership KPIs by time period, station and user type."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operators import kpis
from spokehouse.operators.summaries import user_segmentation
from spokehouse.sources.inputs import SPECIAL_DAY, input_star, input_trips, read_input


def trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour, day, month and year, with a grand total."""
    return kpis.trip_volume(input_trips(spark, data_dir))


def ridership_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the period-over-period change in trip count by year, month and season."""
    return kpis.ridership_trend(input_trips(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the hours of the day by trip count, with each hour's share of the total."""
    return kpis.busiest_hours(input_trips(spark, data_dir))


def daily_rolling_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily trips, with 7- and 28-day rolling totals and the count for the same weekday a year earlier."""
    return kpis.rolling_trips(input_trips(spark, data_dir))


def event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare average daily trip counts on event and non-event days, per year."""
    return kpis.event_impact(
        input_trips(spark, data_dir), read_input(spark, data_dir, SPECIAL_DAY)
    )


def station_usage_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by departures plus arrivals, per year and overall."""
    return kpis.station_usage_rank(input_star(spark, data_dir))


def peak_congestion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of each station's departures that occur during rush hours."""
    return kpis.peak_congestion_rate(input_star(spark, data_dir))


def seasonal_station_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the season-over-season change in each station's usage rank."""
    return kpis.seasonal_station_shift(input_trips(spark, data_dir))


def average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip duration per month and user type, with a weekday and weekend breakdown."""
    return kpis.average_duration(input_star(spark, data_dir))


def monthly_user_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month and user type."""
    return kpis.monthly_user_volume(input_star(spark, data_dir))


def holiday_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average trip duration per user type for holidays and non-holidays."""
    return kpis.holiday_duration(
        input_star(spark, data_dir), read_input(spark, data_dir, SPECIAL_DAY)
    )


def user_weekend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekday and weekend trips per year and user type."""
    return kpis.user_weekend_trend(input_star(spark, data_dir))


def user_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user type's share of trips per year."""
    return kpis.user_type_distribution(user_segmentation(input_star(spark, data_dir)))
