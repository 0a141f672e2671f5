"""Bike and station usage metrics, and trip anomaly detection."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import fleet
from spokehouse.analytics.durations import find_duration_outliers
from spokehouse.sources.inputs import input_trips


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer relocations by staff from trips whose start station differs from the bike's previous end station."""
    return fleet.find_relocations(input_trips(spark, data_dir))


def bike_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each month that each bike spent on trips."""
    return fleet.compute_utilization(input_trips(spark, data_dir))


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of trips on the same bike with overlapping time intervals."""
    return fleet.find_overlapping_trips(input_trips(spark, data_dir))


def peak_bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per day, for fleet sizing."""
    return fleet.compute_peak_concurrency(input_trips(spark, data_dir))


def station_daily_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily net flow and the starting bike inventory needed to meet demand."""
    return fleet.compute_daily_imbalance(input_trips(spark, data_dir))


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips longer than three times their route's median duration, e.g. due to improperly docked bikes."""
    return find_duration_outliers(input_trips(spark, data_dir))
