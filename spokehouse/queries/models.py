"""Forecasting, prediction, clustering and anomaly detection on the stored trips."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import demand, trip_models
from spokehouse.analytics.station_profiles import cluster_stations
from spokehouse.analytics.unusual_demand import (
    count_station_departures,
    detect_demand_anomalies,
)
from spokehouse.sources.inputs import (
    SPECIAL_DAY,
    STATION_DAY,
    input_star,
    input_trips,
    read_input,
)

# The feed's date range. Models are trained on the days before HOLDOUT_START.
FIRST_DAY = date(2019, 1, 1)
HOLDOUT_START = date(2024, 1, 1)
LAST_DAY = date(2024, 9, 30)


def forecast_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily trip counts for January to September 2024."""
    trips = input_trips(spark, data_dir)
    special_days = read_input(spark, data_dir, SPECIAL_DAY)
    return demand.forecast_daily_trips(
        trips, special_days, FIRST_DAY, HOLDOUT_START, LAST_DAY
    )


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each trip from 2024 onward."""
    return trip_models.predict_durations(input_trips(spark, data_dir), HOLDOUT_START)


def infer_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the casual-rider probability for trips of unknown user type and member trips from 2024 onward."""
    return trip_models.infer_casual_riders(input_star(spark, data_dir), HOLDOUT_START)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into three clusters by departure time profile, such as morning, evening and leisure."""
    return cluster_stations(input_trips(spark, data_dir))


def detect_unusual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies in daily station departures that suggest an outage or an event not in the calendar."""
    departures = count_station_departures(input_trips(spark, data_dir))
    return detect_demand_anomalies(departures, read_input(spark, data_dir, SPECIAL_DAY))


def detect_unusual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect demand anomalies in the daily dock counters, which are far denser than the stored trips."""
    return detect_demand_anomalies(
        read_input(spark, data_dir, STATION_DAY),
        read_input(spark, data_dir, SPECIAL_DAY),
    )
