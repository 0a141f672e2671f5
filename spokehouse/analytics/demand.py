"""Model and forecast the network's baseline daily demand."""

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    cos,
    count,
    dayofweek,
    exp,
    lit,
    sin,
    unix_date,
)

from spokehouse.functions.arithmetic import weighted_sum
from spokehouse.functions.clock import DAY, midnight_key
from spokehouse.operators.daily import (
    join_counts_to_dates,
    count_daily_trips,
    explode_date_range,
    with_special_day_flags,
)
from spokehouse.operators.star import filter_by_start_range
from spokehouse.runtime.scratch import materialize

DAYS_PER_YEAR = 365.25
SEASON_HARMONICS = 3

# Smoothing pseudo-count, spread evenly over all days so that sparse data does not produce a spurious trend.
PRIOR_TRIPS = 50


def _day_features() -> list[Column]:
    """Return features for trend, yearly seasonality, day of week, holidays and events."""
    years = unix_date("trip_date") / DAYS_PER_YEAR
    angles = [
        2 * math.pi * harmonic * years for harmonic in range(1, SEASON_HARMONICS + 1)
    ]
    weekdays = [dayofweek("trip_date") == weekday for weekday in range(2, 8)]
    flags = [
        flag.cast("double") for flag in (*weekdays, col("is_holiday"), col("is_event"))
    ]
    return [years, *map(sin, angles), *map(cos, angles), *flags]


def fit_daily_demand(daily_counts: DataFrame) -> Column:
    """Fit a Poisson regression of ``trip_count`` on calendar features and return the prediction column."""
    features = _day_features()
    training = materialize(
        daily_counts.select(
            "trip_count", array_to_vector(array(*features)).alias("features")
        )
    )
    trips = col("trip_count")
    min_trips, max_trips, total, num_days = training.agg(
        F.min(trips), F.max(trips), F.sum(trips), count("*")
    ).first()
    if min_trips == max_trips:
        return lit(float(max_trips or 0))
    smoothed = (trips + PRIOR_TRIPS / num_days) * (total / (total + PRIOR_TRIPS))
    regression = GeneralizedLinearRegression(
        family="poisson", labelCol="trip_count", regParam=1e-4, tol=1e-4
    )
    model = regression.fit(training.withColumn("trip_count", smoothed))
    return exp(model.intercept + weighted_sum(features, model.coefficients))


def forecast_daily_trips(
    trips: DataFrame,
    special_days: DataFrame,
    train_start: date,
    forecast_start: date,
    end_date: date,
) -> DataFrame:
    """Return actual and predicted trips from ``forecast_start`` through ``end_date``, training on earlier days."""
    trips_in_range = filter_by_start_range(
        trips, midnight_key(train_start), midnight_key(end_date) + DAY
    )
    dates = trips.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(lit(train_start), lit(end_date))
    )
    days = materialize(
        with_special_day_flags(
            join_counts_to_dates(dates, count_daily_trips(trips_in_range)), special_days
        )
    )
    is_training = col("trip_date") < forecast_start
    predicted = fit_daily_demand(days.filter(is_training))
    return days.filter(~is_training).select(
        "trip_date",
        col("trip_count").alias("actual_trips"),
        predicted.alias("predicted_trips"),
    )
