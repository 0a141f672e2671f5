"""Trip-level models: duration prediction and rider type classification.

Both train on the full history before a cutoff, pre-aggregated into a much smaller set of feature groups.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    exp,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    sin,
    tanh,
    trim,
    when,
)

from spokehouse.analytics.effects import EffectTerm, add_effects, fit_effects
from spokehouse.functions.arithmetic import weighted_sum
from spokehouse.functions.clock import (
    calendar_parts,
    is_weekend,
    key_to_date,
    midnight_key,
)
from spokehouse.model.star import UNKNOWN
from spokehouse.operators.star import ROUTE_COLUMNS, StarSchema, with_user_type
from spokehouse.runtime.scratch import materialize

CASUAL, ANNUAL = "Casual Member", "Annual Member"

# Predicted trip duration when there is no training data.
DEFAULT_SECONDS = 600

# Ordered from general to specific, so a rare route falls back on its reverse route and its station effects.
_ROUTE_TERMS = (
    EffectTerm(("is_round_trip",), 0),
    EffectTerm(("start_station_id", "is_round_trip"), 20),
    EffectTerm(("end_station_id", "is_round_trip"), 20),
    EffectTerm(("lower_station_id", "upper_station_id"), 0.5),
)
_RIDER_TERM = EffectTerm(("user_type_id",), 5)
_RIDE_TERMS = (
    _RIDER_TERM,
    EffectTerm(("bike_id",), 10),
    EffectTerm(("hour", "is_weekend"), 50),
)

_DAY_HARMONICS = 4


def _with_trip_features(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        *calendar_parts("start_time_id", "year", "month", "hour"),
        is_weekend(key_to_date("start_time_id")).alias("is_weekend"),
        (col(ROUTE_COLUMNS[0]) == col(ROUTE_COLUMNS[1])).alias("is_round_trip"),
        least(*ROUTE_COLUMNS).alias("lower_station_id"),
        greatest(*ROUTE_COLUMNS).alias("upper_station_id"),
        log(greatest("trip_duration", lit(1))).alias("log_seconds"),
        lit(math.log(DEFAULT_SECONDS)).alias("log_usual"),
    )


def _log_duration_ratio() -> Column:
    return col("log_seconds") - col("log_usual")


def predict_durations(trips: DataFrame, cutoff: date) -> DataFrame:
    """Return ``predicted_duration`` for trips on or after ``cutoff``, training on earlier trips.

    The prediction is a product of factors for the route, the user type, the bike and the hour.
    """
    trips = _with_trip_features(trips)
    is_training = col("start_time_id") < midnight_key(cutoff)
    for terms in ((_RIDER_TERM, *_ROUTE_TERMS), _RIDE_TERMS):
        trips = add_effects(
            trips,
            fit_effects(trips.filter(is_training), _log_duration_ratio(), terms),
            "log_usual",
        )
    return trips.filter(~is_training).select(
        "fact_trip_id", "trip_duration", exp("log_usual").alias("predicted_duration")
    )


def _rider_features() -> list[Column]:
    weekend, round_trip = (
        col(name).cast("double") for name in ("is_weekend", "is_round_trip")
    )
    hour_angles = [
        col("hour") * (2 * math.pi * k / 24) for k in range(1, _DAY_HARMONICS + 1)
    ]
    hour_harmonics = [*map(sin, hour_angles), *map(cos, hour_angles)]
    month_angle = col("month") * (2 * math.pi / 12)
    return [
        *hour_harmonics,
        *(harmonic * weekend for harmonic in hour_harmonics),
        weekend,
        round_trip,
        sin(month_angle),
        cos(month_angle),
        col("year").cast("double"),
        col("slowness"),
        tanh(2 * col("slowness")),
        col("station_lean"),
    ]


def _fit_casual_probability(labelled: DataFrame) -> Column:
    """Fit a logistic regression on count-weighted feature groups. Rounded inputs bound the number of groups."""
    input_cols = (
        "year",
        "month",
        "hour",
        "is_weekend",
        "is_round_trip",
        "slowness",
        "station_lean",
    )
    features = _rider_features()
    group_counts = materialize(
        labelled.groupBy(
            *input_cols, col("is_casual").cast("double").alias("label")
        ).count()
    )
    training = group_counts.select(
        "label", "count", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(training)
    log_odds = model.intercept + weighted_sum(features, model.coefficients)
    return 1 / (1 + exp(-log_odds))


def infer_casual_riders(star: StarSchema, cutoff: date) -> DataFrame:
    """Predict the probability that a rider is casual, for unknown riders and labelled trips on or after ``cutoff``.

    The model trains on casual and annual members' trips before ``cutoff``, using start time, start
    station and duration relative to the route. ``is_casual`` is the ground truth label, where known.
    """
    user_type = trim("user_type")
    trips = _with_trip_features(
        with_user_type(star.trips, star.user_types)
    ).withColumns(
        {
            "is_casual": when(user_type.isin(CASUAL, ANNUAL), user_type == CASUAL),
            "station_lean": lit(0.0),
        }
    )
    is_labelled = isnotnull("is_casual")
    is_training = is_labelled & (col("start_time_id") < midnight_key(cutoff))
    training = trips.filter(is_training)
    label = col("is_casual").cast("double")

    casual_share = training.agg(avg(label)).first()[0]
    if casual_share in (None, 0.0, 1.0):
        probability = lit(0.5 if casual_share is None else casual_share)
    else:
        route_effects = fit_effects(
            training, _log_duration_ratio(), (_ROUTE_TERMS[0], _ROUTE_TERMS[-1])
        )
        station_effects = fit_effects(
            training, label - casual_share, [EffectTerm(("start_station_id",), 100)]
        )
        trips = add_effects(
            add_effects(trips, route_effects, "log_usual"),
            station_effects,
            "station_lean",
        ).withColumns(
            {
                "slowness": F.round(_log_duration_ratio(), 1),
                "station_lean": F.round(2 * col("station_lean"), 1),
            }
        )
        probability = _fit_casual_probability(trips.filter(is_training))

    is_scored = (is_labelled & ~is_training) | (col("user_type") == UNKNOWN)
    return trips.filter(is_scored).select(
        "fact_trip_id", "is_casual", probability.alias("casual_probability")
    )
