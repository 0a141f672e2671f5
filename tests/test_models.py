"""Evaluate models on holdout trips and check for target leakage."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from spokehouse.analytics import demand, trip_models
from spokehouse.analytics.station_profiles import cluster_stations
from spokehouse.analytics.unusual_demand import (
    count_station_departures,
    detect_demand_anomalies,
)
from spokehouse.model.star import DIM_USER_TYPE, FACT_TRIP
from spokehouse.operators.star import StarSchema, to_fact_rows
from spokehouse.queries import models
from spokehouse.queries.common_sql import TRIPS, TRIPS_WITH_USER_TYPE
from spokehouse.sources.inputs import SPECIAL_DAY, STATION_DAY, input_star, read_input
from tests.support import fact_row, make_df, collect_sorted_rows, sql_rows, make_trip_df


def query_scalar(data_dir, select_sql):
    return sql_rows(data_dir, f"WITH {TRIPS}, {TRIPS_WITH_USER_TYPE} {select_sql}")[0][
        0
    ]


def test_forecast_beats_prior_year_mean_baseline(spark, medium_dir):
    forecast = models.forecast_daily_trips(spark, medium_dir).toArrow().to_pandas()
    baseline = query_scalar(
        medium_dir, "SELECT count(*) / 365 FROM trips WHERE year(start_time) = 2023"
    )
    holdout_sql = "SELECT count(*) FROM trips WHERE start_time >= '2024-01-01' AND start_time < '2024-10-01'"
    assert len(forecast) == 274 and forecast.actual_trips.sum() == query_scalar(
        medium_dir, holdout_sql
    )
    assert forecast.predicted_trips.min() >= 0
    errors = (forecast.predicted_trips - forecast.actual_trips).abs()
    assert errors.mean() <= 0.7 * (baseline - forecast.actual_trips).abs().mean()


def test_duration_model_beats_median_baseline(spark, medium_dir):
    trips = models.predict_trip_duration(spark, medium_dir).toArrow().to_pandas()
    baseline = query_scalar(
        medium_dir,
        "SELECT median(trip_duration) FROM trips WHERE year(start_time) < 2024",
    )
    assert len(trips) == query_scalar(
        medium_dir, "SELECT count(*) FROM trips WHERE year(start_time) >= 2024"
    )
    errors = (trips.predicted_duration - trips.trip_duration).abs()
    assert errors.median() <= 0.65 * (baseline - trips.trip_duration).abs().median()


def test_user_type_classifier_meets_auc_threshold(spark, medium_dir):
    scored = models.infer_user_type(spark, medium_dir).toArrow().to_pandas()
    unknown_count = query_scalar(
        medium_dir, "SELECT count(*) FROM typed_rides WHERE user_type = 'UNKNOWN'"
    )
    assert (
        scored.is_casual.isna().sum() == unknown_count
        and scored.casual_probability.between(0, 1).all()
    )
    labelled = scored.dropna()
    casual_ranks = labelled.casual_probability.rank()[labelled.is_casual.astype(bool)]
    member_count = len(labelled) - len(casual_ranks)
    roc_auc = (casual_ranks.mean() - (len(casual_ranks) + 1) / 2) / member_count
    assert roc_auc >= 0.75


def test_models_have_no_target_leakage(spark, odd_dir):
    star = input_star(spark, odd_dir)
    special_days = read_input(spark, odd_dir, SPECIAL_DAY)
    cutoff = models.HOLDOUT_START
    is_holdout = col("start_time_id") >= 202401010000

    def with_holdout_values(**values):
        overrides = {
            name: when(is_holdout, value).otherwise(col(name))
            for name, value in values.items()
        }
        return star.trips.withColumns(overrides)

    def predict_demand(trips):
        forecast = demand.forecast_daily_trips(
            trips, special_days, models.FIRST_DAY, cutoff, models.LAST_DAY
        )
        return forecast.drop("actual_trips")

    def predict_durations(trips):
        return trip_models.predict_durations(trips, cutoff).drop("trip_duration")

    def predict_user_types(trips):
        tables = {FACT_TRIP: to_fact_rows(trips), DIM_USER_TYPE: star.user_types}
        return trip_models.infer_casual_riders(StarSchema(tables.get), cutoff).drop(
            "is_casual"
        )

    swapped_user_type = expr(
        "CASE user_type_id WHEN 1 THEN 4 WHEN 4 THEN 1 ELSE user_type_id END"
    )
    for predict, perturbed_trips in (
        (predict_demand, star.trips.where(~is_holdout)),
        (
            predict_durations,
            with_holdout_values(trip_duration=9999, end_time_id=203001010000),
        ),
        (predict_user_types, with_holdout_values(user_type_id=swapped_user_type)),
    ):
        predictions = dict(collect_sorted_rows(predict(star.trips)))
        assert predictions and all(
            math.isfinite(value) and value >= 0 for value in predictions.values()
        )
        assert dict(collect_sorted_rows(predict(perturbed_trips))) == pytest.approx(
            predictions, rel=1e-6
        )


def test_clustering_reduces_variance_and_assigns_nearest_centroid(spark, medium_dir):
    stations = collect_sorted_rows(models.cluster_station_profiles(spark, medium_dir))
    counts = {station: np.zeros(24) for station, *_ in stations}
    starts = sql_rows(
        medium_dir, f"WITH {TRIPS} SELECT start_station_id, hour(start_time) FROM trips"
    )
    for station, hour in starts:
        counts.setdefault(station, np.zeros(24))[hour] += 1
    ids, departures, labels, distances = (np.array(column) for column in zip(*stations))
    assert dict(zip(ids, departures)) == {
        s: hourly.sum() for s, hourly in counts.items() if hourly.sum() >= 20
    }

    profiles = np.array([counts[station] / counts[station].sum() for station in ids])
    cluster_ids = np.unique(labels)
    centroids = [
        profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids
    ]
    centroid_distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assert (
        list(cluster_ids)
        == [ids[labels == cluster_id].min() for cluster_id in cluster_ids]
        and len(cluster_ids) == 3
    )
    assert list(cluster_ids[centroid_distances.argmin(axis=0)]) == list(labels)
    assert distances == pytest.approx(centroid_distances.min(axis=0))
    assert (distances**2).sum() <= 0.8 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


def test_one_cluster_per_profile_with_fewer_than_k_distinct_profiles(spark):
    departures = [(1, 8)] * 20 + [(2, 8)] * 40 + [(3, 17)] * 20 + [(4, 3)] * 19
    rows = [
        fact_row(n, f"2021-05-01 {hour:02d}:00", route=(s, 1))
        for n, (s, hour) in enumerate(departures)
    ]
    assert collect_sorted_rows(cluster_stations(make_trip_df(spark, rows))) == [
        (1, 20, 1, 0),
        (2, 40, 1, 0),
        (3, 20, 3, 0),
    ]


def test_flags_injected_outages_and_surges_but_not_special_day_surges(spark):
    rng = random.Random(8)
    daily_means = {1: 30, 2: 30, 3: 2}
    festival_date = date(2021, 8, 1)
    anomalies = {(1, date(2021, 3, 3)): 0, (2, date(2021, 6, 9)): 90}
    anomalies |= {(3, date(2021, 10, day)): 0 for day in range(10, 20)}
    rows = []
    for day in (date(2021, 1, 1) + timedelta(offset) for offset in range(365)):
        for station, mean in daily_means.items():
            noise = mean // 6 + 1
            baseline = (
                150
                if (station, day) == (2, festival_date)
                else rng.randint(mean - noise, mean + noise)
            )
            rows += [fact_row(0, f"{day} 08:00", route=(station, 1))] * anomalies.get(
                (station, day), baseline
            )
    special_days = make_df(
        spark, SPECIAL_DAY, [(festival_date, "event", "Festival")] * 2
    )
    findings = detect_demand_anomalies(
        count_station_departures(make_trip_df(spark, rows)), special_days
    )
    flagged = collect_sorted_rows(findings, "station_id", "trip_date", "finding")
    assert flagged == [
        (*key, "unlisted_event" if count else "outage")
        for key, count in anomalies.items()
    ]


@pytest.mark.parametrize("stations", [5, 300])
def test_flags_ongoing_and_special_day_outages_regardless_of_network_size(
    spark, stations
):
    days = [date(2021, 1, 1) + timedelta(offset) for offset in range(365)]
    roadworks_date = date(2021, 4, 7)
    anomalies = {(1, day): 0 for day in days[-30:]} | {
        (2, roadworks_date): 0,
        (3, roadworks_date): 6,
    }
    counts = (
        (station, day, anomalies.get((station, day), 30))
        for station in range(stations)
        for day in days
    )
    station_days = make_df(spark, STATION_DAY, [row for row in counts if row[2]])
    findings = detect_demand_anomalies(
        station_days, make_df(spark, SPECIAL_DAY, [(roadworks_date, "roadworks", None)])
    )
    assert collect_sorted_rows(findings, "station_id", "trip_date", "finding") == [
        (*key, "outage") for key in anomalies
    ]


def test_duration_model_fits_six_hour_route(spark):
    rows = [fact_row(trip_id, seconds=6 * 3600) for trip_id in range(50)] + [
        fact_row(99, "2024-05-01 10:00")
    ]
    ((_, _, predicted),) = collect_sorted_rows(
        trip_models.predict_durations(make_trip_df(spark, rows), date(2024, 1, 1))
    )
    assert predicted == pytest.approx(6 * 3600, rel=0.01)


def test_forecast_stays_bounded_with_sparse_trips_at_end_of_training_period(spark):
    trips = make_trip_df(
        spark, [fact_row(trip_id, "2023-12-31 10:00") for trip_id in range(3)]
    )
    split_dates = (models.FIRST_DAY, models.HOLDOUT_START, models.LAST_DAY)
    forecast = demand.forecast_daily_trips(
        trips, make_df(spark, SPECIAL_DAY, []), *split_dates
    )
    assert 0 < forecast.agg(F.max("predicted_trips")).first()[0] < 1
