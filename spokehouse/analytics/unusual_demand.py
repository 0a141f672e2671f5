"""Detect anomalies in daily station demand.

The input is sparse: only days with departures have a row. Expected demand for the gaps between them
is derived from cumulative baseline demand, which avoids a cross join of stations and dates. Each
window partition holds one station's dates, or one row per date, so the date range bounds its size.
"""

from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lag,
    lit,
    log,
    median,
    signum,
    sqrt,
    try_divide,
    when,
    year,
    zeroifnull,
)

from spokehouse.analytics.demand import fit_daily_demand
from spokehouse.functions.clock import is_weekend
from spokehouse.operators.daily import (
    aggregate_daily_totals,
    explode_date_range,
    fill_date_gaps,
    with_special_day_flags,
)
from spokehouse.operators.stacking import stack
from spokehouse.runtime.scratch import materialize

# Prior weight, in trips, that shrinks a station's yearly weekday or weekend share toward its overall share.
SHARE_PRIOR_TRIPS = 10

# Minimum absolute z-score to report. About one day in two million reaches it by chance.
THRESHOLD = 5.0

# A station's dispersion is estimated from days with at least this many expected trips, as those
# rarely have zero departures. With too few such days, Poisson dispersion is assumed.
BUSY_DAY_TRIPS = 3
MIN_BUSY_DAYS = 10

_DAY_TYPES = ("weekday", "weekend")


def _when_day_type(day_type: str, value_col: str) -> Column:
    """Return ``value_col`` on days of the given type, and 0 otherwise."""
    return when(
        is_weekend("trip_date") == (day_type == "weekend"), col(value_col)
    ).otherwise(0)


def _deviance_residual(actual: Column, expected: Column) -> Column:
    """Return the Poisson deviance residual, which acts as a z-score even for small counts."""
    log_ratio = when(actual > 0, actual * log(try_divide(actual, expected))).otherwise(
        0
    )
    deviance = greatest(2 * (log_ratio - actual + expected), lit(0))
    return signum(actual - expected) * sqrt(deviance)


def _compute_network_baseline(
    departures_df: DataFrame, special_days_df: DataFrame
) -> DataFrame:
    """Compute fitted daily trips as ``normal``, scaled to each year's total, and their running totals.

    Events only affect a few stations, so their uplift is excluded from the baseline.
    """
    network_df = departures_df.groupBy("trip_date").agg(
        F.sum("actual_trips").alias("trip_count")
    )
    daily_df = materialize(
        with_special_day_flags(fill_date_gaps(network_df), special_days_df)
    )
    year_window = Window.partitionBy(year("trip_date"))
    running_window = Window.orderBy("trip_date")
    scale_factor = F.sum("trip_count").over(year_window) / F.sum("normal").over(
        year_window
    )
    return materialize(
        daily_df.withColumn("is_event", lit(False))
        .withColumn("normal", fit_daily_demand(daily_df))
        .withColumn("normal", col("normal") * scale_factor)
        .withColumns(
            {
                f"{day_type}_total": F.sum(_when_day_type(day_type, "normal")).over(
                    running_window
                )
                for day_type in _DAY_TYPES
            }
        )
    )


def _with_shares(active_days_df: DataFrame) -> DataFrame:
    """Add the preceding gap's baseline demand and the station's demand share for each day type."""
    station_window = Window.partitionBy("station_id")
    ordered_window = station_window.orderBy("trip_date")
    year_window = Window.partitionBy("station_id", year("trip_date"))

    def gap_baseline(day_type: str) -> Column:
        running_total = col(f"{day_type}_total")
        return zeroifnull(
            running_total
            - lag(running_total).over(ordered_window)
            - _when_day_type(day_type, "normal")
        )

    def interval_baseline(day_type: str) -> Column:
        return col(f"{day_type}_silent") + _when_day_type(day_type, "normal")

    def smoothed_share(day_type: str) -> Column:
        trips = (
            F.sum(_when_day_type(day_type, "actual_trips")).over(year_window)
            + SHARE_PRIOR_TRIPS
        )
        return try_divide(
            trips,
            F.sum(interval_baseline(day_type)).over(year_window)
            + SHARE_PRIOR_TRIPS * col("per_trip"),
        )

    baseline_per_trip = F.sum(sum(map(interval_baseline, _DAY_TYPES))).over(
        station_window
    ) / F.sum("actual_trips").over(station_window)
    gap_columns = {
        f"{day_type}_silent": gap_baseline(day_type) for day_type in _DAY_TYPES
    }
    return (
        active_days_df.withColumns(
            {**gap_columns, "silent_from": lag("trip_date").over(ordered_window) + 1}
        )
        .withColumn("per_trip", baseline_per_trip)
        .withColumns(
            {f"{day_type}_share": smoothed_share(day_type) for day_type in _DAY_TYPES}
        )
    )


def _expected_departures() -> Column:
    return sum(
        col(f"{day_type}_share") * _when_day_type(day_type, "normal")
        for day_type in _DAY_TYPES
    )


def _score_intervals(active_days_df: DataFrame, final_day: Row) -> DataFrame:
    """Score each active day, its preceding gap and any trailing gap as intervals from ``first`` to ``last``."""
    actual = col("actual_trips")
    day = col("trip_date")
    station_window = Window.partitionBy("station_id")

    def gap_residual(baseline_fn: Callable[[str], Column]) -> Column:
        return _deviance_residual(
            lit(0),
            sum(
                col(f"{day_type}_share") * baseline_fn(day_type)
                for day_type in _DAY_TYPES
            ),
        )

    # Busy stations are overdispersed relative to Poisson. The median keeps the scale robust to outliers.
    residual = _deviance_residual(actual, _expected_departures())
    busy_day_residual = when(_expected_departures() >= BUSY_DAY_TRIPS, F.abs(residual))
    median_abs_residual = when(
        count(busy_day_residual).over(station_window) >= MIN_BUSY_DAYS,
        median(busy_day_residual).over(station_window),
    )
    robust_scale = greatest(median_abs_residual / NormalDist().inv_cdf(0.75), lit(1))

    residuals = (
        residual,
        gap_residual(lambda day_type: col(f"{day_type}_silent")),
        gap_residual(
            lambda day_type: final_day[f"{day_type}_total"] - col(f"{day_type}_total")
        ),
    )
    intervals = stack(
        first=[day, col("silent_from"), when(col("is_last"), day + 1)],
        last=[day, day - 1, lit(final_day["trip_date"])],
        trips=[actual, 0, 0],
        score=[interval_residual / col("spread") for interval_residual in residuals],
    )
    annotated_df = active_days_df.withColumns(
        {"spread": robust_scale, "is_last": day == F.max(day).over(station_window)}
    )
    return annotated_df.select(
        "station_id", *(f"{day_type}_share" for day_type in _DAY_TYPES), intervals
    )


def count_station_departures(trips_df: DataFrame) -> DataFrame:
    """Count ``departures`` per ``station_id`` and ``trip_date``, omitting days without any."""
    totals_df = aggregate_daily_totals(trips_df, "start_station_id")
    return totals_df.selectExpr(
        "start_station_id AS station_id", "trip_date", "total_trip AS departures"
    )


def detect_demand_anomalies(
    station_days_df: DataFrame, special_days_df: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return station days with unusually low (``outage``) or high (``unlisted_event``) ``departures``.

    Expected demand is the network baseline for the day times the station's share. ``score`` is the
    z-score against that expectation, reported when its magnitude is at least ``threshold``.
    Consecutive days without departures are scored as one gap, so outages are also detected at
    low-volume stations, including those that run to the network's last date. Dates in the
    special-day calendar suppress spikes but not outages.
    """
    departures_df = materialize(
        station_days_df.selectExpr(
            "station_id", "trip_date", "bigint(departures) actual_trips"
        )
    )
    baseline_df = _compute_network_baseline(departures_df, special_days_df)
    final_day = baseline_df.orderBy(desc("trip_date")).first() or Row(
        trip_date=None, weekday_total=0, weekend_total=0
    )
    return (
        _score_intervals(
            _with_shares(departures_df.join(baseline_df, "trip_date")), final_day
        )
        .filter((F.abs("score") >= threshold) & (col("first") <= col("last")))
        .select("*", explode_date_range("first", "last"))
        .join(baseline_df, "trip_date")
        .filter((col("score") < 0) | ~col("is_listed"))
        .select(
            "station_id",
            "trip_date",
            col("trips").alias("actual_trips"),
            _expected_departures().alias("expected_trips"),
            "score",
            when(col("score") > 0, "unlisted_event")
            .otherwise("outage")
            .alias("finding"),
        )
    )
