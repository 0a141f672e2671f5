"""Median trip durations per route and duration outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from spokehouse.operators.ordered import with_exclusive_cumsum
from spokehouse.operators.star import ROUTE_COLUMNS
from spokehouse.runtime.scratch import materialize


def compute_route_medians(trips: DataFrame) -> DataFrame:
    """Compute ``route_trips`` and the exact ``lower_median`` and ``upper_median`` duration per route.

    Medians are computed from a histogram, so a busy route needs one row per distinct duration rather
    than per trip, and those rows are distributed across tasks.
    """
    histogram = materialize(trips.groupBy(*ROUTE_COLUMNS, "trip_duration").count())
    totals = materialize(
        histogram.groupBy(*ROUTE_COLUMNS).agg(F.sum("count").alias("route_trips"))
    )
    ordered = with_exclusive_cumsum(
        histogram, "count", ["trip_duration"], "shorter", within=ROUTE_COLUMNS
    )
    cumulative = ordered.join(totals, list(ROUTE_COLUMNS)).withColumn(
        "up_to", col("shorter") + col("count")
    )
    doubled_cumsum = 2 * col("up_to")
    total = col("route_trips")
    duration = col("trip_duration")
    return cumulative.groupBy(*ROUTE_COLUMNS, "route_trips").agg(
        F.min(when(doubled_cumsum >= total, duration)).alias("lower_median"),
        F.min(when(doubled_cumsum > total, duration)).alias("upper_median"),
    )


def find_duration_outliers(
    trips: DataFrame, factor: float = 3.0, min_trips: int = 10
) -> DataFrame:
    """Return trips longer than ``factor`` times their route's median, on routes with at least ``min_trips`` trips."""
    median = (col("lower_median").cast("long") + col("upper_median")) / 2
    route_medians = materialize(
        compute_route_medians(trips)
        .filter(col("route_trips") >= min_trips)
        .select(*ROUTE_COLUMNS, "route_trips", median.alias("median_duration"))
    )
    return (
        trips.join(route_medians, list(ROUTE_COLUMNS))
        .filter(col("trip_duration") > factor * col("median_duration"))
        .select(
            "fact_trip_id",
            *ROUTE_COLUMNS,
            "trip_duration",
            "route_trips",
            "median_duration"
        )
    )
