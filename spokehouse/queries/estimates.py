"""Approximate aggregations with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import estimates
from spokehouse.sources.inputs import input_trips
from spokehouse.sources.store import TableStore


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail duration percentiles per month and user type. These are robust to outliers."""
    return estimates.compute_duration_percentiles(input_trips(spark, data_dir))


def approx_active_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct bike and route counts per month, per year and overall from persisted monthly sketches."""
    sketches = estimates.build_monthly_fleet(input_trips(spark, data_dir))
    return estimates.estimate_active_fleet(
        TableStore.temporary(spark).replace(estimates.MONTHLY_FLEET, sketches)
    )


def approx_frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every route with at least 0.02% of all trips. Counts are accurate to within 0.01% of all trips."""
    return estimates.find_frequent_routes(input_trips(spark, data_dir))
