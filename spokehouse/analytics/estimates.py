"""Approximate aggregates with known error bounds, using per-task sketches that are cheap to merge."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    percentile_approx,
    xxhash64,
    zeroifnull,
)

from spokehouse.functions.clock import (
    ALL_PERIODS,
    MONTH,
    YEAR,
    calendar_parts,
    period_label,
    truncate_key,
)
from spokehouse.model.star import UNKNOWN_BIKE
from spokehouse.model.table import BIGINT, BINARY, Field, Table
from spokehouse.operators.star import ROUTE_COLUMNS
from spokehouse.runtime.scratch import materialize

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB.
SKETCH_BITS = 14

MONTHLY_FLEET = Table(
    "monthly_fleet",
    "Per start month, the trips and mergeable sketches of the bikes and routes in use",
    (
        Field("month_id", BIGINT, "The month as yyyyMM000000"),
        Field("trip_count", BIGINT, "Number of trips"),
        Field("bikes", BINARY, "HyperLogLog sketch of the known bikes"),
        Field("routes", BINARY, "HyperLogLog sketch of the directed station pairs"),
    ),
)


def compute_duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact trip counts and approximate duration percentiles per month and user type."""
    percentiles = percentile_approx(
        "trip_duration", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    aggregates = trips.groupBy(
        *calendar_parts("start_time_id", "year", "month"), "user_type_id"
    ).agg(count("*").alias("trip_count"), percentiles.alias("percentiles"))
    percentile_cols = {
        name: col("percentiles")[index] for index, name in enumerate(PERCENTILES)
    }
    return aggregates.withColumns(percentile_cols).drop("percentiles")


def build_monthly_fleet(trips: DataFrame) -> DataFrame:
    """Build rows for the ``monthly_fleet`` table. Rows for new trips can be appended, even for an existing month."""
    return trips.groupBy(truncate_key("start_time_id", MONTH).alias("month_id")).agg(
        count("*").alias("trip_count"),
        hll_sketch_agg(nullif(col("bike_id"), lit(UNKNOWN_BIKE)), SKETCH_BITS).alias(
            "bikes"
        ),
        hll_sketch_agg(xxhash64(*ROUTE_COLUMNS), SKETCH_BITS).alias("routes"),
    )


def estimate_active_fleet(monthly_fleet: DataFrame) -> DataFrame:
    """Return trip counts and approximate distinct bike and route counts per month, per year and overall."""
    periods = array(
        period_label("month_id", MONTH),
        period_label("month_id", YEAR),
        lit(ALL_PERIODS),
    )
    return (
        monthly_fleet.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("bikes")).alias("active_bikes"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("active_routes"),
        )
    )


def find_frequent_routes(trips: DataFrame, min_share: float = 0.0002) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    There are far fewer routes than trips, so an exact count in one scan is cheaper than a sketch.
    """
    counts = materialize(
        trips.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("estimated_trips"))
    )
    total = counts.agg(zeroifnull(F.sum("estimated_trips"))).first()[0]
    return counts.filter(
        col("estimated_trips") >= math.ceil(Fraction(str(min_share)) * total)
    )
