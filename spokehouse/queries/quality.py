"""Profile incoming data and validate it against the constraints and the stored star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import (
    DIM_BIKE,
    DIM_STATION,
    DIM_TIME,
    DIM_USER_TYPE,
    FACT_TRIP,
)
from spokehouse.model.table import Table
from spokehouse.operators import constraints, profiling
from spokehouse.operators.cleaning import get_latest_versions, screen_with_repairs
from spokehouse.operators.dimensions import build_time_dimension
from spokehouse.operators.stacking import union_all
from spokehouse.plans.verify import check_star
from spokehouse.queries.common import create_imported_store
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.sources.inputs import KEYED_TRIP, input_star, read_input

_CHECKED_KEYS = (
    (KEYED_TRIP, "trip_id"),
    (FACT_TRIP, "fact_trip_id"),
    (FACT_TRIP, "fact_trip_source_id"),
    (DIM_STATION, "dim_station_id"),
    (DIM_BIKE, "dim_bike_id"),
    (DIM_USER_TYPE, "dim_user_type_id"),
    (DIM_USER_TYPE, "dim_user_type_name"),
)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nine arbitrary raw staging rows to spot-check an extract."""
    return profiling.preview(read_input(spark, data_dir, STAGING_TRIP))


def staging_by_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort all raw staging rows by their unparsed start time string."""
    return profiling.sort_by_raw_start_time(read_input(spark, data_dir, STAGING_TRIP))


def staging_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, malformed and distinct values in each raw column, per load."""
    return profiling.profile_columns(read_input(spark, data_dir, STAGING_TRIP))


def observed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station's distinct names in the raw records, to review renames and spelling variants."""
    return profiling.profile_station_names(read_input(spark, data_dir, STAGING_TRIP))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the cleaned feed with the fact table, counting missing, equal and different trips per month."""
    feed = get_latest_versions(
        screen_with_repairs(read_input(spark, data_dir, STAGING_TRIP))
    )
    return profiling.reconcile(feed, input_star(spark, data_dir))


def check_nulls_and_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming fact rows that violate each not-null, digit-limit and calendar constraint."""
    rules = constraints.not_null_rules(KEYED_TRIP.columns)
    rules |= constraints.digit_rules() | constraints.time_key_rules()
    return constraints.check_rows(read_input(spark, data_dir, KEYED_TRIP), rules)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates in the primary, unique and merge keys of the incoming and stored tables."""

    def check_key(table: Table, column: str) -> DataFrame:
        duplicate_stats = constraints.summarize_duplicates(
            read_input(spark, data_dir, table), column
        )
        return duplicate_stats.select(
            lit(table.name).alias("table_name"), lit(column).alias("column_name"), "*"
        )

    return union_all(
        run_concurrently(spark, (partial(check_key, *key) for key in _CHECKED_KEYS))
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned rows and missing dimension keys for each of the incoming fact rows' six foreign keys."""
    star = input_star(spark, data_dir)
    dimensions = {
        table: star.read(table) for table in (DIM_STATION, DIM_BIKE, DIM_USER_TYPE)
    }
    dimensions[DIM_TIME] = build_time_dimension(star.trips)
    return constraints.check_foreign_keys(
        read_input(spark, data_dir, KEYED_TRIP), dimensions
    )


def check_stored_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count not-null, digit-limit, range, unique and foreign key violations in the stored star schema."""
    return check_star(create_imported_store(spark, data_dir))
