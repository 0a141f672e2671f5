"""Load individual dimensions and prepare cleaned trips for the fact table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.model.star import (
    DIM_BIKE,
    DIM_STATION,
    DIM_TIME,
    DIM_USER_TYPE,
    START_MONTH_COLUMNS,
)
from spokehouse.model.table import Table
from spokehouse.operators import facts
from spokehouse.operators.dimensions import get_incoming_members
from spokehouse.operators.merge import with_merge_action
from spokehouse.operators.star import with_start_month
from spokehouse.plans.load import load_dimension
from spokehouse.plans.setup import get_max_id
from spokehouse.queries.common import create_imported_store
from spokehouse.sources.inputs import TYPED_TRIP, input_star, input_trips, read_input


def _load_dimension_with_action(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    """Load all cleaned batches into a dimension and return it with each row's merge ``action``."""
    store = create_imported_store(spark, data_dir, [table])
    before = store.read(table)
    after = load_dimension(store, table, read_input(spark, data_dir, TYPED_TRIP))
    return with_merge_action(after, before, table.key)


def _with_is_new(df: DataFrame) -> DataFrame:
    return df.withColumn("is_new", col("action") == "inserted").drop("action")


def load_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time dimension after inserting new start and end minutes."""
    return _with_is_new(_load_dimension_with_action(spark, data_dir, DIM_TIME))


def load_dim_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station dimension after upserting each station with its latest non-placeholder name."""
    return _load_dimension_with_action(spark, data_dir, DIM_STATION)


def load_dim_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bike dimension after upserting each bike with its latest non-placeholder model."""
    return _load_dimension_with_action(spark, data_dir, DIM_BIKE)


def load_dim_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user type dimension after inserting new names with sequential ids."""
    return _with_is_new(_load_dimension_with_action(spark, data_dir, DIM_USER_TYPE))


def split_known_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each station, bike and user type in the cleaned trips as an existing or new dimension member."""
    return get_incoming_members(
        read_input(spark, data_dir, TYPED_TRIP), input_star(spark, data_dir)
    )


def resolve_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add time keys to the cleaned trips and look up user type ids by both exact and trimmed name."""
    user_types = read_input(spark, data_dir, DIM_USER_TYPE)
    keyed_trips = facts.resolve_keys(
        read_input(spark, data_dir, TYPED_TRIP), user_types
    )
    return facts.with_trimmed_user_type_id(keyed_trips, user_types).select(
        "batch_no",
        "trip_id",
        *facts.TRIP_VALUE_COLUMNS,
        "user_type_id",
        "trimmed_user_type_id"
    )


def assign_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, gapless surrogate keys to new trips."""
    existing_trips = input_trips(spark, data_dir)
    new_trips = facts.get_first_seen_trips(
        read_input(spark, data_dir, TYPED_TRIP), existing_trips
    )
    with_ids = facts.assign_fact_ids(
        new_trips, get_max_id(existing_trips, "fact_trip_id"), first_by=["batch_no"]
    )
    return with_start_month(with_ids).select(
        "trip_id", "batch_no", *START_MONTH_COLUMNS, "fact_trip_id"
    )
