"""Compute dimension changes from typed trips. Dimensions are SCD Type 1, and rows are never deleted.

The trips may span several batches if they have a ``batch_no``; the result is then equivalent to
loading the batches sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from spokehouse.functions.clock import calendar_parts, key_to_timestamp
from spokehouse.model.star import NULL_TEXT, SIGN_COLUMN, UNKNOWN, UNKNOWN_BIKE
from spokehouse.operators.facts import with_time_keys
from spokehouse.operators.merge import (
    UpdateCondition,
    if_changed,
    never,
    split_matched_unmatched,
    compute_upsert_changes,
)
from spokehouse.operators.ordered import with_row_number
from spokehouse.operators.star import StarSchema, explode_trip_endpoints

PLACEHOLDERS = (UNKNOWN, NULL_TEXT)


def _batch_no_or_default(trips: DataFrame) -> Column:
    return (col("batch_no") if "batch_no" in trips.columns else lit(0)).alias(
        "batch_no"
    )


def _latest_non_placeholder(column: str, *order_by: Column | str) -> Column:
    """Aggregate ``column`` to its latest non-placeholder value, defaulting to ``UNKNOWN``."""
    candidate = when(~col(column).isin(*PLACEHOLDERS), struct(*order_by, column))
    return coalesce(F.max(candidate)[column], lit(UNKNOWN))


def get_distinct_time_keys(keyed_trips: DataFrame) -> DataFrame:
    """Return the trips' distinct start and end time keys as ``time_id``."""
    return explode_trip_endpoints(keyed_trips, "time_id").select("time_id").distinct()


def build_time_dimension(keyed_trips: DataFrame) -> DataFrame:
    """Build the ``dim_time`` rows referenced by the trips' time keys."""
    return get_distinct_time_keys(keyed_trips).select(
        col("time_id").alias("dim_time_id"),
        key_to_timestamp("time_id").alias("dim_time_timestamp"),
        *calendar_parts("time_id", prefix="dim_time_"),
    )


def time_changes(
    dim_time: DataFrame, trips: DataFrame, replace: UpdateCondition = never
) -> DataFrame:
    """Compute inserts for new start and end minutes; ``replace`` controls updates to existing rows."""
    return compute_upsert_changes(
        dim_time, build_time_dimension(with_time_keys(trips)), ["dim_time_id"], replace
    )


def get_latest_station_names(trips: DataFrame) -> DataFrame:
    """Return a ``dim_station`` row for each start or end station, with its latest non-placeholder name."""
    endpoints_df = explode_trip_endpoints(
        trips,
        "station_id",
        "station_name",
        "time",
        keep=(_batch_no_or_default(trips), "trip_id"),
    )
    return endpoints_df.groupBy(col("station_id").alias("dim_station_id")).agg(
        _latest_non_placeholder("station_name", "batch_no", "time", "trip_id").alias(
            "dim_station_name"
        )
    )


def station_changes(dim_station: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute upserts for new and renamed stations. A placeholder never overwrites a name."""

    def should_update_name(old: Column, new: Column) -> Column:
        return if_changed(old, new) & (new["dim_station_name"] != UNKNOWN)

    return compute_upsert_changes(
        dim_station,
        get_latest_station_names(trips),
        ["dim_station_id"],
        should_update_name,
    )


def bike_changes(
    dim_bike: DataFrame, trips: DataFrame, update_models: bool = True
) -> DataFrame:
    """Compute inserts for new bikes and, optionally, updates to the latest non-placeholder model.

    ``UNKNOWN_BIKE`` represents many bikes, so its model is always ``UNKNOWN`` and an update resets
    any stored value.
    """

    def should_update_model(old: Column, new: Column) -> Column:
        can_overwrite = (new["dim_bike_model"] != UNKNOWN) | (
            new["dim_bike_id"] == UNKNOWN_BIKE
        )
        return if_changed(old, new) & can_overwrite

    is_unknown_bike = col("dim_bike_id") == UNKNOWN_BIKE
    bike_records_df = trips.select(
        col("bike_id").alias("dim_bike_id"),
        _batch_no_or_default(trips),
        "start_time",
        "trip_id",
        "model",
    ).unionByName(
        dim_bike.filter(is_unknown_bike).select("dim_bike_id"), allowMissingColumns=True
    )
    latest_model = _latest_non_placeholder("model", "batch_no", "start_time", "trip_id")
    bikes_df = bike_records_df.groupBy("dim_bike_id").agg(
        when(is_unknown_bike, UNKNOWN).otherwise(latest_model).alias("dim_bike_model")
    )
    return compute_upsert_changes(
        dim_bike,
        bikes_df,
        ["dim_bike_id"],
        should_update_model if update_models else never,
    )


def user_type_changes(
    dim_user_type: DataFrame, trips: DataFrame, last_id: int
) -> DataFrame:
    """Compute inserts for new user types, assigning ids after ``last_id`` by first batch, then name."""
    names_df = trips.groupBy(col("user_type").alias("dim_user_type_name")).agg(
        F.min(_batch_no_or_default(trips)).alias("first_batch")
    )
    _, unmatched_df = split_matched_unmatched(
        names_df, dim_user_type, ["dim_user_type_name"]
    )
    inserts_df = with_row_number(
        unmatched_df, ["first_batch", "dim_user_type_name"], "dim_user_type_id", last_id
    )
    return inserts_df.select(
        "dim_user_type_id", "dim_user_type_name", lit(1).alias(SIGN_COLUMN)
    )


def get_incoming_members(trips: DataFrame, star: StarSchema) -> DataFrame:
    """Return the trips' distinct stations, bikes and user types, flagging those already in a dimension."""

    def build_member_struct(dimension: str, column: str) -> Column:
        member_key = col(column).cast("string")
        return struct(
            lit(dimension).alias("dimension"), member_key.alias("member")
        ).alias("entry")

    member_structs = array(
        build_member_struct("station", "start_station_id"),
        build_member_struct("station", "end_station_id"),
        build_member_struct("bike", "bike_id"),
        build_member_struct("user_type", "user_type"),
    )
    incoming_df = (
        trips.select(_batch_no_or_default(trips), inline(member_structs))
        .groupBy("dimension", "member")
        .agg(F.min("batch_no").alias("first_batch"))
    )
    existing_df = (
        star.stations.select(build_member_struct("station", "dim_station_id"))
        .union(star.bikes.select(build_member_struct("bike", "dim_bike_id")))
        .union(
            star.user_types.select(
                build_member_struct("user_type", "dim_user_type_name")
            )
        )
        .select("entry.*", lit(True).alias("stored"))
    )
    return incoming_df.join(existing_df, ["dimension", "member"], "left").select(
        "dimension", "member", isnotnull("stored").alias("is_known"), "first_batch"
    )
