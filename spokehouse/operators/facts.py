"""Build fact rows from typed trips: resolve foreign keys, assign surrogate keys and upsert by source id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, trim

from spokehouse.functions.clock import MONTH, time_key, truncate_key
from spokehouse.model.star import SIGN_COLUMN
from spokehouse.operators.merge import (
    UpdateCondition,
    if_changed,
    split_matched_unmatched,
    compute_update_changes,
)
from spokehouse.operators.ordered import with_row_number
from spokehouse.operators.star import user_type_lookup
from spokehouse.runtime.sieve import split_by_bloom_filter_if_large

# The columns of a keyed trip other than its id and user type.
TRIP_VALUE_COLUMNS = (
    "trip_duration",
    "start_time_id",
    "end_time_id",
    "start_station_id",
    "end_station_id",
    "bike_id",
)


def with_time_keys(trips: DataFrame) -> DataFrame:
    """Add the start and end time keys. They are computed, so no ``dim_time`` lookup is needed."""
    return trips.withColumns(
        {"start_time_id": time_key("start_time"), "end_time_id": time_key("end_time")}
    )


def resolve_keys(trips: DataFrame, user_types: DataFrame) -> DataFrame:
    """Add both time keys and look up the user type id by exact name (null if unmatched)."""
    return with_time_keys(trips).join(user_type_lookup(user_types), "user_type", "left")


def with_trimmed_user_type_id(
    trips: DataFrame, user_types: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``trimmed_user_type_id``, the smallest id whose name matches after trimming both sides."""
    lookup_df = user_types.groupBy(trim("dim_user_type_name").alias("_trimmed")).agg(
        F.min("dim_user_type_id").alias("trimmed_user_type_id")
    )
    return trips.join(lookup_df, trim("user_type") == col("_trimmed"), how).drop(
        "_trimmed"
    )


def assign_fact_ids(
    new_trips: DataFrame, last_id: int, first_by: Sequence[str] = ()
) -> DataFrame:
    """Assign surrogate keys from ``last_id + 1``, ordered by ``first_by``, start month and source id.

    The keys are contiguous and independent of the input's ordering and partitioning.
    """
    order_by = [*first_by, truncate_key("start_time_id", MONTH), "trip_id"]
    return with_row_number(new_trips, order_by, "fact_trip_id", after=last_id)


def _filter_new_trips(trips: DataFrame, stored: DataFrame) -> DataFrame:
    _, unmatched_df = split_matched_unmatched(
        trips, stored.select("trip_id").distinct(), ["trip_id"]
    )
    return unmatched_df


def get_first_seen_trips(batches_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each trip not yet stored, with its first ``batch_no`` and its start time key in that batch."""
    first_occurrence = F.min(
        struct("batch_no", time_key("start_time").alias("start_time_id"))
    )
    first_seen_df = (
        batches_df.groupBy("trip_id")
        .agg(first_occurrence.alias("first"))
        .select("trip_id", "first.*")
    )
    return _filter_new_trips(first_seen_df, stored)


def fact_changes(
    stored: DataFrame,
    incoming: DataFrame,
    last_id: int,
    replace: UpdateCondition = if_changed,
) -> DataFrame:
    """Compute the signed changes that upsert one batch of keyed trips into the stored facts.

    A trip updates every stored row with the same source id, preserving each row's ``fact_trip_id``.
    Unmatched trips are inserted with new ids; those the Bloom filter proves new skip the joins.
    """
    incoming = incoming.select("trip_id", *TRIP_VALUE_COLUMNS, "user_type_id")
    stored = stored.select("fact_trip_id", *incoming.columns)
    candidates_df, new_df = split_by_bloom_filter_if_large(
        incoming, stored.select("trip_id"), stored.count()
    )
    inserts_df = assign_fact_ids(
        new_df.unionByName(_filter_new_trips(candidates_df, stored)), last_id
    ).withColumn(SIGN_COLUMN, lit(1))
    return compute_update_changes(
        stored, candidates_df, ["trip_id"], replace
    ).unionByName(inserts_df)
