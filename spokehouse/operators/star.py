"""DataFrame access to the star schema, and joins from trips to their dimensions.

Operators work on *keyed trips*: fact rows with the short column names also used by the change log
and exports. The joins have no broadcast hints. Spark broadcasts a dimension while its files are
small, and otherwise falls back to a shuffle join and splits skewed partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, when

from spokehouse.functions.clock import MONTH, key_month, key_year
from spokehouse.model.star import DIM_BIKE, DIM_STATION, DIM_USER_TYPE, FACT_TRIP
from spokehouse.model.table import Table
from spokehouse.operators.stacking import stack

ROUTE_COLUMNS = ("start_station_id", "end_station_id")

_FACT_COLUMN_ALIASES = {
    "fact_trip_source_id": "trip_id",
    "fact_trip_duration": "trip_duration",
    "fact_trip_start_time_id": "start_time_id",
    "fact_trip_end_time_id": "end_time_id",
    "fact_trip_start_station_id": "start_station_id",
    "fact_trip_end_station_id": "end_station_id",
    "fact_trip_bike_id": "bike_id",
    "fact_trip_user_type_id": "user_type_id",
}


def to_keyed_trips(fact_df: DataFrame) -> DataFrame:
    """Rename fact table columns to their short aliases."""
    return fact_df.withColumnsRenamed(_FACT_COLUMN_ALIASES)


def with_start_month(trips_df: DataFrame) -> DataFrame:
    return trips_df.withColumns(
        {
            "start_year": key_year("start_time_id"),
            "start_month": key_month("start_time_id"),
        }
    )


def to_fact_rows(trips_df: DataFrame) -> DataFrame:
    """Restore the fact table's column names on keyed trips and add the partition columns."""
    alias_to_fact_col = {
        alias: fact_col for fact_col, alias in _FACT_COLUMN_ALIASES.items()
    }
    return with_start_month(trips_df).withColumnsRenamed(alias_to_fact_col)


@dataclass(frozen=True)
class StarSchema:
    """Lazy accessors for the fact and dimension tables."""

    read: Callable[[Table], DataFrame]

    @property
    def trips(self) -> DataFrame:
        return to_keyed_trips(self.read(FACT_TRIP))

    @property
    def stations(self) -> DataFrame:
        return self.read(DIM_STATION)

    @property
    def bikes(self) -> DataFrame:
        return self.read(DIM_BIKE)

    @property
    def user_types(self) -> DataFrame:
        return self.read(DIM_USER_TYPE)


def with_station_name(
    df: DataFrame, stations_df: DataFrame, prefix: str = "", how: str = "inner"
) -> DataFrame:
    """Add ``<prefix>station_name`` by joining on ``<prefix>station_id``."""
    join_key = f"{prefix}station_id"
    name_col = f"{prefix}station_name"
    lookup_df = stations_df.select(
        col("dim_station_id").alias(join_key), col("dim_station_name").alias(name_col)
    )
    return df.join(lookup_df, join_key, how)


def with_route_names(
    df: DataFrame, stations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``start_station_name`` and ``end_station_name``."""
    return with_station_name(
        with_station_name(df, stations_df, "start_", how), stations_df, "end_", how
    )


def with_bike_model(
    df: DataFrame, bikes_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``model`` by joining on ``bike_id``."""
    lookup_df = bikes_df.select(
        col("dim_bike_id").alias("bike_id"), col("dim_bike_model").alias("model")
    )
    return df.join(lookup_df, "bike_id", how)


def user_type_lookup(user_types_df: DataFrame) -> DataFrame:
    """Return the user type dimension as a ``user_type_id`` to ``user_type`` lookup table."""
    return user_types_df.select(
        col("dim_user_type_id").alias("user_type_id"),
        col("dim_user_type_name").alias("user_type"),
    )


def with_user_type(
    df: DataFrame, user_types_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the ``user_type`` name by joining on ``user_type_id``."""
    return df.join(user_type_lookup(user_types_df), "user_type_id", how)


def with_dimension_attributes(
    trips_df: DataFrame, star: StarSchema, how: str = "inner"
) -> DataFrame:
    """Add both station names, the user type and the bike model."""
    enriched_df = with_user_type(
        with_route_names(trips_df, star.stations, how), star.user_types, how
    )
    return with_bike_model(enriched_df, star.bikes, how)


def explode_trip_endpoints(
    trips_df: DataFrame, *fields: str, keep: tuple[Column | str, ...] = ()
) -> DataFrame:
    """Explode each trip into start and end rows in one scan, with ``is_start`` and the unprefixed ``fields``."""
    endpoint_cols = {
        name: [col(f"start_{name}"), col(f"end_{name}")] for name in fields
    }
    return trips_df.select(*keep, stack(is_start=[True, False], **endpoint_cols))


def join_either_endpoint(trips_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Join each trip to its start and end stations; a round trip matches only once.

    An OR join condition would compare every trip with every station, so each trip is first
    exploded into one row per distinct endpoint to allow an equi-join.
    """
    start_id, end_id = (col(name) for name in ROUTE_COLUMNS)
    role = (
        when(start_id == end_id, "both")
        .when(col("station_id") == start_id, "start")
        .otherwise("end")
    )
    endpoints_df = trips_df.withColumn(
        "station_id", explode(array_distinct(array(start_id, end_id)))
    )
    return with_station_name(endpoints_df.withColumn("role", role), stations_df)


def filter_by_key_range(
    df: DataFrame, key_col: str, lower_bound: int, upper_bound: int
) -> DataFrame:
    """Return rows whose time key is in ``[lower_bound, upper_bound)``."""
    return df.filter((col(key_col) >= lower_bound) & (col(key_col) < upper_bound))


def filter_by_start_range(
    trips_df: DataFrame, lower_bound: int, upper_bound: int
) -> DataFrame:
    """Return trips whose start time key is in ``[lower_bound, upper_bound)``.

    Applies partition pruning if the table is partitioned by month.
    """
    if "start_month" in trips_df.columns:
        year_month = col("start_year") * 100 + col("start_month")
        trips_df = trips_df.filter(
            year_month.between(lower_bound // MONTH, (upper_bound - 1) // MONTH)
        )
    return filter_by_key_range(trips_df, "start_time_id", lower_bound, upper_bound)
