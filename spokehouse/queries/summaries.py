"""Build and refresh the materialized summary tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, format_string, lit

from spokehouse.model.summaries import ORIGIN_GROUP_COLUMN
from spokehouse.operators.reports import sort_chronologically, user_segments
from spokehouse.operators.stacking import union_all
from spokehouse.operators.star import ROUTE_COLUMNS
from spokehouse.plans import refresh
from spokehouse.plans.load import load_batches
from spokehouse.queries.common import create_imported_store, materialize_summary
from spokehouse.runtime.scratch import split_by
from spokehouse.sources.inputs import FACT_TRIP_LOG, TYPED_TRIP, input_star, read_input
from spokehouse.sources.store import TableStore


def mv_time_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per start date and hour, in chronological order."""
    return sort_chronologically(materialize_summary(spark, data_dir, refresh.TIME_TRIP))


def mv_time_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean trip duration per start date and hour, in chronological order."""
    return sort_chronologically(
        materialize_summary(spark, data_dir, refresh.TIME_DURATION)
    )


def mv_station_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure and arrival counts per station."""
    return materialize_summary(spark, data_dir, refresh.STATION_TRIP)


def mv_station_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts per origin-destination pair of stations."""
    return materialize_summary(spark, data_dir, refresh.STATION_ROUTE).drop(
        ORIGIN_GROUP_COLUMN
    )


def mv_bike_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean duration per bike."""
    return materialize_summary(spark, data_dir, refresh.BIKE_TRIP_DURATION)


def mv_user_segmentation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and mean duration per user type and year, ordered by year and user type name."""
    return user_segments(
        materialize_summary(spark, data_dir, refresh.USER_SEGMENTATION)
    )


def mv_temporal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and total duration per year, month, weekday and hour."""
    return materialize_summary(spark, data_dir, refresh.TEMPORAL_SUMMARY)


def mv_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count and total duration per origin-destination pair of station names."""
    return materialize_summary(spark, data_dir, refresh.STATION_SUMMARY)


def mv_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip count, total duration and mean duration per user type."""
    return materialize_summary(spark, data_dir, refresh.USER_SUMMARY)


def _refresh_from_log(
    spark: SparkSession, data_dir: str, summary: refresh.Summary
) -> DataFrame:
    store = TableStore.temporary(spark)
    star = input_star(spark, data_dir)
    refresh.initialize_aggregate(store, summary, star)
    for batch_no, changes in split_by(
        read_input(spark, data_dir, FACT_TRIP_LOG), "batch_no"
    ).items():
        refresh.apply_batch(store, summary, changes, batch_no, star)
    return store.read(summary.table)


def refresh_time_trip_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the hourly summary from the change log without rescanning the fact table."""
    return sort_chronologically(_refresh_from_log(spark, data_dir, refresh.TIME_TRIP))


def refresh_station_route_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the route summary from the change log without rescanning the fact table."""
    return _refresh_from_log(spark, data_dir, refresh.STATION_ROUTE).drop(
        ORIGIN_GROUP_COLUMN
    )


def refresh_station_trip_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the station summary from the change log without rescanning the fact table."""
    return _refresh_from_log(spark, data_dir, refresh.STATION_TRIP)


def _read_with_common_schema(
    store: TableStore, summary: refresh.Summary, key: Column, **column_exprs: Column
) -> DataFrame:
    """Read a summary table and project it to the common schema, filling missing columns with nulls."""
    summary_df = store.read(summary.table).withColumns(column_exprs)
    common_schema = {
        "label": "string",
        "trip_count": "long",
        "end_count": "long",
        "avg_trip_duration": "double",
    }
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in common_schema.items()
        if name not in summary_df.columns
    }
    name = lit(summary.table.name.removeprefix("mv_")).alias("summary")
    return summary_df.withColumns(missing_columns).select(
        name, key.cast("string").alias("group_key"), *common_schema
    )


def load_and_refresh_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned batches, refresh the five summaries after each, and return the union of their final rows."""
    store = create_imported_store(spark, data_dir)
    refresh.refresh_summaries(store)
    load_batches(
        store,
        read_input(spark, data_dir, TYPED_TRIP),
        after_each=refresh.refresh_summaries,
    )

    hour_key = format_string(
        "%04d%02d%02d%02d", "dim_year", "dim_month", "dim_day", "dim_hour"
    )
    segment_key = format_string("%d:%s", "dim_year", "user_type_name")
    route_label = concat_ws(">", "start_station_name", "end_station_name")
    station_columns = {
        "label": col("station_name"),
        "trip_count": col("trip_count_by_start"),
        "end_count": col("trip_count_by_end"),
    }
    return union_all(
        [
            _read_with_common_schema(store, refresh.TIME_TRIP, hour_key),
            _read_with_common_schema(
                store, refresh.STATION_TRIP, col("station_id"), **station_columns
            ),
            _read_with_common_schema(
                store,
                refresh.STATION_ROUTE,
                format_string("%d>%d", *ROUTE_COLUMNS),
                label=route_label,
            ),
            _read_with_common_schema(store, refresh.BIKE_TRIP_DURATION, col("bike_id")),
            _read_with_common_schema(store, refresh.USER_SEGMENTATION, segment_key),
        ]
    )
