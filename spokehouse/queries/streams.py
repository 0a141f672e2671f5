"""Replay an input table through each streaming job, stopping and restarting the job mid-stream."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.model.staging import STAGING_TRIP
from spokehouse.model.star import START_MONTH_COLUMNS
from spokehouse.operators.facts import TRIP_VALUE_COLUMNS
from spokehouse.plans.refresh import STATION_TRIP, initialize_aggregate
from spokehouse.queries.common import SOURCE_YEARS
from spokehouse.sources.inputs import (
    FACT_TRIP_LOG,
    TRIP_CSV_LINE,
    TYPED_TRIP,
    input_star,
    input_trips,
    read_input,
)
from spokehouse.sources.store import TableStore
from spokehouse.streaming.bike_sessions import BIKE_SESSION, track_sessions
from spokehouse.streaming.departures import HOURLY_DEPARTURE, count_departures
from spokehouse.streaming.ingest import ingest_lines, read_ingested
from spokehouse.streaming.runner import replay
from spokehouse.streaming.summary_refresh import follow_changes
from spokehouse.streaming.trip_upsert import CURRENT_TRIP, upsert_trips


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed CSV line's ingest outcome and, if accepted, its parsed and repaired values."""
    lines = read_input(spark, data_dir, TRIP_CSV_LINE)
    store = replay(
        lines, partial(ingest_lines, years=SOURCE_YEARS), TableStore.temporary(spark)
    )
    value_columns = (
        "trip_duration",
        "start_time",
        "end_time",
        "start_station_id",
        "end_station_id",
        "bike_id",
    )
    return read_ingested(store).select(
        "file_path", "line_no", "outcome", "trip_id", *value_columns
    )


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of out-of-order trip versions and return the latest version of each trip."""
    store = replay(
        read_input(spark, data_dir, TYPED_TRIP),
        upsert_trips,
        TableStore.temporary(spark),
    )
    return store.read(CURRENT_TRIP).select(
        "trip_id", "batch_no", *TRIP_VALUE_COLUMNS, "user_type", *START_MONTH_COLUMNS
    )


def stream_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count departures per station and hour from a raw stream with duplicate and late-arriving records."""
    raw_trips = read_input(spark, data_dir, STAGING_TRIP).select(
        "trip_id", "start_station_id", "start_time"
    )
    store = replay(raw_trips, count_departures, TableStore.temporary(spark))
    return store.read(HOURLY_DEPARTURE).drop(*START_MONTH_COLUMNS)


def stream_station_trip_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station summary from the fact table, then refresh it incrementally from the streamed change log."""
    store = TableStore.temporary(spark)
    star = input_star(spark, data_dir)
    initialize_aggregate(store, STATION_TRIP, star)
    job = partial(follow_changes, summary=STATION_TRIP, star=star)
    return replay(read_input(spark, data_dir, FACT_TRIP_LOG), job, store).read(
        STATION_TRIP.table
    )


def stream_bike_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed trips per bike, allowing gaps of at most 30 minutes within a session."""
    trips = input_trips(spark, data_dir).select(
        "bike_id", "start_time_id", "trip_duration"
    )
    store = replay(trips, track_sessions, TableStore.temporary(spark))
    return store.read(BIKE_SESSION).drop(*BIKE_SESSION.partition_by)
