"""Clean and standardize raw staging data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from spokehouse.functions.parsing import parse_minute
from spokehouse.model.staging import REJECTED_TRIP, STAGING_TRIP
from spokehouse.operators import standardize
from spokehouse.operators.cleaning import (
    KEPT,
    count_repairs,
    screen_strictly,
    screen_with_repairs,
)
from spokehouse.plans.staging import merge_into_typed_staging, transform
from spokehouse.sources.inputs import TYPED_TRIP, read_input
from spokehouse.sources.store import TableStore


def transform_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed trip per ID and load, quarantining rows with invalid keys and repairing other fields."""
    raw_df = read_input(spark, data_dir, STAGING_TRIP)
    return transform(TableStore.temporary(spark), raw_df, screen_with_repairs)


def transform_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed trip per ID across all loads, using only complete records."""
    raw_df = read_input(spark, data_dir, STAGING_TRIP)
    typed_df = merge_into_typed_staging(
        TableStore.temporary(spark), raw_df, screen_strictly
    )
    return typed_df.drop("model", "load_year")


def transform_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows kept and the rows quarantined by each rule per load, based on the stored output."""
    store = TableStore.temporary(spark)
    valid_df = transform(
        store, read_input(spark, data_dir, STAGING_TRIP), screen_with_repairs
    )
    rejected_df = store.read(REJECTED_TRIP).select("load_year", "outcome")
    return (
        rejected_df.union(valid_df.select("load_year", lit(KEPT)))
        .groupBy("load_year", "outcome")
        .agg(count("*").alias("row_count"))
    )


def transform_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable records with an imputed value, per load and column."""
    return count_repairs(read_input(spark, data_dir, STAGING_TRIP))


def standardize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's raw and standardized start and end times. Unparseable times become null."""
    standardized_df = standardize.standardize_timestamps(
        read_input(spark, data_dir, STAGING_TRIP)
    )
    return standardized_df.select(
        "trip_id", "load_year", "start_raw", "end_raw", "start_time", "end_time"
    )


def apply_model_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bike model for each raw record with a parseable start time.

    The model is null for trips that predate model tracking, and defaults to ``Unknown`` for later trips.
    """
    raw_df = read_input(spark, data_dir, STAGING_TRIP).select(
        "trip_id", "bike_id", "start_time", "model"
    )
    parsed_df = raw_df.withColumn("start_time", parse_minute("start_time")).dropna(
        subset="start_time"
    )
    return standardize.apply_model_availability(parsed_df)


def normalize_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned trip with the latest valid names of its start and end stations."""
    trips_df = standardize.normalize_station_names(
        read_input(spark, data_dir, TYPED_TRIP)
    )
    return trips_df.select(
        "batch_no",
        "trip_id",
        "start_station_id",
        "start_station_name",
        "end_station_id",
        "end_station_name",
    )
