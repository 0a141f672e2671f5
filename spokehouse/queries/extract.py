"""Extract source files and archives into string-typed staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, substring_index

from spokehouse.model.staging import BAD_RECORD, CURRENT_LAYOUT, LEGACY_LAYOUT
from spokehouse.operators.records import filter_data_lines, parse_lines
from spokehouse.plans.staging import extract_archives, extract_years
from spokehouse.queries.common import LEGACY_YEARS, SOURCE_YEARS, land_csv_files
from spokehouse.runtime.scratch import scratch_path
from spokehouse.sources.inputs import TRIP_ARCHIVE, TRIP_CSV_LINE, read_input
from spokehouse.sources.landing import original_file_name, land_archives
from spokehouse.sources.store import TableStore


def extract_csv_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid records from all ``<year>/Ridership*.csv`` files as strings, with their load year."""
    return extract_years(
        TableStore.temporary(spark), land_csv_files(spark, data_dir), SOURCE_YEARS
    )


def extract_legacy_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract valid records from all CSV files through 2023 using the legacy ten-column layout."""
    landing_dir = land_csv_files(spark, data_dir)
    return extract_years(
        TableStore.temporary(spark), landing_dir, LEGACY_YEARS, LEGACY_LAYOUT
    ).drop("model")


def extract_zipped_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract records from all CSV files in the downloaded archives that are fully readable."""
    landing_dir = scratch_path(spark)
    land_archives(read_input(spark, data_dir, TRIP_ARCHIVE), landing_dir)
    records = extract_archives(
        TableStore.temporary(spark), landing_dir, file_pattern="*"
    )
    return records.withColumn("archive_name", original_file_name(col("archive_name")))


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected source lines with their file path, line number and reject reason."""
    lines = filter_data_lines(
        read_input(spark, data_dir, TRIP_CSV_LINE), CURRENT_LAYOUT, SOURCE_YEARS
    )
    bad_records = parse_lines(lines, CURRENT_LAYOUT).filter(isnotnull("reason"))
    with_load_year = bad_records.withColumn(
        "load_year", substring_index("file_path", "/", 1)
    )
    return (
        TableStore.temporary(spark)
        .replace(BAD_RECORD, with_load_year)
        .drop("load_year")
    )
