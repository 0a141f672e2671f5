"""Helpers and constants shared by several queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.model.star import STAR_TABLES
from spokehouse.model.table import Table
from spokehouse.plans.refresh import Summary, rebuild_summary
from spokehouse.plans.setup import import_star
from spokehouse.runtime.scratch import scratch_path
from spokehouse.sources.inputs import TRIP_CSV_LINE, input_star, read_input
from spokehouse.sources.landing import land_lines
from spokehouse.sources.store import TableStore

# Years with source files, and years covered by the legacy jobs and the exports.
SOURCE_YEARS = range(2019, 2025)
LEGACY_YEARS = range(2019, 2024)


def land_csv_files(spark: SparkSession, data_dir: str) -> str:
    """Write ``trip_csv_line`` out as CSV files, and return the landing folder that contains the year folders."""
    landing_dir = scratch_path(spark)
    land_lines(read_input(spark, data_dir, TRIP_CSV_LINE), landing_dir)
    return landing_dir


def create_imported_store(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = STAR_TABLES
) -> TableStore:
    """Create a temporary warehouse populated with ``tables`` from the input star schema."""
    store = TableStore.temporary(spark)
    import_star(store, input_star(spark, data_dir), tables)
    return store


def materialize_summary(
    spark: SparkSession, data_dir: str, summary: Summary
) -> DataFrame:
    """Build a summary from the input star schema, write it to a temporary store and read it back."""
    return rebuild_summary(
        TableStore.temporary(spark), summary, input_star(spark, data_dir)
    )
