"""Export the star schema as CSV files. Each result is read back from the exported files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from spokehouse.model.exports import (
    DIMENSION_EXPORTS,
    FACT_EXPORT,
    FILE_MONTH_COLUMNS,
    TIME_EXPORT,
)
from spokehouse.model.star import DIM_USER_TYPE, LAST_USER_TYPE_ID
from spokehouse.model.table import Table
from spokehouse.operators.dimensions import get_distinct_time_keys
from spokehouse.operators.stacking import union_all
from spokehouse.plans import export
from spokehouse.plans.load import load_batches
from spokehouse.plans.setup import get_max_id
from spokehouse.queries.common import LEGACY_YEARS, create_imported_store
from spokehouse.runtime.scratch import scratch_path
from spokehouse.sources.inputs import (
    KEYED_TRIP,
    TYPED_TRIP,
    input_star,
    input_trips,
    read_input,
)


def export_fact_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export trips for 2019 to 2023 as one sorted CSV file per month."""
    export_dir = scratch_path(spark)
    export.export_fact(input_trips(spark, data_dir), export_dir, LEGACY_YEARS)
    return export.read_export(spark, export_dir, FACT_EXPORT).select(
        *FILE_MONTH_COLUMNS, *KEYED_TRIP.columns
    )


def export_time_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the time dimension for 2019 to 2023 as one sorted CSV file per month."""
    export_dir = scratch_path(spark)
    export.export_time(
        get_distinct_time_keys(input_trips(spark, data_dir)), export_dir, LEGACY_YEARS
    )
    return (
        export.read_export(spark, export_dir, TIME_EXPORT)
        .select(*TIME_EXPORT.columns)
        .drop(*FILE_MONTH_COLUMNS)
    )


def _read_exported_members(
    spark: SparkSession, export_dir: str, table: Table
) -> DataFrame:
    id_column, *name_columns = table.columns
    # Stored names are never null, so a null from the CSV reader represents an empty string.
    member_name = (
        coalesce(*name_columns, lit("")) if name_columns else lit(None).cast("string")
    )
    return export.read_in_file_order(spark, export_dir, table).select(
        lit(table.name).alias("table_name"),
        "row_no",
        col(id_column).alias("member_id"),
        member_name.alias("member_name"),
    )


def export_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stations, bikes and user types as three sorted CSV files; return records with per-file row numbers."""
    export_dir = scratch_path(spark)
    export.export_dimensions(input_star(spark, data_dir), export_dir)
    return union_all(
        _read_exported_members(spark, export_dir, table) for table in DIMENSION_EXPORTS
    )


def export_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the existing star schema, load the cleaned batches, re-export and return a summary of each file.

    New user type ids continue from the dimension's maximum id, regardless of the ids referenced by trips.
    """
    store = create_imported_store(spark, data_dir)
    export_dir = scratch_path(spark)
    store.publish(
        marks={
            LAST_USER_TYPE_ID: get_max_id(store.read(DIM_USER_TYPE), "dim_user_type_id")
        }
    )
    export.export_warehouse(spark, store.root.location, LEGACY_YEARS, export_dir)
    load_batches(store, read_input(spark, data_dir, TYPED_TRIP))
    export.export_warehouse(spark, store.root.location, LEGACY_YEARS, export_dir)
    return export.describe_export(spark, export_dir)


def export_legacy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that legacy exports included and omitted per month, to reconcile with full-month exports."""
    return export.count_legacy_export_gaps(input_trips(spark, data_dir), LEGACY_YEARS)
