"""Export the star schema to one folder of sorted CSV files with fixed names, for non-Spark consumers.

Rows are range-partitioned, sorted and written in parallel as temporary part files. One task per output
file then concatenates the parts under a header and atomically replaces the previous version, so a
reader never sees a partial file, regardless of size. Files outside the requested years are unchanged.
"""

from collections.abc import Sequence
from functools import partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    last_day,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    substr,
)
from pyspark.sql.types import StructType

from spokehouse.functions.clock import (
    DAY,
    MONTH,
    YEAR,
    calendar_parts,
    key_to_date,
    key_to_timestamp,
    key_year,
)
from spokehouse.model.exports import (
    BIKE_EXPORT,
    EXPORTS,
    FACT_EXPORT,
    STATION_EXPORT,
    TIME_EXPORT,
    USER_TYPE_EXPORT,
)
from spokehouse.model.star import DIM_TIME, START_MONTH_COLUMNS
from spokehouse.model.table import Table
from spokehouse.operators.ordered import with_row_number
from spokehouse.operators.stacking import union_all
from spokehouse.operators.star import (
    StarSchema,
    filter_by_start_range,
    user_type_lookup,
    with_start_month,
)
from spokehouse.runtime.filesystem import Folder
from spokehouse.runtime.parallel import run_concurrently
from spokehouse.runtime.scratch import scratch_path, scratch_scope
from spokehouse.sources import file_tasks
from spokehouse.sources.store import TableStore


def _file_name(table: Table, month: Sequence[int | str]) -> str:
    return "_".join([table.name, *map(str, month)]) + ".csv"


def _file_pattern(table: Table) -> str:
    return _file_name(table, ["[0-9]*"] * len(table.partition_by))


def _file_schema(table: Table) -> StructType:
    return StructType(
        [field for field in table.schema if field.name not in table.partition_by]
    )


def _write_files(
    rows: DataFrame,
    table: Table,
    folder: str,
    months: Sequence[tuple] = ((),),
    empty_files: bool = True,
) -> None:
    """Write one CSV file per entry in ``months``. Create new files for empty months only if ``empty_files`` is set."""
    spark = rows.sparkSession
    sort_columns = [*table.partition_by, *table.sort_by]
    output_dir = Folder(spark, folder)
    output_dir.create()
    with scratch_scope(spark):
        parts_dir = Folder(spark, scratch_path(spark))
        sorted_df = (
            table.conform(rows)
            .repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
        )
        writer = sorted_df.write.options(**table.file_options).partitionBy(
            *table.partition_by
        )
        writer.csv(parts_dir.location, header=False)

        files = {}
        for month in months:
            file_name, partition_dir = _file_name(table, month), "/".join(
                map("{}={}".format, table.partition_by, month)
            )
            if (
                empty_files
                or parts_dir.exists(partition_dir)
                or output_dir.exists(file_name)
            ):
                files[output_dir / file_name] = parts_dir / partition_dir
        if files:
            files_df = spark.createDataFrame(
                pa.table({"target": list(files), "parts": list(files.values())})
            )
            num_tasks = min(len(files), spark.sparkContext.defaultParallelism)
            concat_parts = partial(
                file_tasks.join_parts, ",".join(_file_schema(table).names) + "\n"
            )
            files_df.repartition(num_tasks).mapInPandas(
                concat_parts, "target string"
            ).collect()


def within_legacy_bounds(time_key: str) -> Column:
    """Return whether legacy exports included a time key. They omitted each month's first minute and entire last day."""
    return (col(time_key) % MONTH > DAY) & (
        key_to_date(time_key) < last_day(key_to_date(time_key))
    )


def _filter_by_start_years(trips: DataFrame, years: Sequence[int]) -> DataFrame:
    return filter_by_start_range(trips, min(years) * YEAR, (max(years) + 1) * YEAR)


def _export_months(
    rows: DataFrame,
    table: Table,
    folder: str,
    years: Sequence[int],
    legacy_bounds: bool,
    empty_files: bool,
) -> None:
    time_key = table.sort_by[0]
    rows = rows.where(key_year(time_key).isin(*years))
    if legacy_bounds:
        rows = rows.where(within_legacy_bounds(time_key))
    rows = rows.select("*", *calendar_parts(time_key, "year", "month", prefix="file_"))
    _write_files(rows, table, folder, list(product(years, range(1, 13))), empty_files)


def export_fact(
    trips: DataFrame,
    folder: str,
    years: Sequence[int],
    legacy_bounds: bool = False,
    empty_files: bool = False,
) -> None:
    """Export the trips that start in ``years`` to one file per month, sorted by start time.

    A month without trips gets a header-only file if its file already exists or ``empty_files`` is set.
    """
    _export_months(
        _filter_by_start_years(trips, years),
        FACT_EXPORT,
        folder,
        years,
        legacy_bounds,
        empty_files,
    )


def export_time(
    minutes: DataFrame,
    folder: str,
    years: Sequence[int],
    legacy_bounds: bool = False,
    empty_files: bool = False,
) -> None:
    """Export the ``time_id`` values in ``years`` with their calendar attributes, by month like :func:`export_fact`."""
    time_df = minutes.select(
        "time_id",
        key_to_timestamp("time_id").alias("full_time"),
        *calendar_parts("time_id")
    )
    _export_months(time_df, TIME_EXPORT, folder, years, legacy_bounds, empty_files)


def export_dimensions(star: StarSchema, folder: str) -> None:
    """Export stations sorted by name, and bikes and user types sorted by id."""
    column_mapping = {
        "dim_station_id": "station_id",
        "dim_station_name": "station_name",
    }
    dfs_by_table = {
        STATION_EXPORT: star.stations.withColumnsRenamed(column_mapping),
        BIKE_EXPORT: star.bikes.withColumnRenamed("dim_bike_id", "bike_id"),
        USER_TYPE_EXPORT: user_type_lookup(star.user_types),
    }
    jobs = (
        partial(_write_files, df, table, folder) for table, df in dfs_by_table.items()
    )
    run_concurrently(dfs_by_table[BIKE_EXPORT].sparkSession, jobs)


def export_warehouse(
    spark: SparkSession,
    location: str,
    years: Sequence[int],
    folder: str,
    legacy_bounds: bool = False,
) -> None:
    """Export the fact table and all four dimensions of a stored warehouse, including files for empty months."""
    star = StarSchema(TableStore(spark, location).read)
    time_ids = star.read(DIM_TIME).select(col("dim_time_id").alias("time_id"))
    run_concurrently(
        spark,
        [
            partial(
                export_fact, star.trips, folder, years, legacy_bounds, empty_files=True
            ),
            partial(
                export_time, time_ids, folder, years, legacy_bounds, empty_files=True
            ),
            partial(export_dimensions, star, folder),
        ],
    )


def read_export(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table's exported files, adding ``file_name`` and ``place``, a sort key for row order within a file."""
    reader = spark.read.schema(_file_schema(table)).options(**table.file_options)
    records = reader.csv(folder, pathGlobFilter=_file_pattern(table))
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id()
    ).alias("place")
    partition_columns = (
        regexp_extract("_metadata.file_name", r"(\d+)_(\d+)\.csv$", group)
        .cast("int")
        .alias(name)
        for group, name in enumerate(table.partition_by, 1)
    )
    return records.select("*", *partition_columns, "_metadata.file_name", position)


def read_in_file_order(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read an export and add ``row_no``, which numbers the records in file order."""
    numbered_df = with_row_number(
        read_export(spark, folder, table), [*table.partition_by, "place"], "row_no"
    )
    return numbered_df.drop("file_name", "place")


def describe_export(spark: SparkSession, folder: str) -> DataFrame:
    """List the folder's CSV files recursively, with each file's row count, first and last key and total duration."""

    def compute_file_stats(table: Table) -> DataFrame:
        key = table.sort_by[0] if table.partition_by else table.columns[0]
        duration = (
            col("trip_duration") if table is FACT_EXPORT else lit(None).cast("int")
        )
        return (
            read_export(spark, folder, table)
            .groupBy("file_name")
            .agg(
                count("*").alias("row_count"),
                min_by(key, "place").alias("first_key"),
                max_by(key, "place").alias("last_key"),
                F.sum(duration).alias("total_duration"),
            )
        )

    files_df = spark.read.load(
        folder, "binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    file_names = files_df.select(
        substr("path", lit(len(Folder(spark, folder).location) + 2)).alias("file_name")
    )
    return file_names.join(
        union_all(map(compute_file_stats, EXPORTS)), "file_name", "left"
    ).fillna(0, ["row_count"])


def count_legacy_export_gaps(trips: DataFrame, years: Sequence[int]) -> DataFrame:
    """Count the trips included and excluded by the legacy export bounds for every month of ``years``."""
    in_bounds = within_legacy_bounds("start_time_id")
    counts = (
        with_start_month(_filter_by_start_years(trips, years))
        .groupBy(*START_MONTH_COLUMNS)
        .agg(
            count_if(in_bounds).alias("exported_trips"),
            count_if(~in_bounds).alias("lost_trips"),
        )
    )
    months = trips.sparkSession.range(1, 13, numPartitions=1).select(
        explode(lit(list(years))).alias("start_year"),
        col("id").cast("int").alias("start_month"),
    )
    return months.join(counts, list(START_MONTH_COLUMNS), "left").fillna(0)
