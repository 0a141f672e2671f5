"""Schemas and readers for the input Parquet tables, one ``NAME.parquet`` per load stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spokehouse.model.staging import ARCHIVE_NAME_FIELD, LOAD_YEAR_FIELD, TRIP_FIELDS
from spokehouse.model.star import BATCH_NO_FIELD, KEYED_FIELDS, SIGN_FIELD
from spokehouse.model.table import BIGINT, BINARY, DATE, INT, STRING, Field, Table
from spokehouse.operators.star import StarSchema

TRIP_CSV_LINE = Table(
    "trip_csv_line",
    "Source files, one row per line",
    (
        Field("file_path", STRING, "Folder and name of the file"),
        Field("line_no", BIGINT, "Place in the file, from 1; line 1 is the header"),
        Field("line_text", STRING, "The line, without its line feed"),
    ),
)

TRIP_ARCHIVE = Table(
    "trip_archive",
    "Downloaded ZIP archives of source files",
    (
        ARCHIVE_NAME_FIELD,
        LOAD_YEAR_FIELD,
        Field("zip_bytes", BINARY, "The whole archive"),
    ),
)

TYPED_TRIP = Table(
    "typed_trip", "Cleaned batches waiting to be loaded", (*TRIP_FIELDS, BATCH_NO_FIELD)
)

KEYED_TRIP = Table("keyed_trip", "Proposed fact rows, not yet checked", KEYED_FIELDS)

FACT_TRIP_LOG = Table(
    "fact_trip_log",
    "Changes to the fact that no summary reflects yet",
    (
        Field("log_seq", BIGINT, "Id of the entry"),
        BATCH_NO_FIELD,
        Field("fact_trip_id", BIGINT, "The changed fact row"),
        SIGN_FIELD,
        Field("start_time_id", BIGINT, "Start minute as yyyyMMddHHmm"),
        Field("start_station_id", BIGINT, "Origin"),
        Field("end_station_id", BIGINT, "Destination"),
    ),
)

SPECIAL_DAY = Table(
    "special_day",
    "A hand-kept calendar of holidays and events",
    (
        Field("cal_date", DATE, "The date"),
        Field("kind", STRING, "Mostly holiday or event"),
        Field("day_label", STRING, "The occasion"),
    ),
)

STATION_DAY = Table(
    "station_day",
    "Daily departures by the docks' own counters; a day without any has no row",
    (
        Field("station_id", BIGINT, "The station"),
        Field("trip_date", DATE, "The date"),
        Field("departures", INT, "Bikes taken that day"),
    ),
)


def read_input(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema. Input files have no partition columns."""
    input_schema = StructType(
        [field for field in table.schema if field.name not in table.partition_by]
    )
    return spark.read.schema(input_schema).parquet(f"{data_dir}/{table.name}.parquet")


def input_star(spark: SparkSession, data_dir: str) -> StarSchema:
    """Return the input fact and dimension tables as a star schema."""
    return StarSchema(lambda table: read_input(spark, data_dir, table))


def input_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input fact table as keyed trips."""
    return input_star(spark, data_dir).trips
