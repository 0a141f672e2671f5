"""Table definitions for the star schema, its change logs and its load metadata."""

from spokehouse.model.table import (
    BIGINT,
    COMPACT_PARQUET_OPTIONS,
    INT,
    STRING,
    TIMESTAMP,
    Field,
    Table,
)

# Sentinel values for missing data in the warehouse and the source feed.
UNKNOWN = "UNKNOWN"
UNKNOWN_BIKE = -1
NULL_TEXT = "NULL"

# Maximum number of digits in each numeric trip column.
DIGIT_LIMITS = {
    "trip_id": 10,
    "trip_duration": 8,
    "start_time_id": 12,
    "end_time_id": 12,
    "start_station_id": 6,
    "end_station_id": 6,
    "bike_id": 6,
    "user_type_id": 3,
}

# Maximum number of digits in each table's primary key.
KEY_DIGIT_LIMITS = {
    "dim_time_id": 12,
    "dim_station_id": 6,
    "dim_bike_id": 6,
    "dim_user_type_id": 3,
    "fact_trip_id": 10,
}

# Inclusive (min, max) range of each date and time part.
CALENDAR_RANGES = {
    "quarter": (1, 4),
    "month": (1, 12),
    "day": (1, 31),
    "week": (1, 53),
    "weekday": (1, 7),
    "hour": (0, 23),
    "minute": (0, 59),
}

# Counters that a warehouse publishes together with its tables.
LAST_LOAD_NO = "last_load_no"
LAST_FACT_ID = "last_fact_id"
LAST_USER_TYPE_ID = "last_user_type_id"

START_MONTH_FIELDS = (
    Field("start_year", INT, "Year in which the trip starts"),
    Field("start_month", INT, "Month in which the trip starts"),
)
START_MONTH_COLUMNS = ("start_year", "start_month")

SIGN_COLUMN = "change_sign"
SIGN_FIELD = Field(
    SIGN_COLUMN, INT, "1 for the values a row gains, -1 for those it loses"
)
BATCH_NO_FIELD = Field(
    "batch_no", INT, "The number under which the batch was delivered"
)
LOAD_NO_FIELD = Field(
    "load_no", INT, "The load's place among all loads of the warehouse, from 1"
)

# Trip fields with the timestamps and user type replaced by dimension keys.
KEYED_FIELDS = (
    Field("trip_id", BIGINT, "The trip's id in the source"),
    Field("trip_duration", INT, "Length of the trip in seconds"),
    Field("start_time_id", BIGINT, "Start minute as yyyyMMddHHmm"),
    Field("end_time_id", BIGINT, "End minute as yyyyMMddHHmm"),
    Field("start_station_id", BIGINT, "Station where the trip starts"),
    Field("end_station_id", BIGINT, "Station where the trip ends"),
    Field("bike_id", BIGINT, "The bike ridden, or -1 if unknown"),
    Field("user_type_id", BIGINT, "The rider's type"),
)

DIM_TIME = Table(
    "dim_time",
    "Every minute in which some trip starts or ends",
    (
        Field("dim_time_id", BIGINT, "The minute as yyyyMMddHHmm"),
        Field("dim_time_timestamp", TIMESTAMP, "The minute on the wall clock"),
        Field("dim_time_year", INT, "Calendar year"),
        Field("dim_time_quarter", INT, "Quarter, 1 to 4"),
        Field("dim_time_month", INT, "Month, 1 to 12"),
        Field("dim_time_day", INT, "Day of the month"),
        Field("dim_time_week", INT, "ISO week number"),
        Field("dim_time_weekday", INT, "Sunday 1 to Saturday 7"),
        Field("dim_time_hour", INT, "Hour, 0 to 23"),
        Field("dim_time_minute", INT, "Minute, 0 to 59"),
    ),
    key=("dim_time_id",),
    sort_by=("dim_time_id",),
)

DIM_STATION = Table(
    "dim_station",
    "Docking stations under their latest names",
    (
        Field("dim_station_id", BIGINT, "The station's id in the source"),
        Field("dim_station_name", STRING, "Latest real name, or UNKNOWN"),
    ),
    key=("dim_station_id",),
    sort_by=("dim_station_id",),
    buckets=4,
)

DIM_BIKE = Table(
    "dim_bike",
    "Bikes with their latest models",
    (
        Field(
            "dim_bike_id", BIGINT, "The bike's id in the source; -1 is the unknown bike"
        ),
        Field("dim_bike_model", STRING, "Latest real model, or UNKNOWN"),
    ),
    key=("dim_bike_id",),
    sort_by=("dim_bike_id",),
)

DIM_USER_TYPE = Table(
    "dim_user_type",
    "Kinds of rider, such as annual and casual members",
    (
        Field("dim_user_type_id", BIGINT, "Generated id"),
        Field("dim_user_type_name", STRING, "The type's unique name"),
    ),
    key=("dim_user_type_id",),
    sort_by=("dim_user_type_id",),
)

FACT_TRIP = Table(
    "fact_trip",
    "One row per loaded trip",
    (
        Field("fact_trip_id", BIGINT, "Generated id, kept when the trip is corrected"),
        Field(
            "fact_trip_source_id",
            BIGINT,
            "The trip's id in the source, on which loads match",
        ),
        Field("fact_trip_duration", INT, "Length of the trip in seconds"),
        Field("fact_trip_start_time_id", BIGINT, "Start minute, in dim_time"),
        Field("fact_trip_end_time_id", BIGINT, "End minute, in dim_time"),
        Field("fact_trip_start_station_id", BIGINT, "Origin, in dim_station"),
        Field("fact_trip_end_station_id", BIGINT, "Destination, in dim_station"),
        Field("fact_trip_bike_id", BIGINT, "The bike ridden, in dim_bike"),
        Field("fact_trip_user_type_id", BIGINT, "The rider's type, in dim_user_type"),
        *START_MONTH_FIELDS,
    ),
    key=("fact_trip_id",),
    partition_by=START_MONTH_COLUMNS,
    sort_by=("fact_trip_start_time_id",),
    file_options=COMPACT_PARQUET_OPTIONS,
)

FACT_CHANGE = Table(
    "fact_trip_change",
    "Old and new values of the fact rows that each load changed",
    (
        Field("fact_trip_id", BIGINT, "The changed fact row"),
        *KEYED_FIELDS,
        SIGN_FIELD,
        BATCH_NO_FIELD,
        LOAD_NO_FIELD,
    ),
    partition_by=("load_no",),
    file_options=COMPACT_PARQUET_OPTIONS,
)

QUARANTINED_TRIP = Table(
    "quarantined_trip",
    "Keyed trips that a constraint kept out of the fact, as they were offered",
    (
        *KEYED_FIELDS,
        Field("reason", STRING, "The first constraint that the row breaks"),
        BATCH_NO_FIELD,
    ),
    partition_by=("batch_no",),
)

STATION_CHANGE = Table(
    "dim_station_change",
    "Old and new names of the stations that each load added or renamed",
    (*DIM_STATION.fields, SIGN_FIELD, BATCH_NO_FIELD, LOAD_NO_FIELD),
    partition_by=("load_no",),
)

LOAD_AUDIT = Table(
    "load_audit",
    "How many rows each load inserted and updated in each table",
    (
        LOAD_NO_FIELD,
        BATCH_NO_FIELD,
        Field("table_name", STRING, "The loaded table"),
        Field("inserted", BIGINT, "Rows added"),
        Field("updated", BIGINT, "Rows overwritten"),
        Field("loaded_at", TIMESTAMP, "When the load ran, in UTC"),
    ),
)

TABLE_DICTIONARY = Table(
    "table_dictionary",
    "What each table of the star holds, and when it was created and last changed",
    (
        Field("table_name", STRING, "The described table"),
        Field("table_description", STRING, "What the table holds"),
        Field("created_at", TIMESTAMP, "When the table was created, in UTC"),
        Field("updated_at", TIMESTAMP, "When a load last changed the table, in UTC"),
    ),
    key=("table_name",),
)

DIMENSIONS = (DIM_TIME, DIM_STATION, DIM_BIKE, DIM_USER_TYPE)
STAR_TABLES = (*DIMENSIONS, FACT_TRIP)

# The dimension table referenced by each trip foreign key.
FOREIGN_KEYS = {
    "start_time_id": DIM_TIME,
    "end_time_id": DIM_TIME,
    "start_station_id": DIM_STATION,
    "end_station_id": DIM_STATION,
    "bike_id": DIM_BIKE,
    "user_type_id": DIM_USER_TYPE,
}
