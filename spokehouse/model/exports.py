"""CSV export definitions for external consumers: ``<name>.csv`` or ``<name>_<year>_<month>.csv``."""

from spokehouse.model.star import KEYED_FIELDS
from spokehouse.model.table import BIGINT, INT, STRING, TIMESTAMP, Field, Table

# Include a header, escape quotes by doubling them, and preserve leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
# Names may contain line breaks.
_MULTILINE_CSV_OPTIONS = {**_CSV_OPTIONS, "multiLine": "true", "lineSep": "\n"}

_FILE_MONTH_FIELDS = (
    Field("file_year", INT, "Year of the file"),
    Field("file_month", INT, "Month of the file"),
)
FILE_MONTH_COLUMNS = ("file_year", "file_month")

FACT_EXPORT = Table(
    "fact_ridership",
    "Trips, one file per start month",
    (*KEYED_FIELDS, *_FILE_MONTH_FIELDS),
    partition_by=FILE_MONTH_COLUMNS,
    sort_by=("start_time_id", "trip_id"),
    file_format="csv",
    file_options=_CSV_OPTIONS,
)

TIME_EXPORT = Table(
    "dim_time",
    "Observed minutes, one file per month",
    (
        Field("time_id", BIGINT, "The minute as yyyyMMddHHmm"),
        Field("full_time", TIMESTAMP, "The minute on the wall clock"),
        Field("year", INT, "Calendar year"),
        Field("month", INT, "Month, 1 to 12"),
        Field("day", INT, "Day of the month"),
        Field("hour", INT, "Hour, 0 to 23"),
        Field("minute", INT, "Minute, 0 to 59"),
        Field("quarter", INT, "Quarter, 1 to 4"),
        Field("weekday", INT, "Sunday 1 to Saturday 7"),
        *_FILE_MONTH_FIELDS,
    ),
    partition_by=FILE_MONTH_COLUMNS,
    sort_by=("time_id",),
    file_format="csv",
    file_options=_CSV_OPTIONS,
)

STATION_EXPORT = Table(
    "dim_station",
    "Stations by name",
    (
        Field("station_id", BIGINT, "The station"),
        Field("station_name", STRING, "Its name"),
    ),
    sort_by=("station_name", "station_id"),
    file_format="csv",
    file_options=_MULTILINE_CSV_OPTIONS,
)

BIKE_EXPORT = Table(
    "dim_bike",
    "Bike ids in order",
    (Field("bike_id", BIGINT, "The bike, or -1 if unknown"),),
    sort_by=("bike_id",),
    file_format="csv",
    file_options=_CSV_OPTIONS,
)

USER_TYPE_EXPORT = Table(
    "dim_user_type",
    "User types by id",
    (
        Field("user_type_id", BIGINT, "The user type"),
        Field("user_type", STRING, "Its name"),
    ),
    sort_by=("user_type_id",),
    file_format="csv",
    file_options=_MULTILINE_CSV_OPTIONS,
)

DIMENSION_EXPORTS = (STATION_EXPORT, BIKE_EXPORT, USER_TYPE_EXPORT)
EXPORTS = (FACT_EXPORT, TIME_EXPORT, *DIMENSION_EXPORTS)
