"""Materialized views, and the running counts used to refresh some of them incrementally from the change log."""

from spokehouse.model.table import BIGINT, DOUBLE, INT, STRING, Field, Table

_TRIP_COUNT_FIELD = Field("trip_count", BIGINT, "Number of trips")
_AVG_DURATION_FIELD = Field(
    "avg_trip_duration", DOUBLE, "Mean seconds per trip, to two places"
)
_TOTAL_TRIP_FIELD = Field("total_trip", BIGINT, "Number of trips")
_TOTAL_DURATION_FIELD = Field(
    "total_duration", BIGINT, "Seconds of all the trips together"
)
_START_YEAR_FIELD = Field("dim_year", INT, "Calendar year of the start")
_CALENDAR_FIELDS = (
    Field("dim_quarter", INT, "Quarter of the start"),
    Field("dim_month", INT, "Month of the start"),
    Field("dim_day", INT, "Day of the month of the start"),
    Field("dim_week", INT, "ISO week number of the start"),
    Field("dim_weekday", INT, "Weekday of the start, Sunday 1 to Saturday 7"),
    Field("dim_hour", INT, "Hour of the start"),
)
_STATION_ID_FIELD = Field("station_id", BIGINT, "The station")
_STATION_COUNT_FIELDS = (
    Field("trip_count_by_start", BIGINT, "Trips that start at the station"),
    Field("trip_count_by_end", BIGINT, "Trips that end at the station"),
)
_ORIGIN_ID_FIELD = Field("start_station_id", BIGINT, "Origin")
_DESTINATION_ID_FIELD = Field("end_station_id", BIGINT, "Destination")

# Routes are partitioned into this many origin groups, so a refresh rewrites only the changed partitions.
NUM_ORIGIN_GROUPS = 8
ORIGIN_GROUP_COLUMN = "origin_group"
_ORIGIN_GROUP_FIELD = Field(
    ORIGIN_GROUP_COLUMN, INT, "Remainder of the origin's id, by which routes are stored"
)

MV_TIME_TRIP = Table(
    "mv_time_trip",
    "Trips per start date and hour",
    (*_CALENDAR_FIELDS, _TRIP_COUNT_FIELD, _START_YEAR_FIELD),
    partition_by=("dim_year",),
    sort_by=("dim_month", "dim_hour"),
)

MV_TIME_DURATION = Table(
    "mv_time_duration",
    "Mean trip duration per start date and hour",
    (*_CALENDAR_FIELDS, _AVG_DURATION_FIELD, _START_YEAR_FIELD),
    partition_by=("dim_year",),
    sort_by=("dim_month", "dim_hour"),
)

MV_STATION_TRIP = Table(
    "mv_station_trip",
    "Trips starting and ending at each station",
    (
        _STATION_ID_FIELD,
        Field("station_name", STRING, "The station's name"),
        *_STATION_COUNT_FIELDS,
    ),
)

MV_STATION_ROUTE = Table(
    "mv_station_route",
    "Trips per directed pair of stations",
    (
        _ORIGIN_ID_FIELD,
        Field("start_station_name", STRING, "Name of the origin"),
        _DESTINATION_ID_FIELD,
        Field("end_station_name", STRING, "Name of the destination"),
        _TRIP_COUNT_FIELD,
        _ORIGIN_GROUP_FIELD,
    ),
    partition_by=(ORIGIN_GROUP_COLUMN,),
)

MV_BIKE_TRIP_DURATION = Table(
    "mv_bike_trip_duration",
    "Trips and mean duration per bike",
    (
        Field("bike_id", BIGINT, "The bike, or -1 if unknown"),
        _TRIP_COUNT_FIELD,
        _AVG_DURATION_FIELD,
    ),
)

MV_USER_SEGMENTATION = Table(
    "mv_user_segmentation",
    "Trips and mean duration per user type and start year",
    (
        Field("user_type_id", BIGINT, "The user type"),
        Field("user_type_name", STRING, "The user type's name"),
        _START_YEAR_FIELD,
        _TRIP_COUNT_FIELD,
        _AVG_DURATION_FIELD,
    ),
)

MV_TEMPORAL_SUMMARY = Table(
    "mv_temporal_summary",
    "Trips and total duration per start year, month, weekday and hour",
    (
        Field("year", INT, "Year of the start"),
        Field("month", INT, "Month of the start"),
        Field("hour", INT, "Hour of the start"),
        Field("quarter", INT, "Quarter of the start"),
        Field("weekday", INT, "Weekday of the start, Sunday 1 to Saturday 7"),
        _TOTAL_TRIP_FIELD,
        _TOTAL_DURATION_FIELD,
    ),
)

MV_STATION_SUMMARY = Table(
    "mv_station_summary",
    "Trips and total duration per directed pair of station names",
    (
        Field("start_station", STRING, "Name of the origin"),
        Field("end_station", STRING, "Name of the destination"),
        _TOTAL_DURATION_FIELD,
        _TOTAL_TRIP_FIELD,
    ),
)

MV_USER_SUMMARY = Table(
    "mv_user_summary",
    "Trips, total and mean duration per user type",
    (
        Field("user_type", STRING, "The user type's name"),
        _TOTAL_TRIP_FIELD,
        _TOTAL_DURATION_FIELD,
        Field("avg_duration", BIGINT, "Mean duration in whole seconds"),
    ),
)

HOUR_TALLY = Table(
    "hour_tally",
    "Running trip counts per start hour",
    (
        Field("hour_id", BIGINT, "Time key of the hour's first minute"),
        _TRIP_COUNT_FIELD,
        _START_YEAR_FIELD,
    ),
    key=("hour_id",),
    partition_by=("dim_year",),
)

STATION_TALLY = Table(
    "station_tally",
    "Running counts of starts and ends per station id, named or not",
    (_STATION_ID_FIELD, *_STATION_COUNT_FIELDS),
    key=("station_id",),
)

ROUTE_TALLY = Table(
    "route_tally",
    "Running trip counts per directed pair of station ids, named or not",
    (_ORIGIN_ID_FIELD, _DESTINATION_ID_FIELD, _TRIP_COUNT_FIELD, _ORIGIN_GROUP_FIELD),
    key=("start_station_id", "end_station_id"),
    partition_by=(ORIGIN_GROUP_COLUMN,),
)
