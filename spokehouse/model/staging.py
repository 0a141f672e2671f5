"""Source file layouts, and the staging and reject tables used before loading the star schema."""

from collections.abc import Mapping
from typing import NamedTuple

from spokehouse.model.table import BIGINT, INT, STRING, TIMESTAMP, Field, Table


class CsvLayout(NamedTuple):
    """The file name prefix to match in a year's folder, and each field's maximum byte width, in file order."""

    name_prefix: str
    widths: Mapping[str, int]

    @property
    def file_pattern(self) -> str:
        return f"{self.name_prefix}*.csv"


# Files from before February 2024 have no trailing model column, so it is read as null.
CURRENT_LAYOUT = CsvLayout(
    "Ridership",
    {
        "trip_id": 15,
        "trip_duration": 15,
        "start_station_id": 15,
        "start_time": 50,
        "start_station_name": 100,
        "end_station_id": 15,
        "end_time": 50,
        "end_station_name": 100,
        "bike_id": 15,
        "user_type": 50,
        "model": 50,
    },
)

LEGACY_LAYOUT = CsvLayout(
    "",
    {
        "trip_id": 15,
        "trip_duration": 15,
        "start_station_id": 15,
        "start_time": 20,
        "start_station_name": 100,
        "end_station_id": 15,
        "end_time": 20,
        "end_station_name": 100,
        "bike_id": 15,
        "user_type": 50,
    },
)

TRIP_FIELDS = (
    Field("trip_id", BIGINT, "The trip's id in the source"),
    Field("trip_duration", INT, "Length of the trip in seconds"),
    Field("start_station_id", BIGINT, "Station where the trip starts"),
    Field("start_time", TIMESTAMP, "Wall-clock minute in which the trip starts"),
    Field("start_station_name", STRING, "Name of the start station at the time"),
    Field("end_station_id", BIGINT, "Station where the trip ends"),
    Field("end_time", TIMESTAMP, "Wall-clock minute in which the trip ends"),
    Field("end_station_name", STRING, "Name of the end station at the time"),
    Field("bike_id", BIGINT, "The bike ridden"),
    Field("user_type", STRING, "The rider's type"),
    Field("model", STRING, "The bike's model, recorded from February 2024"),
)
TRIP_COLUMNS = [field.name for field in TRIP_FIELDS]
RAW_FIELDS = tuple(field._replace(data_type=STRING) for field in TRIP_FIELDS)
LOAD_YEAR_FIELD = Field("load_year", INT, "The year folder in which the record came")

STAGING_TRIP = Table(
    "staging_trip",
    "The records of the current load as text, not yet validated",
    (*RAW_FIELDS, LOAD_YEAR_FIELD),
)

_BAD_LINE_FIELDS = (
    Field("line_no", BIGINT, "The line's place in its file, from 1"),
    Field("line_text", STRING, "The line, without its line ending"),
    Field("reason", STRING, "malformed or too_wide"),
    Field("field_no", INT, "The first field that is too wide, from 1"),
    LOAD_YEAR_FIELD,
)

BAD_RECORD = Table(
    "bad_record",
    "Source lines that could not be loaded into staging",
    (Field("file_path", STRING, "The file that holds the line"), *_BAD_LINE_FIELDS),
    partition_by=("load_year",),
    sort_by=("file_path", "line_no"),
    file_format="json",
)

STAGING_TYPED = Table(
    "staging_typed",
    "Cleaned trips that are ready to load",
    (*TRIP_FIELDS, LOAD_YEAR_FIELD),
    key=("trip_id",),
)

REJECTED_TRIP = Table(
    "rejected_trip",
    "Records that cleaning dropped, as they arrived",
    (
        *RAW_FIELDS,
        Field("outcome", STRING, "The first rule that failed"),
        LOAD_YEAR_FIELD,
    ),
    partition_by=("load_year",),
)

ARCHIVE_NAME_FIELD = Field("archive_name", STRING, "Name of the ZIP archive")

STAGING_ARCHIVED = Table(
    "staging_archived",
    "Records unpacked from ZIP archives, as text",
    (
        ARCHIVE_NAME_FIELD,
        Field("file_name", STRING, "The member, without folders"),
        *RAW_FIELDS,
    ),
)

BAD_ARCHIVED_RECORD = Table(
    "bad_archived_record",
    "Lines in ZIP archives that could not be loaded into staging",
    (
        ARCHIVE_NAME_FIELD,
        Field("member_name", STRING, "The member that holds the line"),
        *_BAD_LINE_FIELDS,
    ),
    partition_by=("load_year",),
    sort_by=("archive_name", "member_name", "line_no"),
    file_format="json",
)

UNREADABLE_ARCHIVE = Table(
    "unreadable_archive",
    "ZIP archives that could not be read in full",
    (ARCHIVE_NAME_FIELD, Field("error", STRING, "What went wrong"), LOAD_YEAR_FIELD),
    file_format="json",
)
