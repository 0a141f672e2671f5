"""DuckDB SQL equivalents of the queries in :mod:`spokehouse.queries.transform`."""

from spokehouse.queries.common_sql import (
    LABELS,
    TRIP_COLUMNS,
    TYPED_BATCHES,
    UNPADDED_TIME_PATTERN,
    YEAR_BATCHES,
    complete,
    minute,
    build_repair_ctes,
)


def _standardize_timestamp_sql(column: str) -> str:
    without_seconds = rf"regexp_replace({column}, '( \d+:\d\d):[0-5]\d$', '\1')"
    month_first = minute(without_seconds, UNPADDED_TIME_PATTERN)
    year_first = minute(without_seconds, r"\d{4}-\d\d-\d\d \d\d:\d\d", "%Y-%m-%d %H:%M")
    return f"strftime(coalesce({month_first}, {year_first}), '%Y-%m-%d %H:%M:00')"


TRANSFORM_REPAIR = f"""
WITH {build_repair_ctes("staging_trip")}
SELECT * FROM cleaned
"""

TRANSFORM_STRICT = f"""
WITH {complete("staging_trip")}, {YEAR_BATCHES}
SELECT {TRIP_COLUMNS} FROM latest
"""

TRANSFORM_REJECTS = f"""
WITH {build_repair_ctes("staging_trip")}, copies AS (
    SELECT load_year, outcome, row_number() OVER (PARTITION BY load_year, trip_id, outcome) AS copy_no
    FROM screened
)
SELECT load_year, if(outcome = 'kept' AND copy_no > 1, 'duplicate', outcome) AS outcome,
    count(*) AS row_count
FROM copies GROUP BY 1, 2
"""

TRANSFORM_REPAIR_COUNTS = f"""
WITH {build_repair_ctes("staging_trip")}, counts AS (
    SELECT load_year, count(*) AS usable_rows,
        count(*) FILTER (given_end IS NULL) AS end_time,
        count(*) FILTER ((raw.start_station_name <> '' AND raw.end_station_name <> '') IS NOT TRUE)
            AS start_station_name,
        count(*) FILTER ((raw.start_station_name <> '' AND raw.end_station_name <> '') IS NOT TRUE)
            AS end_station_name,
        count(*) FILTER (bike_id = -1) AS bike_id,
        count(*) FILTER (coalesce(raw.user_type, '') = '') AS user_type,
        count(*) FILTER (coalesce(raw.model, '') = '') AS model
    FROM screened WHERE outcome = 'kept' GROUP BY load_year
)
UNPIVOT counts ON end_time, start_station_name, end_station_name, bike_id, user_type, model
INTO NAME column_name VALUE repaired_rows
"""

STANDARDIZE_TIMESTAMPS = f"""
SELECT trip_id, load_year, r.start_time AS start_raw, r.end_time AS end_raw,
    {_standardize_timestamp_sql("r.start_time")} AS start_time, {_standardize_timestamp_sql("r.end_time")} AS end_time
FROM staging_trip r
"""

APPLY_MODEL_AVAILABILITY = f"""
WITH dated AS (SELECT trip_id, bike_id, {minute("start_time")} AS start_time, model FROM staging_trip)
SELECT trip_id, bike_id, start_time,
    CASE WHEN start_time < '2024-02-01' THEN NULL
        WHEN coalesce(model, '') IN ('', 'NA') THEN 'Unknown' ELSE model END AS model
FROM dated WHERE start_time IS NOT NULL
"""

NORMALIZE_STATION_NAMES = f"""
WITH {TYPED_BATCHES}, {LABELS}
SELECT batch_no, trip_id, start_station_id, coalesce(origin.label, 'UNKNOWN') AS start_station_name,
    end_station_id, coalesce(destination.label, 'UNKNOWN') AS end_station_name
FROM batches
JOIN labels origin ON origin.kind = 'station' AND origin.id = start_station_id
JOIN labels destination ON destination.kind = 'station' AND destination.id = end_station_id
"""
