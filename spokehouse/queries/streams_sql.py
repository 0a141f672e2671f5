"""DuckDB SQL for the results of :mod:`spokehouse.queries.streams`."""

from spokehouse.queries.common_sql import (
    CURRENT_RECORDS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    TYPED_BATCHES,
    minute,
    build_repair_ctes,
    parse_integer_sql,
)
from spokehouse.queries.fleet_sql import bike_sessions_cte
from spokehouse.queries.summaries_sql import REFRESH_STATION_TRIP_INCREMENTAL

STREAM_CSV_INGEST = f"""
WITH {CURRENT_RECORDS}, {build_repair_ctes("records")}
SELECT raw.file_path, raw.line_no, outcome, trip_id, trip_duration, start_time, end_time,
    start_station_id, end_station_id, bike_id
FROM screened WHERE outcome = 'kept'
UNION ALL BY NAME
SELECT raw.file_path, raw.line_no, 'rejected' AS outcome FROM screened WHERE screened.outcome <> 'kept'
UNION ALL BY NAME
SELECT file_path, line_no, 'bad_record' AS outcome FROM lines WHERE reason IS NOT NULL
"""

STREAM_FACT_UPSERT = f"""
WITH {TYPED_BATCHES}
SELECT trip_id, batch_no, {TRIP_VALUE_COLUMNS}, user_type, year(start_time)::INT AS start_year,
    month(start_time)::INT AS start_month
FROM latest
"""

STREAM_HOURLY_DEPARTURES = f"""
WITH departures AS (
    SELECT {parse_integer_sql("trip_id", 10)} AS trip, {parse_integer_sql("start_station_id", 6)} AS station_id,
        date_trunc('hour', {minute("start_time")}) AS hour_start
    FROM staging_trip
)
SELECT station_id, hour_start, count(DISTINCT trip) AS trip_count
FROM departures WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
"""

STREAM_STATION_TRIP_REFRESH = REFRESH_STATION_TRIP_INCREMENTAL

STREAM_BIKE_SESSIONS = f"""
WITH {TRIPS}, {bike_sessions_cte("true", 1800)}
SELECT * FROM spells
"""
