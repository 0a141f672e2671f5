"""DuckDB SQL equivalents of the queries in :mod:`spokehouse.queries.exports`."""

from spokehouse.queries.common_sql import (
    FINAL_BIKES,
    FINAL_MINUTES,
    FINAL_STATIONS,
    LABELS,
    MERGED_TRIPS,
    MINUTES,
    STORED_TRIPS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    TYPED_BATCHES,
)

EXPORT_FACT_MONTHLY = f"""
WITH {TRIPS}
SELECT year(start_time)::INT AS file_year, month(start_time)::INT AS file_month, trip_id,
    {TRIP_VALUE_COLUMNS}, user_type_id
FROM trips WHERE year(start_time) BETWEEN 2019 AND 2023
"""

EXPORT_TIME_MONTHLY = f"""
WITH {TRIPS}, {MINUTES}
SELECT time_id, full_time, year(full_time)::INT AS year, month(full_time)::INT AS month,
    day(full_time)::INT AS day, hour(full_time)::INT AS hour, minute(full_time)::INT AS minute,
    quarter(full_time)::INT AS quarter, dayofweek(full_time)::INT + 1 AS weekday
FROM minutes WHERE year(full_time) BETWEEN 2019 AND 2023
"""

EXPORT_DIMENSIONS = """
SELECT 'dim_station' AS table_name,
    row_number() OVER (ORDER BY dim_station_name, dim_station_id) AS row_no,
    dim_station_id AS member_id, dim_station_name AS member_name
FROM dim_station
UNION ALL
SELECT 'dim_bike', row_number() OVER (ORDER BY dim_bike_id), dim_bike_id, NULL FROM dim_bike
UNION ALL
SELECT 'dim_user_type', row_number() OVER (ORDER BY dim_user_type_id), dim_user_type_id,
    dim_user_type_name
FROM dim_user_type
"""

EXPORT_LEGACY_GAP = f"""
WITH {TRIPS}, months(opens) AS (
    FROM generate_series(TIMESTAMP '2019-01-01', TIMESTAMP '2023-12-01', INTERVAL 1 MONTH)
)
SELECT year(opens)::INT AS start_year, month(opens)::INT AS start_month,
    count(*) FILTER (start_time > opens AND start_time < last_day(opens)) AS exported_trips,
    count(start_time) - exported_trips AS lost_trips
FROM months LEFT JOIN trips ON date_trunc('month', start_time) = opens GROUP BY opens
"""

EXPORT_WAREHOUSE = f"""
WITH {TRIPS}, {STORED_TRIPS}, {MINUTES}, {TYPED_BATCHES}, {MERGED_TRIPS}, {LABELS}, {FINAL_STATIONS}, {FINAL_BIKES},
{FINAL_MINUTES}, months AS (
    SELECT year * 100 + month AS month_id, year || '_' || month || '.csv' AS ending
    FROM range(2019, 2024) years(year), range(1, 13) months(month)
), user_types AS (
    SELECT dim_user_type_id AS id FROM dim_user_type
    UNION ALL
    SELECT (SELECT coalesce(max(dim_user_type_id), 0) FROM dim_user_type) + row_number() OVER ()
    FROM (SELECT user_type FROM batches EXCEPT SELECT dim_user_type_name FROM dim_user_type)
)
SELECT 'fact_ridership_' || ending AS file_name, count(trip_id) AS row_count, min(start_time_id) AS first_key,
    max(start_time_id) AS last_key, sum(trip_duration)::BIGINT AS total_duration
FROM months LEFT JOIN merged ON month_id = start_time_id // 1000000 GROUP BY ending
UNION ALL
SELECT 'dim_time_' || ending, count(time_id), min(time_id), max(time_id), NULL
FROM months LEFT JOIN final_minutes ON month_id = time_id // 1000000 GROUP BY ending
UNION ALL
SELECT 'dim_station.csv', count(*), first(id ORDER BY label, id), last(id ORDER BY label, id), NULL
FROM final_stations
UNION ALL SELECT 'dim_bike.csv', count(*), min(id), max(id), NULL FROM final_bikes
UNION ALL SELECT 'dim_user_type.csv', count(*), min(id), max(id), NULL FROM user_types
"""
