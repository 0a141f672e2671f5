"""DuckDB SQL equivalents of the queries in :mod:`spokehouse.queries.summaries`."""

from spokehouse.queries.common_sql import (
    FINAL_BIKES,
    FINAL_STATIONS,
    LABELS,
    MERGED_TRIPS,
    TRIPS_WITH_NAMES,
    SIGNED_TRIPS,
    STORED_TRIPS,
    TRIP_ENDPOINTS,
    TRIPS,
    TYPED_BATCHES,
    TRIPS_WITH_USER_TYPE,
    mean,
)

_START_HOUR = """year(start_time)::INT AS dim_year, quarter(start_time)::INT AS dim_quarter,
    month(start_time)::INT AS dim_month, day(start_time)::INT AS dim_day,
    week(start_time)::INT AS dim_week, dayofweek(start_time)::INT + 1 AS dim_weekday,
    hour(start_time)::INT AS dim_hour"""

MV_TIME_TRIP = f"""
WITH {TRIPS}
SELECT {_START_HOUR}, count(*) AS trip_count FROM trips GROUP BY ALL
ORDER BY dim_year, dim_month, dim_day, dim_hour
"""

MV_TIME_DURATION = f"""
WITH {TRIPS}
SELECT {_START_HOUR}, {mean(2)} AS avg_trip_duration FROM trips GROUP BY ALL
ORDER BY dim_year, dim_month, dim_day, dim_hour
"""

MV_STATION_TRIP = f"""
WITH {TRIPS}, {TRIP_ENDPOINTS}
SELECT station_id, dim_station_name AS station_name, sum(starts)::BIGINT AS trip_count_by_start,
    sum(ends)::BIGINT AS trip_count_by_end
FROM trip_ends JOIN dim_station ON station_id = dim_station_id GROUP BY ALL
"""

MV_STATION_ROUTE = f"""
WITH {TRIPS}, {TRIPS_WITH_NAMES}
SELECT start_station_id, start_station_name, end_station_id, end_station_name, count(*) AS trip_count
FROM named_rides GROUP BY ALL
"""

MV_BIKE_TRIP_DURATION = f"""
WITH {TRIPS}
SELECT bike_id, count(*) AS trip_count, {mean(2)} AS avg_trip_duration
FROM trips JOIN dim_bike ON bike_id = dim_bike_id GROUP BY bike_id
"""

MV_USER_SEGMENTATION = f"""
WITH {TRIPS}, {TRIPS_WITH_USER_TYPE}
SELECT user_type_id, user_type AS user_type_name, year(start_time)::INT AS dim_year,
    count(*) AS trip_count, {mean(2)} AS avg_trip_duration
FROM typed_rides GROUP BY ALL ORDER BY dim_year, user_type_name
"""

MV_TEMPORAL_SUMMARY = f"""
WITH {TRIPS}
SELECT year(start_time)::INT AS year, month(start_time)::INT AS month, hour(start_time)::INT AS hour,
    quarter(start_time)::INT AS quarter, dayofweek(start_time)::INT + 1 AS weekday,
    count(*) AS total_trip, sum(trip_duration)::BIGINT AS total_duration
FROM trips GROUP BY ALL
"""

MV_STATION_SUMMARY = f"""
WITH {TRIPS}, {TRIPS_WITH_NAMES}
SELECT start_station_name AS start_station, end_station_name AS end_station,
    sum(trip_duration)::BIGINT AS total_duration, count(*) AS total_trip
FROM named_rides GROUP BY ALL
"""

MV_USER_SUMMARY = f"""
WITH {TRIPS}, {TRIPS_WITH_USER_TYPE}
SELECT user_type, count(*) AS total_trip, sum(trip_duration)::BIGINT AS total_duration,
    {mean(0)} AS avg_duration
FROM typed_rides GROUP BY user_type
"""

REFRESH_TIME_TRIP_INCREMENTAL = f"""
WITH {TRIPS}, {SIGNED_TRIPS}
SELECT {_START_HOUR}, sum(change_sign)::BIGINT AS trip_count
FROM signed_trips GROUP BY ALL HAVING trip_count > 0
"""

REFRESH_STATION_ROUTE_INCREMENTAL = f"""
WITH {TRIPS}, {SIGNED_TRIPS}
SELECT start_station_id, origin.dim_station_name AS start_station_name, end_station_id,
    destination.dim_station_name AS end_station_name, sum(change_sign)::BIGINT AS trip_count
FROM signed_trips
JOIN dim_station origin ON origin.dim_station_id = start_station_id
JOIN dim_station destination ON destination.dim_station_id = end_station_id
GROUP BY ALL HAVING trip_count > 0
"""

REFRESH_STATION_TRIP_INCREMENTAL = f"""
WITH {TRIPS}, {SIGNED_TRIPS}
SELECT dim_station_id AS station_id, dim_station_name AS station_name,
    sum(if(start_station_id = dim_station_id, change_sign, 0))::BIGINT AS trip_count_by_start,
    sum(if(end_station_id = dim_station_id, change_sign, 0))::BIGINT AS trip_count_by_end
FROM (SELECT *, unnest(list_distinct([start_station_id, end_station_id])) AS id FROM signed_trips)
JOIN dim_station ON dim_station_id = id
GROUP BY ALL HAVING trip_count_by_start > 0 OR trip_count_by_end > 0
"""

LOAD_AND_REFRESH_SUMMARIES = f"""
WITH {TRIPS}, {STORED_TRIPS}, {TYPED_BATCHES}, {MERGED_TRIPS}, {LABELS}, {FINAL_STATIONS}, {FINAL_BIKES}
SELECT 'time_trip' AS summary, lpad((start_time_id // 100)::VARCHAR, 10, '0') AS group_key,
    NULL::VARCHAR AS label, count(*) AS trip_count, NULL::BIGINT AS end_count,
    NULL::DOUBLE AS avg_trip_duration
FROM merged GROUP BY 2
UNION ALL
SELECT 'station_trip', id::VARCHAR, label, count(*) FILTER (start_station_id = id),
    count(*) FILTER (end_station_id = id), NULL
FROM (SELECT *, unnest(list_distinct([start_station_id, end_station_id])) AS id FROM merged)
JOIN final_stations USING (id) GROUP BY id, label
UNION ALL
SELECT 'station_route', origin.id || '>' || destination.id, origin.label || '>' || destination.label,
    count(*), NULL, NULL
FROM merged
JOIN final_stations origin ON origin.id = start_station_id
JOIN final_stations destination ON destination.id = end_station_id GROUP BY 2, 3
UNION ALL
SELECT 'bike_trip_duration', id::VARCHAR, NULL, count(*), NULL, {mean(2)}
FROM merged JOIN final_bikes ON id = bike_id GROUP BY id
UNION ALL
SELECT 'user_segmentation', start_time_id // 100000000 || ':' || user_type, NULL, count(*), NULL,
    {mean(2)}
FROM merged WHERE user_type IS NOT NULL GROUP BY 2
"""
