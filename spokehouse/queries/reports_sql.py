"""DuckDB SQL for the results of :mod:`spokehouse.queries.reports`."""

from spokehouse.queries.common_sql import (
    MINUTES,
    TRIPS_WITH_NAMES,
    TIME_COLUMNS,
    TRIP_VALUE_COLUMNS,
    TRIPS,
    YEAR_BATCHES,
    mean,
    build_repair_ctes,
)
from spokehouse.queries.summaries_sql import (
    MV_BIKE_TRIP_DURATION,
    MV_STATION_ROUTE,
    MV_USER_SEGMENTATION,
)

TRIPS_PER_YEAR = f"""
WITH {build_repair_ctes("staging_trip")}, {YEAR_BATCHES}
SELECT year(start_time)::INT AS dim_year, count(*) AS total_trip FROM latest GROUP BY 1 ORDER BY 1
"""

TEMPORAL_ANALYSIS = f"""
WITH {TRIPS}, periods AS (
    SELECT unnest(['year', 'month', 'hour']) AS grain, trip_duration,
        unnest([year(start_time), month(start_time), hour(start_time)])::INT AS period
    FROM trips
)
SELECT grain, period, count(*) AS total_trip, {mean(0)} AS avg_duration FROM periods GROUP BY ALL
"""

STATION_ANALYSIS = f"""
WITH {TRIPS}, {TRIPS_WITH_NAMES}
SELECT row_number() OVER (ORDER BY count(*) DESC, start_station_name) AS row_no,
    start_station_name AS start_station, count(*) AS total_trip, {mean(0)} AS avg_duration
FROM named_rides GROUP BY start_station_name ORDER BY row_no
"""

TOP_ROUTES = f"""
WITH routes AS ({MV_STATION_ROUTE}), listed AS (
    SELECT 'all' AS list_name, * FROM routes
    UNION ALL SELECT 'between', * FROM routes WHERE start_station_name <> end_station_name
)
SELECT list_name, row_number() OVER (
        PARTITION BY list_name ORDER BY trip_count DESC, start_station_id, end_station_id
    )::INT AS row_no, * EXCLUDE (list_name)
FROM listed QUALIFY row_no <= 10
"""

TOP_BIKES = f"""
SELECT row_number() OVER (ORDER BY trip_count DESC, bike_id)::INT AS row_no, *
FROM ({MV_BIKE_TRIP_DURATION}) ORDER BY row_no LIMIT 10
"""

USER_SEGMENTS_FOR_YEAR = f"""
SELECT row_number() OVER (ORDER BY trip_count DESC, user_type_name)::INT AS row_no,
    * EXCLUDE (user_type_id)
FROM ({MV_USER_SEGMENTATION}) WHERE dim_year = 2019 ORDER BY row_no
"""

TRIP_DETAIL = f"""
WITH {TRIPS}, {TRIPS_WITH_NAMES}
SELECT row_number() OVER (ORDER BY start_time_id, trip_id, fact_trip_id) AS row_no, fact_trip_id,
    trip_duration, strftime(start_time, '%m/%d/%Y %H:%M') AS start_time,
    strftime(end_time, '%m/%d/%Y %H:%M') AS end_time, start_station_name AS start_station,
    end_station_name AS end_station, dim_user_type_name AS user_type, dim_bike_model AS model
FROM named_rides
JOIN dim_user_type ON dim_user_type_id = user_type_id
JOIN dim_bike ON dim_bike_id = bike_id
WHERE start_time_id // 1000000 = 201901 ORDER BY row_no
"""

TRIP_TIMES = f"""
WITH {TRIPS}
SELECT fact_trip_id, trip_id, trip_duration, start_time, end_time FROM trips
"""

TRIPS_IN_TIME_RANGE = f"""
WITH {TRIPS}
SELECT fact_trip_id, trip_id, {TRIP_VALUE_COLUMNS}, user_type_id
FROM trips WHERE start_time_id >= 201901000000 AND start_time_id < 201902000000
"""

TIMES_IN_RANGE = f"""
WITH {TRIPS}, {MINUTES}
SELECT {TIME_COLUMNS} FROM minutes WHERE time_id >= 201901000000 AND time_id < 201902000000
ORDER BY time_id DESC
"""

TRIPS_BY_STATION = f"""
WITH {TRIPS}, roles AS (
    SELECT *, start_station_id AS station_id,
        if(start_station_id = end_station_id, 'both', 'start') AS role
    FROM trips
    UNION ALL SELECT *, end_station_id, 'end' FROM trips WHERE start_station_id <> end_station_id
)
SELECT station_id, dim_station_name AS station_name, fact_trip_id, role, start_time_id, trip_duration
FROM roles JOIN dim_station ON dim_station_id = station_id
"""

LATEST_TIMES = f"""
WITH {TRIPS}, {MINUTES}
SELECT row_number() OVER (ORDER BY time_id DESC) AS row_no, * FROM minutes ORDER BY row_no
"""
